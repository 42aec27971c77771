WITH seen AS (
    SELECT *, (max(last_seen) OVER () - last_seen)::INT AS days_unseen
    FROM (SELECT name, source, (crawled_at AT TIME ZONE 'UTC')::DATE AS last_seen FROM all_products)
)
SELECT name, source, last_seen, days_unseen,
       count(*) FILTER (crawl_date > last_seen) AS carried_rows,
       coalesce(sum(est_monthly_revenue) FILTER (crawl_date > last_seen), 0)::BIGINT
           AS carried_revenue
FROM seen LEFT JOIN price_history USING (name, source)
WHERE days_unseen >= 7
GROUP BY name, source, last_seen, days_unseen
