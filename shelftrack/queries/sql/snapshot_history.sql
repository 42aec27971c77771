WITH latest AS (SELECT coalesce(max(crawl_date), DATE '2025-01-01') AS day FROM price_history),
copies AS (
    SELECT name, source, unnest((SELECT [day, day + 1] FROM latest)) AS crawl_date, price,
           sold_count, review_count, review_score, brand, category, est_monthly_revenue
    FROM all_products
)
SELECT *, true AS added FROM copies ANTI JOIN price_history USING (name, source, crawl_date)
UNION ALL BY NAME
SELECT * EXCLUDE (id, created_at), false AS added
FROM price_history
WHERE crawl_date = (SELECT day FROM latest)
