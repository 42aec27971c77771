WITH days AS (
    SELECT name, source, crawl_date, arg_max(stock_status, listing_id) = 'Hết hàng' AS sold_out
    FROM listings
    WHERE name IS NOT NULL AND stock_status <> ''
    GROUP BY ALL
), returns AS (
    SELECT *, min(crawl_date) FILTER (NOT sold_out)
                  OVER (PARTITION BY name, source ORDER BY crawl_date DESC) AS back_date
    FROM days
)
SELECT name, source, min(crawl_date) AS first_date, max(crawl_date) AS last_date,
       count(*) AS observed_days, back_date, (back_date - first_date)::INT AS days_out
FROM returns
WHERE sold_out
GROUP BY name, source, back_date
