-- Each snapshot with a sold count that follows another, with the units and days between them.
SELECT *, greatest(sold_count - lag(sold_count) OVER product, 0) AS step_units,
       crawl_date - lag(crawl_date) OVER product AS step_days
FROM price_history
WHERE sold_count > 0
WINDOW product AS (PARTITION BY name, source ORDER BY crawl_date)
QUALIFY step_days IS NOT NULL
