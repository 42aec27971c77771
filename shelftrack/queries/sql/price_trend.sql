SELECT name, source, crawl_date, price, sold_count,
       lag(crawl_date) OVER product AS previous_date,
       price - lag(price) OVER product AS price_change,
       100 * price_change::DOUBLE / nullif(lag(price) OVER product, 0) AS price_change_pct,
       sold_count - lag(sold_count) OVER product AS sold_change
FROM price_history
WINDOW product AS (PARTITION BY name, source ORDER BY crawl_date)
