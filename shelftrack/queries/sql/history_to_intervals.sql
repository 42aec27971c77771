WITH marked AS (
    SELECT *, price IS DISTINCT FROM lag(price) OVER product AS changed
    FROM price_history
    WINDOW product AS (PARTITION BY name, source ORDER BY crawl_date)
), numbered AS (
    SELECT *, count(*) FILTER (changed) OVER (PARTITION BY name, source ORDER BY crawl_date) AS run
    FROM marked
)
SELECT name, source, min(crawl_date) AS valid_from,
       lead(min(crawl_date)) OVER (PARTITION BY name, source ORDER BY run) AS valid_to,
       price, count(*) AS snapshots
FROM numbered
GROUP BY name, source, run, price
