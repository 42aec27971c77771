WITH linked AS (SELECT * FROM listings WHERE name IS NOT NULL AND product_url <> ''),
days AS (
    SELECT name, source, crawl_date AS worst_date, count(DISTINCT product_url) AS worst_urls,
           min(price) FILTER (price > 0) AS min_price, max(price) FILTER (price > 0) AS max_price
    FROM linked
    GROUP BY ALL
    HAVING worst_urls >= 2
), totals AS (
    SELECT name, source, count(DISTINCT product_url) AS total_urls FROM linked GROUP BY ALL
)
SELECT name, source, count(*) OVER (PARTITION BY name, source) AS collision_days, worst_date,
       worst_urls, min_price, max_price, total_urls
FROM days JOIN totals USING (name, source)
QUALIFY row_number() OVER (PARTITION BY name, source ORDER BY worst_urls DESC, worst_date) = 1
