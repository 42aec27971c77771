SELECT category, brand,
       count(*) FILTER (source = 'api') AS api_products,
       avg(landed) FILTER (source = 'api') AS api_mean,
       count(*) FILTER (source = 'web') AS web_products,
       avg(landed) FILTER (source = 'web') AS web_mean,
       CASE sign(api_mean - web_mean) WHEN -1 THEN 'api' WHEN 0 THEN 'same' WHEN 1 THEN 'web' END
           AS cheaper_source
FROM (SELECT *, price::HUGEINT + shipping_fee_est AS landed FROM all_products)
WHERE source IN ('api', 'web') AND landed IS NOT NULL
GROUP BY category, brand
