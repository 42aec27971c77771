SELECT match_key, count(*) FILTER (source = 'api') AS api_products,
       count(*) FILTER (source = 'web') AS web_products,
       min(price) FILTER (source = 'api') AS api_price,
       min(price) FILTER (source = 'web') AS web_price, web_price - api_price AS price_gap,
       CASE sign(price_gap) WHEN 1 THEN 'api' WHEN 0 THEN 'same' ELSE 'web' END AS cheaper_source
FROM (SELECT *, array_to_string({{title_words}}, ' ') AS match_key FROM all_products)
WHERE price > 0 AND match_key <> ''
GROUP BY match_key
HAVING price_gap IS NOT NULL
