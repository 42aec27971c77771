WITH titles AS (SELECT *, list_distinct({{title_words}}) AS words FROM all_products),
uses AS (SELECT id, source, price, len(words) AS size, unnest(words) AS word FROM titles)
SELECT api.id AS api_id, web.id AS web_id,
       count(*) / (api.size + web.size - count(*)) AS similarity,
       api.price AS api_price, web.price AS web_price
FROM uses api JOIN uses web USING (word)
WHERE api.source = 'api' AND web.source = 'web'
GROUP BY api.id, web.id, api.size, web.size, api.price, web.price
HAVING 5 * count(*) >= 4 * (api.size + web.size - count(*))
