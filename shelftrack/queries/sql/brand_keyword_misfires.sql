-- The default brand keywords, in priority order.
WITH brands(priority, brand, keywords) AS (
    VALUES (1, 'Apple', ['iphone', 'macbook', 'ipad', 'apple']),
           (2, 'Samsung', ['samsung', 'galaxy', 'note', 'tab']),
           (3, 'Xiaomi', ['xiaomi', 'redmi', 'mi']),
           (4, 'OPPO', ['oppo', 'reno', 'find x']),
           (5, 'Huawei', ['huawei', 'mate', 'p20', 'honor']),
           (6, 'Asus', ['asus', 'zenfone', 'rog']),
           (7, 'Lenovo', ['lenovo', 'thinkpad', 'yoga']),
           (8, 'Dell', ['dell', 'xps', 'inspiron']),
           (9, 'HP', ['hp', 'pavilion', 'envy'])
), keywords AS (
    SELECT priority, brand, generate_subscripts(keywords, 1) AS place, unnest(keywords) AS keyword
    FROM brands
), hits AS (
    SELECT id, keywords.*, min(priority) OVER (PARTITION BY id) AS winner,
           regexp_matches(' ' || lower(name) || ' ',
                          '[^\pL\pM\p{Nd}]' || keyword || '[^\pL\pM\p{Nd}]') AS alone
    FROM all_products JOIN keywords ON contains(lower(name), keyword)
), decisions AS (
    SELECT first(brand ORDER BY priority, place) AS brand,
           first(keyword ORDER BY priority, place) AS keyword,
           NOT bool_or(alone AND priority = winner) AS inside,
           bool_or(alone AND priority > winner) AS shadows
    FROM hits
    GROUP BY id
)
SELECT brand, keyword, count(*) AS products, count(*) FILTER (inside) AS inside_word,
       count(*) FILTER (shadows) AS shadowing
FROM decisions
GROUP BY ALL
