WITH products AS (SELECT * FROM all_products WHERE price > 0),
quartiles AS (
    SELECT category, count(*) AS group_size, list(price ORDER BY price) AS prices,
           prices[ceil(group_size / 4)::BIGINT] AS q1,
           prices[ceil(3 * group_size / 4)::BIGINT] AS q3
    FROM products
    GROUP BY category
)
SELECT name, source, price, q1, q3, group_size, if(price < q1, 'low', 'high') AS direction
FROM products JOIN quartiles ON products.category IS NOT DISTINCT FROM quartiles.category
WHERE 5 * price::HUGEINT < q1 OR price > 5 * q3::HUGEINT
