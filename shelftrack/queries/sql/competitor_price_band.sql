WITH products AS (SELECT * FROM all_products WHERE category IS NOT NULL AND price > 0)
SELECT own.name, own.source, own.category, own.price, count(rival.id) AS rivals,
       count(*) FILTER (rival.price < own.price) AS cheaper_rivals,
       coalesce(sum(rival.sold_count), 0)::BIGINT AS rival_units,
       max(rival.price) FILTER (rival.price < own.price) AS next_lower_price
FROM products own
LEFT JOIN products rival ON rival.category = own.category AND rival.id <> own.id
    AND 10 * rival.price::HUGEINT BETWEEN 9 * own.price::HUGEINT AND 11 * own.price::HUGEINT
GROUP BY own.id, own.name, own.source, own.category, own.price
