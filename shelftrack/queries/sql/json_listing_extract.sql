WITH items AS (
    SELECT fetch_id, generate_subscripts(elements, 1) - 1 AS pos, unnest(elements) AS item
    FROM ({{usable_responses}})
), fields AS (
    SELECT fetch_id, pos,
           list_transform(
               ['$.name', '$.price', '$.quantity_sold.value', '$.original_price', '$.list_price',
                '$.review_count', '$.rating_average', '$.seller_product_detail.store_info.name'],
               lambda path: {
                   'text': if(json_type(item, path) = 'VARCHAR', item ->> path, NULL),
                   'number': if(json_type(item, path) IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
                                TRY_CAST(item ->> path AS DOUBLE), NULL),
                   'loose': TRY_CAST(item ->> path AS DOUBLE)
               }
           ) AS f
    FROM items
    WHERE json_type(item) = 'OBJECT'
)
SELECT fetch_id, pos::INT AS pos, coalesce(f[1].text, '') AS name_raw,
       f[2].number AS price_number, f[2].text AS price_raw,
       if(f[3].text IS NULL, coalesce(f[3].number, 0), NULL) AS sold_number, f[3].text AS sold_raw,
       coalesce(TRY_CAST(trunc(nullif(f[4].number, 0)) AS BIGINT),
                TRY_CAST(trunc(f[5].number) AS BIGINT)) AS original_price,
       coalesce(TRY_CAST(trunc(f[6].loose) AS BIGINT), 0) AS review_count,
       if(isfinite(f[7].loose), f[7].loose, 0) AS review_score, f[8].text AS shop_name
FROM fields
