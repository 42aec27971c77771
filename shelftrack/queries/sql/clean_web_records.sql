SELECT record_id, {{cleaned_name}},
       TRY_CAST(regexp_extract(regexp_replace(price_raw, '[.₫\s\v\x85\pZ]', '', 'g'),
                               '^[+-]?[0-9]+$') AS BIGINT) AS price,
       coalesce(CASE
           WHEN regexp_matches(sold_raw, '[kK]')
               THEN TRY_CAST(trunc(TRY_CAST(figure AS DOUBLE) * 1000) AS BIGINT)
           WHEN NOT contains(figure, '.') THEN TRY_CAST(figure AS BIGINT)
       END, 0) AS sold_count,
       coalesce(review_count, 0) AS review_count, coalesce(review_score, 0) AS review_score,
       nullif(TRY_CAST(regexp_replace(original_price_raw, '[^0-9]', '', 'g') AS BIGINT), 0)
           AS original_price,
       regexp_replace(shop_location_raw, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')
           AS shop_location
FROM (SELECT *, regexp_extract(sold_raw, '[0-9.]+') AS figure FROM raw_records)
WHERE source = 'web'
