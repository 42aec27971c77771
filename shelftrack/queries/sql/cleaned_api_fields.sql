-- The raw `records` of the JSON feed, with their cleaned fields.
SELECT * REPLACE (coalesce(review_count, 0) AS review_count,
                  coalesce(review_score, 0) AS review_score),
       {{cleaned_name}},
       coalesce(if(price_number IS NULL,
                   TRY_CAST(regexp_replace(price_raw, '[^0-9]', '', 'g') AS BIGINT),
                   TRY_CAST(trunc(price_number) AS BIGINT)), 0) AS price,
       coalesce(TRY_CAST(trunc(coalesce(
           sold_number,
           TRY_CAST(regexp_extract(sold_raw, '[0-9.]+') AS DOUBLE)
               * if(regexp_matches(sold_raw, '[kK]'), 1000, 1)
       )) AS BIGINT), 0) AS sold_count
FROM records
