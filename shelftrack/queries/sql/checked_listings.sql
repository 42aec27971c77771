-- Every listing with its score at two decimals and the reason for rejecting it, if any.
SELECT *,
       TRY_CAST(coalesce(review_score, 0)::VARCHAR AS DECIMAL(3, 2)) AS stored_score,
       CASE
           WHEN name IS NULL OR source IS NULL THEN 'missing_key'
           WHEN price IS NULL OR sold_count IS NULL OR brand IS NULL OR category IS NULL
               THEN 'missing_field'
           WHEN stored_score IS NULL THEN 'bad_score'
           WHEN greatest(price, sold_count, review_count, original_price, shipping_fee_est)
                    > 2147483647
             OR least(price, sold_count, review_count, original_price, shipping_fee_est)
                    < -2147483648
               THEN 'out_of_range'
       END AS reject_reason
FROM listings
