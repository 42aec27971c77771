-- Columns: the four metrics of a row with price, list price, sold count and reviews.
TRY_CAST(trunc((original_price::DOUBLE - price) / nullif(original_price, 0)::DOUBLE * 100)
         AS BIGINT) AS discount_rate,
TRY_CAST(trunc(coalesce(review_count, 0)::DOUBLE
               * if(review_score >= 4.5 AND NOT isnan(review_score), 0.02, 0.3)::DOUBLE) AS BIGINT)
    AS rating_count_1s,
TRY_CAST(trunc(coalesce(review_count, 0)::DOUBLE
               * if(review_score >= 4.5 AND NOT isnan(review_score), 0.9, 0.5)::DOUBLE) AS BIGINT)
    AS rating_count_5s,
TRY_CAST(trunc(price::DOUBLE * (sold_count * 0.05::DOUBLE)) AS BIGINT) AS est_monthly_revenue
