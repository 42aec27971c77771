SELECT source, brand, count(*) AS products,
       coalesce(sum(review_count), 0)::BIGINT AS total_reviews,
       coalesce(sum(rating_count_5s), 0) / nullif(total_reviews, 0) AS five_star_share,
       coalesce(sum(rating_count_1s), 0) / nullif(total_reviews, 0) AS one_star_share,
       sum(review_score::DOUBLE * review_count) FILTER (rated) / sum(review_count) FILTER (rated)
           AS mean_score
FROM (SELECT *, review_count > 0 AND review_score > 0 AS rated FROM all_products)
GROUP BY source, brand
