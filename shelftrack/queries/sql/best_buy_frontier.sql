WITH candidates AS (
    SELECT name, source, category, brand, price, review_score, review_count
    FROM all_products
    WHERE price > 0 AND review_score > 0 AND review_count > 0
)
SELECT * FROM candidates own
WHERE NOT EXISTS (
    SELECT 1 FROM candidates other
    WHERE other.category IS NOT DISTINCT FROM own.category
      AND other.brand IS NOT DISTINCT FROM own.brand
      AND other.price <= own.price AND other.review_score >= own.review_score
      AND other.review_count >= own.review_count
      AND (other.price < own.price OR other.review_score > own.review_score
           OR other.review_count > own.review_count)
)
