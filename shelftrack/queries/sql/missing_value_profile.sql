WITH gaps AS (
    SELECT crawl_date, source, coalesce(l.price, 0) = 0 AS price,
           coalesce(l.sold_count, 0) = 0 AS sold_count,
           coalesce(l.review_count, 0) = 0 AS review_count,
           coalesce(l.review_score, 0) = 0 AS review_score,
           coalesce(l.original_price, 0) = 0 OR coalesce(l.original_price <= l.price, false)
               AS original_price,
           l.shipping_fee_est IS NULL AS shipping_fee_est,
           coalesce(l.shop_name, '') = '' AS shop_name,
           coalesce(l.shop_location, '') = '' AS shop_location,
           coalesce(l.stock_status, '') = '' AS stock_status
    FROM (SELECT DISTINCT * FROM listings) l
)
SELECT crawl_date, source, field_name, count(*) AS listing_count, count(*) FILTER (gap) AS missing,
       missing / listing_count AS missing_share
FROM (UNPIVOT gaps ON COLUMNS(* EXCLUDE (crawl_date, source)) INTO NAME field_name VALUE gap)
GROUP BY crawl_date, source, field_name
