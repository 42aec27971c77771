WITH seen AS (
    UNPIVOT (
        SELECT name, source, crawl_date, listing_id,
               nullif(review_score, 0)::VARCHAR AS review_score, brand, category, shop_name,
               shop_location, shipping_fee_est::VARCHAR AS shipping_fee_est
        FROM ({{loadable_listings}})
    ) ON COLUMNS(* EXCLUDE (name, source, crawl_date, listing_id))
    INTO NAME column_name VALUE latest_value
), latest AS (
    SELECT DISTINCT ON (name, source, column_name) * FROM seen
    WHERE latest_value <> ''
    ORDER BY crawl_date DESC, listing_id DESC
)
SELECT name, source, column_name,
       CASE column_name WHEN 'review_score' THEN review_score::VARCHAR WHEN 'brand' THEN brand
            WHEN 'category' THEN category WHEN 'shop_name' THEN shop_name
            WHEN 'shop_location' THEN shop_location ELSE shipping_fee_est::VARCHAR END
           AS stored_value,
       latest_value, crawl_date AS seen_date
FROM all_products JOIN latest USING (name, source)
WHERE stored_value IS DISTINCT FROM latest_value
