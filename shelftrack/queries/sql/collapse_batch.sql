WITH loadable AS ({{loadable_listings}}),
once AS (SELECT DISTINCT * FROM loadable),
spans AS (
    SELECT crawl_date, name, source, count(*) AS occurrences,
           min(listing_id) AS first_listing_id, max(listing_id) AS last_listing_id
    FROM loadable
    GROUP BY ALL
)
SELECT spans.*, f.review_score, f.brand, f.category, f.shop_name, f.shop_location,
       f.shipping_fee_est, l.price, l.sold_count, l.review_count, l.original_price, l.stock_status
FROM spans
JOIN once f ON f.listing_id = first_listing_id
JOIN once l ON l.listing_id = last_listing_id
