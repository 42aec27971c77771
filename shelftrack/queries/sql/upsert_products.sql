WITH versions AS (
    SELECT *, to_timestamp(epoch(crawl_date)) AS crawled_at FROM ({{loadable_listings}})
    UNION ALL BY NAME
    SELECT * FROM all_products
), firsts AS (
    SELECT DISTINCT ON (name, source) * FROM versions ORDER BY crawl_date NULLS FIRST, listing_id
), lasts AS (
    SELECT DISTINCT ON (name, source) * FROM versions
    ORDER BY crawl_date DESC NULLS LAST, listing_id DESC
)
SELECT name, source, l.price, l.sold_count, l.review_count, f.review_score, f.brand, f.category,
       l.original_price, l.discount_rate, f.shop_name, f.shop_location, f.shipping_fee_est,
       l.stock_status, f.rating_count_1s, f.rating_count_5s, l.est_monthly_revenue, l.crawled_at
FROM firsts f JOIN lasts l USING (name, source)
