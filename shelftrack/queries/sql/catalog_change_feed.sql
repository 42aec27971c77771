WITH days AS (
    SELECT DISTINCT ON (name, source, crawl_date) name, source, crawl_date,
           struct_pack(original_price, price, review_count, sold_count, stock_status) AS n
    FROM ({{loadable_listings}})
    ORDER BY listing_id DESC
), stored AS (
    SELECT name, source,
           struct_pack(original_price, price, review_count, sold_count, stock_status) AS state
    FROM all_products
), compared AS (
    SELECT *, coalesce(lag(n) OVER (PARTITION BY name, source ORDER BY crawl_date), state) AS o
    FROM days LEFT JOIN stored USING (name, source)
)
SELECT name, source, crawl_date, if(o IS NULL, 'insert', 'update') AS change_type,
       if(o IS NULL, '', concat_ws(',',
           if(o.original_price IS DISTINCT FROM n.original_price, 'original_price', NULL),
           if(o.price IS DISTINCT FROM n.price, 'price', NULL),
           if(o.review_count IS DISTINCT FROM n.review_count, 'review_count', NULL),
           if(o.sold_count IS DISTINCT FROM n.sold_count, 'sold_count', NULL),
           if(o.stock_status IS DISTINCT FROM n.stock_status, 'stock_status', NULL)
       )) AS changed_columns,
       o.price AS old_price, n.price AS new_price,
       o.sold_count AS old_sold_count, n.sold_count AS new_sold_count
FROM compared
WHERE o IS NULL OR changed_columns <> ''
