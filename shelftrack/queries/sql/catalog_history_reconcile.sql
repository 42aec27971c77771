WITH snapshot AS (
    SELECT * FROM price_history WHERE crawl_date = (SELECT max(crawl_date) FROM price_history)
)
SELECT name, source,
       CASE WHEN s.id IS NULL THEN 'not_in_snapshot' WHEN c.id IS NULL THEN 'not_in_catalog'
            ELSE 'differs' END AS finding,
       if(finding = 'differs', concat_ws(',',
           if(c.brand IS DISTINCT FROM s.brand, 'brand', NULL),
           if(c.category IS DISTINCT FROM s.category, 'category', NULL),
           if(c.est_monthly_revenue IS DISTINCT FROM s.est_monthly_revenue,
              'est_monthly_revenue', NULL),
           if(c.price IS DISTINCT FROM s.price, 'price', NULL),
           if(c.review_count IS DISTINCT FROM s.review_count, 'review_count', NULL),
           if(c.review_score IS DISTINCT FROM s.review_score, 'review_score', NULL),
           if(c.sold_count IS DISTINCT FROM s.sold_count, 'sold_count', NULL)
       ), '') AS differing_columns,
       c.price AS catalog_price, s.price AS snapshot_price
FROM all_products c FULL JOIN snapshot s USING (name, source)
WHERE finding <> 'differs' OR differing_columns <> ''
