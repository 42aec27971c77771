-- The history rows added by loading `runs`: loadable listings, each with its run_no.
WITH versions AS (
    SELECT * FROM runs UNION ALL BY NAME SELECT * FROM all_products
), known AS (
    SELECT r.crawl_date AS run_date, r.run_no AS snapshot_run, v.*
    FROM (SELECT DISTINCT crawl_date, run_no FROM runs) r
    JOIN versions v ON v.run_no IS NULL OR (v.crawl_date, v.run_no) <= (r.crawl_date, r.run_no)
), catalogs AS (
    SELECT name, source, run_date, snapshot_run,
           first(struct_pack(review_score, brand, category)
                 ORDER BY crawl_date NULLS FIRST, run_no, listing_id) AS f,
           last(struct_pack(price, sold_count, review_count, est_monthly_revenue)
                ORDER BY crawl_date NULLS FIRST, run_no, listing_id) AS l
    FROM known
    GROUP BY name, source, run_date, snapshot_run
), copies AS (
    SELECT DISTINCT ON (name, source, run_date)
           name, source, run_date AS crawl_date, l.price, l.sold_count, l.review_count,
           f.review_score, f.brand, f.category, l.est_monthly_revenue, snapshot_run AS run_no
    FROM catalogs
    ORDER BY snapshot_run
)
SELECT * FROM copies ANTI JOIN price_history USING (name, source, crawl_date)
