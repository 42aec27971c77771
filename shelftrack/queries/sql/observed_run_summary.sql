WITH offered AS MATERIALIZED (
    SELECT name, source, crawl_date,
           if(epoch(landed_at) < epoch(crawl_date + 1), 1, 2) AS run_no,
           listing_id IN (SELECT listing_id FROM ({{loadable_listings}})) AS loadable
    FROM listings
), inserts AS MATERIALIZED (
    SELECT DISTINCT ON (name, source) crawl_date, run_no
    FROM offered ANTI JOIN all_products USING (name, source)
    WHERE loadable ORDER BY crawl_date, run_no
), added AS (
    SELECT crawl_date, run_no, count(*) AS snapshots FROM ({{same_day_rerun}}) GROUP BY ALL
), tallies AS (
    SELECT crawl_date, run_no, count(*) FILTER (source = 'api') AS api_count,
           count(*) FILTER (source = 'web') AS web_count,
           count(*) FILTER (loadable) AS processed_total,
           count(*) FILTER (NOT loadable) AS rejected_total
    FROM offered GROUP BY ALL
)
SELECT crawl_date AS run_date, to_timestamp(epoch(crawl_date + run_no - 1)) AS run_at, api_count,
       web_count, processed_total, rejected_total,
       (SELECT count(*) FROM all_products) + (
           SELECT count(*) FROM inserts i WHERE (i.crawl_date, i.run_no) <= (t.crawl_date, t.run_no)
       ) AS products_after,
       coalesce(snapshots, 0) AS history_added
FROM tallies t LEFT JOIN added USING (crawl_date, run_no)
