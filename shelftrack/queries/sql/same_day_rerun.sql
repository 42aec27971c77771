WITH runs AS (
    SELECT *, if(landed_at < to_timestamp(epoch(crawl_date + 1)), 1, 2) AS run_no
    FROM ({{loadable_listings}})
)
SELECT * FROM ({{added_snapshots}})
