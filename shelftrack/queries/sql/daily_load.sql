WITH runs AS (SELECT *, 1 AS run_no FROM ({{loadable_listings}}))
SELECT * EXCLUDE (run_no) FROM ({{added_snapshots}})
UNION ALL BY NAME
SELECT * EXCLUDE (id, created_at) FROM price_history
