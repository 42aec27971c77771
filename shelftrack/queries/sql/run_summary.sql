WITH checked AS ({{checked_listings}}),
days AS (
    SELECT crawl_date AS run_date,
           count(*) FILTER (source = 'api') AS api_count,
           count(*) FILTER (source = 'web') AS web_count,
           count(*) FILTER (reject_reason IS NULL) AS processed_total,
           count(reject_reason) AS rejected_total
    FROM checked
    GROUP BY ALL
), known AS (
    SELECT run_date, name, source
    FROM days JOIN checked ON crawl_date <= run_date AND reject_reason IS NULL
    UNION
    SELECT unnest((SELECT list(run_date) FROM days)), name, source FROM all_products
), sizes AS (
    SELECT run_date, count(*) AS products, count(*) - count(h.id) AS unrecorded
    FROM known k
    LEFT JOIN price_history h ON (h.name, h.source, h.crawl_date) = (k.name, k.source, k.run_date)
    GROUP BY ALL
)
SELECT days.*, coalesce(products, 0) AS products_after,
       if(processed_total = 0, 0, unrecorded) AS history_added
FROM days LEFT JOIN sizes USING (run_date)
