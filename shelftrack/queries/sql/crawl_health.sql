WITH fetches AS (
    SELECT crawl_date, 'api' AS page_kind, fetch_id, search_query AS target, page,
           coalesce(status >= 400, true) AS bad
    FROM api_pages
    UNION
    SELECT crawl_date, 'search', fetch_id, search_query, page, coalesce(html, '') = ''
    FROM search_pages
    UNION
    SELECT crawl_date, 'product', fetch_id, product_url, 0, coalesce(status >= 400, true)
    FROM product_pages
), marked AS (
    SELECT *, NOT bad AND bool_or(bad) OVER (
                  PARTITION BY crawl_date, page_kind, target, page ORDER BY fetch_id) AS recovery
    FROM fetches
)
SELECT crawl_date, page_kind, count(*) AS fetches, count(*) FILTER (bad) AS failed,
       failed / fetches AS failure_rate, count(DISTINCT (target, page)) AS targets,
       targets - count(DISTINCT (target, page)) FILTER (NOT bad) AS lost_targets,
       count(DISTINCT (target, page)) FILTER (recovery) AS recovered_targets
FROM marked
GROUP BY crawl_date, page_kind
