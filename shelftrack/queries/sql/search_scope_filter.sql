WITH fetches AS (
    SELECT 'api' AS source, crawl_date, search_query, page, fetch_id
    FROM api_pages WHERE page BETWEEN 1 AND 8
    UNION
    SELECT 'web', crawl_date, search_query, page, fetch_id
    FROM search_pages WHERE page BETWEEN 1 AND 6
)
SELECT source, crawl_date, term_id, page, max(fetch_id) AS fetch_id, count(*) AS fetches
FROM fetches JOIN search_terms USING (search_query)
GROUP BY ALL
