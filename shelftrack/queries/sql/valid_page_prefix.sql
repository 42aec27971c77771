SELECT crawl_date, term_id, page, fetch_id, len(elements)::INT AS item_count
FROM ({{search_scope_filter}}) LEFT JOIN ({{usable_responses}}) USING (fetch_id)
WHERE source = 'api'
QUALIFY bool_and(elements IS NOT NULL) OVER (PARTITION BY crawl_date, term_id ORDER BY page)
