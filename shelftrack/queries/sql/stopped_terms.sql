SELECT DISTINCT ON (crawl_date, term_id) crawl_date, term_id, page, fetch_id,
       CASE WHEN coalesce(status >= 400, true) THEN 'failed_request'
            WHEN json_type(if(json_valid(body), body, 'null')) = 'OBJECT' THEN 'no_data_array'
            ELSE 'not_a_json_object' END AS problem
FROM ({{search_scope_filter}})
JOIN (SELECT fetch_id, status, body FROM api_pages) USING (fetch_id)
ANTI JOIN ({{usable_responses}}) USING (fetch_id)
WHERE source = 'api'
ORDER BY page
