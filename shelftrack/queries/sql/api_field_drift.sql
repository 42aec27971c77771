WITH RECURSIVE items AS (
    SELECT * FROM (
        SELECT fetch_id, generate_subscripts(elements, 1) AS pos, unnest(elements) AS item
        FROM ({{usable_responses}})
    )
    JOIN (SELECT DISTINCT fetch_id, crawl_date FROM api_pages) USING (fetch_id)
    WHERE json_type(item) = 'OBJECT'
), nodes(crawl_date, fetch_id, pos, path, value) AS (
    SELECT crawl_date, fetch_id, pos, NULL::VARCHAR, item FROM items
    UNION ALL
    SELECT crawl_date, fetch_id, pos,
           if(json_type(n.value) = 'ARRAY', n.path || '[]', concat_ws('.', n.path, child.key)),
           coalesce(child.value, 'null'::JSON)
    FROM nodes n, json_each(n.value) child
    WHERE json_type(n.value) IN ('OBJECT', 'ARRAY')
), counts AS (
    SELECT crawl_date, path,
           CASE WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                WHEN json_type(value) = 'VARCHAR' THEN 'string'
                ELSE lower(json_type(value)) END AS json_type,
           count(DISTINCT (fetch_id, pos)) AS carriers
    FROM nodes WHERE path IS NOT NULL GROUP BY ALL
), days AS (
    SELECT crawl_date, count(*) AS size, lag(crawl_date) OVER (ORDER BY crawl_date) AS eve,
           lag(count(*)) OVER (ORDER BY crawl_date) AS eve_size
    FROM items GROUP BY crawl_date
)
SELECT d.crawl_date, path, json_type,
       sum(if(c.crawl_date = d.crawl_date, carriers, 0))::BIGINT AS item_count,
       item_count / size AS share,
       sum(if(c.crawl_date = eve, carriers, 0)) / eve_size AS previous_share
FROM days d JOIN counts c ON c.crawl_date IN (d.crawl_date, eve)
GROUP BY d.crawl_date, size, eve_size, path, json_type
