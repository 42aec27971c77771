-- Each successful fetch of the JSON feed that has a data array, with that array's elements.
SELECT fetch_id, json_extract(document, '$.data[*]') AS elements
FROM (
    SELECT DISTINCT fetch_id, if(json_valid(body), body, 'null') AS document
    FROM api_pages
    WHERE status < 400
)
WHERE json_type(document, '$.data') = 'ARRAY'
