WITH places AS (
    SELECT source, search_query, crawl_date, name, min((page::BIGINT - 1) * 40 + pos + 1) AS place
    FROM listings
    WHERE name IS NOT NULL
    GROUP BY ALL
), crawls AS (
    SELECT *, lag(crawl_date) OVER (PARTITION BY source, search_query ORDER BY crawl_date)
                  AS previous_date
    FROM (SELECT DISTINCT source, search_query, crawl_date FROM places)
    QUALIFY previous_date IS NOT NULL
), this AS (
    SELECT * FROM crawls JOIN places USING (source, search_query, crawl_date)
), prior AS (
    SELECT * FROM crawls
    JOIN places AS p(source, search_query, previous_date, name, previous_place)
    USING (source, search_query, previous_date)
)
SELECT source, search_query, crawl_date, name, place, previous_date, previous_place,
       CASE WHEN previous_place IS NULL THEN 'entered' WHEN place IS NULL THEN 'dropped'
            WHEN place < previous_place THEN 'up' WHEN place > previous_place THEN 'down'
            ELSE 'same' END AS movement
FROM this FULL JOIN prior USING (source, search_query, crawl_date, previous_date, name)
