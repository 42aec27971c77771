WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY name, source) AS pages
    FROM (SELECT DISTINCT name, source, page_id FROM listings WHERE name IS NOT NULL)
), pairs AS (
    SELECT own.name, source, rival.name AS rival_name, count(*) AS shared_pages,
           count(*) / (own.pages + rival.pages - count(*)) AS overlap
    FROM visits own JOIN visits rival USING (source, page_id)
    WHERE own.name <> rival.name
    GROUP BY own.name, source, rival.name, own.pages, rival.pages
    HAVING count(*) >= 2
)
SELECT name, source,
       row_number() OVER (PARTITION BY name, source
                          ORDER BY overlap DESC, shared_pages DESC, rival_name)::INT AS rival_rank,
       rival_name, shared_pages, overlap
FROM pairs
QUALIFY rival_rank <= 5
