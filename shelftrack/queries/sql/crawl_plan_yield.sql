WITH shown AS (SELECT * FROM listings WHERE name IS NOT NULL),
firsts AS (
    SELECT source, search_query, name, min(page) AS page,
           count(*) OVER (PARTITION BY name, source) AS terms
    FROM shown GROUP BY source, search_query, name
), reached AS (
    SELECT source, search_query, page, count(*) AS first_reached,
           count(*) FILTER (id IS NULL) AS new_products,
           count(*) FILTER (terms = 1) AS exclusive_products
    FROM firsts LEFT JOIN all_products USING (name, source) GROUP BY ALL
), pages AS (
    SELECT source, search_query, page, count(DISTINCT page_id) AS fetches,
           count(DISTINCT name) AS products
    FROM shown GROUP BY ALL
)
SELECT source, search_query, page, fetches, products,
       coalesce(first_reached, 0) AS first_reached, coalesce(new_products, 0) AS new_products,
       coalesce(exclusive_products, 0) AS exclusive_products,
       sum(reached.first_reached) OVER (PARTITION BY source, search_query ORDER BY page)
           / sum(reached.first_reached) OVER (PARTITION BY source, search_query) AS term_coverage
FROM pages LEFT JOIN reached USING (source, search_query, page)
