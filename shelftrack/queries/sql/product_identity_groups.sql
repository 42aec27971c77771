WITH RECURSIVE sightings AS (
    SELECT *, min(listing_id) OVER (PARTITION BY name, source) AS node
    FROM listings
    WHERE name <> ''
), uses AS (
    SELECT DISTINCT node, source, product_url FROM sightings WHERE product_url <> ''
), links AS (
    SELECT DISTINCT a.node, b.node AS neighbour FROM uses a JOIN uses b USING (source, product_url)
), reachable(node, origin) AS (
    SELECT DISTINCT node, node FROM sightings
    UNION
    SELECT neighbour, origin FROM reachable JOIN links USING (node) WHERE origin < neighbour
), grouped AS (
    SELECT * FROM sightings
    JOIN (SELECT node, min(origin) AS group_id FROM reachable GROUP BY node) USING (node)
), totals AS (
    SELECT group_id, count(DISTINCT node) AS group_products,
           count(DISTINCT nullif(product_url, '')) AS group_urls,
           last(name ORDER BY crawl_date, listing_id) AS current_name
    FROM grouped
    GROUP BY group_id
)
SELECT DISTINCT name, source, totals.* FROM grouped JOIN totals USING (group_id)
