SELECT name, source, count(*) AS sightings, sum(count(*)) OVER ()::BIGINT AS total_rows
FROM listings
WHERE name IS NOT NULL
GROUP BY name, source
QUALIFY 1000 * sightings >= total_rows
