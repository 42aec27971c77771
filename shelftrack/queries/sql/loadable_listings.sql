-- The loadable listings with their metrics and the loader's defaults.
SELECT * REPLACE (coalesce(review_count, 0) AS review_count, stored_score AS review_score)
FROM (SELECT *, {{derived_metrics}} FROM ({{checked_listings}}) WHERE reject_reason IS NULL)
