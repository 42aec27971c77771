SELECT products.*, count(crawl_date) AS history_rows, min(crawl_date) AS first_date
FROM ({{upsert_products}}) products LEFT JOIN ({{daily_load}}) USING (name, source)
GROUP BY ALL
