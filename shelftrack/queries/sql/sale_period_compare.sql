SELECT period_name, period_type, category, count(*) AS snapshots, avg(price) AS mean_price
FROM price_history LEFT JOIN sale_periods ON crawl_date BETWEEN start_date AND end_date
GROUP BY ALL
