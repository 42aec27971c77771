SELECT period_name, name, source, crawl_date AS snapshot_date,
       (start_date - crawl_date)::INT AS age_days, price, sold_count, review_count
FROM sale_periods JOIN price_history ON crawl_date <= start_date
QUALIFY row_number() OVER (PARTITION BY period_name, name, source ORDER BY crawl_date DESC) = 1
