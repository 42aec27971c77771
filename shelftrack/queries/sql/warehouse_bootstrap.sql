SELECT 'all_products' AS table_name, 'all' AS slice_name, count(*) AS row_count,
       coalesce(sum(length(name)), 0)::BIGINT AS name_chars,
       coalesce(sum(price), 0)::BIGINT AS price_sum, count(*) - count(price) AS null_prices
FROM all_products
UNION ALL
SELECT 'sale_periods', 'all', count(*), coalesce(sum(length(period_name)), 0)::BIGINT, 0, 0
FROM sale_periods
UNION ALL
SELECT 'price_history', crawl_date::VARCHAR, count(*), sum(length(name))::BIGINT,
       coalesce(sum(price), 0)::BIGINT, count(*) - count(price)
FROM price_history
GROUP BY crawl_date
