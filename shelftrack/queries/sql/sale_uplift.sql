WITH steps AS (
    SELECT *, crawl_date BETWEEN start_date AND end_date AS in_sale,
           crawl_date < start_date AS in_base
    FROM ({{sales_steps}}) JOIN sale_periods ON crawl_date >= start_date - 14
    WHERE period_type <> 'Normal'
), products AS (
    SELECT period_name, source, last(category ORDER BY crawl_date) FILTER (in_sale) AS category,
           sum(step_units) FILTER (in_sale) AS sale_units,
           sum(step_days) FILTER (in_sale) AS sale_days,
           sum(step_units) FILTER (in_base) AS base_units,
           sum(step_days) FILTER (in_base) AS base_days
    FROM steps
    GROUP BY period_name, name, source
    HAVING bool_or(in_sale) AND bool_or(in_base)
)
SELECT period_name, source, category, count(*) AS products,
       sum(sale_units) / sum(sale_days) AS sale_rate, sum(base_units) / sum(base_days) AS base_rate,
       sale_rate / nullif(base_rate, 0) AS uplift
FROM products
GROUP BY period_name, source, category
