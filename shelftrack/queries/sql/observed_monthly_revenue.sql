SELECT name, source, date_trunc('month', crawl_date)::DATE AS month_start,
       sum(step_days)::BIGINT AS days_covered, sum(step_units)::BIGINT AS units,
       sum(if(price > 0, price * step_units, 0))::BIGINT AS revenue,
       last(est_monthly_revenue ORDER BY crawl_date) AS estimate,
       revenue::DOUBLE * 30 / days_covered / nullif(estimate, 0) AS revenue_ratio
FROM ({{sales_steps}})
GROUP BY name, source, month_start
