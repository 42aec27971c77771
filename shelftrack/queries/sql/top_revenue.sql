SELECT source, category,
       row_number() OVER (PARTITION BY source, category
                          ORDER BY est_monthly_revenue DESC, name)::INT AS revenue_rank,
       name, brand, price, sold_count, est_monthly_revenue
FROM all_products
WHERE est_monthly_revenue IS NOT NULL
QUALIFY revenue_rank <= 5
