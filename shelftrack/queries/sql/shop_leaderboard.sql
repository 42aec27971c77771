WITH shops AS (
    SELECT source, shop_name, count(*) AS products,
           coalesce(sum(est_monthly_revenue), 0)::BIGINT AS revenue
    FROM all_products
    WHERE shop_name <> ''
    GROUP BY ALL
)
SELECT source, shop_name, row_number() OVER ranking AS shop_rank, products, revenue,
       revenue / nullif(sum(revenue) OVER market, 0) AS revenue_share,
       sum(revenue) OVER ranking / nullif(sum(revenue) OVER market, 0) AS cumulative_share
FROM shops
WINDOW market AS (PARTITION BY source),
       ranking AS (PARTITION BY source ORDER BY revenue DESC, shop_name)
