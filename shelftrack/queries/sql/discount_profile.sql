SELECT source, (floor(discount_rate / 10) * 10)::BIGINT AS discount_band, count(*) AS products,
       coalesce(sum(sold_count), 0)::BIGINT AS units_sold,
       coalesce(sum(est_monthly_revenue), 0)::BIGINT AS revenue
FROM all_products
GROUP BY ALL
