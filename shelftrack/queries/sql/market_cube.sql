SELECT coalesce(nullif(concat_ws(',', if(grouping(source) = 0, 'source', NULL),
                                      if(grouping(category) = 0, 'category', NULL),
                                      if(grouping(brand) = 0, 'brand', NULL)), ''), 'total')
           AS grouped_by,
       source, category, brand, count(*) AS products,
       count(DISTINCT nullif(shop_name, '')) AS shops,
       coalesce(sum(sold_count), 0)::BIGINT AS units_sold,
       coalesce(sum(est_monthly_revenue), 0)::BIGINT AS revenue,
       median(price::DOUBLE) FILTER (price > 0) AS median_price
FROM all_products
GROUP BY CUBE (source, category, brand)
HAVING count(*) > 0
