SELECT period_name, name, source,
       min(price) FILTER (start_date - crawl_date BETWEEN 8 AND 21) AS usual_price,
       max(price) FILTER (start_date - crawl_date BETWEEN 1 AND 7) AS raised_price,
       min(price) FILTER (crawl_date BETWEEN start_date AND end_date) AS sale_price,
       100 * (raised_price - sale_price)::DOUBLE / raised_price AS claimed_pct
FROM price_history JOIN sale_periods ON crawl_date >= start_date - 21
WHERE price > 0 AND period_type <> 'Normal'
GROUP BY period_name, name, source
HAVING 10 * raised_price::HUGEINT >= 11 * usual_price::HUGEINT
   AND usual_price <= sale_price AND sale_price < raised_price
