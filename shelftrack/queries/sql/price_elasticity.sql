WITH observations AS (
    SELECT name, source, this.category, this.price, ln(this.price) AS x,
           ln(this.sold_count - prior.sold_count) AS y
    FROM price_history this JOIN price_history prior USING (name, source)
    WHERE prior.crawl_date = this.crawl_date - 1 AND this.price > 0
      AND prior.sold_count > 0 AND prior.sold_count < this.sold_count
), deviations AS (
    SELECT name, source, category, x - avg(x) OVER product AS dx, y - avg(y) OVER product AS dy
    FROM observations
    WINDOW product AS (PARTITION BY name, source, category)
    QUALIFY min(price) OVER product < max(price) OVER product
)
SELECT source, category, count(DISTINCT name) AS products, count(*) AS observations,
       sum(dx * dy) / sum(dx * dx) AS elasticity
FROM deviations
GROUP BY ALL
