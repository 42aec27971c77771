WITH run_dates AS (
    SELECT crawl_date, lag(crawl_date) OVER (ORDER BY crawl_date) AS previous_run
    FROM (SELECT DISTINCT crawl_date FROM price_history)
), links AS (
    SELECT this.source, this.category, this.crawl_date, count(prior.id) AS matched_products,
           coalesce(geomean(this.price / prior.price), 1) AS daily_ratio
    FROM price_history this
    JOIN run_dates USING (crawl_date)
    LEFT JOIN price_history prior
        ON prior.name = this.name AND prior.source = this.source
        AND prior.crawl_date = previous_run AND prior.price > 0 AND this.price > 0
    GROUP BY this.source, this.category, this.crawl_date
)
SELECT *, 100 * product(daily_ratio) OVER (PARTITION BY source, category ORDER BY crawl_date)
              AS index_value
FROM links
