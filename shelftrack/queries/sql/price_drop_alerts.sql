SELECT name, source, this.crawl_date, this.price, min(prior.price) AS prior_low,
       count(*) AS prior_snapshots, 100 * (prior_low - this.price)::DOUBLE / prior_low AS drop_pct
FROM price_history this JOIN price_history prior USING (name, source)
WHERE this.price > 0 AND prior.price > 0 AND this.crawl_date - prior.crawl_date BETWEEN 1 AND 30
GROUP BY name, source, this.crawl_date, this.price
HAVING 10 * this.price::HUGEINT <= 9 * prior_low::HUGEINT
