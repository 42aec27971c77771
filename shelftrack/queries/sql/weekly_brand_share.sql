WITH weeks AS (
    SELECT date_trunc('week', crawl_date)::DATE AS week_start, category, brand,
           sum(step_units)::BIGINT AS units
    FROM ({{sales_steps}})
    GROUP BY ALL
), shares AS (
    SELECT *, units / nullif(sum(units) OVER (PARTITION BY week_start, category), 0) AS unit_share
    FROM weeks
)
SELECT this.*, prior.unit_share AS previous_share
FROM shares this
LEFT JOIN shares prior ON prior.week_start = this.week_start - 7
    AND prior.category IS NOT DISTINCT FROM this.category
    AND prior.brand IS NOT DISTINCT FROM this.brand
