"""A plain SQL dashboard query that accesses the warehouse by table name only."""

from pyspark.sql import DataFrame, SparkSession

PRODUCT_COVERAGE_SQL = """
WITH sale_days AS (
    SELECT DISTINCT explode(sequence(start_date, end_date)) AS crawl_date, true AS on_sale
    FROM {database}.sale_periods
    WHERE period_type <> 'Normal' AND start_date <= end_date
), snapshots AS (
    SELECT name, source, count(*) AS history_rows, count(est_monthly_revenue) AS revenue_rows,
           count(on_sale) AS sale_rows, max(crawl_date) AS last_snapshot
    FROM {database}.price_history LEFT JOIN sale_days USING (crawl_date)
    GROUP BY name, source
)
SELECT name, source, price, crawled_at, zeroifnull(history_rows) AS history_rows,
       zeroifnull(revenue_rows) AS revenue_rows, zeroifnull(sale_rows) AS sale_rows, last_snapshot
FROM {database}.all_products LEFT JOIN snapshots USING (name, source)
"""


def product_coverage(spark: SparkSession, database: str) -> DataFrame:
    """Return each product's price and snapshot counts: total, with revenue and during a sale.

    The three queried tables must already be registered in ``database`` by ``Warehouse.expose``.
    """
    return spark.sql(PRODUCT_COVERAGE_SQL.format(database=f"`{database}`"))
