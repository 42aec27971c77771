"""Sales reports: units and revenue derived from increases in sold counts, and stockout periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelftrack.functions.dates import week_start
from shelftrack.functions.numbers import safe_divide
from shelftrack.functions.text import has_text
from shelftrack.operators.joins import join_lookup
from shelftrack.operators.series import product_timeline, sales_steps
from shelftrack.rules import OUT_OF_STOCK
from shelftrack.schemas import HISTORY_KEY, PRODUCT_KEY

_DAYS_PER_MONTH = 30


def weekly_brand_share(history: DataFrame) -> DataFrame:
    """Compute each brand's weekly share of category units, alongside the previous week's share."""
    brand_units = (
        sales_steps(history)
        .groupBy(week_start("crawl_date").alias("week_start"), "category", "brand")
        .agg(F.sum("units").alias("units"))
    )
    market_key = ["week_start", "category"]
    market_totals = brand_units.groupBy(*market_key).agg(
        F.sum("units").alias("market_units")
    )
    shares = join_lookup(brand_units, market_totals, market_key).select(
        *brand_units.columns,
        safe_divide(F.col("units"), F.col("market_units")).alias("unit_share")
    )
    week_window = Window.partitionBy("category", "brand").orderBy(
        F.unix_date("week_start")
    )
    previous_share = F.max("unit_share").over(week_window.rangeBetween(-7, -7))
    return shares.withColumn("previous_share", previous_share)


def observed_monthly_revenue(history: DataFrame) -> DataFrame:
    """Compute each product's observed monthly revenue and its ratio to the stored estimate."""
    monthly_sales = (
        sales_steps(history)
        .groupBy(*PRODUCT_KEY, F.trunc("crawl_date", "month").alias("month_start"))
        .agg(
            F.sum("days").alias("days_covered"),
            F.sum("units").alias("units"),
            F.sum(F.col("units") * F.greatest("price", F.lit(0))).alias("revenue"),
            F.max_by("est_monthly_revenue", "crawl_date").alias("estimate"),
        )
    )
    monthly_run_rate = (
        F.col("revenue").cast("double") * _DAYS_PER_MONTH / F.col("days_covered")
    )
    return monthly_sales.withColumn(
        "revenue_ratio", safe_divide(monthly_run_rate, F.col("estimate"))
    )


def stockout_spells(listings: DataFrame) -> DataFrame:
    """Return each product's periods of consecutive out-of-stock observations, with restock dates."""
    daily_status = (
        listings.filter(F.col("name").isNotNull() & has_text("stock_status"))
        .groupBy(*HISTORY_KEY)
        .agg(
            F.max_by(F.col("stock_status") == OUT_OF_STOCK, "listing_id").alias(
                "sold_out"
            )
        )
    )
    product_window = product_timeline()
    with_period_ids = daily_status.withColumns(
        {
            "spell": F.count_if(~F.col("sold_out")).over(product_window),
            "next_day": F.lead("crawl_date").over(product_window),
        }
    )
    stockouts = (
        with_period_ids.filter("sold_out")
        .groupBy(*PRODUCT_KEY, "spell")
        .agg(
            F.min("crawl_date").alias("first_date"),
            F.max("crawl_date").alias("last_date"),
            F.count("*").alias("observed_days"),
            F.max_by("next_day", "crawl_date").alias("back_date"),
        )
    )
    return stockouts.withColumn("days_out", F.datediff("back_date", "first_date")).drop(
        "spell"
    )
