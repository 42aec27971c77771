"""Price history reports by sale period. Overlapping periods are evaluated independently."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.numbers import widen_to_decimal, percent, safe_divide
from shelftrack.operators.calendar import sales
from shelftrack.operators.joins import join_date_ranges
from shelftrack.operators.offers import filter_priced
from shelftrack.operators.series import product_timeline, sales_steps
from shelftrack.schemas import PRODUCT_KEY

# Lookback windows, in days before a sale, for detecting markups and finding the baseline price.
_PRE_SALE_DAYS = 7
_BASELINE_PRICE_DAYS = 21

_BASELINE_RATE_DAYS = 14


def _join_sale_windows(
    df: DataFrame, calendar: DataFrame, lookback_days: int
) -> DataFrame:
    """Join rows to each sale they fall within or precede by up to ``lookback_days``.

    Adds ``lead_days``, the number of days from the crawl date to the start of the sale.
    """
    start = F.date_sub("start_date", lookback_days)
    end = F.col("end_date")
    joined = join_date_ranges(df, "crawl_date", sales(calendar), start, end)
    return joined.withColumn("lead_days", F.datediff("start_date", "crawl_date"))


def sale_period_compare(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute snapshot count and mean price per period and category.

    Dates outside every period are grouped under a null period.
    """
    daily_totals = history.groupBy("crawl_date", "category").agg(
        F.count("*").alias("snapshots"),
        F.count("price").alias("prices"),
        F.sum(F.col("price").cast("double")).alias("price_sum"),
    )
    start = F.col("start_date")
    end = F.col("end_date")
    return (
        join_date_ranges(daily_totals, "crawl_date", calendar, start, end, "left")
        .groupBy("period_name", "period_type", "category")
        .agg(
            F.sum("snapshots").alias("snapshots"),
            safe_divide(F.sum("price_sum"), F.sum("prices")).alias("mean_price"),
        )
    )


def inflated_sale_discounts(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find products whose sale discount is fully offset by a pre-sale markup of at least 10%."""
    lead_days = F.col("lead_days")
    price = F.col("price")
    prices = (
        _join_sale_windows(filter_priced(history), calendar, _BASELINE_PRICE_DAYS)
        .groupBy("period_name", *PRODUCT_KEY)
        .agg(
            F.min(F.when(lead_days > _PRE_SALE_DAYS, price)).alias("usual_price"),
            F.max(F.when(lead_days.between(1, _PRE_SALE_DAYS), price)).alias(
                "raised_price"
            ),
            F.min(F.when(lead_days <= 0, price)).alias("sale_price"),
        )
    )
    usual_price = F.col("usual_price")
    raised_price = F.col("raised_price")
    sale_price = F.col("sale_price")
    is_marked_up = (
        widen_to_decimal("raised_price") * 10 >= widen_to_decimal("usual_price") * 11
    )
    inflated = prices.filter(
        is_marked_up & (usual_price <= sale_price) & (sale_price < raised_price)
    )
    return inflated.withColumn(
        "claimed_pct", percent(raised_price - sale_price, raised_price)
    )


def sale_uplift(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare the same products' sales rates during each sale and the preceding two weeks."""
    phases = {"sale": F.col("lead_days") <= 0, "base": F.col("lead_days") > 0}
    product_totals = (
        _join_sale_windows(sales_steps(history), calendar, _BASELINE_RATE_DAYS)
        .groupBy("period_name", *PRODUCT_KEY)
        .agg(
            F.max_by("category", "crawl_date").alias("category"),
            *[
                F.sum(F.when(in_phase, F.col(measure))).alias(f"{phase}_{measure}")
                for phase, in_phase in phases.items()
                for measure in ("units", "days")
            ],
        )
        .dropna(subset=["sale_days", "base_days"])
    )

    def units_per_day(phase: str) -> Column:
        return safe_divide(F.sum(f"{phase}_units"), F.sum(f"{phase}_days"))

    return product_totals.groupBy("period_name", "source", "category").agg(
        F.count("*").alias("products"),
        units_per_day("sale").alias("sale_rate"),
        units_per_day("base").alias("base_rate"),
        safe_divide(units_per_day("sale"), units_per_day("base")).alias("uplift"),
    )


def catalog_as_of(history: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each product's latest snapshot on or before the start date of each period.

    Start dates are filtered to each snapshot's validity interval before exploding, which avoids
    generating rows that would be discarded. The array holds at most one date per calendar day.
    """
    intervals = history.withColumn(
        "next_date", F.lead("crawl_date").over(product_timeline())
    )
    intervals = intervals.withColumn(
        "starts", calendar.agg(F.collect_set("start_date")).scalar()
    )

    def in_interval(start: Column) -> Column:
        return (start >= F.col("crawl_date")) & F.coalesce(
            start < F.col("next_date"), F.lit(True)
        )

    snapshots = intervals.withColumn(
        "start_date", F.explode(F.filter("starts", in_interval))
    )
    return snapshots.join(
        calendar.select("period_name", "start_date"), "start_date"
    ).select(
        "period_name",
        *PRODUCT_KEY,
        F.col("crawl_date").alias("snapshot_date"),
        F.datediff("start_date", "crawl_date").alias("age_days"),
        "price",
        "sold_count",
        "review_count",
    )
