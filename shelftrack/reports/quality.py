"""Data quality reports: missing values, column drift, title collisions and stale products."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrack.functions.dates import utc_date
from shelftrack.functions.numbers import total
from shelftrack.functions.text import has_text, concat_matching_names
from shelftrack.operators.imputation import is_missing
from shelftrack.operators.offers import filter_named
from shelftrack.operators.validation import filter_valid_listings
from shelftrack.schemas import (
    CATALOG,
    FROZEN_COLUMNS,
    HISTORY_KEY,
    PRODUCT_KEY,
    SNAPSHOT_COLUMNS,
)
from shelftrack.sources.frames import union_tables

_PROFILED_FIELDS = (
    "price",
    "sold_count",
    "review_count",
    "review_score",
    "original_price",
    "shipping_fee_est",
    "shop_name",
    "shop_location",
    "stock_status",
)


def missing_value_profile(listings: DataFrame) -> DataFrame:
    """Return the count and share of missing values to be imputed, per field, date and source."""
    group_cols = ["crawl_date", "source"]
    missing_flags = [is_missing(field).alias(field) for field in _PROFILED_FIELDS]
    missing_counts = [F.count_if(field).alias(field) for field in _PROFILED_FIELDS]
    return (
        listings.select("listing_id", *group_cols, *missing_flags)
        .distinct()
        .groupBy(*group_cols)
        .agg(F.count("*").alias("listing_count"), *missing_counts)
        .unpivot(
            [*group_cols, "listing_count"],
            list(_PROFILED_FIELDS),
            "field_name",
            "missing",
        )
        .select(*group_cols, "field_name", "listing_count", "missing")
        .withColumn("missing_share", F.col("missing") / F.col("listing_count"))
    )


def frozen_column_drift(catalog: DataFrame, listings: DataFrame) -> DataFrame:
    """Find catalog values that the merge never updates and that differ from the latest observed."""

    def get_latest_observation(name: str) -> Column:
        value = F.col(name)
        has_value = has_text(name) if CATALOG[name] == "string" else value.isNotNull()
        if name == "review_score":
            has_value = value != 0
        observation = F.struct("crawl_date", "listing_id", value.alias("value"))
        return F.max(F.when(has_value, observation)).alias(f"latest_{name}")

    def build_comparison(name: str) -> Column:
        latest = F.col(f"latest_{name}")
        return F.struct(
            F.lit(name).alias("column_name"),
            F.col(name).cast("string").alias("stored_value"),
            latest["value"].cast("string").alias("latest_value"),
            latest["crawl_date"].alias("seen_date"),
        )

    observations = (
        filter_valid_listings(listings)
        .groupBy(*PRODUCT_KEY)
        .agg(*map(get_latest_observation, FROZEN_COLUMNS))
    )
    comparisons = catalog.join(observations, list(PRODUCT_KEY)).select(
        *PRODUCT_KEY, F.inline(F.array(*map(build_comparison, FROZEN_COLUMNS)))
    )
    latest_value = F.col("latest_value")
    return comparisons.filter(
        latest_value.isNotNull() & ~latest_value.eqNullSafe(F.col("stored_value"))
    )


def title_collisions(listings: DataFrame) -> DataFrame:
    """Find products whose title maps to multiple URLs, and thus multiple offers, on the same day."""
    price = F.when(F.col("price") > 0, F.col("price"))
    offer_key = [*PRODUCT_KEY, "product_url"]
    daily_offers = (
        filter_named(listings)
        .filter(has_text("product_url"))
        .groupBy(*offer_key, "crawl_date")
        .agg(F.min(price).alias("min_price"), F.max(price).alias("max_price"))
        .withColumn(
            "first_seen", F.min("crawl_date").over(Window.partitionBy(*offer_key))
        )
    )
    daily_stats = daily_offers.groupBy(*HISTORY_KEY).agg(
        F.count("*").alias("urls"),
        F.count_if(F.col("crawl_date") == F.col("first_seen")).alias("new_urls"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )
    url_count = F.col("urls")
    day_summary = F.struct(
        F.col("crawl_date").alias("worst_date"),
        url_count.alias("worst_urls"),
        "min_price",
        "max_price",
    )
    return (
        daily_stats.groupBy(*PRODUCT_KEY)
        .agg(
            F.count_if(url_count > 1).alias("collision_days"),
            F.max_by(
                day_summary, F.struct(url_count, -F.unix_date("crawl_date"))
            ).alias("worst"),
            F.sum("new_urls").alias("total_urls"),
        )
        .filter(F.col("collision_days") > 0)
        .select(*PRODUCT_KEY, "collision_days", "worst.*", "total_urls")
    )


def stale_products(catalog: DataFrame, history: DataFrame, days: int = 7) -> DataFrame:
    """Find products unseen for ``days`` or more, with the rows and revenue carried forward since."""
    last_seen = catalog.select(*PRODUCT_KEY, utc_date("crawled_at").alias("last_seen"))
    days_unseen = F.datediff(last_seen.agg(F.max("last_seen")).scalar(), "last_seen")
    stale = last_seen.withColumn("days_unseen", days_unseen).filter(
        F.col("days_unseen") >= days
    )
    # An inner join lets Spark filter the history by the stale products before any shuffle.
    carried_forward = history.join(stale, list(PRODUCT_KEY)).filter(
        F.col("crawl_date") > F.col("last_seen")
    )
    return (
        union_tables(carried_forward, stale)
        .groupBy(*stale.columns)
        .agg(
            F.count("crawl_date").alias("carried_rows"),
            total("est_monthly_revenue").alias("carried_revenue"),
        )
    )


def catalog_history_reconcile(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Return products that differ between the catalog and the latest snapshot."""
    # Filter on a literal date to enable partition pruning on a stored history table.
    latest_date = history.agg(F.max("crawl_date")).first()[0]
    snapshot = history.filter(F.col("crawl_date") == latest_date)

    values = F.struct(*SNAPSHOT_COLUMNS)
    joined = catalog.select(*PRODUCT_KEY, values.alias("current")).join(
        snapshot.select(*PRODUCT_KEY, values.alias("recorded")),
        list(PRODUCT_KEY),
        "full",
    )
    current = F.col("current")
    recorded = F.col("recorded")
    missing_status = F.when(recorded.isNull(), "not_in_snapshot").when(
        current.isNull(), "not_in_catalog"
    )
    mismatch_flags = {
        name: ~current[name].eqNullSafe(recorded[name])
        for name in sorted(SNAPSHOT_COLUMNS)
    }
    return joined.filter(~current.eqNullSafe(recorded)).select(
        *PRODUCT_KEY,
        F.coalesce(missing_status, F.lit("differs")).alias("finding"),
        F.when(missing_status.isNull(), concat_matching_names(mismatch_flags))
        .otherwise("")
        .alias("differing_columns"),
        current["price"].alias("catalog_price"),
        recorded["price"].alias("snapshot_price"),
    )


def history_totals(history: DataFrame) -> DataFrame:
    """Compute control totals per date and source.

    A ``row_count`` greater than ``products`` indicates a duplicate snapshot.
    """
    return history.groupBy("crawl_date", "source").agg(
        F.count("*").alias("row_count"),
        F.count_distinct("name").alias("products"),
        total("price").alias("price_sum"),
        total("sold_count").alias("sold_sum"),
        total("review_count").alias("review_sum"),
        total("est_monthly_revenue").alias("revenue_sum"),
    )
