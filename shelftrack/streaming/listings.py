"""Streaming aggregations of landed listings: a live catalog and hourly volume."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.functions.dates import HOUR, exceeds_time_gap, utc_date, utc_hour
from shelftrack.functions.numbers import widen_to_decimal, safe_divide
from shelftrack.operators.joins import join_lookup
from shelftrack.operators.merge import collapse_batch
from shelftrack.operators.validation import filter_valid_listings
from shelftrack.schemas import (
    CATALOG,
    FROZEN_COLUMNS,
    LISTINGS,
    PRODUCT_KEY,
    REFRESHED_COLUMNS,
)
from shelftrack.sources.frames import union_tables
from shelftrack.sources.partitions import PartitionFolders
from shelftrack.sources.store import StoredTable
from shelftrack.streaming.job import (
    StreamingJob,
    collect_distinct_dates,
    deduplicate_stream,
)

_LIVE_CATALOG_SCHEMA = {
    **{name: CATALOG[name] for name in PRODUCT_KEY},
    "first_date": "date",
    **{name: CATALOG[name] for name in FROZEN_COLUMNS},
    "last_date": "date",
    **{name: CATALOG[name] for name in REFRESHED_COLUMNS if name in LISTINGS},
}

_HOURLY_KEY = ("hour_start", "source", "category")
_HOURLY_VOLUME_SCHEMA = {
    "hour_start": "timestamp",
    "source": "string",
    "category": "string",
    "listing_count": "bigint",
    "late_count": "bigint",
    "min_price": "bigint",
    "max_price": "bigint",
    "mean_price": "double",
    "day": "date",
}


class LiveCatalog(StreamingJob):
    """Maintain a product catalog from listings that may be late, duplicated or out of order.

    The state holds each product's first and last listing, so duplicates have no effect. A late
    listing never overwrites a newer price, but may become the first listing. Each micro-batch
    writes the full catalog from state, but shuffles only the products in that batch.
    """

    output_mode = "complete"
    compute_once = False

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._catalog = StoredTable(spark, f"{folder}/catalog", _LIVE_CATALOG_SCHEMA)

    def plan(self, listings: DataFrame) -> DataFrame:
        products = collapse_batch(
            filter_valid_listings(listings), per=(), order=("crawl_date", "listing_id")
        )
        date_renames = {
            "first_crawl_date": "first_date",
            "last_crawl_date": "last_date",
        }
        return products.withColumnsRenamed(date_renames).select(*_LIVE_CATALOG_SCHEMA)

    def write_batch(self, batch: DataFrame, label: str) -> None:
        # Write replayed batches too: Spark commits a batch's state only when it is consumed.
        self._catalog.replace(batch)

    def read(self) -> DataFrame:
        """Return the catalog, with one row per product."""
        return self._catalog.read()


class HourlyVolume(StreamingJob):
    """Aggregate listing counts and price statistics by fetch hour, source and category.

    A late listing updates the hour in which it was fetched. Spark's state store holds the listing
    IDs and running aggregates, and each micro-batch rewrites only the affected day partitions.
    See ``deduplicate_stream`` for ``forget_after``.
    """

    output_mode = "update"

    def __init__(
        self, spark: SparkSession, folder: str, forget_after: str | None = None
    ):
        super().__init__(spark, folder)
        self._forget_after = forget_after
        self._hours = PartitionFolders(spark, f"{folder}/hours", _HOURLY_VOLUME_SCHEMA)

    def plan(self, listings: DataFrame) -> DataFrame:
        observations = listings.select(
            "listing_id",
            utc_hour("fetched_at").alias("hour_start"),
            "source",
            "category",
            exceeds_time_gap("landed_at", "fetched_at", HOUR).alias("late"),
            F.when(F.col("price") > 0, F.col("price")).alias("price"),
        )
        hourly_groups = deduplicate_stream(
            observations, "listing_id", self._forget_after
        ).groupBy(*_HOURLY_KEY)
        return hourly_groups.agg(
            F.count("*").alias("listing_count"),
            F.count_if("late").alias("late_count"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            safe_divide(F.sum(widen_to_decimal("price")), F.count("price")).alias(
                "mean_price"
            ),
            utc_date("hour_start").alias("day"),
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        if days := collect_distinct_dates(batch):
            existing = self._hours.read(days, before=label)
            unchanged = join_lookup(
                existing, batch.select(*_HOURLY_KEY), _HOURLY_KEY, "anti"
            )
            self._hours.rewrite(days, union_tables(unchanged, batch), label)

    def read(self) -> DataFrame:
        """Return one row per hour, source and category."""
        return self._hours.read().drop("day")
