"""Merge listings into the catalog.

Upserting listings in order leaves each product with the frozen (insert-only) columns of its first
row and the refreshed columns of its last. Expressing this as an aggregation merges any number of
listings and days at once, and partial aggregation reduces skewed titles before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrack.functions.numbers import zero_if_null
from shelftrack.functions.text import concat_matching_names
from shelftrack.operators.ordered import numbering_bucket, surrogate_id
from shelftrack.schemas import (
    CATALOG,
    IMPUTED_FIELDS,
    PRODUCT_KEY,
    REFRESHED_COLUMNS,
    RUN_KEY,
)
from shelftrack.sources.frames import conform_to_schema, union_tables

LISTING_ORDER = ("listing_id",)

_WATCHED_COLUMNS = (
    "original_price",
    "price",
    "review_count",
    "sold_count",
    "stock_status",
)


class MergeRule:
    """Splits a table's catalog columns into frozen (insert-only) and refreshed (updated) groups."""

    def __init__(
        self, columns: Sequence[str], refreshed: Sequence[str] = REFRESHED_COLUMNS
    ):
        value_columns = [
            name for name in CATALOG if name in columns and name not in PRODUCT_KEY
        ]
        self._frozen = [name for name in value_columns if name not in refreshed]
        self._refreshed = [name for name in value_columns if name in refreshed]
        self._flagged = IMPUTED_FIELDS in columns

    def frozen_part(self) -> Column:
        """Return a struct of the columns taken from a product's first row, including nulls."""
        return self._part(self._frozen, "frozen_flags")

    def refreshed_part(self) -> Column:
        """Return a struct of the columns taken from a product's last row, including nulls."""
        return self._part(self._refreshed, "refreshed_flags")

    def _part(self, columns: list[str], flags_alias: str) -> Column:
        """Pack ``columns`` into a struct, along with their imputation flags if present."""
        if not self._flagged:
            return F.struct(*columns)
        flags = F.array_intersect(F.coalesce(IMPUTED_FIELDS, F.array()), F.lit(columns))
        return F.struct(*columns, flags.alias(flags_alias))


def flatten_merge_structs(products: DataFrame) -> DataFrame:
    """Flatten a merge rule's ``frozen`` and ``refreshed`` structs into top-level columns."""
    flattened = products.select("*", "frozen.*", "refreshed.*").drop(
        "frozen", "refreshed"
    )
    if "frozen_flags" not in flattened.columns:
        return flattened
    flags = F.sort_array(F.concat("frozen_flags", "refreshed_flags"))
    return flattened.withColumn(IMPUTED_FIELDS, flags).drop(
        "frozen_flags", "refreshed_flags"
    )


def to_catalog_rows(products: DataFrame) -> DataFrame:
    """Convert products with ``frozen`` and ``refreshed`` structs to catalog rows."""
    flattened = flatten_merge_structs(products)
    return flattened.select(
        *[name for name in (*CATALOG, IMPUTED_FIELDS) if name in flattened.columns]
    )


def collapse_batch(
    listings: DataFrame,
    per: Sequence[str] = ("crawl_date",),
    order: Sequence[str] = LISTING_ORDER,
    refreshed: Sequence[str] = REFRESHED_COLUMNS,
) -> DataFrame:
    """Deduplicate listings to one row per product and ``per`` group, as if upserted in ``order``.

    ``occurrences`` counts the listings, and each order column ``c`` produces ``first_c`` and
    ``last_c``. Also supports streaming DataFrames.
    """
    rule = MergeRule(listings.columns, refreshed)
    sort_key = F.struct(*order)
    # This is a sort-based aggregation. A leading hash avoids comparing long common title prefixes.
    aggregated = listings.groupBy(
        F.xxhash64(*per, *PRODUCT_KEY).alias("hash"), *per, *PRODUCT_KEY
    ).agg(
        F.count("*").alias("occurrences"),
        F.min(sort_key).alias("first"),
        F.max(sort_key).alias("last"),
        F.min_by(rule.frozen_part(), sort_key).alias("frozen"),
        F.max_by(rule.refreshed_part(), sort_key).alias("refreshed"),
    )
    bounds = [
        F.col(bound)[name].alias(f"{bound}_{name}")
        for bound in ("first", "last")
        for name in order
    ]
    products = aggregated.select(
        *per, *PRODUCT_KEY, "occurrences", *bounds, "frozen", "refreshed"
    )
    return flatten_merge_structs(products)


def merge_by_product(rows: DataFrame, catalog: DataFrame, **parts: Column) -> DataFrame:
    """Aggregate existing and incoming rows into ``parts``, and assign unused ids to new products.

    ``parts`` must include ``frozen``. Each product has few rows, so partial aggregation before the
    shuffle would gain nothing, and the same shuffle is reused to generate the new ids.
    """
    rows = rows.withColumn("bucket", numbering_bucket(PRODUCT_KEY)).repartition(
        "bucket"
    )
    aggregates = [part.alias(name) for name, part in parts.items()]
    products = rows.groupBy("bucket", *PRODUCT_KEY).agg(
        F.min("id").alias("id"), *aggregates
    )
    max_id = zero_if_null(catalog.agg(F.max("id")).scalar())
    unused_id = max_id + surrogate_id(PRODUCT_KEY, F.isnull("id"), "bucket")
    frozen = F.col("frozen").withField("id", F.coalesce("id", "unused_id"))
    with_ids = products.withColumn("unused_id", unused_id).withColumn("frozen", frozen)
    return with_ids.select(*PRODUCT_KEY, *parts)


def upsert_products(
    catalog: DataFrame, changes: DataFrame, refreshed: Sequence[str] = REFRESHED_COLUMNS
) -> DataFrame:
    """Return the catalog with all runs in ``changes`` upserted. Products are never deleted.

    Both inputs are shuffled once. For a bucketed catalog, use ``upsert_bucketed``.
    """
    rows = union_tables(catalog, changes)
    # Existing rows have a null run key, so they sort first.
    return to_catalog_rows(
        merge_by_product(rows, catalog, **_net_change_aggregates(rows, refreshed))
    )


def upsert_bucketed(
    catalog: DataFrame, changes: DataFrame, keep_newer: bool = False
) -> DataFrame:
    """Upsert like ``upsert_products``, using a join that preserves the catalog's bucketing.

    Only ``changes`` is shuffled. ``inserted_by`` is the run that inserted a product, or null for an
    existing one. With ``keep_newer``, changes older than a product's latest crawl are ignored.
    """
    rule = MergeRule(catalog.columns)
    key = list(PRODUCT_KEY)
    rows = conform_to_schema(
        changes, dict(catalog.dtypes + changes.select(*RUN_KEY).dtypes)
    )
    first_run = F.min(F.struct(*RUN_KEY))
    incoming = merge_by_product(
        rows, catalog, **_net_change_aggregates(rows), inserted_by=first_run
    )
    existing_parts = rule.frozen_part().alias("kept"), rule.refreshed_part().alias(
        "old"
    )
    keep_existing = F.lit(keep_newer) & (
        F.col("old.crawled_at") > F.col("refreshed.crawled_at")
    )
    joined = catalog.select(*key, *existing_parts).join(incoming, key, "full")
    products = joined.select(
        *key,
        F.coalesce("kept", "frozen").alias("frozen"),
        F.coalesce(F.when(keep_existing, F.col("old")), "refreshed", "old").alias(
            "refreshed"
        ),
        F.when(F.isnull("kept"), F.col("inserted_by")).alias("inserted_by"),
    )
    return flatten_merge_structs(products)


def _net_change_aggregates(
    rows: DataFrame, refreshed: Sequence[str] = REFRESHED_COLUMNS
) -> dict[str, Column]:
    """Build aggregates for the first run's frozen columns and the last run's refreshed columns."""
    rule = MergeRule(rows.columns, refreshed)
    run_key = F.struct(*RUN_KEY)
    first = F.min_by(rule.frozen_part(), run_key)
    latest = F.max_by(rule.refreshed_part(), run_key)
    return {"frozen": first, "refreshed": latest}


def upsert_listings(catalog: DataFrame, listings: DataFrame) -> DataFrame:
    """Upsert prepared listings into the catalog without keeping state for intermediate dates."""
    net_changes = collapse_batch(listings, (), (*RUN_KEY, *LISTING_ORDER))
    return upsert_products(
        catalog,
        net_changes.withColumnsRenamed({f"last_{name}": name for name in RUN_KEY}),
    )


def catalog_change_feed(catalog: DataFrame, listings: DataFrame) -> DataFrame:
    """Return a row per product and date where valid listings insert it or change a watched column."""
    state = F.struct(*_WATCHED_COLUMNS)
    daily = listings.groupBy(*PRODUCT_KEY, "crawl_date").agg(
        F.max_by(state, "listing_id").alias("new")
    )
    existing = catalog.select(*PRODUCT_KEY, state.alias("new"))
    date_window = Window.partitionBy(*PRODUCT_KEY).orderBy(
        F.asc_nulls_first("crawl_date")
    )
    old, new = F.col("old"), F.col("new")
    change_conditions = {
        name: ~old[name].eqNullSafe(new[name]) for name in _WATCHED_COLUMNS
    }
    return (
        union_tables(daily, existing)
        .withColumn("old", F.lag("new").over(date_window))
        .filter(F.col("crawl_date").isNotNull() & ~old.eqNullSafe(new))
        .select(
            *PRODUCT_KEY,
            "crawl_date",
            F.when(old.isNull(), "insert").otherwise("update").alias("change_type"),
            F.when(old.isNull(), "")
            .otherwise(concat_matching_names(change_conditions))
            .alias("changed_columns"),
            old["price"].alias("old_price"),
            new["price"].alias("new_price"),
            old["sold_count"].alias("old_sold_count"),
            new["sold_count"].alias("new_sold_count"),
        )
    )
