"""Warehouse tables: product catalog, price history, sale calendar and load audit records."""

import logging
import math
from collections.abc import Sequence
from datetime import date
from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack import schemas
from shelftrack.session import run_concurrently, estimate_num_tasks
from shelftrack.sources.named import NamedTable
from shelftrack.sources.store import StoredTable

log = logging.getLogger(__name__)

NAMED_TABLES = {
    "all_products": {"bucket_by": schemas.PRODUCT_KEY},
    "price_history": {"bucket_by": schemas.PRODUCT_KEY, "partition_by": "crawl_date"},
    "sale_periods": {},
}
"""Bucketing and partitioning options for the tables that dashboards read."""

# Target (maximum, minimum) number of products per bucket.
_PRODUCTS_PER_BUCKET = (500_000, 2_500)

_RUN_SCHEMA = {"crawl_date": "date", "run_at": "timestamp"}
_CHANGES_SCHEMA = {**_RUN_SCHEMA, **schemas.CATALOG, "occurrences": "bigint"}
_REJECTS_SCHEMA = {
    **schemas.LISTINGS,
    **schemas.FEED_LISTINGS,
    **_RUN_SCHEMA,
    "reject_reason": "string",
}


class DateLoadCounts(NamedTuple):
    """Counts of loaded and rejected listings for one crawl date."""

    loaded: int
    rejected: int


class ConstraintError(ValueError):
    """Raised when rows violate a uniqueness or not-null constraint."""


def check_constraints(
    rows: DataFrame, key: Sequence[str], required: Sequence[str] = ()
) -> None:
    """Raise unless ``id`` and ``key`` are unique and non-null, and ``required`` has no nulls."""
    not_null_columns = ["id", *key, *required]
    has_null = reduce(or_, [F.col(name).isNull() for name in not_null_columns])

    def raise_on_violation(
        reason: str, invalid_df: DataFrame, columns: Sequence[str]
    ) -> None:
        if example := invalid_df.select(F.to_json(F.struct(*columns))).first():
            raise ConstraintError(f"Refusing rows with {reason}: {example[0]}")

    row_count, null_row_count = rows.agg(F.count("*"), F.count_if(has_null)).first()
    if null_row_count:
        raise_on_violation(
            f"a null in one of {not_null_columns}",
            rows.filter(has_null),
            not_null_columns,
        )
    for unique_key in (["id"], key):
        # Keys can be long, so check hashes first and shuffle full keys only on a duplicate hash.
        if not _find_duplicate_keys(
            rows.select(F.xxhash64(*unique_key).alias("hash")), row_count
        ).isEmpty():
            raise_on_violation(
                "a repeated key",
                _find_duplicate_keys(rows.select(*unique_key), row_count),
                unique_key,
            )


def _find_duplicate_keys(keys_df: DataFrame, row_count: int) -> DataFrame:
    """Return keys that occur more than once, using ``row_count`` to bound the keys per task.

    Repartitions before aggregating, because a small file can decompress to a huge number of keys.
    """
    repartitioned_df = keys_df.repartition(
        estimate_num_tasks(row_count), *keys_df.columns
    )
    return repartitioned_df.groupBy(*keys_df.columns).count().filter(F.col("count") > 1)


def named_table(
    spark: SparkSession,
    root: str,
    name: str,
    extra_columns: schemas.Layout | None = None,
) -> NamedTable:
    """Return one of the ``NAMED_TABLES`` for the warehouse at ``root``."""
    layout = {**schemas.INPUT_TABLES[name], **(extra_columns or {})}
    options = {"defaults": schemas.COLUMN_DEFAULTS, **NAMED_TABLES[name]}
    return NamedTable(spark, f"{root}/{name}", layout, **options)


class Warehouse:
    """The tables stored under one root directory.

    With ``flag_imputed``, the catalog and history get a column listing each row's imputed fields.
    Once added, that column is always retained.

    The catalog and history are bucketed identically by product key, so a load shuffles neither.
    Unless ``buckets`` is given, a new warehouse derives the bucket count from the size of the
    imported catalog, or uses one bucket per core. Only ``rebucket`` changes it afterwards.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        flag_imputed: bool = False,
        buckets: int | None = None,
    ):
        self.spark = spark
        self.root = root
        flag_columns = schemas.IMPUTATION_FLAGS
        flagged_schemas = {
            "all_products": schemas.CATALOG | flag_columns,
            "load_changes": _CHANGES_SCHEMA | flag_columns,
        }
        has_flags = (
            self._records(*item).uses_layout() for item in flagged_schemas.items()
        )
        self.flag_imputed = flag_imputed or any(has_flags)
        flag_columns = flag_columns if self.flag_imputed else {}

        self.catalog = named_table(spark, root, "all_products", flag_columns)
        self.history = named_table(spark, root, "price_history", flag_columns)
        self.calendar = named_table(spark, root, "sale_periods")
        self.catalog.buckets = self.history.buckets = (
            self.catalog.bucket_count() or buckets
        )
        self.changes = self._records("load_changes", _CHANGES_SCHEMA | flag_columns)
        self.quarantine = self._records("load_rejects", _REJECTS_SCHEMA | flag_columns)
        self.summaries = self._records("run_summary", schemas.RUN_SUMMARY)
        self.deliveries = self._records("load_deliveries", schemas.DELIVERIES)
        self.fetches = self._records("load_fetches", schemas.SEEN_FETCHES)
        self.notices = self._records("late_pages", schemas.LATE_PAGES)

    def _records(self, name: str, layout: schemas.Layout) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}", layout)

    def bootstrap(self) -> None:
        """Create missing tables and add missing columns without rewriting existing data."""

        def initialize_table(table: NamedTable) -> None:
            table.create()
            if added_columns := table.declare():
                log.info(
                    "Added the columns %s to %s", ", ".join(added_columns), table.path
                )

        tables = (self.catalog, self.history, self.calendar)
        run_concurrently(
            self.spark, *[partial(initialize_table, table) for table in tables]
        )

    def expose(self, database: str = "default") -> None:
        """Create ``all_products``, ``price_history`` and ``sale_periods`` views in ``database``.

        The views reflect every load and added column visible to the Spark catalog: changes from
        any process with a shared metastore, otherwise only from this one. Without a metastore,
        call this again in each new session, or to pick up changes from another session.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
        for name, table in zip(
            NAMED_TABLES, (self.catalog, self.history, self.calendar)
        ):
            table.create()
            table.declare(add_columns=False)
            self.spark.sql(
                f"CREATE OR REPLACE VIEW `{database}`.{name} WITH SCHEMA EVOLUTION"
                f" AS SELECT * FROM {table.view}"
            )

    def buckets_for(self, num_products: int) -> int:
        """Return a bucket count that uses all cores, subject to the bucket size limits."""
        min_buckets, max_buckets = (
            math.ceil(num_products / size) for size in _PRODUCTS_PER_BUCKET
        )
        return max(
            min_buckets, min(max_buckets, self.spark.sparkContext.defaultParallelism)
        )

    def rebucket(self, buckets: int) -> None:
        """Rewrite the catalog and history with a new bucket count, without disrupting readers."""
        self.catalog.buckets = self.history.buckets = buckets
        run_concurrently(self.spark, self.catalog.migrate, self.history.migrate)

    def import_tables(
        self,
        catalog: DataFrame | None = None,
        history: DataFrame | None = None,
        calendar: DataFrame | None = None,
        verify: bool = True,
    ) -> None:
        """Replace tables with the given data. Nothing is written if a constraint is violated.

        Pass ``verify=False`` to skip validation and its shuffle when copying a trusted warehouse.
        """
        if verify:
            self.check_tables(catalog, history, calendar)
        if catalog is not None and not (
            self.catalog.buckets or self.history.bucket_count()
        ):
            self.catalog.buckets = self.history.buckets = self.buckets_for(
                catalog.count()
            )

        def replace_table(table: NamedTable, rows: DataFrame) -> None:
            table.replace(
                rows,
                min_tasks=estimate_num_tasks(rows.count()) if table.partition_by else 1,
            )

        inputs = [
            (self.catalog, catalog),
            (self.history, history),
            (self.calendar, calendar),
        ]
        writes = [
            partial(replace_table, table, df) for table, df in inputs if df is not None
        ]
        run_concurrently(self.spark, *writes)

    def check_tables(
        self,
        catalog: DataFrame | None,
        history: DataFrame | None,
        calendar: DataFrame | None,
    ) -> None:
        """Raise ``ConstraintError`` if any of the given tables violates its constraints."""
        constraint_specs = [
            (catalog, schemas.PRODUCT_KEY, ()),
            (history, schemas.HISTORY_KEY, ()),
            (calendar, ("period_name",), ("start_date", "end_date", "period_type")),
        ]
        checks = [
            partial(check_constraints, *spec)
            for spec in constraint_specs
            if spec[0] is not None
        ]
        run_concurrently(self.spark, *checks)

    def loads(self) -> list[str]:
        """Return the labels of loads with both changes and rejects staged, oldest first."""
        quarantine_labels = set(self.quarantine.labels())
        return [label for label in self.changes.labels() if label in quarantine_labels]

    def rejects(self) -> DataFrame:
        """Return the quarantined listings with their ``reject_reason``."""
        return self.quarantine.read_labelled(self.loads())

    def seen_fetches(self) -> DataFrame:
        """Return the fetches already processed by a load or reported in a late-page notice."""
        return self.fetches.read_labelled({*self.loads(), *self.notices.labels()})

    def open_loads(self) -> list[str]:
        """Return the labels of staged but incomplete loads, oldest first."""
        completed_labels = set(self.summaries.labels())
        return [label for label in self.loads() if label not in completed_labels]

    def date_records(self) -> dict[date, DateLoadCounts]:
        """Return loaded and rejected counts per crawl date, summed over completed loads."""
        if not self.summaries.labels():
            return {}
        summaries_by_date = self.summaries.read().groupBy("run_date")
        totals = summaries_by_date.agg(
            F.sum("processed_total"), F.sum("rejected_total")
        ).collect()
        return {day: DateLoadCounts(*counts) for day, *counts in totals}

    def loaded_dates(self) -> set[date]:
        """Return the crawl dates with loaded rows. Rejects and empty runs do not count."""
        return {day for day, counts in self.date_records().items() if counts.loaded}

    def latest_snapshot_date(self, before: date = date.max) -> date | None:
        """Return the latest history date earlier than ``before``, or ``None`` if there is none."""
        dates = map(date.fromisoformat, self.history.partitions())
        return max((day for day in dates if day < before), default=None)
