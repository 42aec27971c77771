"""Load cleaned listings into the warehouse: validate, merge, snapshot and summarise.

A load stages its changes, then writes the catalog, snapshots and summary under a single label.
If it is interrupted, the next load completes the remaining writes using only the staged rows.
Catalog and history bucketing is preserved throughout, and the summary counts are collected as
observed metrics during the writes.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from datetime import date
from functools import partial
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from shelftrack.functions.dates import utc_midnight
from shelftrack.operators import snapshots
from shelftrack.operators.calendar import seed_sale_periods
from shelftrack.operators.merge import LISTING_ORDER, collapse_batch, upsert_bucketed
from shelftrack.operators.metrics import derive_metrics
from shelftrack.operators.snapshots import Run
from shelftrack.operators.summary import (
    build_run_summaries,
    run_summary,
    count_listings_by_run,
)
from shelftrack.operators.validation import (
    REJECT_REASON,
    check_constraints,
    apply_load_defaults,
    split_listings,
)
from shelftrack.schemas import IMPUTED_FIELDS, PRODUCT_KEY, RUN_KEY
from shelftrack.session import run_concurrently
from shelftrack.sources.frames import literal_table, union_tables
from shelftrack.sources.scratch import materialize
from shelftrack.sources.warehouse import DateLoadCounts, Warehouse

log = logging.getLogger(__name__)

# Reject reasons for otherwise valid listings: the date is future, already loaded, or out of order.
FUTURE_DATE = "future_date"
LATE = "late"
STALE = "stale"

# Label prefix for backfills, so applying or recovering the load accounts for newer stored dates.
_BACKFILL = "backfill"
_REBUCKET_GROWTH_FACTOR = 8


def _assign_runs(df: DataFrame) -> DataFrame:
    """Set ``run_at`` to 00:00 UTC on the crawl date, unless the column already exists."""
    if "run_at" in df.columns:
        return df
    return df.withColumn("run_at", utc_midnight("crawl_date"))


def prepare_listings(
    listings: DataFrame, refusal: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return the valid listings, with run and catalog columns added, and the rejected listings."""
    accepted, rejected = split_listings(derive_metrics(_assign_runs(listings)), refusal)
    return accepted.withColumn("crawled_at", utc_midnight("crawl_date")), rejected


def with_late_runs(listings: DataFrame) -> DataFrame:
    """Assign listings that landed after their crawl date to a second run at that date's end."""
    day_start = utc_midnight("crawl_date")
    day_end = utc_midnight(F.date_add("crawl_date", 1))
    run_at = F.when(F.col("landed_at") < day_end, day_start).otherwise(day_end)
    return listings.withColumn("run_at", run_at)


def in_date_range(start: date | None, end: date | None) -> Column:
    """Return a predicate for crawl dates in ``[start, end]``; either bound may be ``None``."""
    day = F.col("crawl_date")
    return (day >= start if start else F.lit(True)) & (
        day <= end if end else F.lit(True)
    )


def daily_load(
    warehouse: Warehouse,
    listings: DataFrame,
    start: date | None = None,
    end: date | None = None,
    rerun: bool = False,
    *,
    today: date | None = None,
    order: Sequence[str] = LISTING_ORDER,
    crawled_dates: Collection[date] = (),
    label: str | None = None,
) -> DataFrame:
    """Load the crawl dates from ``start`` to ``end`` in order and return their run summaries.

    Dates that already have loaded rows are logged and skipped unless ``rerun`` is set. A rerun
    updates the catalog, but only adds history rows for products missing from that date. Dates
    before the latest loaded date are backfilled, so old prices never overwrite newer ones.

    Listings dated after ``today`` are rejected. ``order`` sorts listings within a date, and
    ``crawled_dates`` get a summary even without listings. ``label`` applies to the final load only.
    """
    recover(warehouse)
    day = F.col("crawl_date")
    listings, refusal = listings.filter(in_date_range(start, end)), F.when(
        day > today, FUTURE_DATE
    )
    skipped_dates, backfill_dates = _classify_dates(
        warehouse, check_constraints(listings, refusal), rerun
    )
    summaries = [_backfill_date(warehouse, listings, d, order) for d in backfill_dates]
    handled_dates = [*skipped_dates, *backfill_dates]
    pending_dates = set(crawled_dates).difference(handled_dates)
    pending_listings = listings.filter(~day.isin(handled_dates))
    options = {
        "order": order,
        "refusal": refusal,
        "crawled_dates": pending_dates,
        "label": label,
    }
    return union_tables(*summaries, load_batch(warehouse, pending_listings, **options))


def _classify_dates(
    warehouse: Warehouse, checked: DataFrame, rerun: bool
) -> tuple[list[date], list[date]]:
    """Return the dates to skip and the out-of-order dates that have valid rows to backfill."""
    counts_by_date = warehouse.date_records()
    if not counts_by_date:
        return [], []
    latest_loaded = max(
        (day for day, stored in counts_by_date.items() if stored.loaded),
        default=date.min,
    )
    incoming_counts = checked.groupBy("crawl_date").agg(
        F.count_if(F.isnull(REJECT_REASON)), F.count(REJECT_REASON)
    )
    skipped_dates, backfill_dates = [], []
    for day, *counts in sorted(incoming_counts.collect()):
        incoming, stored = DateLoadCounts(*counts), counts_by_date.get(
            day, DateLoadCounts(0, 0)
        )
        if not rerun and (stored.loaded or incoming == stored):
            skipped_dates.append(day)
            message = "Skipping %s, which has run: %d listings are offered, and its runs saw %d"
            level = logging.INFO if incoming == stored else logging.WARNING
            log.log(level, message, day, sum(incoming), sum(stored))
        elif incoming.loaded and day < latest_loaded:
            backfill_dates.append(day)
    return skipped_dates, backfill_dates


def backfill(
    warehouse: Warehouse, listings: DataFrame, dates: Collection[date]
) -> DataFrame:
    """Backfill ``dates`` in chronological order and return the added history rows.

    Products with a later crawl keep their newer values, and existing history rows never change.
    """
    recover(warehouse)
    existing_loads = set(warehouse.loads())
    for day in sorted(dates):
        _backfill_date(warehouse, listings, day, LISTING_ORDER)
    return warehouse.history.read_labelled(set(warehouse.loads()) - existing_loads)


def _backfill_date(
    warehouse: Warehouse, listings: DataFrame, day: date, order: Sequence[str]
) -> DataFrame:
    log.info("Backfilling %s", day)
    batch = listings.filter(F.col("crawl_date") == day).drop("run_at")
    return load_batch(warehouse, batch, order=order, label=f"{_BACKFILL}{uuid4().hex}")


def load_delivery(warehouse: Warehouse, listings: DataFrame, today: date) -> DataFrame:
    """Load the listings that landed on one day, then write and return their counts by outcome.

    Valid rows are quarantined as ``late`` if their date is already loaded, or otherwise as
    ``stale`` if it precedes the latest snapshot. Redelivering the same rows therefore leaves the
    catalog and history unchanged. The result has one row per crawl date.
    """
    recover(warehouse)
    day = F.col("crawl_date")
    reason = F.col(REJECT_REASON)
    label = uuid4().hex
    refusal = (
        F.when(day > today, FUTURE_DATE)
        .when(day.isin(warehouse.loaded_dates()), LATE)
        .when(day < warehouse.latest_snapshot_date(), STALE)
    )
    summaries = load_batch(warehouse, listings, refusal=refusal, label=label)
    quarantined = warehouse.quarantine.read_labelled([label]).groupBy(day)
    reason_counts = quarantined.agg(
        *[F.count_if(reason == r).alias(r) for r in (LATE, STALE)]
    )
    counts = (
        summaries.withColumnsRenamed(
            {"run_date": "crawl_date", "processed_total": "loaded"}
        )
        .join(reason_counts, "crawl_date", "left")
        .fillna(0)
        .withColumn("rejected", F.col("rejected_total") - F.col(LATE) - F.col(STALE))
        .withColumn("call_date", F.lit(today))
    )
    warehouse.deliveries.append(counts, label)
    return warehouse.deliveries.read_labelled([label])


def recover(warehouse: Warehouse) -> None:
    """Bootstrap the warehouse and complete any interrupted loads."""
    warehouse.bootstrap()
    for label in warehouse.open_loads():
        log.warning("Finishing interrupted load %s", label)
        _apply_staged_load(warehouse, label)


def load_batch(
    warehouse: Warehouse,
    listings: DataFrame,
    *,
    order: Sequence[str] = LISTING_ORDER,
    refusal: Column | None = None,
    crawled_dates: Collection[date] = (),
    label: str | None = None,
) -> DataFrame:
    """Load all ``listings`` into an already recovered warehouse and return the run summaries.

    ``order`` sorts listings within a run, and ``refusal`` is an extra reject reason expression.
    ``crawled_dates`` get a summary even without listings. The load is idempotent for a given
    ``label``.
    """
    if IMPUTED_FIELDS in listings.columns and not warehouse.flag_imputed:
        raise ValueError(
            "Listings with stand-in values need a warehouse with flag_imputed=True"
        )
    label = label or uuid4().hex
    checked = check_constraints(derive_metrics(_assign_runs(listings)), refusal)
    changes = collapse_batch(_mask_rejected_rows(checked, order), RUN_KEY, order)
    if crawled_dates:
        dates = literal_table(
            warehouse.spark, zip(crawled_dates), {"crawl_date": "date"}
        )
        changes = union_tables(changes, _assign_runs(dates))
    run_concurrently(
        warehouse.spark,
        partial(warehouse.changes.append, changes, label),
        partial(
            warehouse.quarantine.append,
            checked.filter(F.isnotnull(REJECT_REASON)),
            label,
        ),
    )
    _apply_staged_load(warehouse, label)
    return warehouse.summaries.read_labelled([label])


def _mask_rejected_rows(checked: DataFrame, order: Sequence[str]) -> DataFrame:
    """Prepare listings for merging, nulling all but the run, source and sort columns of rejects.

    This lets deduplication count the rejected rows too, grouped under a null name.
    """
    value_columns = set(checked.columns).difference(RUN_KEY, order, ["source"])
    masked = checked.withColumns(
        {c: F.when(F.isnull(REJECT_REASON), F.col(c)) for c in value_columns}
    )
    return apply_load_defaults(masked).withColumn(
        "crawled_at", utc_midnight("crawl_date")
    )


def _apply_staged_load(warehouse: Warehouse, label: str) -> None:
    """Apply a staged load, skipping writes to tables that already contain its label."""
    staged = warehouse.changes.read_labelled([label])
    counts_by_run = count_listings_by_run(staged)
    runs = [run for run, counts in counts_by_run.items() if counts["processed_total"]]
    if runs:
        changes = staged.filter(F.isnotnull("name"))
        existing_count, inserted = _write_merged_catalog(
            warehouse, label, changes, runs
        )
        added = _write_snapshots(warehouse, label, changes, runs)
    else:
        existing_count = warehouse.catalog.read().count()
        inserted = {}
        added = {}
    summaries = build_run_summaries(
        warehouse.spark, counts_by_run, existing_count, inserted, added
    )
    warehouse.summaries.append(summaries.coalesce(1), label)


def _write_merged_catalog(
    warehouse: Warehouse, label: str, changes: DataFrame, runs: list[Run]
) -> tuple[int, dict[Run, int]]:
    """Upsert changes into the catalog and return its previous row count and inserts per run."""
    catalog = warehouse.catalog
    merged = upsert_bucketed(
        catalog.read(before=label), changes, label.startswith(_BACKFILL)
    )
    count_exprs = [
        F.count_if(F.isnull("inserted_by")),
        *_counts_per_run(F.col("inserted_by"), runs),
    ]
    write = partial(catalog.replace, label=label, in_buckets=catalog.bucket_count())
    existing_count, *inserted = _write_and_count(
        write, merged, count_exprs, label in catalog.labels()
    )
    recommended_buckets = warehouse.buckets_for(existing_count + sum(inserted))
    if recommended_buckets >= _REBUCKET_GROWTH_FACTOR * catalog.bucket_count():
        log.warning(
            "The catalog has outgrown its buckets; rebucket it into %d",
            recommended_buckets,
        )
    return existing_count, dict(zip(runs, inserted))


def _write_snapshots(
    warehouse: Warehouse, label: str, changes: DataFrame, runs: list[Run]
) -> dict[Run, int]:
    """Write snapshots of the merged catalog and return the number of rows added per run."""
    catalog = warehouse.catalog
    history = warehouse.history
    after = catalog.read()
    num_buckets = catalog.bucket_count()
    existing = history.read_partitions({run.crawl_date for run in runs}, before=label)
    if label.startswith(_BACKFILL):
        previous = history.read_partitions(
            [warehouse.latest_snapshot_date(runs[0].crawl_date)]
        )
        backfilled = snapshots.snapshot_missed_run(
            existing, previous, after, changes, *runs
        )
        new_rows = backfilled.repartition(num_buckets, *PRODUCT_KEY)
    elif len(runs) == 1:
        new_rows = snapshots.snapshot_history(existing, after, *runs[0])
    else:
        before = catalog.read(before=label)
        changes = changes.repartition(num_buckets, *PRODUCT_KEY)
        timelines = snapshots.bucketed_timelines(before, after, changes, runs)
        new_rows = snapshots.snapshot_runs(existing, timelines, runs)
    count_exprs = _counts_per_run(
        F.struct("crawl_date", F.col("created_at").alias("run_at")), runs
    )
    write = partial(history.append, label=label, in_buckets=num_buckets)
    return dict(
        zip(
            runs,
            _write_and_count(write, new_rows, count_exprs, label in history.labels()),
        )
    )


def _counts_per_run(run: Column, runs: list[Run]) -> list[Column]:
    return [
        F.count_if((run["run_at"] == ts) & (run["crawl_date"] == day))
        for day, ts in runs
    ]


def _write_and_count(
    write: Callable[[DataFrame], None],
    df: DataFrame,
    count_exprs: list[Column],
    already_written: bool = False,
) -> list[int]:
    """Write ``df`` and return the observed counts, or only aggregate it if ``already_written``.

    There must be no shuffle between the observation and the write, or retried tasks double-count.
    """
    metrics = [expr.alias(f"count{i}") for i, expr in enumerate(count_exprs)]
    if already_written:
        return list(df.agg(*metrics).first())
    observation = Observation()
    write(df.observe(observation, *metrics))
    observed = observation.get
    return [observed[f"count{i}"] for i in range(len(count_exprs))]


def preview_load(
    catalog: DataFrame, history: DataFrame, listings: DataFrame
) -> DataFrame:
    """Return dry-run summaries for one run per crawl date, without modifying any table.

    No snapshot is built: a date's added rows are the products known by then minus those recorded.
    """
    day, key = F.col("crawl_date"), list(PRODUCT_KEY)
    accepted, rejected = split_listings(
        listings.withColumn("run_at", utc_midnight(day))
    )
    dates = listings.agg(F.collect_set(day)).first()[0]
    product_dates = union_tables(
        catalog.select(*key),
        accepted.select(*key, day),
        history.filter(day.isin(dates)).select(*key, day.alias("recorded")),
    )
    # Products already in the catalog have a null crawl date, which sorts first.
    first_seen = F.min(F.when(F.isnull("recorded"), F.struct(day))).alias("arrival")
    products = product_dates.groupBy(key).agg(
        first_seen, F.collect_set("recorded").alias("recorded")
    )
    products = materialize(
        products.filter(F.isnotnull("arrival")).select("arrival.*", "recorded")
    )
    dates_since_first_seen = F.filter("recorded", lambda d: day.isNull() | (day <= d))
    existing_snapshots = _assign_runs(
        products.select(F.explode(dates_since_first_seen).alias("crawl_date"))
    )
    summary = run_summary(
        changes=accepted.withColumn("occurrences", F.lit(1)),
        rejects=rejected,
        arrivals=_assign_runs(products).withColumn("arrived", F.lit(1)),
        snapshots=existing_snapshots.withColumnRenamed("run_at", "created_at"),
    )
    missing_count = F.col("products_after") - F.col("history_added")
    added_count = F.when(F.col("processed_total") > 0, missing_count).otherwise(0)
    return summary.withColumn("history_added", added_count)


def take_snapshot(warehouse: Warehouse, run_date: date) -> int:
    """Snapshot the current catalog for ``run_date`` and return the number of rows added."""
    catalog = warehouse.catalog
    history = warehouse.history
    new_rows = snapshots.snapshot_history(history.read(), catalog.read(), run_date)
    write = partial(history.append, in_buckets=catalog.bucket_count())
    (added_count,) = _write_and_count(write, new_rows, [F.count("*")])
    log.info("The snapshot of %s added %d history rows", run_date, added_count)
    return added_count


def seed_calendar(warehouse: Warehouse) -> None:
    """Insert the standard sale periods whose names are not already in the calendar."""
    missing = seed_sale_periods(warehouse.calendar.read())
    if not missing.isEmpty():
        warehouse.calendar.append(missing)
