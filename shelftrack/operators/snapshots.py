"""Snapshot the catalog into the price history."""

from datetime import date, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.functions.dates import utc_midnight
from shelftrack.operators.merge import (
    MergeRule,
    merge_by_product,
    flatten_merge_structs,
)
from shelftrack.operators.ordered import numbering_bucket, surrogate_id
from shelftrack.schemas import (
    HISTORY,
    HISTORY_KEY,
    IMPUTED_FIELDS,
    PRODUCT_KEY,
    RUN_KEY,
)
from shelftrack.sources.frames import literal_table, union_tables

# A history id encodes the date in its high bits and the product id in this many low bits.
_PRODUCT_ID_BITS = 47
# Ids for rows not derived from a catalog row start here, far above any product id.
_FIRST_SPARE_ID = 2 ** (_PRODUCT_ID_BITS - 1)

_NUMBERED_RUNS_SCHEMA = {
    "step": "int",
    "crawl_date": "date",
    "run_at": "timestamp",
    "opens": "boolean",
}


class Run(NamedTuple):
    """Identifies a single merge into the catalog."""

    crawl_date: date
    run_at: datetime


def collect_runs(changes: DataFrame) -> list[Run]:
    """Collect the distinct runs in ``changes``, sorted; there are only one or two per day."""
    return sorted(
        Run(**row) for row in changes.select(*RUN_KEY).distinct().toArrow().to_pylist()
    )


def build_run_table(spark: SparkSession, runs: list[Run]) -> DataFrame:
    """Build a broadcast table of runs with a 0-based ``step``; ``opens`` marks each date's first."""
    rows = [
        (step, *run, step == 0 or runs[step - 1].crawl_date != run.crawl_date)
        for step, run in enumerate(runs)
    ]
    return F.broadcast(literal_table(spark, rows, _NUMBERED_RUNS_SCHEMA))


def _to_history_rows(snapshots: DataFrame, base_id: Column) -> DataFrame:
    """Convert product snapshots to history rows, deriving ids from the date and ``base_id``."""
    day_bits = F.shiftleft(F.unix_date("crawl_date").cast("bigint"), _PRODUCT_ID_BITS)
    rows = snapshots.withColumn("id", day_bits.bitwiseXOR(base_id))
    return rows.select(
        *[name for name in (*HISTORY, IMPUTED_FIELDS) if name in rows.columns]
    )


def prepare_external_snapshots(
    snapshots: DataFrame, history: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the external snapshots not yet in ``history``, assigning each an unused id.

    ``num_partitions`` sets the parallelism of the anti-join and id generation; by default Spark
    chooses.
    """

    def maybe_repartition(df: DataFrame, *keys: str) -> DataFrame:
        return df.repartition(num_partitions, *keys) if num_partitions else df

    new_rows = maybe_repartition(snapshots, *HISTORY_KEY).join(
        history, list(HISTORY_KEY), "left_anti"
    )
    new_rows = maybe_repartition(
        new_rows.withColumn("bucket", numbering_bucket(HISTORY_KEY)), "bucket"
    )
    max_base_id = history.agg(
        F.max(F.col("id").bitwiseAND(2**_PRODUCT_ID_BITS - 1))
    ).scalar()
    id_offset = surrogate_id(HISTORY_KEY, bucket="bucket")
    return _to_history_rows(
        new_rows, F.greatest(max_base_id, F.lit(_FIRST_SPARE_ID)) + id_offset
    )


def snapshot_history(
    history: DataFrame,
    catalog: DataFrame,
    run_date: date,
    run_at: datetime | None = None,
) -> DataFrame:
    """Return the history rows to append for a full catalog snapshot on ``run_date``.

    Products already recorded on that date are skipped. ``run_at`` defaults to 00:00 UTC that day.
    The join uses only the product key, so identically bucketed tables are not shuffled.
    """
    day = F.lit(run_date)
    run_columns = {
        "crawl_date": day,
        "created_at": F.lit(run_at) if run_at else utc_midnight(day),
    }
    new_rows = catalog.join(
        history.filter(F.col("crawl_date") == day), list(PRODUCT_KEY), "anti"
    )
    return _to_history_rows(new_rows.withColumns(run_columns), F.col("id"))


def snapshot_missed_run(
    history: DataFrame,
    previous_snapshot: DataFrame,
    catalog: DataFrame,
    changes: DataFrame,
    run: Run,
) -> DataFrame:
    """Return the history rows that backfill ``run`` after newer runs have updated the catalog.

    Products in ``changes`` combine that day's values with the frozen columns from ``catalog``. All
    other products are carried forward from ``previous_snapshot``.
    """
    key = list(PRODUCT_KEY)
    refreshed = changes.select(
        *key, MergeRule(changes.columns).refreshed_part().alias("refreshed")
    )
    frozen = catalog.select(
        *key, MergeRule(catalog.columns).frozen_part().alias("frozen")
    )
    rows = union_tables(
        flatten_merge_structs(refreshed.join(frozen, key)),
        previous_snapshot.join(changes, key, "left_anti"),
    )
    snapshots = rows.withColumns(
        {"crawl_date": F.lit(run.crawl_date), "created_at": F.lit(run.run_at)}
    )
    return prepare_external_snapshots(snapshots, history)


def product_timelines(
    catalog: DataFrame, changes: DataFrame, runs: list[Run]
) -> DataFrame:
    """Build each product's state timeline across ``runs``, shuffling the catalog once.

    Each row has the ``frozen`` struct, the step at which the product was ``inserted`` (-1 if it
    already existed), and its ``states``: the refreshed values effective from each step.
    """
    incoming = changes.join(build_run_table(catalog.sparkSession, runs), list(RUN_KEY))
    rows = union_tables(catalog.withColumn("step", F.lit(-1)), incoming)
    rule = MergeRule(rows.columns)
    frozen = F.min_by(rule.frozen_part(), "step")
    states = F.sort_array(F.collect_list(_state_struct(rule)))
    return merge_by_product(
        rows, catalog, frozen=frozen, inserted=F.min("step"), states=states
    )


def bucketed_timelines(
    catalog_before: DataFrame,
    catalog_after: DataFrame,
    changes: DataFrame,
    runs: list[Run],
) -> DataFrame:
    """Build timelines like ``product_timelines``, from catalogs stored before and after the runs.

    No shuffle is needed if ``changes`` is partitioned to match the catalogs' buckets.
    """
    key = list(PRODUCT_KEY)
    rule = MergeRule(catalog_after.columns)
    initial_states = catalog_before.withColumn("step", F.lit(-1)).select(
        *key, F.array(_state_struct(rule)).alias("old")
    )
    incoming = changes.join(
        build_run_table(catalog_after.sparkSession, runs), list(RUN_KEY)
    )
    new_states = incoming.groupBy(key).agg(
        F.sort_array(F.collect_list(_state_struct(rule))).alias("new")
    )
    states = F.coalesce(F.concat("old", "new"), "old", "new")
    return (
        catalog_after.select(*key, rule.frozen_part().alias("frozen"))
        .join(initial_states, key, "left")
        .join(new_states, key, "left")
        .select(
            *key, "frozen", states[0]["step"].alias("inserted"), states.alias("states")
        )
    )


def _state_struct(rule: MergeRule) -> Column:
    return F.struct("step", rule.refreshed_part().alias("values"))


def state_spans(timelines: DataFrame, runs: list[Run]) -> DataFrame:
    """Return one row per product state, valid for the step interval ``[since, until)``."""
    states = timelines.select("*", F.posexplode("states").alias("index", "state"))
    next_step = F.get("states", F.col("index") + 1)["step"]
    spans = states.select(
        *PRODUCT_KEY,
        "frozen",
        "inserted",
        F.col("state.values").alias("refreshed"),
        F.greatest("state.step", F.lit(0)).alias("since"),
        F.coalesce(next_step, F.lit(len(runs))).alias("until"),
    )
    return spans.filter(F.col("since") < F.col("until"))


def snapshot_runs(
    history: DataFrame, timelines: DataFrame, runs: list[Run]
) -> DataFrame:
    """Return the history rows to append for a snapshot taken after each of ``runs``.

    Each product state is forward-filled across runs until the next state. After the first run on
    a date, later runs only add the products they insert.
    """
    key, day = list(PRODUCT_KEY), F.col("crawl_date")
    existing = history.filter(day.isin([run.crawl_date for run in runs]))
    recorded_dates = existing.groupBy(key).agg(F.collect_list(day).alias("recorded"))
    snapshots = (
        state_spans(timelines, runs)
        .join(recorded_dates, key, "left")
        .withColumn("step", F.explode(F.sequence("since", F.col("until") - 1)))
        .join(build_run_table(history.sparkSession, runs), "step")
        .filter(F.col("opens") | (F.col("step") == F.col("inserted")))
        .filter(F.isnull("recorded") | ~F.array_contains("recorded", day))
        .withColumnRenamed("run_at", "created_at")
    )
    return _to_history_rows(flatten_merge_structs(snapshots), F.col("id"))
