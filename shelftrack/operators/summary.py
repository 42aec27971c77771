"""Summarize the row counts for each run of a load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.functions.numbers import total
from shelftrack.operators.snapshots import Run
from shelftrack.schemas import API, RUN_KEY, RUN_SUMMARY, WEB
from shelftrack.sources.frames import literal_table, union_tables


def count_listings_by_run(staged: DataFrame) -> dict[Run, dict[str, int]]:
    """Collect each run's listing counts by source and outcome; there are only a few runs per day.

    ``staged`` holds the ``occurrences`` of each product, with rejects counted under a null name.
    """
    conditions = {
        "api_count": F.col("source") == API,
        "web_count": F.col("source") == WEB,
        "processed_total": F.isnotnull("name"),
        "rejected_total": F.isnull("name"),
    }
    sums = [
        total(F.when(condition, F.col("occurrences"))).alias(name)
        for name, condition in conditions.items()
    ]
    rows = staged.groupBy(*RUN_KEY).agg(*sums).toArrow().to_pylist()
    return dict(sorted((Run(*map(row.pop, RUN_KEY)), row) for row in rows))


def build_run_summaries(
    spark: SparkSession,
    listing_counts: Mapping[Run, Mapping[str, int]],
    catalog_size: int,
    products_inserted: Mapping[Run, int],
    history_added: Mapping[Run, int],
) -> DataFrame:
    """Build one summary row per run from the initial ``catalog_size`` and each run's counts."""
    rows = []
    for run, counts in listing_counts.items():
        catalog_size += products_inserted.get(run, 0)
        rows.append((*run, *counts.values(), catalog_size, history_added.get(run, 0)))
    return literal_table(spark, rows, RUN_SUMMARY)


def run_summary(
    *, changes: DataFrame, rejects: DataFrame, arrivals: DataFrame, snapshots: DataFrame
) -> DataFrame:
    """Summarize each run's received, loaded and rejected rows, and catalog and history growth.

    ``arrivals`` counts each run's new products in ``arrived``, with existing products under a null
    run key. ``snapshots`` holds the history rows that the runs added.
    """
    one = F.lit(1)
    events = [
        changes.select(*RUN_KEY, "source", F.col("occurrences").alias("loaded")),
        rejects.select(*RUN_KEY, "source", one.alias("rejected")),
        snapshots.select(
            "crawl_date", F.col("created_at").alias("run_at"), one.alias("added")
        ),
        arrivals.select(*RUN_KEY, "arrived"),
    ]
    input_count = F.coalesce("loaded", "rejected")
    run_counts = (
        union_tables(*events)
        .groupBy(F.col("crawl_date").alias("run_date"), "run_at")
        .agg(
            total(F.when(F.col("source") == API, input_count)).alias("api_count"),
            total(F.when(F.col("source") == WEB, input_count)).alias("web_count"),
            total("loaded").alias("processed_total"),
            total("rejected").alias("rejected_total"),
            total("added").alias("history_added"),
            total("arrived").alias("arrived"),
        )
    )
    return (
        _with_catalog_size(run_counts)
        .filter(F.col("run_date").isNotNull())
        .select(*RUN_SUMMARY)
    )


def _with_catalog_size(run_counts: DataFrame) -> DataFrame:
    """Add ``products_after``, the running total of ``arrived``.

    There are only one or two runs per day, so they all fit in a single array.
    """
    sorted_runs = run_counts.agg(
        F.sort_array(F.collect_list(F.struct("*"))).alias("runs")
    )
    prefix = F.slice(F.col("runs.arrived"), 1, F.col("index") + 1)
    catalog_size = F.aggregate(prefix, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    exploded = sorted_runs.select("runs", F.posexplode("runs").alias("index", "run"))
    return exploded.select("run.*", catalog_size.alias("products_after"))
