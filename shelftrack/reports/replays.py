"""Summarize and compare catalogs produced by a load or an import."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.schemas import PRODUCT_KEY

_COMPARED_COLUMNS = ("price", "brand", "category")


def with_history_stats(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Add each product's history row count (``history_rows``) and earliest date (``first_date``)."""
    history_stats = history.groupBy(*PRODUCT_KEY).agg(
        F.count("*").alias("history_rows"), F.min("crawl_date").alias("first_date")
    )
    return catalog.join(history_stats, list(PRODUCT_KEY), "left").fillna(
        {"history_rows": 0}
    )


def compare_catalogs(replay: DataFrame, baseline: DataFrame) -> DataFrame:
    """Label each product as gained, lost, changed or same in ``replay`` relative to ``baseline``."""
    baseline_cols = [f"default_{name}" for name in _COMPARED_COLUMNS]
    baseline_values = baseline.select(*PRODUCT_KEY, "id", *_COMPARED_COLUMNS).toDF(
        *PRODUCT_KEY, "known", *baseline_cols
    )
    change_type = (
        F.when(F.isnull("known"), "gained")
        .when(F.isnull("id"), "lost")
        .when(F.struct(*_COMPARED_COLUMNS) == F.struct(*baseline_cols), "same")
        .otherwise("changed")
    )
    replay_cols = [
        "price",
        "sold_count",
        "review_count",
        "brand",
        "category",
        "history_rows",
    ]
    joined = replay.join(baseline_values, list(PRODUCT_KEY), "full")
    return joined.select(
        *PRODUCT_KEY, change_type.alias("change_type"), *replay_cols, *baseline_cols
    )
