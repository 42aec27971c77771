"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAYS_PER_BLOCK = 8


def join_lookup(
    facts: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a fact table to a lookup with few rows per key, using null-safe equality.

    Adaptive query execution only splits a skewed key when both sides come directly from a shuffle,
    which is not the case for a lookup just aggregated by ``keys``. Joining on a struct of the keys
    forces a separate shuffle. A lookup whose measured size is small is broadcast instead.
    """
    join_key = F.struct(*keys)
    lookup = lookup.withColumn("_key", join_key).drop(*keys)
    return facts.withColumn("_key", join_key).join(lookup, "_key", how).drop("_key")


def join_date_ranges(
    facts: DataFrame,
    date_col: str,
    ranges: DataFrame,
    start: Column,
    end: Column,
    how: str = "inner",
) -> DataFrame:
    """Join each fact to every range with ``start <= date_col <= end``.

    Ranges are binned into fixed-size blocks of days, which turns a nested loop range join into
    an equi-join. A range that ends before it starts matches nothing.
    """

    def to_block(date: Column | str) -> Column:
        return F.floor(F.unix_date(date) / _DAYS_PER_BLOCK)

    blocks = F.explode(F.sequence(to_block(start), to_block(end)))
    binned_ranges = ranges.filter(start <= end).withColumn("_days", blocks)
    join_condition = (to_block(date_col) == F.col("_days")) & F.col(date_col).between(
        start, end
    )
    return facts.join(binned_ranges, join_condition, how).drop("_days")
