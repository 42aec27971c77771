"""Running totals, ranks and order statistics for groups too large for one task.

A standard window sorts an entire group in one task. Here each group is range-partitioned into
blocks. Each block is windowed independently, and a second window over one summary row per block
supplies the aggregates of the preceding blocks.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrack.functions.numbers import zero_if_null
from shelftrack.sources.scratch import materialize

_BLOCKS_PER_DOUBLING = 256
_NUMBERING_BUCKETS = 2**16


def magnitude_block(value: Column | str) -> Column:
    """Bin non-negative integers on a log scale into at most 16,128 blocks, each 0.3% wide."""
    return F.floor(F.log2(F.greatest(value, F.lit(1))) * _BLOCKS_PER_DOUBLING)


def with_range_blocks(rows: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``block``, a range partition id that stays balanced even if leading sort keys tie.

    Range boundaries are sampled, so the result is materialized to give all readers the same blocks.
    """
    return materialize(
        rows.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    )


def running(
    rows: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    *,
    sums: Sequence[str] = (),
    maxima: Sequence[str] = (),
) -> DataFrame:
    """Compute running aggregates within each group, excluding the current row.

    ``block`` must be non-decreasing along ``order``. Each column ``c`` in ``sums`` produces
    ``c_before`` (0 on a group's first row) and ``c_total`` for the whole group. Each column in
    ``maxima`` produces ``c_before`` (null on the first row).
    """
    rows = rows.withColumn("_block", F.struct(*keys, block.alias("_number")))
    preceding_frame = (Window.unboundedPreceding, -1)
    block_window = (
        Window.partitionBy("_block").orderBy(*order).rowsBetween(*preceding_frame)
    )
    group_window = Window.partitionBy(*[F.col("_block")[key] for key in keys])
    prior_blocks_window = group_window.orderBy("_block._number").rowsBetween(
        *preceding_frame
    )

    summaries = rows.groupBy("_block").agg(
        *[F.sum(name).alias(name) for name in sums],
        *[F.max(name).alias(name) for name in maxima],
    )
    prefix_aggregates = summaries.select(
        "_block",
        F.struct(
            *[F.sum(name).over(prior_blocks_window).alias(name) for name in sums],
            *[F.max(name).over(prior_blocks_window).alias(name) for name in maxima],
        ).alias("_carried"),
        *[F.sum(name).over(group_window).alias(f"{name}_total") for name in sums],
    )

    prefix = F.col("_carried")
    running_values = {
        name: zero_if_null(F.sum(name).over(block_window)) + zero_if_null(prefix[name])
        for name in sums
    }
    running_values |= {
        name: F.greatest(F.max(name).over(block_window), prefix[name])
        for name in maxima
    }
    return (
        rows.join(prefix_aggregates, "_block")
        .withColumns(
            {f"{name}_before": value for name, value in running_values.items()}
        )
        .drop("_block", "_carried")
    )


def order_statistics(
    counts: DataFrame,
    keys: Sequence[str],
    value: str,
    positions: Mapping[str, Callable[[Column], Column]],
) -> DataFrame:
    """Return ``group_size`` and the exact values at given positions in each group's ascending order.

    ``counts`` has one row per group and distinct positive ``value``, with its ``count``.
    ``positions`` maps each output column to a function from the group size to a 1-based position.
    """
    ranked = running(counts, keys, magnitude_block(value), [value], sums=["count"])
    first = F.col("count_before") + 1
    last = F.col("count_before") + F.col("count")
    aggregates = [
        F.min(
            F.when(position_fn(F.col("count_total")).between(first, last), F.col(value))
        ).alias(name)
        for name, position_fn in positions.items()
    ]
    return ranked.groupBy(*keys).agg(F.sum("count").alias("group_size"), *aggregates)


def top_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    rank: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with a 1-based row number in column ``rank``.

    Spark also applies limits of up to 1000 before the shuffle, which shrinks skewed groups.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(rank, row_number).filter(F.col(rank) <= limit)


def numbering_bucket(keys: Sequence[str]) -> Column:
    """Return the hash bucket within which ``surrogate_id`` numbers a row."""
    return F.pmod(F.xxhash64(*keys), F.lit(_NUMBERING_BUCKETS))


def surrogate_id(
    keys: Sequence[str], condition: Column | bool = True, bucket: str | None = None
) -> Column:
    """Generate a deterministic positive id for each distinct row of ``keys`` matching ``condition``.

    Ids are not consecutive. No shuffle is needed if the rows are already partitioned by a
    ``bucket`` column computed with ``numbering_bucket``.
    """
    bucket = F.col(bucket) if bucket else numbering_bucket(keys)
    window = (
        Window.partitionBy(bucket)
        .orderBy(*keys)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        (F.count_if(F.lit(condition)).over(window) - 1) * _NUMBERING_BUCKETS
        + bucket
        + 1
    )


def batch_keys_by_size(sizes: Mapping, limit: int) -> Iterator[tuple[list, int]]:
    """Yield batches of sorted keys with their total size; only a single key may exceed ``limit``."""
    batch, total = [], 0
    for key, size in sorted(sizes.items()):
        if batch and total + size > limit:
            yield batch, total
            batch, total = [], 0
        batch.append(key)
        total += size
    if batch:
        yield batch, total
