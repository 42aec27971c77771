"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are shuffled with a seed into one stream, which is split into blocks. Each
block of the mix is an apportionment seat, allocated to the source with the highest quotient
``target / (2 * seats + 1)``. Consecutive seats form a shard, so every shard has an integer quota
per source. A source fills its quotas from a seeded start block, wrapping around its stream as
needed. As a result, at most two of its documents are split, and no document is repeated until all
others have been used.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrack.functions.numbers import zero_if_null
from shelftrack.llm.columns import temp_column_name, materialize
from shelftrack.llm.texts import WORD_PATTERN

_BUCKETS_PER_PARTITION = 8
_PRECEDING_ROWS = Window.unboundedPreceding, -1


@dataclass(frozen=True)
class MixConfig:
    """Size, repetition and sharding settings for a data mix."""

    percent: float = (
        100  # mix size as a percentage of the total word count of all sources
    )
    max_epochs: int = 3  # maximum number of times any word is sampled
    block_words: int = 32
    shards: int = 64
    seed: int = 0


def plan_mix(
    docs: DataFrame, weight: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Annotate each document with its allocations in the mix.

    ``weight`` is evaluated once per source and may reference ``source``, ``source_size`` or
    ``source_rank`` (0-based, in code point order, nulls last). The added columns are ``size`` (word
    count), the source's ``source_size`` and ``target``, ``taken`` (words sampled, including
    repeats) and ``takes``. Each entry of ``takes`` is one allocation: its starting ``shard``, the
    0-based index of its ``first`` word and its length in ``words``.

    Null text has size 0 and is never sampled. A null source is treated as a separate source, and a
    null or negative weight as 0. Duplicate rows and rows with a null id are handled like any other.
    All input rows and columns are preserved, except that output columns overwrite those of the same
    name. Empty input returns an empty result. Very long texts are counted in full and may be
    partially sampled. The result is deterministic and independent of partitioning.
    """
    (
        hash_col,
        bucket_col,
        bucket_offset_col,
        doc_offset_col,
        source_key_col,
        plan_col,
    ) = (temp_column_name() for _ in range(6))
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_bits = (num_partitions * _BUCKETS_PER_PARTITION).bit_length()
    word_count = F.regexp_count(
        F.coalesce("text", F.lit("")), F.lit(WORD_PATTERN)
    ).cast("bigint")
    # Bucket each source by the high bits of the hash so that no task has to sort an entire source.
    bucket_id = F.shiftright(hash_col, 64 - bucket_bits).alias("number")
    hashed_docs = docs.withColumns(
        {"size": word_count, hash_col: F.xxhash64(F.lit(config.seed), "doc_id", "text")}
    )
    hashed_docs = hashed_docs.withColumn(bucket_col, F.struct("source", bucket_id))

    bucket_sizes = materialize(
        hashed_docs.groupBy(bucket_col).agg(F.sum("size").alias("size"))
    )
    bucket_source = F.col(bucket_col)["source"].alias("source")
    source_window = (
        Window.partitionBy(F.col(bucket_col)["source"])
        .orderBy(bucket_col)
        .rowsBetween(*_PRECEDING_ROWS)
    )
    bucket_window = (
        Window.partitionBy(bucket_col)
        .orderBy(hash_col, "doc_id")
        .rowsBetween(*_PRECEDING_ROWS)
    )
    bucket_offsets = bucket_sizes.select(
        bucket_col,
        zero_if_null(F.sum("size").over(source_window)).alias(bucket_offset_col),
    )
    by_source = bucket_sizes.groupBy(bucket_source)
    targets = compute_source_targets(
        by_source.agg(F.sum("size").alias("source_size")), weight, config
    )
    plans = materialize(
        _build_source_plans(compute_shard_quotas(targets, config), config).toDF(
            source_key_col, plan_col
        )
    )
    # Join source plans to documents through their buckets to avoid shuffling documents by source.
    bucket_offsets = bucket_offsets.withColumn(
        source_key_col, F.struct(bucket_source)
    ).join(plans, source_key_col)
    # Cast to the materialized key's exact type so the window and the join below share one shuffle.
    hashed_docs = hashed_docs.withColumn(
        bucket_col, F.col(bucket_col).cast(bucket_sizes.schema[bucket_col].dataType)
    )

    allocations = _document_allocations(
        F.col(bucket_offset_col) + F.col(doc_offset_col),
        F.col("size"),
        F.col(plan_col),
        config,
    )
    sampled_words = F.aggregate(
        "takes.words", F.lit(0).cast("bigint"), lambda acc, x: acc + x
    )
    return (
        hashed_docs.withColumn(
            doc_offset_col, zero_if_null(F.sum("size").over(bucket_window))
        )
        .join(bucket_offsets, bucket_col)
        .withColumns(
            {name: F.col(plan_col)[name] for name in ("source_size", "target")}
        )
        .withColumn("takes", allocations)
        .withColumn("taken", sampled_words)
        .drop(
            hash_col,
            bucket_col,
            bucket_offset_col,
            doc_offset_col,
            source_key_col,
            plan_col,
        )
    )


def explode_mix_plan(mix_plan: DataFrame) -> DataFrame:
    """Explode ``plan_mix`` output into one row per allocation, with its ``shard`` and ``text``."""
    allocation = F.col(allocation_col := temp_column_name())
    words = F.regexp_extract_all("text", F.lit(rf"{WORD_PATTERN}\s*"), 0)
    word_slice = F.slice(
        words, (allocation["first"] + 1).cast("int"), allocation["words"].cast("int")
    )
    text = F.when(allocation["words"] == F.col("size"), F.col("text")).otherwise(
        F.array_join(word_slice, "")
    )
    exploded = mix_plan.withColumn(allocation_col, F.explode("takes"))
    return exploded.withColumns({"text": text, "shard": allocation["shard"]}).drop(
        allocation_col
    )


def compute_source_targets(
    source_sizes: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Add ``source_rank`` and ``target`` to a table of ``source_size`` per ``source``.

    Words are allocated in proportion to weight. Each source is capped at ``max_epochs``, and the
    excess is redistributed among the others (water-filling). With sources sorted by when they reach
    their cap, each implies a level of words per unit weight for itself and all later sources. The
    maximum of these is the final level.
    """
    rank = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weighted = source_sizes.withColumn("source_rank", rank)
    weighted = weighted.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )

    global_window = Window.partitionBy()
    weight = F.col("weight")
    max_words = F.col("source_size") * config.max_epochs
    saturation_level = F.try_divide(max_words, weight)
    saturation_window = Window.orderBy(
        F.asc_nulls_last(saturation_level), "source_rank"
    )
    reverse_window = Window.orderBy(
        F.desc_nulls_first(saturation_level), F.desc("source_rank")
    )
    word_budget = F.sum("source_size").over(global_window) * (config.percent / 100)
    remaining_budget = word_budget - zero_if_null(
        F.sum(max_words).over(saturation_window.rowsBetween(*_PRECEDING_ROWS))
    )
    remaining_weight = F.sum(weight).over(
        reverse_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    target = F.least(
        max_words, zero_if_null(F.max("level").over(global_window)) * weight
    )
    with_levels = weighted.withColumn(
        "level", F.try_divide(remaining_budget, remaining_weight)
    )
    return with_levels.withColumn("target", target).drop("level", "weight")


def compute_shard_quotas(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the block ``quota`` per ``shard`` for each row of ``compute_source_targets``.

    ``seats`` is the source's cumulative block count through that shard. Ties between quotients go
    to the lower rank. Rounding a source's share of a slightly smaller and a slightly larger seat
    total gives lower and upper bounds on its seats, so only the few quotients between are ranked.
    """
    global_window = Window.partitionBy()
    target = F.col("target")
    total_target = F.sum(target).over(global_window)
    slack = F.count("*").over(global_window) / 2
    with_shares = targets.withColumns(
        {
            "share": zero_if_null(F.try_divide(target, total_target)),
            "slack": slack,
            "blocks": F.ceil(F.round(total_target) / config.block_words),
        }
    )
    shard_ids = F.explode(F.sequence(F.lit(0), F.lit(config.shards - 1)))
    cumulative_seats = F.expr(f"blocks * (shard + 1) div {config.shards}")

    def round_share(total_seats: Column) -> Column:
        return F.floor(F.col("share") * total_seats + 0.5)

    shard_window = Window.partitionBy("shard")
    quotient_window = shard_window.orderBy(
        F.desc(target / (2 * F.col("seat") + 1)), "source_rank"
    )
    candidate_seats = (
        with_shares.repartition("source")
        .withColumn("shard", shard_ids)
        .withColumn(
            "sure",
            F.greatest(round_share(cumulative_seats - F.col("slack")) - 1, F.lit(0)),
        )
        .withColumn("open", cumulative_seats - F.sum("sure").over(shard_window))
        .withColumn(
            "seat",
            F.explode(
                F.sequence("sure", round_share(cumulative_seats + F.col("slack")))
            ),
        )
        .withColumn("won", F.row_number().over(quotient_window) <= F.col("open"))
    )
    seats = (F.max("sure") + F.count_if("won")).alias("seats")
    previous_seats = F.lag("seats", 1, 0).over(
        Window.partitionBy("source").orderBy("shard")
    )
    seat_counts = candidate_seats.groupBy(*targets.columns, "shard").agg(seats)
    return seat_counts.withColumn("quota", F.col("seats") - previous_seats)


def _build_source_plans(quotas: DataFrame, config: MixConfig) -> DataFrame:
    """Build each source's plan: start offset, number of words to sample and shard end offsets."""
    source_size = F.col("source_size")
    cumulative_words = F.col("seats") * config.block_words
    num_blocks = F.greatest(F.ceil(source_size / config.block_words), F.lit(1))
    first_block = F.pmod(F.xxhash64(F.lit(config.seed), "source"), num_blocks)
    plan = F.struct(
        source_size,
        "target",
        (first_block * config.block_words).alias("start"),
        F.least(F.max(cumulative_words), source_size * config.max_epochs).alias(
            "words"
        ),
        F.sort_array(F.collect_list(cumulative_words)).alias("shard_ends"),
    )
    plans = quotas.groupBy("source", "source_size", "target").agg(plan.alias("plan"))
    return plans.select(F.struct("source"), "plan")


def _document_allocations(
    offset: Column, size: Column, plan: Column, config: MixConfig
) -> Column:
    """Return the allocations of the document at ``offset`` in its source's word stream."""
    epochs = F.sequence(F.lit(0), F.lit(config.max_epochs))
    starts = F.transform(
        epochs, lambda epoch: offset - plan["start"] + epoch * plan["source_size"]
    )

    def count_sampled_words(start: Column) -> Column:
        return F.least(start + size, plan["words"]) - F.greatest(start, F.lit(0))

    def build_allocation(start: Column) -> Column:
        clamped_start = F.greatest(start, F.lit(0))
        shard = F.size(
            F.filter(plan["shard_ends"], lambda end: end <= clamped_start)
        ).alias("shard")
        return F.struct(
            shard,
            (clamped_start - start).alias("first"),
            count_sampled_words(start).alias("words"),
        )

    return F.transform(
        F.filter(starts, lambda start: count_sampled_words(start) > 0), build_allocation
    )
