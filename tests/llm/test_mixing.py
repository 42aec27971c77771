"""Compare mix targets, shard quotas and sampled word counts with brute-force apportionment."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelftrack.llm import queries
from shelftrack.llm.mixing import (
    MixConfig,
    explode_mix_plan,
    plan_mix,
    compute_shard_quotas,
)
from shelftrack.sources.frames import literal_table
from tests.llm.brute_force import (
    WORD_PATTERN,
    compute_capped_targets,
    allocate_sainte_lague,
)
from tests.llm.support import (
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import data_dir, records, collect_sorted_tuples


def assert_mix_matches_targets(rows: list[dict], slack: int) -> None:
    """Assert that source targets follow rotating weights 1, 2, 3 and are met within ``slack``."""
    sizes, sampled = Counter(), Counter()
    for row in rows:
        sizes[row["source"]] += row["size"]
        sampled[row["source"]] += row["taken"]
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_capped_targets(
        sizes, {source: rank % 3 + 1 for rank, source in enumerate(sorted_sources)}
    )
    for row in rows:
        source, size = row["source"], row["size"]
        assert row["source_size"] == sizes[source]
        assert row["target"] == pytest.approx(targets[source])
        assert abs(sampled[source] - targets[source]) <= slack
        full_epochs = sampled[source] // max(sizes[source], 1)
        assert full_epochs * size <= row["taken"] <= min(full_epochs + 1, 3) * size


@pytest.mark.parametrize(
    "votes", [[53.0, 24.0, 23.0], [90.0, 30.0, 30.0, 0.0, 1.0, 270.0], [0.0]]
)
def test_quotas_match_sainte_lague_allocation(spark, votes):
    schema = {"source": "string", "source_rank": "int", "target": "double"}
    targets_df = literal_table(
        spark, [(str(rank), rank, target) for rank, target in enumerate(votes)], schema
    )
    quotas_df = compute_shard_quotas(targets_df, MixConfig(block_words=1, shards=37))
    allocations = allocate_sainte_lague(votes, int(sum(votes)))
    bounds = [len(allocations) * shard // 37 for shard in range(38)]
    assert collect_sorted_tuples(quotas_df, "shard", "source_rank", "quota") == [
        (shard, rank, allocations[bounds[shard] : bounds[shard + 1]].count(rank))
        for shard in range(37)
        for rank in range(len(votes))
    ]


def test_caps_redistribute_excess_on_edge_cases_regardless_of_partitioning(spark):
    sources = ["hot", "hot", "hot", None, "Z", "é", "🙂", "￿"]
    rows = with_edge_case_rows([generate_text(seed, seed * 9) for seed in range(1, 90)])
    rows = [(*row, None, sources[i % 8]) for i, row in enumerate(rows)]
    rows += [
        (500, "just four small words", None, "tiny"),
        (501, None, None, "void"),
        rows[5],
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "takes", "target", "shard", "source_rank"
    )
    plan_df, repartitioned_plan_df = (
        plan_mix(df, queries.rotating_weight(), MixConfig(block_words=4)).drop("text")
        for df in (docs_df, docs_df.repartition(7))
    )
    plan_rows = records(plan_df)
    assert [row["weight"] for row in plan_rows] == ["mine"] * len(rows)
    assert_mix_matches_targets(plan_rows, slack=8)
    assert sorted(map(repr, plan_rows)) == sorted(
        map(repr, records(repartitioned_plan_df))
    )


def test_mixed_texts_match_planned_word_counts_in_balanced_shards(spark):
    rows = [
        (i, f" {generate_text(i, 10)}\n", None, "abbbc"[i % 5]) for i in range(1000)
    ]
    weight = F.when(F.col("source") != "c", 1)
    plan_df = plan_mix(
        documents(spark, rows), weight, MixConfig(percent=80, block_words=7, shards=4)
    )
    words_by_doc = Counter()
    words_by_shard = defaultdict(Counter)
    n_partial = 0
    for row in records(explode_mix_plan(plan_df)):
        n_words = len(WORD_PATTERN.findall(row["text"]))
        assert row["text"] in rows[row["doc_id"]][1]
        words_by_doc[row["doc_id"]] += n_words
        words_by_shard[row["shard"]][row["source"]] += n_words
        n_partial += n_words < 10
    assert sorted(words_by_doc.items()) == collect_sorted_tuples(
        plan_df.filter("taken > 0"), "doc_id", "taken"
    )
    assert n_partial <= 4
    assert words_by_shard == {
        shard: pytest.approx({"a": 1000, "b": 1000}, abs=20) for shard in range(4)
    }


@pytest.fixture
def plain_joins(spark):
    """Disable automatic broadcast joins and adaptive execution so they cannot mask skew."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_skewed_source_is_distributed_in_one_shuffle(spark, plain_joins):
    rows = [
        (i, generate_text(i, 5), None, "hot" if i % 5 else f"small{i}")
        for i in range(800)
    ]
    docs_df = documents(spark, rows).repartition(4)
    plan_df = plan_mix(docs_df, queries.rotating_weight(), MixConfig(shards=2))
    assert "Exchange" not in get_physical_plan(plan_df).partition("Window")[0]
    partition_sizes = Counter(
        partition_id
        for (partition_id,) in plan_df.select(F.spark_partition_id()).collect()
    )
    assert (
        partition_sizes.total() == len(rows)
        and max(partition_sizes.values()) < len(rows) / 4
    )


def test_handles_empty_input_and_blank_texts(spark):
    assert plan_mix(documents(spark, []), F.lit(1)).collect() == []
    plan_df = plan_mix(documents(spark, [(1, None), (2, " ")]), F.lit(1))
    assert (
        collect_sorted_tuples(plan_df, "size", "target", "taken") == [(0, 0.0, 0)] * 2
    )


def test_query_meets_targets_on_sample_corpus(spark):
    assert_mix_matches_targets(
        records(queries.source_mix(spark, data_dir())), slack=MixConfig.block_words
    )
