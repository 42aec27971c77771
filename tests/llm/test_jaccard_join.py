"""Compare the Jaccard join's blocked matrix product with a brute-force all-pairs reference."""

import random
from unittest.mock import patch

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelftrack.llm import jaccard_join as joining
from shelftrack.llm import queries
from shelftrack.llm.blocks import Blocks
from shelftrack.llm.jaccard_join import drop_near_duplicates, jaccard_join
from shelftrack.llm.sparse_product import compute_overlap_counts
from tests.llm.brute_force import find_similarity_groups
from tests.llm.support import (
    documents,
    replace_random_words,
    generate_text,
    sample_documents,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, data_dir, collect_sorted_tuples


def test_overlap_counts_sum_dense_and_sparse_columns():
    rng = random.Random(1)
    left, right = (
        [
            {int(20_000 ** rng.random()) for _ in range(rng.randint(0, 90))}
            for _ in range(count)
        ]
        for count in (150, 110)
    )
    overlaps = compute_overlap_counts(
        *[pa.array(side, pa.list_(pa.int64())) for side in (left, right)]
    )
    assert overlaps.tolist() == [
        [len(left_set & right_set) for right_set in right] for left_set in left
    ]


@pytest.mark.parametrize(
    ("width", "percent", "tile_rows", "counted"),
    [(5, 80, 8, True), (5, 80, 8, False), (2, 55, 512, True)],
)
def test_clusters_chains_and_edge_cases_match_brute_force(
    spark, width, percent, tile_rows, counted
):
    texts = [
        replace_random_words(generate_text(i % 6, 60 + 20 * (i % 6)), i, i % 5)
        for i in range(240)
    ]
    chain_words = generate_text(99, 400).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        f"{generate_text(77, 100)} {generate_text(i, i % 30)}" for i in range(100, 160)
    ]
    rows = with_edge_case_rows(
        [*texts, texts[7].upper(), "two words", "two words more"]
    )
    docs_df = with_conflicting_columns(
        documents(spark, rows), "text_hash", "component_id"
    )
    result_df = jaccard_join(
        docs_df, width, percent, tile_rows, Blocks(3, 2**8), counted
    )
    expected = [
        row if counted else row[:3]
        for row in find_similarity_groups(rows, width, percent)
    ]
    assert_rows_equal(result_df.drop("text_hash"), expected)


def test_dense_cluster_links_are_counted_without_matrix_multiplication(spark):
    text = F.concat_ws(" ", F.lit(generate_text(1, 80)), F.col("id") % 50, "id")
    near_duplicates_df = spark.range(30_000).select(
        F.col("id").alias("doc_id"), text.alias("text")
    )
    with patch.object(joining, "_multiply", wraps=joining._multiply) as multiply_spy:
        result_df = (
            jaccard_join(near_duplicates_df).groupBy("component_id", "n_links").count()
        )
    assert collect_sorted_tuples(result_df) == [(0, 29_999, 30_000)]
    assert multiply_spy.call_args.args[0].isEmpty()


def test_keeps_one_row_per_group_with_inclusive_threshold(spark):
    def make_numbered_text(prefix, n_words):
        return " ".join(f"{prefix}{i}" for i in range(n_words))

    rows = [
        (5, make_numbered_text("a", 104)),
        (2, make_numbered_text("a", 84)),
    ]  # 80 of 100 shingles shared
    rows += [
        (3, make_numbered_text("b", 104)),
        (4, make_numbered_text("b", 83)),
    ]  # 79 of 100 shared
    rows += [
        rows[1],
        (6, None),
        (7, None),
        (None, make_numbered_text("a", 84)),
        (5, "same id, other text"),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows), "text_hash")
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        rows[i] for i in (7, 1, 2, 3, 8, 5, 6)
    ]


def test_handles_empty_input(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark):
    expected = find_similarity_groups(sample_documents("sf0.01"))
    assert any(row[3] for row in expected)
    assert_rows_equal(queries.near_duplicate_groups(spark, data_dir()), expected)
