"""Test substring deduplication against a brute-force dictionary of all windows."""

import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelftrack.llm import queries, suffix_dedup
from shelftrack.llm.blocks import Blocks
from shelftrack.llm.suffix_dedup import (
    find_duplicate_windows,
    remove_duplicate_substrings,
)
from shelftrack.llm.texts import Texts
from tests.llm import brute_force
from tests.llm.support import (
    documents,
    generate_text,
    sample_documents,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, data_dir


def assert_matches_brute_force(spark, rows, min_length, blocks=None):
    result_df = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows), "spans", "kept"),
        min_length,
        blocks,
    )
    summary_df = result_df.select("doc_id", "n_bytes", F.size("spans"), "kept")
    assert_rows_equal(summary_df, brute_force.remove_duplicate_spans(rows, min_length))


@given(st.text("ab", min_size=14, max_size=200), st.integers(1, 13))
def test_radix_sort_orders_and_groups_duplicate_windows(text, window_size):
    windows = [
        text[offset : offset + window_size]
        for offset in range(len(text) - window_size + 1)
    ]
    order, is_group_start = find_duplicate_windows(
        Texts.of(pa.array([text])), np.arange(len(windows)), window_size
    )
    actual = [windows[offset] for offset in order]
    assert actual == sorted(window for window in windows if windows.count(window) > 1)
    assert is_group_start.tolist() == [
        window != previous for window, previous in zip(actual, [None, *actual])
    ]


@pytest.mark.parametrize("length", [3, 11, 50])
def test_edge_case_rows_match_brute_force(spark, length):
    rng = random.Random(length)
    fragments = [
        generate_text(seed, rng.randint(1, 25)) + "é" * (seed % 3) for seed in range(30)
    ]
    texts = [" ".join(rng.choices(fragments, k=rng.randint(1, 6))) for _ in range(60)]
    assert_matches_brute_force(
        spark,
        with_edge_case_rows([*texts, "a" * 200, "ab " * 99]),
        length,
        Blocks(5, 10**5),
    )


def test_length_threshold_is_exact_and_matches_do_not_span_documents(spark):
    text = "".join(chr(48 + i) for i in range(70))
    rows = enumerate(
        [text[:50], text[50:], f"<{text[:49]}>", f"é{text[:50]}>", text[1:]], 1
    )
    results_by_id = {
        row.doc_id: row
        for row in remove_duplicate_substrings(documents(spark, rows)).collect()
    }
    assert [doc_id for doc_id, row in results_by_id.items() if row.spans] == [4]
    assert (results_by_id[4].spans, results_by_id[4].kept) == ([(2, 52)], "é>".encode())


def test_phrase_shared_by_all_documents_does_not_cause_skew(spark):
    phrase = "a phrase that is in all of these documents"
    rows = [
        (i, f"{generate_text(i, 6, 50)} {phrase} {generate_text(-i, 6, 50)}")
        for i in range(1, 4000)
    ]
    doc_ids = np.arange(1, 4000)
    texts = Texts.of(pa.array([text for _, text in rows]))
    runs = suffix_dedup._build_runs(texts, 50)

    def get_max_records_per_key(is_hot):
        _, partition_keys = suffix_dedup._records(
            texts, doc_ids, runs, np.full(len(runs.starts), is_hot), 50
        )
        return np.unique_counts(partition_keys).counts.max()

    assert get_max_records_per_key(False) > 3000 > 4 * get_max_records_per_key(True)
    assert_matches_brute_force(spark, rows, 50, Blocks(16, 400_000))


@pytest.mark.parametrize("rows", [[], [(None, "no id " * 20)] * 2, [(1, None)]])
def test_handles_empty_input_null_ids_and_null_text(spark, rows):
    assert_matches_brute_force(spark, rows, 50)


def test_repeated_passages_query_matches_brute_force_on_sample_corpus(spark):
    expected = [
        (
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            n_spans,
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_bytes, n_spans, kept_bytes in brute_force.remove_duplicate_spans(
            sample_documents(), 50
        )
    ]
    assert any(row[2] for row in expected)
    assert_rows_equal(queries.repeated_passages(spark, data_dir("sf0.001")), expected)
