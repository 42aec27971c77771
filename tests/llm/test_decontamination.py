"""Compare the suffix automaton and contamination hits with brute-force n-gram matching."""

import hashlib

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shelftrack.llm import queries
from shelftrack.llm.decontamination import find_contamination
from shelftrack.llm.suffix_automaton import SuffixAutomaton
from shelftrack.llm.texts import WORD_PATTERN, byte_class
from shelftrack.llm.window_screen import build_bloom_filter, extract_windows
from shelftrack.sources.frames import literal_table
from tests.llm.brute_force import find_benchmark_hits
from tests.llm.support import (
    documents,
    generate_text,
    sample_documents,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import (
    assert_rows_equal,
    data_dir,
    read_input_rows,
    collect_sorted_tuples,
)

SYMBOLS = st.lists(st.integers(0, 2), max_size=14).map(bytes)


def benchmark(spark, items):
    return with_conflicting_columns(
        literal_table(spark, items, {"item_id": "bigint", "text": "string"})
    )


@given(st.lists(SYMBOLS, max_size=4), SYMBOLS)
def test_automaton_tracks_longest_match(items, text):
    def longest_match_length(end):
        starts = [
            start
            for start in range(end)
            if any(text[start:end] in item for item in items)
        ]
        return end - min(starts, default=end)

    lengths = [length for _, length in SuffixAutomaton(items).matches(text)]
    assert lengths == [longest_match_length(end + 1) for end in range(len(text))]


@pytest.mark.parametrize("automaton_bytes", [2**20, 500])
def test_edge_cases_match_brute_force_in_single_or_multiple_passes(
    spark, automaton_bytes
):
    items = [(i, generate_text(-i, 2 + i % 11, 9)) for i in range(1, 30)]
    items += [
        (None, "two, words"),
        (3, "ONE"),
        (40, None),
        (41, "?!"),
        (42, "Ünï"),
        items[9],
    ]
    rows = with_edge_case_rows(
        [generate_text(seed, 3 * seed, 11) for seed in range(1, 60)]
    )
    docs_df = with_conflicting_columns(
        documents(spark, rows), "items", "n_hit", "item_id"
    )
    result_df = find_contamination(
        docs_df, benchmark(spark, items), 5, automaton_bytes=automaton_bytes
    )
    hits_df = result_df.select("doc_id", "n_words", "hit_words", "items")
    assert_rows_equal(hits_df, find_benchmark_hits(rows, items, 5))


@pytest.mark.parametrize("n_cells, most_in_vain", [(4096, 3), (1, 300)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, n_cells, most_in_vain
):
    items = [(i, generate_text(-i, 6 + i)) for i in range(1, 31)]
    passages = [" ".join(text.split()[-13:]).upper() for _, text in items]
    texts = [
        f"{generate_text(i, i)} {passage} {generate_text(i, i % 3)}"
        for i, passage in enumerate(passages)
    ]
    texts += [generate_text(i, 200) for i in range(100, 400)] + [None, ""]
    blank_items = [(40, None), (41, " ")]
    windows = extract_windows(
        benchmark(spark, items + blank_items), 13, byte_class(WORD_PATTERN), n_cells
    )
    bloom_filter = build_bloom_filter(windows, byte_class(WORD_PATTERN), n_cells)
    candidates_df = documents(spark, enumerate(texts)).filter(
        F.size(bloom_filter.suspects("text")) > 0
    )
    ids = [doc_id for (doc_id,) in collect_sorted_tuples(candidates_df, "doc_id")]
    assert ids[:30] == list(range(30)) and len(ids) - 30 <= most_in_vain


def test_documents_are_scanned_twice_with_multiple_automata(spark):
    items = [(i, generate_text(-i, 20)) for i in range(1, 13)]
    rows = [(i, generate_text(i, 50)) for i in range(20)] + [
        (20, f"{items[0][1]} {items[7][1]}")
    ]
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs_df = documents(spark, rows)
    instrumented_df = docs_df.mapInArrow(count_rows, docs_df.schema)
    result_df = find_contamination(
        instrumented_df, benchmark(spark, items), automaton_bytes=200
    )
    hits_df = result_df.select("doc_id", "n_words", "hit_words", "items")
    assert_rows_equal(hits_df, find_benchmark_hits(rows, items, 13))
    assert rows_read.value == 2 * len(rows)


def test_job_count_does_not_grow_with_benchmark_partitions(spark):
    def count_jobs(count):
        items = [(i, generate_text(-i, 20)) for i in range(1, count)]
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", f"{count} items")
        result_df = find_contamination(
            documents(spark, items), benchmark(spark, items), 13, 5, 200
        )
        assert result_df.filter("contaminated").count() == len(items)
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"{count} items")
        )

    # Adaptive execution may plan a join or two differently.
    assert count_jobs(200) <= count_jobs(6) + 2


def test_removes_matched_spans_and_flags_contamination_by_coverage(spark):
    item_words = [f"q{i}" for i in range(20)]
    passage = ", ".join(item_words[2:15]).upper()
    texts = [
        f"{generate_text(1, 247)} {passage}",
        f"{generate_text(1, 248)} {passage}",
        " ".join(item_words[:12]),
    ]
    texts.append(f"(Before) {' '.join(item_words)}! After.")
    docs_df = documents(spark, enumerate(texts))
    result_df = find_contamination(
        docs_df, benchmark(spark, [(7, " ".join(item_words))])
    )
    assert collect_sorted_tuples(
        result_df, "doc_id", "n_hit", "longest_hit", "contaminated", "clean_text"
    ) == [
        (0, 13, 13, True, f"{generate_text(1, 247)} "),
        (1, 13, 13, False, f"{generate_text(1, 248)} "),
        (2, 0, 0, False, texts[2]),
        (3, 20, 20, True, "(Before) After."),
    ]


def test_handles_empty_benchmark_or_corpus(spark):
    clean_df = find_contamination(
        documents(spark, [(1, "a b"), (2, None)]), benchmark(spark, [])
    )
    assert collect_sorted_tuples(clean_df, "contaminated", "clean_text") == [
        (False, None),
        (False, "a b"),
    ]
    assert (
        find_contamination(documents(spark, []), benchmark(spark, [(1, "a")])).collect()
        == []
    )


def test_query_matches_brute_force_on_sample_corpus(spark):
    items = [tuple(row.values()) for row in read_input_rows(data_dir(), "benchmark")]
    expected = []
    for doc_id, n_words, hit_words, hit_items in find_benchmark_hits(
        sample_documents("sf0.01"), items, 13
    ):
        digest = hashlib.sha256(",".join(hit_items).encode()).hexdigest()
        expected.append(
            (
                doc_id,
                n_words,
                len(hit_words),
                len(hit_items),
                digest,
                0 < n_words <= 20 * len(hit_words),
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        queries.benchmark_overlap(spark, data_dir()).drop("longest_hit"), expected
    )
