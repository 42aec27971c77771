"""Compare the backoff automaton with a recursive reference n-gram model."""

import math
import zlib

import pytest
from pyspark.sql import functions as F

from shelftrack.llm import queries
from shelftrack.llm.blocks import Blocks
from shelftrack.llm.language_model import PRIORS, score_texts
from tests.llm.brute_force import END_MARKER, NgramModel
from tests.llm.support import (
    documents,
    generate_text,
    sample_documents,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import assert_rows_equal, data_dir, collect_sorted_tuples


@pytest.mark.parametrize("priors", [(), (3.0,), (5.0, 2.0), (4.0, 3.0, 2.0)])
def test_edge_cases_match_reference_model(spark, priors):
    rows = with_edge_case_rows(
        [generate_text(seed, 7 * seed, 40) for seed in range(1, 50)]
    )
    train_mask = [doc_id is not None and doc_id % 3 != 0 for doc_id, _ in rows]
    model = NgramModel(
        [text for (_, text), is_train in zip(rows, train_mask) if is_train], priors
    )
    docs_df = with_conflicting_columns(documents(spark, rows), "trains", "trained")
    scores_df = score_texts(docs_df, F.col("doc_id") % 3 != 0, priors, Blocks(4, 10**5))
    assert_rows_equal(
        scores_df,
        [
            (row[0], is_train, *model.scores(row[1]))
            for row, is_train in zip(rows, train_mask)
        ],
    )


def test_handles_block_with_arc_ids_over_32_bits(spark):
    text = generate_text(1, 100_000, 10**9)
    scores_df = score_texts(documents(spark, [(1, text)]))
    assert_rows_equal(scores_df, [(1, True, *NgramModel([text], PRIORS).scores(text))])


def test_probabilities_sum_to_one_for_each_history():
    model = NgramModel([generate_text(seed, 30, 12) for seed in range(9)], (5.0, 2.0))
    for history in [
        (),
        (END_MARKER,),
        ("w1x",),
        (END_MARKER, "w1x"),
        ("w1x", "w2x"),
        ("new", "w1x"),
    ]:
        probabilities = [
            model.chance(history, token) for token in [*model.vocabulary, "unknown"]
        ]
        assert math.isclose(sum(probabilities), 1)


def test_word_order_affects_score(spark):
    fluent_text = "the cat sat on the mat"
    rows = [(i, fluent_text) for i in range(200)] + [
        (-1, fluent_text),
        (-2, "mat the on sat cat the"),
    ]
    scores_df = score_texts(documents(spark, rows), F.col("doc_id") >= 0).filter(
        "not trained"
    )
    actual = collect_sorted_tuples(scores_df, "doc_id", "unigram_score", "score")
    (_, shuffled_unigram_score, shuffled_score), (_, unigram_score, score) = actual
    assert math.isclose(unigram_score, shuffled_unigram_score)
    assert score > unigram_score > shuffled_score


def test_handles_empty_training_set(spark):
    assert score_texts(documents(spark, [])).collect() == []
    scores_df = score_texts(documents(spark, [(1, "a b"), (2, None)]), train=False)
    assert_rows_equal(
        scores_df, [(1, False, 3, 0, 0, 0.0, 0.0), (2, False, 1, 0, 0, 0.0, 0.0)]
    )


def test_query_matches_reference_model_on_sample_corpus(spark):
    rows = [
        (doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 1, text)
        for doc_id, text in sample_documents()
    ]
    model = NgramModel([text for _, held_out, text in rows if not held_out], PRIORS)
    expected = [
        (doc_id, held_out, *model.scores(text)) for doc_id, held_out, text in rows
    ]
    assert_rows_equal(queries.model_scores(spark, data_dir("sf0.001")), expected)
