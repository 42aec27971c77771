"""Test the five pipeline stages end to end on a corpus with known cases."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shelftrack.llm.columns import materialize
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import data_dir, read_input_rows, records


def test_every_stage_takes_effect_and_keeps_clean_documents(spark):
    benchmark_text = read_input_rows(data_dir(), "benchmark")[0]["text"]
    rows = [(i, generate_text(i, 200), "en", "aaab"[i % 4]) for i in range(40)]
    cases = {
        100: "12345 !!!",
        101: rows[3][1],
        102: replace_random_words(rows[4][1], 0, 2),
        103: f"{generate_text(103, 20)} {benchmark_text}",
        104: f"{generate_text(104, 3000)} {benchmark_text}",
    }
    rows += [(doc_id, text, "en", "b") for doc_id, text in cases.items()]
    rows += [*enumerate(EDGE_CASE_TEXTS, 200), rows[0], (None, generate_text(300, 50))]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "lang_pred", "contaminated", "clean_text", "shard"
    )

    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes = docs_df.dtypes
        docs_df = materialize(stage(spark, docs_df, data_dir()))
        assert docs_df.dtypes == input_dtypes
        stage_outputs.append(records(docs_df))
        assert {(row["size"], row["contaminated"]) for row in stage_outputs[-1]} == {
            ("mine", "mine")
        }
        assert all(row["n_chars"] == len(row["text"]) for row in stage_outputs[-1])

    identified, deduplicated, decontaminated, mixed = (
        Counter(row["doc_id"] for row in output) for output in stage_outputs
    )
    assert set(Counter(row[0] for row in rows) - identified) == {100, 200, 201, 202}
    assert identified - deduplicated == {0: 1, 101: 1, 102: 1}
    assert set(deduplicated - decontaminated) == {103}
    assert [row["text"] for row in stage_outputs[2] if row["doc_id"] == 104] == [
        f"{generate_text(104, 3000)} "
    ]
    assert mixed.keys() <= decontaminated.keys() and 1 < max(mixed.values()) <= 4

    packed_df = corpus_pipeline.pack_token_ids(spark, docs_df, data_dir())
    segments = packed_df.select(
        F.inline(F.arrays_zip("doc_ids", "doc_offsets"))
    ).collect()
    assert Counter(doc_id for doc_id, offset in segments if offset == 0) == mixed


@pytest.mark.parametrize(
    ("stage", "ids"),
    [
        (corpus_pipeline.keep_known_languages, [3]),
        (corpus_pipeline.keep_one_of_each_group, [0, 1, 2, 3]),
        (corpus_pipeline.remove_benchmark_text, [0, 1, 2, 3]),
        (corpus_pipeline.mix_sources, [3]),
        (corpus_pipeline.pack_token_ids, [0, 1, 2, 3]),
    ],
)
def test_each_stage_handles_null_and_empty_texts(spark, stage, ids):
    docs_df = documents(spark, enumerate([None, "", " ", generate_text(1, 64)]))
    rows = records(stage(spark, docs_df, data_dir()))
    assert (
        sorted(
            {doc_id for row in rows for doc_id in row.get("doc_ids") or [row["doc_id"]]}
        )
        == ids
    )


def test_runs_end_to_end_on_sample_corpus(spark):
    assert (
        corpus_pipeline.run(spark, data_dir("sf0.001"))
        .agg(F.avg("n_tokens"))
        .first()[0]
        > 1900
    )


def test_handles_empty_corpus(spark):
    docs_df = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, data_dir()))
    assert docs_df.collect() == []
