"""Tests for tokenization, span merging and block shuffles."""

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelftrack.llm import arrays
from shelftrack.llm.blocks import Blocks, bundle_by_block, sort_block_documents
from shelftrack.llm.counting import (
    KeyCounts,
    merge_corpus_counts,
    get_corpus_totals,
    compute_remote_counts,
)
from shelftrack.llm.texts import Texts
from tests.llm import brute_force
from tests.llm.support import documents
from tests.support import collect_sorted_tuples

TEXTS = st.lists(st.none() | st.text("ab é\n\x00🙂", max_size=40), max_size=8)


@given(TEXTS, st.integers(0, 2))
def test_words_match_regex_and_hash_consistently(values, offset):
    texts = Texts.of(pa.array(values, pa.string())[offset:])
    words = texts.words()
    tokens = texts.spans(words.starts, words.ends).cast(pa.string()).to_pylist()
    tokens_by_text = [
        tokens[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert tokens_by_text == [
        brute_force.WORD_PATTERN.findall(text or "") for text in values[offset:]
    ]
    hashes = texts.hashes(words.starts, words.ends).tolist()
    assert len(set(zip(tokens, hashes))) == len(set(tokens)) == len(set(hashes))


@given(st.lists(st.tuples(st.integers(0, 40), st.integers(1, 6))))
def test_merged_spans_are_maximal(spans):
    starts, sizes = np.array(spans, np.int64).reshape(-1, 2).T
    merged_starts, merged_ends = arrays.merge_spans(starts, starts + sizes)
    assert arrays.concat_ranges(
        merged_starts, merged_ends - merged_starts
    ).tolist() == sorted({*arrays.concat_ranges(starts, sizes)})
    assert (merged_starts[1:] > merged_ends[:-1]).all()


@given(st.lists(st.integers(0, 9) | st.integers(0, 2**64 - 1)))
def test_argsort_hashes_is_stable(values):
    expected = sorted(range(len(values)), key=values.__getitem__)
    assert arrays.argsort_hashes(np.array(values, np.uint64)).tolist() == expected


@given(
    st.lists(st.integers(-(2**63), 2**63 - 1), unique=True),
    st.lists(st.integers(-99, 99)),
)
def test_key_index_finds_only_indexed_keys(keys, probe_keys):
    positions = arrays.KeyIndex(np.array(keys, np.int64)).find(
        np.array(keys + probe_keys, np.int64)
    )
    assert positions.tolist() == [
        keys.index(key) if key in keys else -1 for key in keys + probe_keys
    ]


@given(st.lists(st.tuples(st.integers(0, 70_000), st.integers(-9, 9))))
def test_bundle_by_block_preserves_record_order(records):
    blocks, values = np.array(records, np.int64).reshape(-1, 2).T
    expected = [
        {
            "block": block,
            "value": [
                value for record_block, value in records if record_block == block
            ],
        }
        for block in sorted(set(blocks))
    ]
    assert bundle_by_block(pa.table({"value": values}), blocks).to_pylist() == expected


def test_duplicates_are_distributed_evenly_regardless_of_task_count(spark, monkeypatch):
    docs = documents(
        spark, [(doc_id, "one text") for doc_id in range(1100)]
    ).repartition(4)

    def list_block_documents(
        block_key: tuple[pa.Scalar, ...], block_docs: pa.Table
    ) -> pa.Table:
        ids = sort_block_documents(block_docs)["doc_id"]
        return pa.table({"doc_id": ids, "block": pa.repeat(block_key[0], len(ids))})

    def collect_assignments() -> list[tuple]:
        return collect_sorted_tuples(
            Blocks(11, 1)
            .split(docs)
            .applyInArrow(list_block_documents, "doc_id long, block int")
        )

    assignments = collect_assignments()
    monkeypatch.setattr("shelftrack.llm.blocks._MANY_TASKS", 4)
    assert assignments == collect_assignments()
    assert [doc_id for doc_id, _ in assignments] == list(range(1100))
    assert max(Counter(block for _, block in assignments).values()) < 140


@pytest.mark.parametrize("count", [1, 7, 300])
def test_corpus_counts_match_brute_force(spark, monkeypatch, count):
    monkeypatch.setattr("shelftrack.llm.blocks._MANY_TASKS", 4)
    rng = random.Random(count)
    key_pool = [
        0,
        1,
        2**32,
        2**63,
        2**64 - 1,
        *[rng.getrandbits(64) for _ in range(200)],
    ]
    keys_by_doc = [rng.choices(key_pool, k=doc_id % 9) for doc_id in range(120)]
    docs = documents(
        spark,
        [(doc_id, " ".join(map(str, keys))) for doc_id, keys in enumerate(keys_by_doc)],
    )
    blocks = Blocks(count, 1)

    def count_keys(block_docs: pa.Table) -> KeyCounts:
        counts = Counter(
            int(word)
            for text in block_docs["text"].to_pylist()
            for word in text.split()
        )
        return KeyCounts(
            np.array([*counts], np.uint64), np.array([*counts.values()], np.int64)
        )

    def compute_key_totals(block_docs: pa.Table, remote_counts: pa.Table) -> pa.Table:
        local_counts = count_keys(sort_block_documents(block_docs))
        totals = merge_corpus_counts(blocks, local_counts, remote_counts)
        return pa.table({"key": local_counts.keys.view(np.int64), "total": totals})

    corpus = blocks.split(docs)
    remote_counts = compute_remote_counts(blocks, corpus, count_keys)
    expected = Counter(sum(keys_by_doc, []))
    cogrouped = corpus.cogroup(blocks.group(remote_counts))
    actual = collect_sorted_tuples(
        cogrouped.applyInArrow(compute_key_totals, "key long, total long")
    )
    assert {(key % 2**64, total) for key, total in actual} == set(expected.items())
    assert get_corpus_totals(remote_counts) == (expected.total(), len(expected))
