"""Test tokenization, best-fit packing and the round trip through packed Parquet files."""

import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelftrack.llm import queries
from shelftrack.llm.packing import (
    as_matrix,
    pack_best_fit,
    pack_documents,
    write_sequences,
)
from shelftrack.llm.texts import Texts
from shelftrack.llm.tokenizer import Tokenizer
from tests.llm.support import (
    documents,
    generate_text,
    sample_documents,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import data_dir

TEXT_FRAGMENTS = [
    "a",
    "é",
    "'s",
    " ",
    " ",
    "\n",
    " ",
    " ",
    "\x1c",
    "1",
    "|",
    "| |",
    "漢",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.load()


def unpack_segments(table: pa.Table, seq_len: int, end_id: int) -> list[tuple]:
    """Validate each packed row's layout and return (doc_id, offset, token_ids) per segment."""
    ids, positions = (
        as_matrix(table[name], seq_len) for name in ("input_ids", "position_ids")
    )
    segments = []
    for i, row in enumerate(
        table.drop_columns(["input_ids", "position_ids"]).to_pylist()
    ):
        bounds = row["cu_seqlens"]
        n_tokens = row["n_tokens"]
        assert (bounds[0], bounds[-1], len(bounds)) == (
            0,
            n_tokens,
            len(row["doc_ids"]) + 1,
        )
        assert (ids[i, n_tokens:] == end_id).all() and not positions[i, n_tokens:].any()
        for *segment_key, start, end in zip(
            row["doc_ids"], row["doc_offsets"], bounds, bounds[1:]
        ):
            assert positions[i, start:end].tolist() == list(range(end - start))
            segments.append((*segment_key, tuple(ids[i, start:end].tolist())))
    return segments


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=5
    )
)
def test_per_word_encoding_matches_whole_text_encoding(tokenizer, texts):
    ids, offsets = tokenizer.encode(Texts.of(pa.array(texts, pa.string())))
    expected = [
        [*tokenizer._encoding.encode_ordinary(text), tokenizer.end_id] for text in texts
    ]
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == expected


@pytest.mark.parametrize(
    "letters", ["한국어를배웁니다", "日本語をカナで", "ab", "🙂.", "\n\u3000\x1c"]
)
@pytest.mark.parametrize("between", ["", " ", "。", "\u3000 "])
def test_very_long_texts_match_whole_text_encoding(tokenizer, letters, between):
    rng = random.Random(1)
    text = between.join("".join(rng.choices(letters, k=5)) for _ in range(3500))
    ids, _ = tokenizer.encode(Texts.of(pa.array([text, f"It's {text}'s"])))
    expected = map(tokenizer._encoding.encode_ordinary, [text, f"It's {text}'s"])
    assert ids.tolist() == [
        token_id
        for token_ids in expected
        for token_id in (*token_ids, tokenizer.end_id)
    ]


def test_missing_tokenizer_dir_raises_descriptive_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        Tokenizer.load()


def test_shard_packing_matches_best_fit_decreasing(spark, tokenizer):
    rows = [(seed, generate_text(seed, 1 + seed % 17)) for seed in range(90)]
    sizes = [len(tokenizer._encoding.encode_ordinary(text)) + 1 for _, text in rows]
    bin_loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in bin_loads if load + size <= 100), default=0)
        if best_load:
            bin_loads.remove(best_load)
        bin_loads.append(best_load + size)
    packed_df = pack_documents(documents(spark, rows), tokenizer, 100)
    assert sorted(row.n_tokens for row in packed_df.collect()) == sorted(bin_loads)


def test_shards_separate_repeated_documents_and_preserve_mix_ratio(spark, tokenizer):
    single_rows, repeated_rows = (
        [(i, generate_text(i, 5)) for i in id_range]
        for id_range in (range(3000), range(-1000, 0))
    )
    docs_df = with_conflicting_columns(
        documents(spark, single_rows + 3 * repeated_rows), "use"
    )
    doc_ids_by_shard = defaultdict(list)
    for row in pack_documents(
        docs_df, tokenizer, 64, shard_bytes=40_000, epochs=3
    ).collect():
        doc_ids_by_shard[row.shard] += row.doc_ids
    assert (
        len(doc_ids_by_shard) > 3 and sum(map(len, doc_ids_by_shard.values())) == 6000
    )
    for ids in doc_ids_by_shard.values():
        assert len(set(ids)) == len(ids) and 0.45 < np.mean(np.less(ids, 0)) < 0.55


@given(st.lists(st.integers(1, 16), max_size=60))
def test_best_fit_selects_smallest_sufficient_capacity(sizes):
    remaining = []
    for size, sequence in zip(sizes, pack_best_fit(sizes, 16)):
        if candidates := [capacity for capacity in remaining if capacity >= size]:
            assert remaining[sequence] == min(candidates)
        else:
            assert sequence == len(remaining)
            remaining.append(16)
        remaining[sequence] -= size


def test_edge_cases_round_trip_through_parquet(spark, tokenizer, tmp_path):
    rows = with_edge_case_rows(
        [generate_text(seed, seed) for seed in range(1, 70)] + ["漢" * 9000]
    )
    docs_df = with_conflicting_columns(documents(spark, rows), "shard", "input_ids")
    write_sequences(
        pack_documents(docs_df, tokenizer, 64, shard_bytes=50_000),
        str(tmp_path / "out"),
    )
    expected = []
    for doc_id, text in rows:
        ids, _ = tokenizer.encode(Texts.of(pa.array([text], pa.string())))
        assert tokenizer.decode(ids) == (text or "")
        for offset in range(0, len(ids), 64):
            expected.append((doc_id, offset, tuple(ids[offset : offset + 64].tolist())))
    actual = unpack_segments(pq.read_table(tmp_path / "out"), 64, tokenizer.end_id)
    assert Counter(actual) == Counter(expected)


def test_packing_does_not_depend_on_partitioning(spark, tokenizer):
    docs_df = documents(spark, [(seed, generate_text(seed, 9)) for seed in range(80)])
    packed_dfs = [
        pack_documents(df, tokenizer, 64, 2000)
        for df in (docs_df, docs_df.repartition(5))
    ]
    assert sorted(packed_dfs[0].collect()) == sorted(packed_dfs[1].collect())
    assert pack_documents(documents(spark, []), tokenizer).collect() == []


def test_query_packs_sample_corpus_losslessly_with_high_utilization(spark, tokenizer):
    table = queries.packed_sequences(spark, data_dir()).toArrow()
    tokens_by_doc = defaultdict(list)
    for doc_id, _, segment in sorted(unpack_segments(table, 2048, tokenizer.end_id)):
        tokens_by_doc[doc_id] += segment
    texts = {
        doc_id: tokenizer.decode(np.array(ids)) for doc_id, ids in tokens_by_doc.items()
    }
    assert texts == dict(sample_documents("sf0.01"))
    assert table["n_tokens"].to_numpy().mean() > 0.97 * 2048
