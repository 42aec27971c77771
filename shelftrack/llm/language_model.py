"""Score texts with an n-gram model of the corpus, implemented as a weighted backoff automaton.

Each history in the training texts is a state, each n-gram is an arc weighted by its
log-probability, and each state has a failure arc to its next shorter history. Smoothing uses
hierarchical Dirichlet priors (MacKay and Peto, 1995):

    P(word | history) = (c(history word) + prior * P(word | shorter history)) / (c(history) + prior)

so a failure arc has weight ``prior / (c(history) + prior)``. The unigram probability of a token is
``(c + 0.5) / (N + 0.5 * (V + 1))``, where the extra type represents all out-of-vocabulary words.

The model is never pruned and stays distributed. Each block of documents fetches the corpus-wide
counts of its own n-grams, and builds only the part of the automaton that its texts can reach. The
n-gram lengths are counted sequentially, so only one length's shuffle is on disk at a time.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.llm import arrays
from shelftrack.llm.blocks import Blocks, sort_block_documents
from shelftrack.llm.columns import arrow_schema, materialize
from shelftrack.llm.counting import (
    KeyCounts,
    merge_corpus_counts,
    get_corpus_totals,
    compute_remote_counts,
)
from shelftrack.llm.texts import Texts
from shelftrack.sources.frames import union_tables

# Near-minimal perplexity on a fold of the sample corpus's training rows, deduplicated or not.
PRIORS = (8000.0, 20.0)

_RESULT_SCHEMA = (
    "doc_id bigint, trained boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
    "unigram_score double, score double"
)

_END_TOKEN = np.uint64(0)
_LANE_TOKENS = 128


class _Ngrams(NamedTuple):
    """The distinct n-grams of one length in a token stream."""

    ends: np.ndarray  # end position of one occurrence of each n-gram
    ranks: np.ndarray  # index of the n-gram ending at each position


class _TokenStream(NamedTuple):
    """A block's texts as one token stream. The end token before a text acts as its start token."""

    tokens: np.ndarray
    offsets: np.ndarray
    trains: np.ndarray  # whether each token belongs to the training set


@dataclass(frozen=True)
class BackoffAutomaton:
    """An automaton with word arcs and one failure arc per state. State 0 accepts every word."""

    words: int
    arcs: arrays.KeyIndex  # keyed by ``state * words + word``
    arc_weights: np.ndarray
    arc_targets: np.ndarray
    failure_weights: np.ndarray
    failure_targets: np.ndarray

    def step(
        self, states: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one word per state, backing off as needed; return the new states and weights."""
        arcs = word_ids.astype(np.int64)
        weights = np.zeros(len(word_ids))
        pending = np.flatnonzero(states)
        states = states[pending]
        while len(pending):
            arc_idx = self.arcs.find(
                states.astype(np.int64) * self.words + word_ids[pending]
            )
            has_arc = arc_idx >= 0
            arcs[pending[has_arc]] = arc_idx[has_arc]
            pending = pending[~has_arc]
            states = states[~has_arc]
            weights[pending] += self.failure_weights[states]
            states = self.failure_targets[states]
            pending = pending[states > 0]
            states = states[states > 0]
        return self.arc_targets[arcs], weights + self.arc_weights[arcs]

    def traverse(self, word_ids: np.ndarray, context_size: int) -> np.ndarray:
        """Return the weight of each word in a single left-to-right pass over the stream.

        A state depends only on the last ``context_size`` words. The stream is therefore split into
        lanes that advance in lockstep, each starting that many words early to warm up its state.
        """
        lane_starts = np.arange(0, len(word_ids), _LANE_TOKENS)
        padded = np.pad(word_ids, (context_size, _LANE_TOKENS), "edge")
        weights = np.empty((context_size + _LANE_TOKENS, len(lane_starts)))
        states = np.zeros(len(lane_starts), np.int64)
        for position in range(len(weights)):
            states, weights[position] = self.step(
                states, padded[lane_starts + position]
            )
        return weights[context_size:].T.ravel()[: len(word_ids)]


def score_texts(
    docs: DataFrame,
    train: Column | bool = True,
    priors: Sequence[float] = PRIORS,
    blocks: Blocks | None = None,
) -> DataFrame:
    """Train an n-gram model on the rows where ``train`` is true, and score every text in full.

    ``priors`` has one weight per n-gram length, starting at two, so the default is a trigram model.
    Each text is tokenized into ASCII-lowercased words followed by one end token.

    Returns one row per input row: ``doc_id``, ``trained``, ``n_tokens``, ``n_known`` (tokens seen
    in training), ``train_tokens``, and the text's log10 probability under the unigram model
    (``unigram_score``) and the full model (``score``). Words and n-grams are identified by 63-bit
    hashes regardless of corpus size. ``train`` must be deterministic.

    A null text is treated as empty, and a null ``train`` as false. Duplicate rows and rows with a
    null id are counted normally. With no training rows, every score is 0. Other columns are
    ignored, and empty input gives an empty result. A very long text is never split across blocks,
    so its task needs about 35 times its size in memory.
    """
    is_train = F.coalesce(F.lit(train), F.lit(False))
    blocks = blocks or Blocks.covering(docs)
    corpus = blocks.split(docs, is_train.cast("int").alias("trains"))
    lengths = range(1, len(priors) + 2)
    schema = arrow_schema(_RESULT_SCHEMA)

    def count_ngrams(length: int) -> DataFrame:
        def count_block_keys(documents: pa.Table) -> KeyCounts:
            return _count_training_keys(
                np.sort(
                    _hash_ngrams_with_train_flag(
                        _build_token_stream(documents), length
                    )[1]
                )
            )[0]

        return materialize(compute_remote_counts(blocks, corpus, count_block_keys))

    # Count the longest n-grams first, so the largest shuffle runs while nothing else is stored.
    counts_by_length = {length: count_ngrams(length) for length in reversed(lengths)}
    n_tokens, vocab_size = get_corpus_totals(counts_by_length[1])

    def score_block(block_docs: pa.Table, remote_counts: pa.Table) -> pa.Table:
        documents = sort_block_documents(block_docs)
        stream = _build_token_stream(documents)
        ngram_levels = []
        counts = []
        for length in lengths:
            ngrams, local_counts = _extract_ngrams(stream, length)
            remote_for_length = remote_counts.filter(
                remote_counts["length"].to_numpy() == length
            )
            ngram_levels.append(ngrams)
            counts.append(merge_corpus_counts(blocks, local_counts, remote_for_length))
        unigram_probs = (counts[0] + 0.5) / (n_tokens + 0.5 * (vocab_size + 1))
        automaton = _build_automaton(
            stream, ngram_levels, counts, unigram_probs, priors
        )
        word_ids = ngram_levels[0].ranks
        columns = {
            "doc_id": documents["doc_id"],
            "trained": documents["trains"].cast(pa.bool_()),
            "n_tokens": np.diff(stream.offsets),
            "n_known": arrays.sum_segments((counts[0] > 0)[word_ids], stream.offsets),
            "train_tokens": np.full(len(documents), n_tokens),
            "unigram_score": arrays.sum_segments(
                np.log10(unigram_probs)[word_ids], stream.offsets
            ),
            "score": arrays.sum_segments(
                automaton.traverse(word_ids, len(priors)), stream.offsets
            ),
        }
        return pa.table(columns, schema)

    remote_counts_df = union_tables(
        *[
            df.withColumn("length", F.lit(length))
            for length, df in counts_by_length.items()
        ]
    )
    return corpus.cogroup(blocks.group(remote_counts_df)).applyInArrow(
        score_block, _RESULT_SCHEMA
    )


def _build_token_stream(documents: pa.Table) -> _TokenStream:
    texts = Texts.of(documents["text"]).lower()
    words = texts.words()
    tokens = np.insert(
        texts.hashes(words.starts, words.ends), words.offsets, _END_TOKEN
    )
    offsets = words.offsets + np.arange(1, len(texts) + 2)
    is_train = np.repeat(documents["trains"].to_numpy() > 0, np.diff(offsets))
    return _TokenStream(tokens, offsets, np.append(False, is_train))


def _hash_ngrams_with_train_flag(
    stream: _TokenStream, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the end positions and hashes of the n-grams of one length.

    The lowest bit of each hash is the training flag. N-grams never cross text boundaries.
    """
    hashes = arrays.mix64(stream.tokens)
    is_valid = np.ones(len(stream.tokens), bool)
    for n in range(2, length + 1):
        hashes = arrays.mix64(
            np.roll(hashes, 1) * arrays.GOLDEN_GAMMA + stream.tokens + n
        )
        is_valid = np.append(False, is_valid[:-1])
        is_valid[stream.offsets[:-1]] = n == 2
    return np.flatnonzero(is_valid), (hashes << 1 | stream.trains)[is_valid]


def _count_training_keys(flagged_hashes: np.ndarray) -> tuple[KeyCounts, np.ndarray]:
    """Return training counts per key and a first-occurrence mask. Input must be in ascending order."""
    keys = flagged_hashes >> 1
    is_first = arrays.changes(keys)
    offsets = np.append(np.flatnonzero(is_first), len(keys))
    return (
        KeyCounts(
            keys[is_first],
            np.diff(arrays.sizes_to_offsets(flagged_hashes & 1)[offsets]),
        ),
        is_first,
    )


def _extract_ngrams(stream: _TokenStream, length: int) -> tuple[_Ngrams, KeyCounts]:
    """Return the distinct n-grams of one length and their counts in the training texts."""
    ends, flagged_hashes = _hash_ngrams_with_train_flag(stream, length)
    sort_idx = arrays.argsort_hashes(flagged_hashes >> 1 << 1)
    ends, (counts, is_first) = ends[sort_idx], _count_training_keys(
        flagged_hashes[sort_idx]
    )
    ranks = np.zeros(len(stream.tokens), np.int32)
    ranks[ends] = np.cumsum(is_first, dtype=np.int32) - 1
    return _Ngrams(ends[is_first].astype(np.int32), ranks), counts


def _build_automaton(
    stream: _TokenStream,
    ngram_levels: list[_Ngrams],
    counts: list[np.ndarray],
    unigram_probs: np.ndarray,
    priors: Sequence[float],
) -> BackoffAutomaton:
    """Build the automaton for a block's n-grams, numbering their states from 1, shortest first."""
    n_words = len(unigram_probs)
    word_ids = ngram_levels[0].ranks
    state_offsets = (
        1 + arrays.sizes_to_offsets([len(count) for count in counts])
    ).tolist()
    arc_offsets = arrays.sizes_to_offsets([n_words, *map(np.count_nonzero, counts[1:])])
    n_arcs = arc_offsets[-1]
    n_states = state_offsets[-2]
    arcs, weights, arc_targets = (
        np.empty(n_arcs, dtype) for dtype in (np.int64, float, np.int32)
    )
    failure_weights, failure_targets = (
        np.zeros(n_states, dtype) for dtype in (float, np.int32)
    )

    probs = unigram_probs
    vocab_ids = np.arange(n_words, dtype=np.int32)
    targets = np.where((counts[0] > 0) & bool(priors), 1 + vocab_ids, 0)
    arcs[:n_words], weights[:n_words], arc_targets[:n_words] = (
        vocab_ids,
        np.log10(probs),
        targets,
    )
    for level, prior in enumerate(priors):
        ends, count = ngram_levels[level + 1].ends, counts[level + 1]
        history = ngram_levels[level].ranks[ends - 1]
        suffix = ngram_levels[level].ranks[ends]
        history_start, ngram_start, ngram_stop = state_offsets[level : level + 3]
        failure_weights[history_start:ngram_start] = np.log10(
            prior / (counts[level] + prior)
        )
        probs = (count + prior * probs[suffix]) / (counts[level][history] + prior)
        targets = targets[suffix]
        if level + 1 < len(priors):
            failure_targets[ngram_start:ngram_stop] = history_start + suffix
            extendable_idx = np.flatnonzero(
                (count > 0) & (stream.tokens[ends] != _END_TOKEN)
            )
            targets[extendable_idx] = ngram_start + extendable_idx

        keys = (history + history_start).astype(np.int64) * n_words + word_ids[ends]
        seen_idx = np.flatnonzero(count)
        arc_slice = slice(*arc_offsets[level + 1 : level + 3])
        arcs[arc_slice], arc_targets[arc_slice] = keys[seen_idx], targets[seen_idx]
        weights[arc_slice] = np.log10(probs[seen_idx])
    index = arrays.KeyIndex(arcs)
    return BackoffAutomaton(
        n_words, index, weights, arc_targets, failure_weights, failure_targets
    )
