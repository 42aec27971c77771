"""Remove substrings that appear in an earlier document, using a depth-limited suffix sort.

Suffixes are sorted on only their first ``length`` bytes, their *window*, with a
most-significant-digit radix sort. The groups still tied at that depth are exactly the duplicate
windows. Equality is always determined by comparing bytes, never hashes.

To distribute the sort, windows are partitioned by *anchor* (a minimizer): the minimum hash over
the window's shorter substrings, which is the same for equal windows. Adjacent windows usually share
an anchor and are shuffled together as a *run*. Anchors are counted first, and runs with a unique
anchor are filtered out before the shuffle because they cannot have duplicates elsewhere.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shelftrack.llm import arrays
from shelftrack.llm.blocks import (
    Blocks,
    bundle_by_block,
    flatten_bundle_columns,
    sort_block_documents,
)
from shelftrack.llm.columns import arrow_schema
from shelftrack.llm.counting import (
    KeyCounts,
    merge_corpus_counts,
    compute_remote_counts,
    truncate_hashes,
)
from shelftrack.llm.texts import Texts

_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, spans array<struct<start:bigint,end:bigint>>, kept binary"
_RUNS_SCHEMA = (
    "block int, doc_id array<bigint>, start array<bigint>, size array<int>, bytes array<binary>, "
    "home array<int>"
)
_SPANS_SCHEMA = "block int, start array<bigint>, size array<int>"

_DIGIT_BYTES = 5
_WINDOWS_PER_RUN = 64
_WINDOWS_PER_SORT = 2**16
_STRIP_SIZE = 2**15
_SPARE_KEY_BITS = 3
# An anchor is a hot key when it has more than one run per this many bytes of a block.
_BYTES_PER_CROWDED_RUN = 256


class _Runs(NamedTuple):
    """Runs of consecutive windows, each with a start offset, window count and anchor."""

    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray

    def pick(self, rows: np.ndarray | slice) -> "_Runs":
        return _Runs(*[column[rows] for column in self])


def remove_duplicate_substrings(
    docs_df: DataFrame, length: int = 50, blocks: Blocks | None = None
) -> DataFrame:
    """Remove every ``length``-byte substring that also appears in a document with a smaller id.

    Returns one row per input row with ``doc_id``, ``n_bytes``, ``spans`` (the maximal removed
    ranges, as UTF-8 byte offsets) and ``kept`` (the remaining bytes, binary because a removal may
    split a character). Substrings are matched on the original input and never span documents.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id,
    are retained. Rows with a null id are excluded from matching and keep their text. Other columns
    are ignored, and empty input returns an empty result. A text is never split across blocks, so
    a very long one requires task memory proportional to its size.
    """
    if length < 1:
        raise ValueError("length must be at least one byte")
    blocks = blocks or Blocks.covering(docs_df)
    hot_key_threshold = max(
        2, blocks.corpus_bytes // blocks.count // _BYTES_PER_CROWDED_RUN
    )
    # Collisions between truncated hashes can only overcount, and do so consistently across blocks.
    key_bits = blocks.corpus_bytes.bit_length() + _SPARE_KEY_BITS
    schema = arrow_schema(_RESULT_SCHEMA)

    def build_and_count_runs(
        documents: pa.Table,
    ) -> tuple[Texts, _Runs, KeyCounts, np.ndarray]:
        texts = Texts.of(documents["text"].filter(documents["doc_id"].is_valid()))
        runs = _build_runs(texts, length)
        keys = truncate_hashes(arrays.mix64(runs.anchors), key_bits)
        unique_indices, key_codes = arrays.distinct(keys)
        return (
            texts,
            runs,
            KeyCounts(keys[unique_indices], np.bincount(key_codes)),
            key_codes,
        )

    def partition_candidate_runs(
        block_key: tuple[pa.Scalar, ...], rows: pa.Table, remote_counts: pa.Table
    ) -> pa.Table:
        documents = sort_block_documents(rows)
        texts, runs, local_counts, key_codes = build_and_count_runs(documents)
        counts = merge_corpus_counts(blocks, local_counts, remote_counts)[key_codes]
        doc_ids = documents["doc_id"].drop_null().to_numpy()
        is_shared = counts > 1
        records, partition_keys = _records(
            texts,
            doc_ids,
            runs.pick(is_shared),
            counts[is_shared] > hot_key_threshold,
            length,
        )
        records = records.append_column("home", pa.repeat(block_key[0], len(records)))
        return bundle_by_block(
            records, arrays.mix64(partition_keys) % np.uint64(blocks.count)
        )

    def find_and_bundle_spans(bundles: pa.Table) -> pa.Table:
        return bundle_by_block(*_find_duplicate_spans(bundles, length))

    def deduplicate_block(rows: pa.Table, span_bundles: pa.Table) -> pa.Table:
        starts, sizes = flatten_bundle_columns(span_bundles, "start", "size")
        return pa.table(
            _remove_spans(sort_block_documents(rows), starts, starts + sizes), schema
        )

    corpus = blocks.split(docs_df)
    counts = blocks.group(
        compute_remote_counts(
            blocks, corpus, lambda documents: build_and_count_runs(documents)[2]
        )
    )
    runs = blocks.group(
        corpus.cogroup(counts).applyInArrow(partition_candidate_runs, _RUNS_SCHEMA)
    )
    spans = blocks.group(runs.applyInArrow(find_and_bundle_spans, _SPANS_SCHEMA))
    return corpus.cogroup(spans).applyInArrow(deduplicate_block, _RESULT_SCHEMA)


def find_duplicate_windows(
    texts: Texts, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Radix-sort suffixes on their first ``depth`` bytes and return those with duplicates.

    Returns their indices in sorted order and a mask marking the start of each duplicate group.
    Each pass splits the groups on the next digit and discards singleton groups.
    """
    uint64_view = texts.eights()
    active = np.arange(len(suffixes))
    is_group_start = active == 0
    digit_bytes = min(_DIGIT_BYTES, (64 - len(suffixes).bit_length()) // 8)
    for offset in range(0, depth, digit_bytes):
        digit_bits = 8 * min(digit_bytes, depth - offset)
        digits = uint64_view[suffixes[active] + offset].byteswap() >> (64 - digit_bits)
        group_ids = np.cumsum(is_group_start)
        needs_split = np.zeros(len(active) + 1, bool)
        needs_split[group_ids[arrays.changes(digits) & ~is_group_start]] = True
        to_sort = np.flatnonzero(needs_split[group_ids])
        keys = group_ids[to_sort].view(np.uint64) << digit_bits | digits[to_sort]
        order = np.argsort(keys)
        active[to_sort], is_group_start[to_sort] = active[
            to_sort[order]
        ], arrays.changes(keys[order])
        has_duplicate = ~(is_group_start & np.roll(is_group_start, -1))
        active = active[has_duplicate]
        is_group_start = is_group_start[has_duplicate]
    return active, is_group_start


def _compute_window_anchors(
    texts: Texts, start: int, end: int, length: int
) -> np.ndarray:
    """Compute the anchor of each window starting in ``[start, end)``."""
    shingle_size = max(min(length, 8), length // 16 * 8)
    n_shingles = length - shingle_size + 1
    packed_bytes = texts.eights()[start : end + max(length - 8, 0)] << 8 * max(
        8 - shingle_size, 0
    )
    hashes = packed_bytes * arrays.GOLDEN_GAMMA
    for offset in range(8, shingle_size, 8):
        hashes = (hashes[:-8] + packed_bytes[offset:]) * arrays.GOLDEN_GAMMA
    n_covered = 1
    while n_covered < n_shingles:
        step = min(n_covered, n_shingles - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered = n_covered + step
    return hashes


def _build_runs(texts: Texts, length: int) -> _Runs:
    """Group the windows of all texts into runs, preserving text order."""
    limit = texts.offsets[-1] - length + 1
    starts = [np.zeros(0, np.int64)]
    anchors = [np.zeros(0, np.uint64)]
    for start in range(0, limit, _STRIP_SIZE):
        end = min(start + _STRIP_SIZE, limit)
        strip_anchors = _compute_window_anchors(texts, start, end, length)
        is_run_start = arrays.changes(strip_anchors)
        is_run_start[
            texts.offsets[slice(*np.searchsorted(texts.offsets, [start, end]))] - start
        ] = True
        starts.append(np.flatnonzero(is_run_start) + start)
        anchors.append(strip_anchors[is_run_start])
    starts = np.concatenate(starts)
    anchors = np.concatenate(anchors)
    text_ends = texts.offsets[np.searchsorted(texts.offsets, starts, "right")]
    ends = np.minimum(np.append(starts[1:], limit), text_ends - length + 1)
    run_counts = np.maximum(ends - starts + _WINDOWS_PER_RUN - 1, 0) // _WINDOWS_PER_RUN
    starts = np.repeat(starts, run_counts) + _WINDOWS_PER_RUN * arrays.concat_ranges(
        0, run_counts
    )
    window_counts = np.minimum(np.repeat(ends, run_counts) - starts, _WINDOWS_PER_RUN)
    return _Runs(starts, window_counts, np.repeat(anchors, run_counts))


def _records(
    texts: Texts, doc_ids: np.ndarray, runs: _Runs, is_hot_key: np.ndarray, length: int
) -> tuple[pa.Table, np.ndarray]:
    """Convert a block's runs to shuffle records and return them with their partition keys.

    Two steps limit skew from frequent passages. A run that also appears in an earlier document of
    the block is a known duplicate and is shuffled without its bytes. A run whose anchor is a hot
    key is split into individual windows, each partitioned by the hash of all its bytes.
    """

    def build_records(runs: _Runs) -> tuple[pa.Table, np.ndarray]:
        sizes = runs.windows + length - 1
        run_doc_ids = doc_ids[np.searchsorted(texts.offsets, runs.starts, "right") - 1]
        contents = pc.dictionary_encode(_gather_spans(texts, runs.starts, sizes))
        codes = contents.indices.to_numpy()
        is_duplicate = (
            run_doc_ids
            > run_doc_ids[arrays.changes(np.maximum.accumulate(codes))][codes]
        )
        columns = {
            "doc_id": run_doc_ids,
            "start": runs.starts,
            "size": np.where(is_duplicate, sizes, 0).astype(np.int32),
            "bytes": contents.dictionary.take(pa.array(codes, mask=is_duplicate)).cast(
                pa.binary()
            ),
        }
        return pa.table(columns), np.where(
            is_duplicate, run_doc_ids.view(np.uint64), runs.anchors
        )

    records, partition_keys = build_records(runs)
    needs_split = is_hot_key & (records["size"].to_numpy() == 0)
    if not needs_split.any():
        return records, partition_keys
    starts = arrays.concat_ranges(runs.starts[needs_split], runs.windows[needs_split])
    windows = _Runs(starts, np.ones_like(starts), texts.hashes(starts, starts + length))
    window_records, window_keys = build_records(windows)
    records = pa.concat_tables(
        [records.filter(~needs_split), window_records]
    ).combine_chunks()
    return records, np.concatenate([partition_keys[~needs_split], window_keys])


def _gather_spans(texts: Texts, starts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Copy short, possibly overlapping spans into a binary array."""
    width = sizes.max(initial=1)
    windows = np.lib.stride_tricks.sliding_window_view(
        np.pad(texts.as_bytes(), (0, width)), width
    )
    length_masks = np.arange(width) < np.arange(width + 1)[:, None]
    offsets = arrays.sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    for batch in arrays.slice_by_budget(sizes, 8 * _STRIP_SIZE):
        data[offsets[batch.start] : offsets[batch.stop]] = windows[starts[batch]][
            length_masks[sizes[batch]]
        ]
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)


def _compute_anchors_at(texts: Texts, starts: np.ndarray, length: int) -> np.ndarray:
    """Compute the anchors of the windows at ``starts``, which must be sorted ascending."""
    anchors = np.empty(len(starts), np.uint64)
    for batch in arrays.slice_by_budget(
        np.diff(starts, append=texts.offsets[-1]), _STRIP_SIZE
    ):
        offsets = starts[batch]
        anchors[batch] = _compute_window_anchors(
            texts, offsets[0], offsets[-1] + 1, length
        )[offsets - offsets[0]]
    return anchors


def _find_duplicate_spans(
    bundles: pa.Table, length: int
) -> tuple[pa.Table, np.ndarray]:
    """Return the spans of bundled runs found in an earlier document, with their source blocks."""
    texts = Texts.of(pc.list_flatten(bundles["bytes"]))
    doc_ids, source_blocks, starts, sizes = flatten_bundle_columns(
        bundles, "doc_id", "home", "start", "size"
    )
    known_duplicates = np.flatnonzero(sizes)
    candidates = np.flatnonzero(sizes == 0)
    span_batches = [
        (known_duplicates, starts[known_duplicates], sizes[known_duplicates])
    ]

    anchors = _compute_anchors_at(texts, texts.offsets[candidates], length)
    order = np.argsort(anchors)
    sorted_runs = candidates[order]
    boundaries = np.append(
        np.flatnonzero(arrays.changes(anchors[order])), len(sorted_runs)
    )
    window_counts = np.diff(texts.offsets) - length + 1

    for batch in arrays.slice_by_budget(
        arrays.sum_segments(window_counts[sorted_runs], boundaries), _WINDOWS_PER_SORT
    ):
        batch_runs = sorted_runs[boundaries[batch.start] : boundaries[batch.stop]]
        suffixes = arrays.concat_ranges(
            texts.offsets[batch_runs], window_counts[batch_runs]
        )
        duplicates, is_group_start = find_duplicate_windows(texts, suffixes, length)
        window_to_run = np.repeat(batch_runs, window_counts[batch_runs])
        window_doc_ids = doc_ids[window_to_run[duplicates]]
        min_doc_ids = np.minimum.reduceat(
            window_doc_ids, np.flatnonzero(is_group_start)
        )[np.cumsum(is_group_start) - 1]
        to_remove = np.sort(duplicates[window_doc_ids > min_doc_ids])
        first_indices = np.flatnonzero(
            arrays.changes(
                to_remove - np.arange(len(to_remove)), window_to_run[to_remove]
            )
        )
        span_runs = window_to_run[to_remove[first_indices]]
        span_starts = (
            starts[span_runs]
            + suffixes[to_remove[first_indices]]
            - texts.offsets[span_runs]
        )
        span_batches.append(
            (
                span_runs,
                span_starts,
                np.diff(first_indices, append=len(to_remove)) + length - 1,
            )
        )

    span_runs, span_starts, span_sizes = map(np.concatenate, zip(*span_batches))
    order = np.argsort(span_starts)
    spans = pa.table(
        {"start": span_starts[order], "size": span_sizes[order].astype(np.int32)}
    )
    return spans, source_blocks[span_runs[order]]


def _remove_spans(documents: pa.Table, starts: np.ndarray, ends: np.ndarray) -> dict:
    """Remove the given byte spans from a block and return its output columns."""
    texts = Texts.of(documents["text"])
    # Pad each text by one position so that spans in adjacent texts are not merged.
    padded_offsets = texts.offsets + np.arange(len(texts) + 1)
    text_indices = np.searchsorted(texts.offsets, starts, "right") - 1
    starts, ends = arrays.merge_spans(starts + text_indices, ends + text_indices)
    span_offsets = np.searchsorted(starts, padded_offsets)
    text_indices = arrays.offsets_to_segment_ids(span_offsets)

    boundaries = np.column_stack([starts - text_indices, ends - text_indices]).ravel()
    segment_sizes = np.diff(boundaries, prepend=0, append=texts.offsets[-1])
    retained_bytes = texts.as_bytes()[
        np.repeat(np.arange(len(segment_sizes)) % 2 == 0, segment_sizes)
    ]
    sizes = np.diff(texts.offsets)
    retained_offsets = arrays.sizes_to_offsets(
        sizes - arrays.sum_segments(ends - starts, span_offsets)
    )
    spans = [starts - padded_offsets[text_indices], ends - padded_offsets[text_indices]]
    return {
        "doc_id": documents["doc_id"],
        "n_bytes": sizes,
        "spans": pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
        ),
        "kept": Texts(retained_bytes.tobytes(), retained_offsets).cut(retained_offsets),
    }
