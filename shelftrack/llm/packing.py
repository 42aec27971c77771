"""Pack tokenized documents into fixed-length training sequences using best-fit decreasing.

A document is split only if it exceeds the sequence length. Segments are then assigned, longest
first, to the sequence with the smallest remaining capacity that fits them (Ding et al., 2024).
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.llm import arrays
from shelftrack.llm.blocks import Blocks, sort_block_documents
from shelftrack.llm.columns import arrow_schema
from shelftrack.llm.texts import Texts
from shelftrack.llm.tokenizer import Tokenizer

SEQUENCES_SCHEMA = (
    "shard int, sequence int, n_tokens int, input_ids binary, position_ids binary, "
    "cu_seqlens array<int>, doc_ids array<bigint>, doc_offsets array<bigint>"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: Tokenizer,
    length: int = 2048,
    shard_bytes: int = 6 * 2**20,
    seed: int = 0,
    epochs: int = 1,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``length`` tokens without truncation.

    Documents are assigned by seed to shards of about ``shard_bytes`` of text, and each shard is
    packed by one task. Each output row is one ``sequence`` of a ``shard``:

    - ``input_ids``: ``length`` token ids, padded with the end token after the first ``n_tokens``.
      Stored as little-endian uint16, or uint32 for larger vocabularies.
    - ``position_ids``: stored similarly. Positions restart at 0 per segment and are 0 for padding.
    - ``cu_seqlens``: cumulative segment lengths, starting with 0.
    - ``doc_ids``, ``doc_offsets``: each segment's document id and token offset in that document.

    Every document ends with the end token, so null or empty text yields only that token. Duplicate
    rows are packed once per occurrence, and null ids stay null. Segments of equal length are
    assigned in id order. Other columns are ignored, and empty input returns an empty result. A very
    long text stays in one shard, whose task needs memory proportional to the text's size.

    For a mix with repeated rows, pass its number of ``epochs``. Copies of a row are then assigned
    to shards round-robin, so up to ``epochs`` copies never share a shard. This adds one shuffle.
    """
    if length < 1:
        raise ValueError("length must be at least one token")
    schema = arrow_schema(SEQUENCES_SCHEMA)

    def pack_group(shard_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        sorted_docs = sort_block_documents(table)
        doc_ids = sorted_docs["doc_id"].combine_chunks()
        texts = Texts.of(sorted_docs["text"])
        del sorted_docs
        packed = _pack_shard(
            doc_ids, *tokenizer.encode(texts), length, tokenizer.end_id
        )
        return pa.table(
            {"shard": pa.repeat(shard_key[0], len(packed["sequence"])), **packed},
            schema,
        )

    shards = Blocks.covering(docs, shard_bytes)
    copy_index = 0
    if epochs > 1:
        shards = replace(shards, count=max(shards.count, epochs))
        copy_index = F.col("use")
        doc_counts = docs.groupBy("doc_id", "text").count()
        docs = doc_counts.withColumn("use", F.explode(F.sequence(F.lit(1), "count")))
    return shards.split(docs, seed=seed, shift=copy_index).applyInArrow(
        pack_group, SEQUENCES_SCHEMA
    )


def write_sequences(sequences: DataFrame, path: str) -> DataFrame:
    """Write packed sequences to a new directory, one Parquet file per shard, and read them back."""
    sequences.write.parquet(path)
    return sequences.sparkSession.read.schema(SEQUENCES_SCHEMA).parquet(path)


def as_matrix(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    """Decode an ``input_ids`` or ``position_ids`` column into a matrix for a data loader."""
    data = Texts.of(column).as_bytes()
    itemsize = len(data) // (len(column) * length) if len(column) else 2
    return data.view(f"<u{itemsize}").reshape(len(column), length)


class FreeCapacityTree:
    """Segment tree that indexes partially filled sequences by remaining capacity.

    Each node stores the maximum capacity available in its range, so lookups take logarithmic time.
    """

    def __init__(self, capacity: int):
        self.leaves = 1 << capacity.bit_length()
        self.largest = [0] * (2 * self.leaves)
        self.sequences: dict[int, list[int]] = {}

    def put(self, sequence_id: int, free_capacity: int) -> None:
        """Add a sequence with the given remaining capacity."""
        self.sequences.setdefault(free_capacity, []).append(sequence_id)
        self._set(free_capacity, free_capacity)

    def take(self, size: int) -> tuple[int, int] | None:
        """Pop the best-fit sequence for ``size`` as (id, free capacity), or None if none fits."""
        if self.largest[1] < size:
            return None
        node = 1
        while node < self.leaves:
            node = 2 * node + (self.largest[2 * node] < size)
        free_capacity = node - self.leaves
        sequence_id = self.sequences[free_capacity].pop()
        if not self.sequences[free_capacity]:
            self._set(free_capacity, 0)
        return sequence_id, free_capacity

    def _set(self, free_capacity: int, value: int) -> None:
        node = self.leaves + free_capacity
        while node and self.largest[node] != value:
            self.largest[node] = value
            node, value = node // 2, max(value, self.largest[node ^ 1])


def pack_best_fit(sizes: Sequence[int], capacity: int) -> list[int]:
    """Pack positive sizes by best fit in input order and return the sequence id of each."""
    capacity_tree = FreeCapacityTree(capacity)
    assignments = []
    num_sequences = 0
    for size in sizes:
        sequence_id, free_capacity = capacity_tree.take(size) or (
            num_sequences,
            capacity,
        )
        num_sequences = max(num_sequences, sequence_id + 1)
        assignments.append(sequence_id)
        if free_capacity > size:
            capacity_tree.put(sequence_id, free_capacity - size)
    return assignments


def _pack_shard(
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    length: int,
    pad_id: int,
) -> dict:
    """Pack one shard's tokens into sequences and return the output columns by name."""
    segment_counts = -(-np.diff(offsets) // length)
    doc_indices = np.repeat(np.arange(len(segment_counts)), segment_counts)
    doc_offsets = length * arrays.concat_ranges(0, segment_counts)
    sizes = np.minimum(np.diff(offsets)[doc_indices] - doc_offsets, length)

    longest_first = np.argsort(-sizes, kind="stable")
    assignments = np.array(pack_best_fit(sizes[longest_first].tolist(), length))
    order = longest_first[np.argsort(assignments, kind="stable")]
    doc_indices = doc_indices[order]
    doc_offsets = doc_offsets[order]
    sizes = sizes[order]
    row_offsets = arrays.sizes_to_offsets(np.bincount(assignments))
    row_indices = arrays.offsets_to_segment_ids(row_offsets)
    token_counts = arrays.sum_segments(sizes, row_offsets)
    ends = np.cumsum(sizes) - arrays.sizes_to_offsets(token_counts)[row_indices]

    input_ids = np.full((len(token_counts), length), pad_id, token_ids.dtype)
    position_range = np.arange(length, dtype="<u2" if length <= 2**16 else "<u4")
    position_ids = np.zeros_like(input_ids, position_range.dtype)
    for row, end, size, token_start in zip(
        row_indices, ends, sizes, offsets[doc_indices] + doc_offsets
    ):
        input_ids[row, end - size : end] = token_ids[token_start : token_start + size]
        position_ids[row, end - size : end] = position_range[:size]

    cu_seqlens_offsets = row_offsets + np.arange(len(row_offsets))
    return {
        "sequence": np.arange(len(token_counts)),
        "n_tokens": token_counts,
        "input_ids": _as_binary(input_ids),
        "position_ids": _as_binary(position_ids),
        "cu_seqlens": pa.ListArray.from_arrays(
            cu_seqlens_offsets, np.insert(ends, row_offsets[:-1], 0)
        ),
        "doc_ids": pa.ListArray.from_arrays(row_offsets, doc_ids.take(doc_indices)),
        "doc_offsets": pa.ListArray.from_arrays(row_offsets, doc_offsets),
    }


def _as_binary(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1) * matrix[0].nbytes
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(matrix)]
    return pa.Array.from_buffers(pa.large_binary(), len(matrix), buffers)
