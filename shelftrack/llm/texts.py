"""Text batches stored as contiguous UTF-8 buffers for vectorised word splitting and hashing."""

import re
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from shelftrack.llm.arrays import GOLDEN_GAMMA, sizes_to_offsets, concat_ranges, mix64

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_LOW_BYTE_MASKS = np.array([2 ** (8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def byte_class(pattern: str) -> bytes:
    """Build a translation table that maps bytes matching ``pattern`` to 1 and all others to 0."""
    return bytes(
        bool(re.fullmatch(pattern.encode(), bytes([byte]))) for byte in range(256)
    )


_WORD_BYTES = byte_class(WORD_PATTERN)


class WordSpans(NamedTuple):
    """Byte spans of words. The slice ``offsets[i]:offsets[i + 1]`` selects those in text ``i``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class Texts:
    """Concatenated texts, padded with eight zero bytes so a 64-bit read is safe at any offset."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> "Texts":
        """Create a batch from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data_view = memoryview(data or b"")[offsets[0] : offsets[-1]]
        return cls(b"".join([data_view, bytes(8)]), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def lower(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def as_bytes(self) -> np.ndarray:
        """Return a uint8 view of the buffer, excluding padding."""
        return np.frombuffer(self.data, np.uint8, self.offsets[-1])

    def eights(self) -> np.ndarray:
        """Return a view of the little-endian uint64 starting at each byte offset."""
        return np.ndarray(self.offsets[-1] + 1, "<u8", self.data, strides=(1,))

    def words(
        self, word_table: bytes = _WORD_BYTES, symbol_table: bytes | None = None
    ) -> WordSpans:
        """Split texts into maximal runs of ``word_table`` bytes and single ``symbol_table`` bytes."""
        size = self.offsets[-1]
        in_word = np.frombuffer(self.data.translate(word_table), bool, size)
        continues_word = np.zeros(size + 1, bool)
        continues_word[1:size] = in_word[:-1] & in_word[1:]
        continues_word[self.offsets] = False
        if symbol_table:
            in_word = in_word | np.frombuffer(
                self.data.translate(symbol_table), bool, size
            )
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return WordSpans(starts, ends, np.searchsorted(starts, self.offsets))

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Compute a 64-bit hash of the full contents of each span."""
        uint64_view, sizes = self.eights(), ends - starts
        hashes = mix64(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        hashes += sizes.astype(np.uint64) * GOLDEN_GAMMA
        long_indices = np.flatnonzero(sizes > 8)
        tail_counts = (sizes[long_indices] - 1) // 8
        tail_offsets = 8 * concat_ranges(1, tail_counts)
        tail_chunks = uint64_view[
            np.repeat(starts[long_indices], tail_counts) + tail_offsets
        ]
        tail_chunks &= _LOW_BYTE_MASKS[
            np.minimum(np.repeat(sizes[long_indices], tail_counts) - tail_offsets, 8)
        ]
        tail_chunks += tail_offsets.astype(np.uint64) * GOLDEN_GAMMA
        hashes[long_indices] += np.add.reduceat(
            mix64(tail_chunks), sizes_to_offsets(tail_counts)[:-1]
        )
        return hashes

    def cut(self, offsets: np.ndarray) -> pa.Array:
        """Return zero-copy slices between consecutive ``offsets``, which must be ascending."""
        buffers = [
            None,
            pa.py_buffer(offsets.astype(np.int64)),
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the bytes of each span. Spans must be ascending and non-overlapping."""
        boundaries = np.append(np.column_stack([starts, ends]), self.offsets[-1])
        return self.cut(boundaries).take(2 * np.arange(len(starts)))
