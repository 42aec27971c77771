"""A Bloom filter over word windows (n-grams) that filters out most texts with no matching window.

Each window sets a few bits in one 64-bit cell (Putze et al., 2007), so a lookup takes one memory
access. There are no false negatives; the false positive rate grows as the filter fills up.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.llm import arrays
from shelftrack.llm.columns import make_text_udf, with_struct_fields
from shelftrack.llm.texts import Texts

_BITS_PER_WINDOW = 8
_WINDOW_HASHES_SCHEMA = (
    "width int, marks array<struct<hash:bigint,cell:int,bits:bigint>>"
)


@dataclass(frozen=True)
class WindowBloomFilter:
    """A blocked Bloom filter, with the word byte class and window widths used to build it."""

    letters: bytes
    widths: frozenset[int]
    cells: np.ndarray

    def suspects(self, text_column: str) -> Column:
        """Return a text's distinct window hashes that pass the filter, with any false positives."""
        return make_text_udf(self._read, "hashes array<bigint>")(text_column)["hashes"]

    def _read(self, column: pa.Array) -> dict:
        tokens, offsets = _hash_tokens(column, self.letters)
        text_ids = arrays.offsets_to_segment_ids(offsets)
        matches = [np.zeros((0, 2), np.int64)]
        for width, hashes in _iter_window_hashes(tokens, max(self.widths, default=0)):
            if width in self.widths:
                cells, masks = _get_bloom_positions(hashes, len(self.cells))
                starts = np.flatnonzero((self.cells[cells] & masks) == masks)
                matches.append(
                    np.column_stack([text_ids[starts], hashes[starts].view(np.int64)])
                )
        matched_text_ids, hashes = np.unique(np.concatenate(matches), axis=0).T
        match_offsets = np.searchsorted(matched_text_ids, np.arange(len(offsets)))
        return {"hashes": pa.ListArray.from_arrays(match_offsets, hashes)}


def extract_windows(
    df: DataFrame, window_size: int, word_bytes: bytes, n_cells: int
) -> DataFrame:
    """Explode ``text`` into one row per sliding window of ``window_size`` words.

    A shorter text forms a single window. The ``text`` column is replaced by the window's ``width``,
    ``hash``, ``cell`` and ``bits``.
    """

    def hash_windows(column: pa.Array) -> dict:
        tokens, offsets = _hash_tokens(column, word_bytes)
        widths = np.minimum(np.diff(offsets), window_size)
        counts = np.diff(offsets) - widths + (widths > 0)
        starts = arrays.concat_ranges(offsets[:-1], counts)
        window_widths = np.repeat(widths, counts)
        window_hashes = np.zeros(len(starts), np.uint64)
        for width, hashes in _iter_window_hashes(tokens, window_size):
            window_hashes[window_widths == width] = hashes[
                starts[window_widths == width]
            ]
        fields = window_hashes.view(np.int64), *_get_bloom_positions(
            window_hashes, n_cells
        )
        windows = pa.StructArray.from_arrays(fields, ["hash", "cell", "bits"])
        windows_by_text = pa.ListArray.from_arrays(
            arrays.sizes_to_offsets(counts), windows
        )
        return {"width": widths, "marks": windows_by_text}

    hashed = with_struct_fields(
        df, make_text_udf(hash_windows, _WINDOW_HASHES_SCHEMA)("text")
    )
    return hashed.select("*", F.inline("marks")).drop("text", "marks")


def build_bloom_filter(
    windows: DataFrame, word_bytes: bytes, n_cells: int
) -> WindowBloomFilter:
    """Build a Bloom filter from ``extract_windows`` output, collecting only aggregated cells."""
    cell_masks = windows.groupBy("cell").agg(F.bit_or("bits")).toArrow()
    cells = np.zeros(n_cells, np.int64)
    cells[cell_masks[0].to_numpy()] = cell_masks[1].to_numpy()
    return WindowBloomFilter(
        word_bytes, frozenset(windows.agg(F.collect_set("width")).first()[0]), cells
    )


def _hash_tokens(column: pa.Array, word_bytes: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of each ASCII-lowercased token, and each text's token offsets."""
    texts = Texts.of(column).lower()
    words = texts.words(word_bytes)
    return texts.hashes(words.starts, words.ends), words.offsets


def _iter_window_hashes(
    tokens: np.ndarray, max_width: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width from 1 to ``max_width`` with the hashes of all windows of that width."""
    hashes = np.zeros(len(tokens) + 1, np.uint64)
    for width in range(1, max_width + 1):
        hashes = arrays.mix64(hashes[:-1] * arrays.GOLDEN_GAMMA + tokens[width - 1 :])
        yield width, hashes


def _get_bloom_positions(
    hashes: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the cell index and bitmask for each window hash."""
    masks = np.zeros_like(hashes)
    for i in range(_BITS_PER_WINDOW):
        masks |= np.uint64(1) << ((hashes >> 6 * i) & 63)
    cells = ((hashes * arrays.GOLDEN_GAMMA) >> 32) * n_cells >> 32
    return cells.astype(np.int32), masks.view(np.int64)
