"""Blockwise sparse binary matrix multiplication and union-find over the resulting edges."""

import numpy as np
import pyarrow as pa

from shelftrack.llm import arrays

_WORKING_CELLS = 2**21
_DENSE_SPEEDUP = 512


def compute_overlap_counts(left: pa.ListArray, right: pa.ListArray) -> np.ndarray:
    """Compute ``left @ right.T``, where each row is a list of distinct column ids.

    Frequent columns are multiplied as dense strips. The remaining columns are handled sparsely,
    by incrementing the count for each pair of rows that shares them.
    """
    left_rows, right_rows = (
        side.value_parent_indices().to_numpy() for side in (left, right)
    )
    column_ids = np.concatenate([side.flatten().to_numpy() for side in (left, right)])
    unique_indices, column_codes = arrays.distinct(column_ids)
    left_columns = column_codes[: len(left_rows)]
    right_columns = column_codes[len(left_rows) :]
    right_counts = np.bincount(right_columns, minlength=len(unique_indices))
    pair_counts = (
        np.bincount(left_columns, minlength=len(unique_indices)) * right_counts
    )
    overlaps = np.zeros((len(left), len(right)), np.int64)

    is_dense = pair_counts * _DENSE_SPEEDUP >= overlaps.size
    dense_positions = np.where(is_dense, np.cumsum(is_dense) - 1, -1)
    n_dense = np.count_nonzero(is_dense)
    width = max(1, min(n_dense, _WORKING_CELLS // max(overlaps.shape)))
    for offset in range(0, n_dense, width):
        left_strip = _build_dense_strip(
            len(left), width, left_rows, dense_positions[left_columns] - offset
        )
        right_strip = _build_dense_strip(
            len(right), width, right_rows, dense_positions[right_columns] - offset
        )
        overlaps += (left_strip @ right_strip.T).astype(np.int64)

    sparse_indices = np.flatnonzero((~is_dense & (pair_counts > 0))[left_columns])
    if len(sparse_indices):
        postings = right_rows[np.argsort(right_columns)]
        posting_offsets = arrays.sizes_to_offsets(right_counts)
        rows = left_rows[sparse_indices]
        columns = left_columns[sparse_indices]
        for batch in arrays.slice_by_budget(right_counts[columns], _WORKING_CELLS):
            match_counts = right_counts[columns[batch]]
            matched_rows = postings[
                arrays.concat_ranges(posting_offsets[columns[batch]], match_counts)
            ]
            np.add.at(
                overlaps.ravel(),
                np.repeat(rows[batch], match_counts) * len(right) + matched_rows,
                1,
            )
    return overlaps


def _build_dense_strip(
    height: int, width: int, rows: np.ndarray, columns: np.ndarray
) -> np.ndarray:
    in_bounds = (columns >= 0) & (columns < width)
    strip = np.zeros((height, width), np.float32)
    strip[rows[in_bounds], columns[in_bounds]] = 1
    return strip


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges into ``roots`` in place, mapping each row to the lowest row in its component."""
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]
