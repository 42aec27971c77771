"""Nearest-neighbour codebook search in the Walsh-Hadamard domain, using integer arithmetic.

The transform scales every squared distance by the transform length, and concentrates most of a
smooth vector's energy in the leading coefficients. The partial distance over those is a lower bound
that prunes most codebook entries (Lu, Pan and Sun, 2000).
"""

import numpy as np

_WORKING_CELLS = 2**16
_STAGES = 4
# Switch to sparse evaluation once at most one in this many candidate pairs remains.
_SPARSE_THRESHOLD = 6


def transform(rows: np.ndarray) -> np.ndarray:
    """Compute the unnormalised, sequency-ordered Walsh-Hadamard transform of integer rows.

    Rows are zero-padded to a power of two.
    """
    n_rows = len(rows)
    length = 1 << (rows.shape[1] - 1).bit_length()
    spectra = np.zeros((n_rows, length, 1), rows.dtype)
    spectra[:, : rows.shape[1], 0] = rows
    while (n_blocks := spectra.shape[1]) > 1:
        left = spectra[:, 0::2]
        right = spectra[:, 1::2].copy()
        # Odd-sequency Walsh functions end on the opposite sign; negate them to keep sequency order.
        right[:, :, 1::2] *= -1
        merged = np.stack([left + right, left - right], axis=-1)
        spectra = merged.reshape(n_rows, n_blocks // 2, 2 * length // n_blocks)
    return spectra[:, 0]


def nearest_entries(
    parts: np.ndarray, entries: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest entry's index and squared distance for each integer subvector.

    Ties go to the lowest index.
    """
    dtype = _select_int_dtype(parts, entries)
    spectra, codebook = (
        transform(matrix.astype(dtype)).T.copy() for matrix in (parts, entries)
    )
    chunk_size = max(1, _WORKING_CELLS // len(entries))
    results = [
        _find_nearest_entries(spectra[:, i : i + chunk_size], codebook)
        for i in range(0, len(parts), chunk_size)
    ]
    indices, scaled_distances = map(np.concatenate, zip(*results))
    return indices, scaled_distances // len(codebook)


def _select_int_dtype(parts: np.ndarray, entries: np.ndarray) -> type:
    """Return the narrowest integer dtype that holds every scaled distance without overflow."""
    width = parts.shape[1]
    if 8 * (width * int(max(np.abs(parts).max(), np.abs(entries).max()))) ** 2 >= 2**63:
        return object
    # A squared distance is at most twice the sum of the squared norms.
    bound = 2 * sum(
        int((matrix * matrix).sum(axis=1).max()) for matrix in (parts, entries)
    )
    return np.int32 if 2 * width * bound < 2**31 else np.int64


def _find_nearest_entries(
    spectra: np.ndarray, codebook: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return nearest entry indices and scaled distances. Both inputs have one row per coefficient.

    After each stage, the full distance to the best candidate is an upper bound, and entries whose
    partial distance exceeds it are pruned. Dense evaluation is cheaper while many pairs remain.
    """
    (length, n_vectors), n_entries = spectra.shape, codebook.shape[1]
    stages = np.array_split(np.arange(length), min(_STAGES, length))
    distances = np.zeros((n_vectors, n_entries), codebook.dtype)
    buffer = np.empty((n_vectors, n_entries), codebook.dtype)
    while stages:
        for i in stages.pop(0):
            np.subtract(spectra[i, :, None], codebook[i], out=buffer)
            distances += np.square(buffer, out=buffer)
        upper_bounds = np.square(spectra - codebook[:, distances.argmin(axis=1)]).sum(
            axis=0, dtype=codebook.dtype
        )
        is_candidate = distances <= upper_bounds[:, None]
        if _SPARSE_THRESHOLD * np.count_nonzero(is_candidate) <= is_candidate.size:
            break

    pairs = np.flatnonzero(is_candidate)
    (vector_ids, entry_ids), distances = (
        np.divmod(pairs, n_entries),
        distances.ravel()[pairs],
    )
    for stage in stages:
        for i in stage:
            distances += np.square(
                spectra[i].take(vector_ids) - codebook[i].take(entry_ids)
            )
        remaining = np.flatnonzero(distances <= upper_bounds[vector_ids])
        vector_ids = vector_ids[remaining]
        entry_ids = entry_ids[remaining]
        distances = distances[remaining]

    min_distances = np.minimum.reduceat(
        distances, np.searchsorted(vector_ids, np.arange(n_vectors))
    )
    is_nearest = distances == min_distances[vector_ids]
    return (
        entry_ids[is_nearest][
            np.searchsorted(vector_ids[is_nearest], np.arange(n_vectors))
        ],
        min_distances,
    )
