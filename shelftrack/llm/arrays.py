"""Small numpy helpers for work inside tasks."""

from collections.abc import Iterator

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of unsigned 64-bit values in which every bit affects every other."""
    mixed = values ^ (values >> 30)
    mixed *= MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where each of some pieces starts when they are laid end to end, and where the last ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element of pieces laid end to end, the number of its piece."""
    return np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The integers of every range from a start up to that start plus its size, end to end."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The sum of each piece of ``values``; an empty piece gives 0."""
    filled = np.diff(offsets) > 0
    found = np.add.reduceat(values, offsets[:-1][filled])
    sums = np.zeros(len(filled), found.dtype)
    sums[filled] = found
    return sums


def changes(*columns: np.ndarray) -> np.ndarray:
    """True for the first row and for each row that differs from the one before it."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return changed


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """The stable order of unsigned 64-bit values, fastest if their leading bits tell them apart.

    Sorting values with a position in their last bits is about twice as fast as ``argsort``.
    """
    bits = len(hashes).bit_length()
    placed = hashes >> bits << bits | np.arange(len(hashes), dtype=np.uint64)
    placed.sort()
    order = (placed & (2**bits - 1)).view(np.int64)
    nearly = hashes[order]
    return (
        order[np.argsort(nearly, kind="stable")]
        if (nearly[1:] < nearly[:-1]).any()
        else order
    )


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """One position of each distinct value, in ascending order of value, and each value's rank."""
    order = np.argsort(values)
    first = changes(values[order])
    ranks = np.empty(len(values), np.int32)
    ranks[order] = np.cumsum(first, dtype=np.int32) - 1
    return order[first], ranks


class KeyIndex:
    """The positions of distinct 64-bit integers, in a hash table with linear probing."""

    def __init__(self, keys: np.ndarray):
        self._keys = keys
        self._bits = max(1, (2 * len(keys)).bit_length())
        self._table = np.full(2**self._bits, -1, np.int32)
        waiting = np.arange(len(keys), dtype=np.int32)
        slots = self._slots(keys)
        self._table[slots] = waiting
        while len(lost := np.flatnonzero(self._table[slots] != waiting)):
            waiting = waiting[lost]
            slots = (slots[lost] + 1) % len(self._table)
            free = self._table[slots] < 0
            self._table[slots[free]] = waiting[free]

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The position of each key, or -1."""
        slots = self._slots(keys)
        found = self._table[slots].astype(np.int64)
        unsure = np.flatnonzero(found >= 0)
        while len(unsure := unsure[self._keys[found[unsure]] != keys[unsure]]):
            slots[unsure] = (slots[unsure] + 1) % len(self._table)
            found[unsure] = self._table[slots[unsure]]
            unsure = unsure[found[unsure] >= 0]
        return found

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys.view(np.uint64) * GOLDEN_GAMMA >> 64 - self._bits).view(np.int64)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that half-open spans cover; spans that touch become one."""
    order = np.argsort(starts)
    starts = starts[order]
    reach = np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reach[:-1]
    return starts[opens], reach[np.roll(opens, -1)]


def slice_by_budget(sizes: np.ndarray, budget: int) -> Iterator[slice]:
    """Consecutive slices of items whose sizes add up to ``budget`` at most, or of one item."""
    offsets, first = sizes_to_offsets(sizes), 0
    while first < len(sizes):
        last = max(
            first + 1,
            int(np.searchsorted(offsets, offsets[first] + budget, "right")) - 1,
        )
        yield slice(first, last)
        first = last
