"""Compute corpus-wide counts for the keys in each block of documents.

Each block pre-aggregates its counts and shuffles every distinct key once, so even the most frequent
word costs only one record per block. A key is aggregated by its *owner*, the block whose index is
the key modulo the number of blocks. No global key table is ever built, collected or broadcast.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from shelftrack.llm.arrays import distinct, sizes_to_offsets
from shelftrack.llm.blocks import (
    Blocks,
    argsort_blocks,
    bundle_by_block,
    flatten_bundle_columns,
    sort_block_documents,
)

_LOCAL_COUNTS_SCHEMA = (
    "block int, high array<int>, low array<int>, count array<int>, sender int"
)
# Most keys occur in only one block. The ``shared`` bitmap marks those with an entry in ``count``.
_REMOTE_COUNTS_SCHEMA = (
    "block int, owner int, asked int, shared binary, count array<bigint>, owner_total bigint, "
    "owner_keys bigint"
)

_COUNT_CLASSES = 4


class KeyCounts(NamedTuple):
    """A block's distinct unsigned 64-bit hashes and their local counts."""

    keys: np.ndarray
    counts: np.ndarray


def truncate_hashes(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Return the most significant ``bits`` of each hash, preserving sort order."""
    return hashes >> max(0, 64 - bits)


def compute_remote_counts(
    blocks: Blocks, corpus: GroupedData, count_keys: Callable[[pa.Table], KeyCounts]
) -> DataFrame:
    """For each key that ``count_keys`` finds in a block, sum its counts across all other blocks.

    Cogroup the result with ``corpus`` by block, recompute the local counts, and pass both to
    ``merge_corpus_counts``.
    """

    def build_requests(group_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        local_counts = count_keys(sort_block_documents(rows))
        order = _get_request_order(blocks, local_counts)
        quotients, owners = np.divmod(local_counts.keys[order], blocks.count)
        # The high 32 bits of a short key are zero, so they compress away in the shuffle.
        fields = {
            "high": quotients >> 32,
            "low": quotients,
            "count": local_counts.counts[order],
        }
        records = pa.table(
            {name: values.astype(np.int32) for name, values in fields.items()}
        )
        requests = bundle_by_block(records, owners)
        return requests.append_column("sender", pa.repeat(group_key[0], len(requests)))

    def build_responses(requests: pa.Table) -> pa.Table:
        high, low, counts = flatten_bundle_columns(requests, "high", "low", "count")
        _, key_indices = distinct(high.astype(np.uint64) << 32 | low.view(np.uint32))
        totals = np.bincount(key_indices, counts).astype(np.int64)
        offsets = sizes_to_offsets(_get_bundle_sizes(requests))
        remote_counts = totals[key_indices] - counts
        shared_indices = np.flatnonzero(remote_counts)
        responses = {
            "block": requests["sender"],
            "owner": requests["block"],
            "asked": _get_bundle_sizes(requests),
            "shared": [
                np.packbits(mask).tobytes()
                for mask in np.split(remote_counts > 0, offsets[1:-1])
            ],
            "count": pa.ListArray.from_arrays(
                np.searchsorted(shared_indices, offsets), remote_counts[shared_indices]
            ),
            "owner_total": np.full(len(requests), totals.sum()),
            "owner_keys": np.full(len(requests), np.count_nonzero(totals)),
        }
        return pa.table(responses)

    return blocks.group(
        corpus.applyInArrow(build_requests, _LOCAL_COUNTS_SCHEMA)
    ).applyInArrow(build_responses, _REMOTE_COUNTS_SCHEMA)


def merge_corpus_counts(
    blocks: Blocks, local_counts: KeyCounts, responses: pa.Table
) -> np.ndarray:
    """Add remote counts to a block's local counts to get the corpus-wide count of each key."""
    responses = responses.sort_by("owner")
    counts = local_counts.counts.astype(np.int64)
    (remote_counts,) = flatten_bundle_columns(responses, "count")
    bits = np.unpackbits(
        np.frombuffer(b"".join(responses["shared"].to_pylist()), np.uint8)
    )
    padding = sizes_to_offsets(-responses["asked"].to_numpy() % 8)[:-1]
    shared_indices = np.flatnonzero(bits.view(bool)) - np.repeat(
        padding, _get_bundle_sizes(responses)
    )
    counts[_get_request_order(blocks, local_counts)[shared_indices]] += remote_counts
    return counts


def get_corpus_totals(responses: DataFrame) -> tuple[int, int]:
    """Return the sum of all counts and the number of distinct keys with a nonzero count.

    ``responses`` is the output of ``compute_remote_counts``.
    """
    owner_totals = responses.select("owner", "owner_total", "owner_keys").distinct()
    total, num_keys = owner_totals.agg(
        F.sum("owner_total"), F.sum("owner_keys")
    ).first()
    return total or 0, num_keys or 0


def _get_bundle_sizes(bundles: pa.Table) -> np.ndarray:
    return pc.list_value_length(bundles["count"]).to_numpy()


def _get_request_order(blocks: Blocks, local_counts: KeyCounts) -> np.ndarray:
    """Return indices that sort keys by owner, then group equal small counts to aid compression."""
    owners = (local_counts.keys % blocks.count).view(np.int64)
    return argsort_blocks(
        owners * _COUNT_CLASSES + np.minimum(local_counts.counts, _COUNT_CLASSES - 1)
    )
