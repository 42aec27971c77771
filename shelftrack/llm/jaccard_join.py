"""Link documents with similar word shingle sets, using a blocked sparse matrix product.

If ``A`` is the binary document-shingle matrix, ``A @ A.T`` holds every overlap count. Bounds
derived from the set sizes prune almost all of that product without losing a link:

1. Identical rows are deduplicated, and a row is pruned if too few of its shingles occur in others.
2. With columns ordered from rare to common, two linked rows share a column in their *prefixes*
   (Bayardo et al., 2007). Only blocks of rows that pass this filter are multiplied; see ``tiling``.
3. Each such *tile* computes exact overlaps, and emits link counts and a spanning forest, never
   individual pairs.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.numbers import zero_if_null
from shelftrack.llm import arrays
from shelftrack.llm.blocks import Blocks, sort_block_documents
from shelftrack.llm.columns import arrow_schema, temp_column_name, materialize
from shelftrack.llm.counting import (
    KeyCounts,
    merge_corpus_counts,
    compute_remote_counts,
    truncate_hashes,
)
from shelftrack.llm.sparse_product import compute_overlap_counts, union_components
from shelftrack.llm.texts import Texts
from shelftrack.llm.tiling import TilingConfig
from shelftrack.operators.graph import connected_components
from shelftrack.operators.joins import join_lookup

_INCIDENCE_SCHEMA = (
    "doc_id bigint, text_hash bigint, row bigint, size bigint, "
    "fingerprint struct<high:bigint,low:bigint>, columns array<bigint>"
)
_FOREST_SCHEMA = "row bigint, root bigint, links bigint"

_SPARE_KEY_BITS = 6


class _Cells(NamedTuple):
    """One block of the document-shingle matrix, in compressed sparse row (CSR) format."""

    shingles: np.ndarray  # distinct hashes, ascending
    columns: np.ndarray  # shingle index of each nonzero entry
    offsets: np.ndarray  # start offset of each document's entries


def jaccard_join(
    docs: DataFrame,
    shingle_words: int = 5,
    percent: int = 80,
    tile_rows: int = 512,
    blocks: Blocks | None = None,
    count_links: bool = True,
) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of at least ``percent``.

    Shingles are runs of ``shingle_words`` words, ASCII-lowercased and stored as 64-bit hashes. A
    shorter text is a single shingle. Returns one row per input row: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest id in its connected component), ``n_links`` (the number of other
    rows it links to) and ``text_hash``, which distinguishes rows with the same id. Disabling
    ``count_links`` omits ``n_links`` and makes large, loose near-duplicate clusters much cheaper.

    A text that is null or has no words has an empty set and no links. A row with a null id has no
    links and no component. Duplicate rows link to each other. Other columns are ignored, and empty
    input gives an empty result. A very long text is never split across blocks, so its task needs
    memory proportional to its length.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be from 1 to 100")
    incidence_df = materialize(
        _build_incidence_matrix(
            docs, shingle_words, percent, blocks or Blocks.covering(docs)
        )
    )
    is_isolated = F.col("fingerprint").isNull()
    by_fingerprint = incidence_df.filter(~is_isolated).groupBy("fingerprint")
    copy_count = F.count("*").alias("copies")
    sets_df = materialize(
        by_fingerprint.agg(
            F.min("row").alias("row"), F.min("doc_id").alias("first"), copy_count
        )
    )
    candidates_df = incidence_df.filter(F.size("columns") > 0).select(
        "row", "size", "columns"
    )
    tiling = TilingConfig(percent, tile_rows, count_links)
    tiles, core_links_df = tiling.plan(candidates_df, sets_df.select("row", "copies"))
    forest_df = materialize(_multiply(tiles, percent, tile_rows).union(core_links_df))

    link_counts_df = forest_df.groupBy("row").agg(F.sum("links").alias("links"))
    roots_df = connected_components(forest_df.select("row", "root")).withColumnRenamed(
        "node", "row"
    )
    members_df = sets_df.join(link_counts_df, "row", "left").join(
        roots_df, "row", "left"
    )
    members_df = members_df.withColumn("root", F.coalesce("root", "row"))
    component_ids_df = members_df.groupBy("root").agg(
        F.min("first").alias("component_id")
    )
    members_df = join_lookup(members_df, component_ids_df, ["root"]).drop("row")

    def output_columns(component_col: str, n_links: Column) -> list:
        size = F.col("size").alias("n_shingles")
        component = F.col(component_col)
        link_cols = [n_links.alias("n_links")] if count_links else []
        return [
            "doc_id",
            size,
            component.alias("component_id"),
            *link_cols,
            "text_hash",
        ]

    joined_df = join_lookup(
        incidence_df.filter(~is_isolated), members_df, ["fingerprint"]
    )
    linked_df = joined_df.select(
        output_columns("component_id", zero_if_null("links") + F.col("copies") - 1)
    )
    return linked_df.union(
        incidence_df.filter(is_isolated).select(output_columns("doc_id", F.lit(0)))
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate component, with all its columns.

    Rows with the same id and text are deduplicated. Rows with no words or a null id have no links,
    so they are kept.
    """
    join_key = temp_column_name()
    components_df = jaccard_join(docs, shingle_words, percent, count_links=False)
    canonical_df = components_df.filter(
        F.col("doc_id").eqNullSafe(F.col("component_id"))
    )
    key_expr = F.concat_ws(":", F.xxhash64("text"), "doc_id")
    distinct_df = docs.withColumn(join_key, key_expr).dropDuplicates([join_key])
    canonical_keys_df = canonical_df.select(
        F.concat_ws(":", "text_hash", "doc_id").alias(join_key)
    )
    return distinct_df.join(canonical_keys_df, join_key, "left_semi").drop(join_key)


def _build_shingle_cells(column: pa.ChunkedArray, width: int) -> _Cells:
    texts = Texts.of(column).lower()
    words = texts.words()
    # Zero-pad each text so that a short one still forms a full shingle.
    pad_positions = np.repeat(words.offsets[1:], width)
    tokens = np.insert(texts.hashes(words.starts, words.ends), pad_positions, 0)
    hashes = tokens
    for shift in range(1, width):
        hashes = arrays.mix64(hashes[:-1]) + tokens[shift:]
    word_counts = np.diff(words.offsets)
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    hashes = hashes[
        arrays.concat_ranges(
            words.offsets[:-1] + width * np.arange(len(texts)), shingle_counts
        )
    ]
    hashes = arrays.mix64(hashes)
    unique_idx, ranks = arrays.distinct(hashes)
    cells = np.sort(np.repeat(np.arange(len(texts)) << 32, shingle_counts) | ranks)
    cells = cells[arrays.changes(cells)]
    offsets = np.searchsorted(cells, np.arange(len(texts) + 1) << 32)
    return _Cells(hashes[unique_idx], cells.astype(np.int32), offsets)


def _count_shingles_and_sets(
    cells: _Cells, key_bits: int
) -> tuple[KeyCounts, np.ndarray]:
    """Return a block's shingle and set counts, and the key index of each entry and each set.

    Shingles come before sets in both results, and are keyed by truncated hashes. A collision can
    only overestimate a frequency, and does so equally for all rows, so no link is lost.
    """
    keys = truncate_hashes(cells.shingles, key_bits)
    is_first = arrays.changes(keys)
    set_hashes = arrays.sum_segments(cells.shingles[cells.columns], cells.offsets)
    unique_idx, ranks = arrays.distinct(set_hashes)
    key_idx = np.concatenate(
        [(np.cumsum(is_first) - 1)[cells.columns], ranks + np.count_nonzero(is_first)]
    )
    return (
        KeyCounts(
            np.concatenate([keys[is_first], set_hashes[unique_idx]]),
            np.bincount(key_idx),
        ),
        key_idx,
    )


def _build_incidence_matrix(
    docs: DataFrame, width: int, percent: int, blocks: Blocks
) -> DataFrame:
    """Build one matrix row per document, with its set size and shared columns, rarest first.

    A row that can link only to its exact duplicates has no columns. If it has no duplicates
    either, its ``fingerprint`` is null.
    """
    key_bits = blocks.corpus_bytes.bit_length() + _SPARE_KEY_BITS
    schema = arrow_schema(_INCIDENCE_SCHEMA)

    def count_block_keys(documents: pa.Table) -> KeyCounts:
        return _count_shingles_and_sets(
            _build_shingle_cells(documents["text"], width), key_bits
        )[0]

    def build_rows(
        block_key: tuple[pa.Scalar, ...], block_docs: pa.Table, remote_counts: pa.Table
    ) -> pa.Table:
        documents = sort_block_documents(block_docs)
        cells = _build_shingle_cells(documents["text"], width)
        local_counts, key_idx = _count_shingles_and_sets(cells, key_bits)
        counts = merge_corpus_counts(blocks, local_counts, remote_counts)[key_idx]
        frequencies, copy_counts = np.split(counts, [len(cells.columns)])
        sizes = np.diff(cells.offsets)
        doc_idx = arrays.offsets_to_segment_ids(cells.offsets)
        is_shared = frequencies > copy_counts[doc_idx]
        n_shared = arrays.sum_segments(is_shared, cells.offsets)
        is_valid = (sizes > 0) & documents["doc_id"].is_valid().to_numpy()
        can_link = is_valid & (100 * n_shared >= percent * sizes)

        shingles = cells.shingles[cells.columns]
        shared_idx = np.flatnonzero(is_shared & can_link[doc_idx])
        columns = shingles[
            shared_idx[np.lexsort([frequencies[shared_idx], doc_idx[shared_idx]])]
        ]
        offsets = arrays.sizes_to_offsets(n_shared * can_link)
        row_ids = (block_key[0].as_py() << 32) + np.arange(
            len(documents), dtype=np.uint64
        )
        fingerprint_parts = [
            arrays.sum_segments(hashes.view(np.int64), cells.offsets)
            for hashes in (shingles, arrays.mix64(shingles))
        ]
        is_isolated = pa.array(~(can_link | (is_valid & (copy_counts > 1))))
        output = {
            "doc_id": documents["doc_id"],
            "text_hash": documents["text_hash"],
            "row": arrays.mix64(row_ids).view(np.int64),
            "size": sizes,
            "fingerprint": pa.StructArray.from_arrays(
                fingerprint_parts, ["high", "low"], mask=is_isolated
            ),
            "columns": pa.ListArray.from_arrays(offsets, columns.view(np.int64)),
        }
        return pa.table(output, schema)

    corpus = blocks.split(docs, F.xxhash64("text").alias("text_hash"))
    counts_by_block = blocks.group(
        compute_remote_counts(blocks, corpus, count_block_keys)
    )
    return corpus.cogroup(counts_by_block).applyInArrow(build_rows, _INCIDENCE_SCHEMA)


def _multiply(tiles: DataFrame, percent: int, tile_rows: int) -> DataFrame:
    """Multiply each tile, returning the ``links`` count and local ``root`` of each linked row."""

    def multiply_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("row")
        row_ids, sizes, copy_counts = (
            tile[name].to_numpy() for name in ("row", "size", "copies")
        )
        build_idx, probe_idx = (
            np.flatnonzero(tile[name].to_numpy()) for name in ("is_host", "is_guest")
        )
        columns = tile["columns"].combine_chunks()
        roots = np.arange(len(row_ids))
        link_counts = np.zeros(len(row_ids), np.int64)
        for offset in range(0, len(probe_idx), tile_rows):
            batch_idx = probe_idx[offset : offset + tile_rows]
            overlaps = compute_overlap_counts(
                columns.take(batch_idx), columns.take(build_idx)
            )
            is_match = (100 + percent) * overlaps >= percent * (
                sizes[batch_idx, None] + sizes[build_idx]
            )
            # Count each pair of build-side rows only once, and exclude self-matches.
            is_match &= ~np.isin(batch_idx, build_idx)[:, None] | (
                batch_idx[:, None] > build_idx
            )
            link_counts[batch_idx] += is_match @ copy_counts[build_idx]
            link_counts[build_idx] += copy_counts[batch_idx] @ is_match
            left, right = np.nonzero(is_match)
            union_components(roots, batch_idx[left], build_idx[right])
        return pa.table(
            {"row": row_ids, "root": row_ids[roots], "links": link_counts}
        ).filter(link_counts > 0)

    return tiles.groupBy("host", "share").applyInArrow(multiply_tile, _FOREST_SCHEMA)
