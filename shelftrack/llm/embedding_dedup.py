"""Find near-duplicate embeddings with an exact metric range join.

The distinct vectors are partitioned into cells around pivots. Each vector is replicated to the
other cells that could contain a neighbour, and each cell is then joined independently. Large cells
are split into tiles of bounded size. Tiles emit link counts and a spanning forest, never pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.llm import arrays
from shelftrack.llm.columns import arrow_schema, limit_arrow_batches, materialize
from shelftrack.llm.pivots import Pivots, rescale_rows, normalize_rows
from shelftrack.llm.sparse_product import union_components
from shelftrack.llm.vectors import max_abs_component, to_padded_matrix
from shelftrack.operators.graph import connected_components
from shelftrack.operators.joins import join_lookup
from shelftrack.operators.ordered import batch_keys_by_size
from shelftrack.sources.frames import union_tables

_WORKING_CELLS = 2**21
_FLOAT32_EPSILON = 2.0**-23
_MIN_PIVOTS = 5
_REPLICAS_PER_PRIMARY = 4
_MAX_TASKS = 2**16

_LINKS_SCHEMA = "node bigint, links bigint, root bigint"
_POINT_COLUMNS = ("node", "weight", "embedding")


def find_near_duplicate_vectors(
    vectors: DataFrame,
    cosine: float = 0.9,
    cell_rows: int = 8192,
    max_pivots: int = 2048,
    tile_components: int = 2**20,
    replication_budget: int = 3,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity is at least ``cosine``, in double precision.

    Returns one row per input row: ``vec_id``, ``n_links`` (the number of other rows linked
    directly), ``component_id`` (the smallest id in its connected component) and ``kept`` (whether
    that is the row's own id). The tuning arguments never cause a link to be missed.

    One pivot is sampled per ``cell_rows`` rows, from five up to ``max_pivots``. Only the pivots and
    per-cell statistics are collected to the driver. A tile holds about ``tile_components`` elements
    of its cell's own vectors, so high-dimensional vectors produce more tiles, not larger ones.
    Identical vectors are deduplicated before the join, and near duplicates close to a pivot are
    linked without pairwise comparison.

    On unclustered vectors the distance bounds prune little, and the work is quadratic in the row
    count. Disk usage is not, because cells are joined in batches that each shuffle about
    ``replication_budget`` copies of the table, or a single cell.

    A vector that is null, empty or zero, or has a null or non-finite component, has no links.
    Shorter vectors are zero-padded. Duplicate rows link to each other, but rows that only share an
    id do not. A row with a null id is linked normally and is never kept. Other columns are ignored,
    and empty input gives an empty result.
    """
    if not -1 <= cosine < 1:
        raise ValueError("cosine must be from -1 up to, but not including, 1")
    limit_arrow_batches()
    fingerprint = F.struct(
        *[F.xxhash64(F.lit(seed), "embedding").alias(seed) for seed in "ab"]
    )
    key = F.when(max_abs_component("embedding") > 0, fingerprint).alias("key")
    keyed_df = vectors.select(F.col("vec_id").cast("bigint"), "embedding", key)
    valid_df = keyed_df.filter(F.isnotnull("key"))
    n_rows, dim = valid_df.agg(F.count("*"), F.max(F.size("embedding"))).first()
    if n_rows:
        n_pivots = min(max_pivots, max(_MIN_PIVOTS, math.ceil(n_rows / cell_rows)))
        sample = valid_df.orderBy(F.xxhash64("vec_id", "key")).limit(n_pivots).toArrow()
        pivots = Pivots.among(
            normalize_rows(to_padded_matrix(sample["embedding"], dim)), cosine
        )
        points = materialize(_assign_home_cells(valid_df, pivots))
        cells = _plan_cells(points, pivots, max(1, tile_components // dim))
        cell_batches = batch_keys_by_size(
            dict(enumerate(cells.seats)), replication_budget * n_rows
        )
        link_dfs = [
            materialize(_joined(points, cells.only(batch), cosine))
            for batch, _ in cell_batches
        ]
        components_df = _assign_components(points, union_tables(*link_dfs))
        keyed_df = join_lookup(
            keyed_df.drop("embedding"), components_df, ["key"], "left"
        )
    else:
        keyed_df = keyed_df.withColumns(
            {"n_links": F.lit(0).cast("bigint"), "component_id": F.lit(None)}
        )
    component_id = F.coalesce("component_id", "vec_id")
    return keyed_df.select(
        "vec_id",
        F.zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("vec_id") == component_id, F.lit(False)).alias("kept"),
    )


@dataclass(frozen=True)
class _Cells:
    """The plan for partitioning each cell into tiles.

    A cell's own points (primaries) are hashed into ``parts`` partitions, of which the first
    ``core_parts`` hold the points near its pivot. Replicas are hashed into ``shares`` shards, and a
    tile pairs one partition with one shard. A primary outside the core is also replicated to its
    cell's earlier partitions. ``seats`` is the estimated row count across all of a cell's tiles.
    """

    pivots: Pivots
    radii: np.ndarray
    core_parts: np.ndarray
    parts: np.ndarray
    shares: np.ndarray
    seats: np.ndarray

    def only(self, cells: list[int]) -> "_Cells":
        """Return a copy of the plan with tiles for the given cells only."""
        selected = np.isin(np.arange(len(self.radii)), cells)
        return replace(
            self,
            radii=np.where(selected, self.radii, -np.inf),
            shares=self.shares * selected,
        )

    def seated(
        self, points: pa.RecordBatch, unit_vectors: np.ndarray
    ) -> Iterator[pa.RecordBatch]:
        """Yield a copy of each point for every tile it belongs to, in batches of bounded size."""
        home_cells, hashes, is_core = _columns_to_numpy(points, "home", "draw", "core")
        first_part = np.where(is_core, 0, self.core_parts[home_cells])
        n_parts = np.where(
            is_core, self.core_parts[home_cells], self.parts[home_cells] - first_part
        )
        part_ids, hashes = first_part + hashes % n_parts, hashes // n_parts
        tile_offsets = arrays.sizes_to_offsets(self.parts * self.shares)

        def replicate(rows, cells, counts, is_primary):
            for chunk in arrays.slice_by_budget(
                counts, _WORKING_CELLS // unit_vectors.shape[1]
            ):
                row, cell = (
                    np.repeat(ids[chunk], counts[chunk]) for ids in (rows, cells)
                )
                copy_idx = arrays.concat_ranges(0, counts[chunk])
                shard_ids = hashes[row] % self.shares[cell]
                part, shard = (
                    (part_ids[row], copy_idx) if is_primary else (copy_idx, shard_ids)
                )
                tile = tile_offsets[cell] + part * self.shares[cell] + shard
                # Primaries are self-joined in their first tile only, and core primaries not at all.
                needs_self_join = (shard == 0) & ~is_core[row]
                columns = {
                    "tile": tile,
                    "host": np.full(len(row), is_primary),
                    "meeting": needs_self_join,
                }
                yield pa.record_batch(
                    {
                        **{name: points[name].take(row) for name in _POINT_COLUMNS},
                        **columns,
                    }
                )

        all_rows = np.arange(len(points))
        n_earlier_parts = part_ids * (~is_core & (self.shares[home_cells] > 0))
        replica_rows, target_cells = np.nonzero(
            self.pivots.visits(unit_vectors, home_cells, self.radii)
        )
        yield from replicate(
            all_rows, home_cells, self.shares[home_cells], is_primary=True
        )
        yield from replicate(all_rows, home_cells, n_earlier_parts, is_primary=False)
        yield from replicate(
            replica_rows, target_cells, self.parts[target_cells], is_primary=False
        )


def _columns_to_numpy(rows: pa.RecordBatch | pa.Table, *names: str) -> list[np.ndarray]:
    return [rows[name].to_numpy(zero_copy_only=False) for name in names]


def _iter_normalized_batches(
    batches: Iterator[pa.RecordBatch], pivots: Pivots
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield points and their unit vectors, in chunks small enough to compare with all pivots."""
    chunk_size = max(1, _WORKING_CELLS // max(pivots.centres.shape))
    for batch in batches:
        for offset in range(0, len(batch), chunk_size):
            points = batch[offset : offset + chunk_size]
            yield points, normalize_rows(
                to_padded_matrix(points["embedding"], pivots.centres.shape[1])
            )


def _assign_home_cells(valid_df: DataFrame, pivots: Pivots) -> DataFrame:
    """Return one point per distinct vector, with its row count (``weight``) and ``home`` cell."""

    @F.arrow_udf("home bigint, distance double")
    def find_home_cell(vectors: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batches = (pa.record_batch({"embedding": column}) for column in vectors)
        for _, unit_vectors in _iter_normalized_batches(batches, pivots):
            yield pa.StructArray.from_arrays(
                pivots.homes(unit_vectors), ["home", "distance"]
            )

    distinct_df = valid_df.groupBy("key", "embedding").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("weight")
    )
    assigned_df = distinct_df.withColumn(
        "place", find_home_cell.asNondeterministic()("embedding")
    )
    return assigned_df.select(
        *distinct_df.columns,
        "place.*",
        (F.col("place.distance") <= pivots.core_radius).alias("core"),
        F.shiftrightunsigned("key.a", 1).alias("draw"),
        # These ids stay unique across task retries, and are stable once materialized.
        F.monotonically_increasing_id().alias("node"),
    )


def _plan_cells(points: DataFrame, pivots: Pivots, tile_rows: int) -> _Cells:
    """Count each cell's primaries and replicas, and size its tiles."""
    n_cells = len(pivots.centres)
    aggregates = F.max("distance"), F.count_if("core"), F.count_if(~F.col("core"))
    radii, (n_core, n_outer, n_replicas) = np.full(n_cells, -np.inf), np.zeros(
        (3, n_cells), np.int64
    )
    for cell, *stats in points.groupBy("home").agg(*aggregates).collect():
        radii[cell], n_core[cell], n_outer[cell] = stats

    def count_replicas(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_cells, np.int64)
        for batch, unit_vectors in _iter_normalized_batches(batches, pivots):
            counts += pivots.visits(unit_vectors, batch["home"].to_numpy(), radii).sum(
                axis=0
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "visits": counts[counts > 0]}
        )

    counts_df = points.select("home", "embedding").mapInArrow(
        count_replicas, "cell long, visits long"
    )
    for cell, total in counts_df.groupBy("cell").sum("visits").collect():
        n_replicas[cell] = total
    core_parts, outer_parts = (-(-size // tile_rows) for size in (n_core, n_outer))
    shards = (n_replicas + n_outer) // (_REPLICAS_PER_PRIMARY * tile_rows) + 1
    parts = core_parts + outer_parts
    estimated_rows = (
        (n_core + n_outer) * shards
        + n_outer * (core_parts + outer_parts // 2)
        + n_replicas * parts
    )
    return _Cells(pivots, radii, core_parts, parts, shards, estimated_rows)


def _joined(points: DataFrame, cells: _Cells, cosine: float) -> DataFrame:
    """Join each tile, returning the weighted link count and local root of each linked point."""
    schema = arrow_schema(_LINKS_SCHEMA)
    dim = cells.pivots.centres.shape[1]

    def assign_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, unit_vectors in _iter_normalized_batches(batches, cells.pivots):
            yield from cells.seated(batch, unit_vectors)

    def join_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("host", "descending")])
        nodes, weights, is_primary = _columns_to_numpy(tile, "node", "weight", "host")
        matrix = rescale_rows(to_padded_matrix(tile["embedding"], dim))
        n_primaries = np.count_nonzero(is_primary)
        link_counts = np.zeros(len(tile), np.int64)
        roots = np.arange(len(tile))
        start = 1 if tile["meeting"][0].as_py() else n_primaries
        for left, right in _find_similar_pairs(matrix, n_primaries, start, cosine):
            np.add.at(link_counts, left, weights[right])
            np.add.at(link_counts, right, weights[left])
            union_components(roots, left, right)
        return pa.table(
            [column[link_counts > 0] for column in (nodes, link_counts, nodes[roots])],
            schema,
        )

    tile_cols = {
        "tile": F.lit(0).cast("bigint"),
        "host": F.lit(True),
        "meeting": F.lit(True),
    }
    tiled_df = points.drop("key").mapInArrow(
        assign_tiles, points.select(*_POINT_COLUMNS).withColumns(tile_cols).schema
    )
    n_tasks = int(np.clip(cells.parts @ cells.shares, 1, _MAX_TASKS))
    keyed_df = tiled_df.withColumn("task", (F.col("tile") % n_tasks).cast("int"))
    tiles = keyed_df.repartitionById(n_tasks, "task").groupBy("task", "tile")
    return tiles.applyInArrow(join_tile, _LINKS_SCHEMA)


def _find_similar_pairs(
    matrix: np.ndarray, n_primaries: int, start: int, cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of similar row pairs ``(i, j)``: ``i >= start``, ``j < min(i, n_primaries)``.

    Similarities are computed in single precision, and rechecked in double near the threshold.
    """
    norms = np.linalg.norm(matrix, axis=1)
    unit_vectors = (matrix / norms[:, None]).astype(np.float32)
    tolerance = (matrix.shape[1] + 4) * _FLOAT32_EPSILON
    batch_rows, batch_pairs = (
        max(1, _WORKING_CELLS // size) for size in (n_primaries or 1, matrix.shape[1])
    )
    for offset in range(start, len(matrix) if n_primaries else 0, batch_rows):
        approx = (
            unit_vectors[offset : offset + batch_rows]
            @ unit_vectors[: min(n_primaries, offset + batch_rows)].T
        )
        candidates = np.flatnonzero(approx.max(axis=1) >= cosine - tolerance)
        approx = approx[candidates]
        rows = offset + candidates
        is_match = (approx >= cosine - tolerance) & (
            np.arange(approx.shape[1]) < rows[:, None]
        )
        borderline = np.argwhere(is_match & (approx < cosine + tolerance))
        for pair_offset in range(0, len(borderline), batch_pairs):
            row, primary = borderline[pair_offset : pair_offset + batch_pairs].T
            dot_products = (matrix[rows[row]] * matrix[primary]).sum(axis=1)
            is_match[row, primary] = (
                dot_products / (norms[rows[row]] * norms[primary]) >= cosine
            )
        row, primary = np.nonzero(is_match)
        yield rows[row], primary


def _assign_components(points: DataFrame, found: DataFrame) -> DataFrame:
    """Return ``n_links`` and ``component_id`` for each distinct vector with at least one link."""
    core_df = points.filter("core").select("home", "node", "weight")
    totals_df = core_df.groupBy("home").agg(
        F.sum("weight").alias("total"), F.min("node").alias("root")
    )
    core_link_count = (F.col("total") - F.col("weight")).alias("links")
    # Safe to broadcast: there is at most one total per pivot.
    core_links_df = core_df.join(F.broadcast(totals_df), "home").select(
        "node", core_link_count, "root"
    )
    duplicate_links_df = points.select(
        "node", (F.col("weight") - 1).alias("links"), "node"
    )
    links_df = found.union(core_links_df).union(duplicate_links_df).filter("links > 0")

    counts_df = links_df.groupBy("node").agg(F.sum("links").alias("n_links"))
    roots_df = connected_components(links_df.select("node", "root"))
    linked_df = points.select("node", "key", "first_id").join(counts_df, "node")
    with_roots_df = linked_df.join(roots_df, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    members_df = materialize(with_roots_df)
    component_ids_df = members_df.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    return join_lookup(members_df, component_ids_df, ["root"]).select(
        "key", "n_links", "component_id"
    )
