"""Plan which blocks of matrix rows to multiply in a similarity join, using prefix filtering.

Each row is assigned a *leader*, the lowest row it shares a prefix column with, which groups
near-duplicates into a *cluster*. Clusters are partitioned into blocks of bounded weight, and two
blocks are paired in a tile only if they share a prefix column.

A large cluster has a *core* of rows known to be connected without any multiplication. Blocks of the
same core are never compared with each other, so its cost is linear in the number of near-duplicates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrack.llm.columns import materialize
from shelftrack.operators.joins import join_lookup

_CELLS_PER_ROW = 512


@dataclass(frozen=True)
class TilingConfig:
    """Tiling settings: Jaccard threshold in percent, rows per block, and whether to count links."""

    percent: int
    tile_rows: int
    count_links: bool

    def plan(
        self, matrix_df: DataFrame, copies_df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Return the rows of each tile, and the precomputed ``row``, ``root``, ``links`` of cores.

        ``matrix_df`` holds each ``row`` with its ``size`` and shared ``columns``, rarest first.
        Only rows present in ``copies_df`` are used. Tiles are keyed by ``host`` and ``share``.
        """
        prefixes_df = materialize(self._prefixes(matrix_df).join(copies_df, "row"))
        clusters_df = materialize(_assign_prefix_leaders(prefixes_df))
        cores_df = materialize(self._cores(matrix_df, clusters_df))
        block_rows_df = materialize(
            self._blocks(
                clusters_df.join(cores_df.select("row", "core"), "row", "left")
            )
        )
        tile_rows_df = join_lookup(
            block_rows_df, self._tiles(prefixes_df, block_rows_df), ["block"]
        )
        is_host = (F.col("block") == F.col("host")).alias("is_host")
        tile_rows_df = tile_rows_df.select(
            "row", "host", "share", "copies", "is_guest", is_host
        )

        core_totals_df = cores_df.groupBy("core").agg(
            F.min("row").alias("root"), F.sum("copies").alias("all")
        )
        link_count = (F.col("all") - F.col("copies")).alias("links")
        core_links_df = join_lookup(cores_df, core_totals_df, ["core"]).select(
            "row", "root", link_count
        )
        return matrix_df.join(tile_rows_df, "row"), core_links_df

    def _links(self, overlap: Column, size_sum: Column) -> Column:
        return (100 + self.percent) * overlap.cast("bigint") >= self.percent * size_sum

    def _prefixes(self, matrix_df: DataFrame) -> DataFrame:
        """Compute each row's ``prefix`` and the length of its indexing prefix (``head``).

        Any row that meets the similarity threshold shares a column in this row's prefix. If it is
        at least as large as this row, it also shares a column in the indexing prefix.
        """
        size, n_shared = F.col("size"), F.size("columns")
        min_overlap = F.ceil(size * self.percent / 100)
        min_overlap_with_larger = F.ceil(size * 2 * self.percent / (100 + self.percent))
        return matrix_df.select(
            "row",
            F.greatest(n_shared, F.lit(_CELLS_PER_ROW)).alias("weight"),
            F.slice(
                "columns", F.lit(1), (n_shared - min_overlap + 1).cast("int")
            ).alias("prefix"),
            (n_shared - min_overlap_with_larger + 1).alias("head"),
        )

    def _cores(self, matrix_df: DataFrame, clusters_df: DataFrame) -> DataFrame:
        """Find the ``core`` rows of each cluster that has more rows than fit in a block.

        A cluster's consensus is the set of columns present in most of its rows. Two rows overlap in
        at least the consensus columns neither is missing, so rows missing few are all pairwise
        linked. If links are not counted, a row only needs to link to the row nearest the consensus.
        """
        cluster_sizes_df = clusters_df.groupBy("leader").agg(F.count("*").alias("rows"))
        oversized_df = join_lookup(
            clusters_df,
            cluster_sizes_df.filter(F.col("rows") > self.tile_rows),
            ["leader"],
        )
        oversized_df = materialize(
            oversized_df.select("row", "copies", F.col("leader").alias("core"), "rows")
        )
        if oversized_df.isEmpty():
            return oversized_df
        rows_df = materialize(matrix_df.join(oversized_df, "row"))
        cells_df = rows_df.select("core", "rows", F.explode("columns").alias("column"))
        majority_df = (
            cells_df.groupBy(cells_df.columns).count().filter("2 * count > rows")
        )
        consensus_df = majority_df.groupBy("core").agg(
            F.collect_list("column").alias("consensus")
        )
        candidates_df = join_lookup(rows_df, consensus_df, ["core"])
        consensus_overlap = F.size(F.array_intersect("columns", "consensus"))
        size = F.col("size")
        if self.count_links:
            is_core = self._links(2 * consensus_overlap - F.size("consensus"), 2 * size)
        else:
            centre = F.max(
                F.struct(2 * consensus_overlap - size, "row", "size", "columns")
            ).alias("centre")
            candidates_df = join_lookup(
                rows_df, candidates_df.groupBy("core").agg(centre), ["core"]
            )
            overlap = F.size(F.array_intersect("columns", "centre.columns"))
            is_centre = F.col("row") == F.col("centre.row")
            is_core = is_centre | self._links(overlap, size + F.col("centre.size"))
        return candidates_df.filter(is_core).select("row", "copies", "core")

    def _share(self, df: DataFrame, group_cols: list[str], hash_col: str) -> DataFrame:
        """Add ``share``, a hash bucket id, with the bucket count scaled to each group's weight."""
        n_buckets = F.ceil(F.sum("weight") / (self.tile_rows * _CELLS_PER_ROW)).alias(
            "parts"
        )
        joined_df = join_lookup(df, df.groupBy(group_cols).agg(n_buckets), group_cols)
        return joined_df.withColumn(
            "share", F.pmod(F.xxhash64(hash_col), F.col("parts"))
        )

    def _blocks(self, clusters_df: DataFrame) -> DataFrame:
        """Assign each row a ``block`` and a ``party``; blocks in the same party are not paired.

        Rows that match others only outside their indexing prefix cannot link to each other, so
        they get separate blocks. ``meets_itself`` flags the other non-core blocks for a self-join.
        """
        group_cols = ["leader", "in_head", "core"]
        block_id = F.xxhash64(*group_cols, "share")
        block_cols = {
            "block": block_id,
            "party": F.coalesce("core", block_id),
            "meets_itself": F.col("in_head") & F.isnull("core"),
        }
        return (
            self._share(clusters_df, group_cols, "row")
            .withColumns(block_cols)
            .drop(*group_cols, "share")
        )

    def _tiles(self, prefixes_df: DataFrame, block_rows_df: DataFrame) -> DataFrame:
        """Assign each ``block`` to the tiles that need it.

        In each pair, the block with the greater weight is the host and the other is the guest. A
        host's guests are split into tiles of bounded weight. ``is_guest`` also marks a self-join.
        """
        side = F.struct(F.sum("weight").alias("weight"), "block").alias("side")
        block_weights_df = block_rows_df.groupBy("block", "meets_itself").agg(side)
        block_prefixes_df = prefixes_df.join(
            block_rows_df.select("row", "block", "party").join(
                block_weights_df, "block"
            ),
            "row",
        )
        pairs_df = _find_candidate_block_pairs(block_prefixes_df).union(
            block_weights_df.filter("meets_itself").select("side", "side")
        )
        pairs_df = materialize(
            pairs_df.select("guest.*", F.col("host.block").alias("host")).distinct()
        )
        exploded_pair = F.posexplode(F.array("host", "block")).alias("role", "block")
        return (
            self._share(pairs_df, ["host"], "block")
            .select("host", "share", exploded_pair)
            .groupBy("host", "share", "block")
            .agg(F.max(F.col("role") > 0).alias("is_guest"))
        )


def _explode_prefixes(prefixes_df: DataFrame, *keep_cols: str) -> DataFrame:
    cells_df = prefixes_df.select(
        *keep_cols, "head", F.posexplode("prefix").alias("position", "column")
    )
    return cells_df.select(
        *keep_cols, "column", (F.col("position") < F.col("head")).alias("in_head")
    )


def _assign_prefix_leaders(prefixes_df: DataFrame) -> DataFrame:
    """Assign a ``leader`` to rows sharing a prefix column, and flag whether any is ``in_head``."""
    cells_df = _explode_prefixes(prefixes_df, "row", "weight", "copies")
    has_candidates = ((F.count("*") > 1) & F.max("in_head")).alias("meets")
    leaders_df = (
        cells_df.groupBy("column")
        .agg(F.min("row").alias("leader"), has_candidates)
        .filter("meets")
    )
    return (
        join_lookup(cells_df, leaders_df, ["column"])
        .groupBy("row", "weight", "copies")
        .agg(F.min("leader").alias("leader"), F.max("in_head").alias("in_head"))
    )


def _find_candidate_block_pairs(block_prefixes_df: DataFrame) -> DataFrame:
    """Return (``guest``, ``host``) block pairs that share a prefix column but not a ``party``."""
    window = Window.partitionBy("column")
    cells_df = materialize(
        _explode_prefixes(block_prefixes_df, "party", "side")
        .groupBy("column", "party", "side")
        .agg(F.max("in_head").alias("in_head"))
        .withColumn(
            "contested", F.min("party").over(window) < F.max("party").over(window)
        )
        .filter("contested")
        .drop("contested")
    )
    other_cells_df = cells_df.toDF(
        "column", "other_party", "other_side", "in_other_head"
    )
    return (
        cells_df.join(
            other_cells_df.select("column", "other_party").distinct(), "column"
        )
        .filter("party < other_party")
        .join(other_cells_df, ["column", "other_party"])
        .filter("in_head OR in_other_head")
        .select(F.least("side", "other_side"), F.greatest("side", "other_side"))
        .toDF("guest", "host")
    )
