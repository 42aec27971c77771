"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations is logarithmic in the length of the longest chain, and every step is an aggregation
and a join, so no task has to hold an entire component.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.operators.joins import join_lookup
from shelftrack.sources.scratch import materialize_measured


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum id in its component.

    Nodes that are their own root are omitted.
    """
    src, dst = edge_list.columns
    edges = edge_list.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    edges = materialize_measured(edges.distinct())
    while not _is_star_forest(edges):
        edges = materialize_measured(_small_star(_large_star(edges)))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    root_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_lookup(edges, root_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    stars = join_lookup(edges, _min_neighbours(edges), ["node"])
    return stars.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has exactly one root and no root points to another node."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "id"))
    is_unresolved = (F.min("end") == 0) & (F.count("*") > 1)
    return (
        endpoints.groupBy("id")
        .agg(is_unresolved.alias("tangled"))
        .filter("tangled")
        .isEmpty()
    )
