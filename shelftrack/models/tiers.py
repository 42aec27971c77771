"""Cluster each category into price tiers using k-means on log price."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.numbers import ceil_div
from shelftrack.operators.joins import join_lookup
from shelftrack.operators.offers import filter_priced
from shelftrack.operators.ordered import order_statistics
from shelftrack.sources.scratch import materialize

_TIE_TOLERANCE = 1e-9
_ITERATIONS_PER_CHECKPOINT = 5


def price_tiers(
    catalog: DataFrame, num_tiers: int = 4, iterations: int = 15
) -> DataFrame:
    """Return the size, price range and geometric mean price per category and tier (1-based).

    Centroids are initialized at evenly spaced quantiles. All categories are clustered at once,
    over their distinct prices weighted by product count.
    """
    counts = filter_priced(catalog).groupBy("category", "price").count()
    price_points = materialize(counts.withColumn("x", F.log("price")))
    centroid_cols = [f"centre_{tier}" for tier in range(1, num_tiers + 1)]

    def midpoint_rank(tier: int, size: Column) -> Column:
        return ceil_div(size * (2 * tier - 1), 2 * num_tiers)

    initial_ranks = {
        name: partial(midpoint_rank, tier) for tier, name in enumerate(centroid_cols, 1)
    }
    centroids = order_statistics(
        price_points, ["category"], "price", initial_ranks
    ).select("category", *[F.log(name).alias(name) for name in centroid_cols])

    distances = [F.abs(F.col("x") - F.col(name)) for name in centroid_cols]
    threshold = F.array_min(F.array(*distances)) + _TIE_TOLERANCE
    nearest_tier = F.coalesce(
        *[F.when(dist <= threshold, tier) for tier, dist in enumerate(distances, 1)]
    )
    centroid_updates = [
        F.coalesce(
            _weighted_mean_x(F.when(F.col("tier") == tier, F.col("count"))), F.min(name)
        ).alias(name)
        for tier, name in enumerate(centroid_cols, 1)
    ]

    def assign_tiers(current_centroids: DataFrame) -> DataFrame:
        return join_lookup(price_points, current_centroids, ["category"]).withColumn(
            "tier", nearest_tier
        )

    for iteration in range(iterations - 1):
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0:
            centroids = materialize(centroids)
        centroids = assign_tiers(centroids).groupBy("category").agg(*centroid_updates)
    return (
        assign_tiers(centroids)
        .groupBy("category", "tier")
        .agg(
            F.sum("count").alias("products"),
            F.min("price").alias("min_price"),
            F.max("price").alias("max_price"),
            F.exp(_weighted_mean_x(F.col("count"))).alias("typical_price"),
        )
    )


def _weighted_mean_x(weight: Column) -> Column:
    return F.sum(F.col("x") * weight) / F.sum(weight)
