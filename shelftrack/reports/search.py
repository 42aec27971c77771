"""Search result reports: rank changes, distinct product counts and heavy hitters."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrack.operators.joins import join_lookup
from shelftrack.operators.offers import filter_named, result_rank
from shelftrack.schemas import PRODUCT_KEY
from shelftrack.sources.scratch import materialize

# 2**14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14
_NUM_HASH_BUCKETS = 2**16


def search_rank_moves(listings: DataFrame) -> DataFrame:
    """Compare each product's best rank for a search term against that term's previous crawl."""
    search_key = ["source", "search_query"]
    crawl_key = [*search_key, "crawl_date"]
    date_window = Window.partitionBy(*search_key).orderBy("crawl_date")
    crawls = filter_named(listings).select(*crawl_key).distinct()
    adjacent_crawls = crawls.withColumns(
        {
            "before": F.lag("crawl_date").over(date_window),
            "after": F.lead("crawl_date").over(date_window),
        }
    )
    best_ranks = (
        filter_named(listings)
        .groupBy(*crawl_key, "name")
        .agg(F.min(result_rank()).alias("best"))
    )

    def build_date_pair(current_col: str, previous_col: str) -> Column:
        return F.struct(
            F.col(current_col).alias("current"),
            F.col(previous_col).alias("previous_date"),
        )

    # Emit each rank twice, to compare it with both the previous crawl and the next.
    date_pairs = F.inline(
        F.array(
            build_date_pair("crawl_date", "before"),
            build_date_pair("after", "crawl_date"),
        )
    )
    is_current = F.col("crawl_date") == F.col("current")
    comparisons = (
        join_lookup(best_ranks, adjacent_crawls, crawl_key)
        .select("*", date_pairs)
        .dropna(subset=["current", "previous_date"])
        .groupBy(*search_key, "current", "previous_date", "name")
        .agg(
            F.min(F.when(is_current, F.col("best"))).alias("place"),
            F.min(F.when(~is_current, F.col("best"))).alias("previous_place"),
        )
    )
    rank = F.col("place")
    previous_rank = F.col("previous_place")
    movement = (
        F.when(previous_rank.isNull(), "entered")
        .when(rank.isNull(), "dropped")
        .when(rank < previous_rank, "up")
        .when(rank > previous_rank, "down")
        .otherwise("same")
    )
    return comparisons.withColumnRenamed("current", "crawl_date").select(
        *crawl_key,
        "name",
        rank,
        "previous_date",
        previous_rank,
        movement.alias("movement")
    )


def approx_distinct_products(listings: DataFrame) -> DataFrame:
    """Estimate daily and trailing seven-day distinct title counts per source and category.

    Listings are scanned once into daily HyperLogLog sketches, which are merged into weekly ones.
    """
    group_cols = ["source", "category"]
    # Hash the titles first: the sketch ignores empty strings, which are valid titles.
    sketch = F.hll_sketch_agg(F.xxhash64("name"), _SKETCH_BITS).alias("titles")
    daily_sketches = (
        filter_named(listings)
        .groupBy(*group_cols, "crawl_date")
        .agg(F.count("*").alias("rows"), sketch)
    )
    is_current_day = F.col("age") == 0
    estimates = (
        daily_sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(*group_cols, F.date_add("crawl_date", "age").alias("crawl_date"))
        .agg(
            F.max(F.when(is_current_day, F.col("rows"))).alias("row_count"),
            F.max(F.when(is_current_day, F.hll_sketch_estimate("titles"))).alias(
                "products_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("titles")).alias("products_week"),
        )
    )
    return estimates.filter(F.col("row_count").isNotNull())


def heavy_hitter_products(listings: DataFrame, one_in: int = 1000) -> DataFrame:
    """Return products that make up at least ``1 / one_in`` of the listings, with exact counts.

    The first pass counts listings in a fixed number of hash buckets. At most ``one_in`` buckets
    are large enough to contain a heavy hitter, so the second pass shuffles few titles.
    """
    bucket = F.pmod(F.xxhash64(*PRODUCT_KEY), F.lit(_NUM_HASH_BUCKETS))
    bucketed_listings = filter_named(listings).select(
        *PRODUCT_KEY, bucket.alias("cell")
    )
    bucket_counts = materialize(bucketed_listings.groupBy("cell").count())
    total_rows = bucket_counts.agg(F.sum("count")).first()[0] or 0
    is_frequent = F.col("count") * one_in >= total_rows
    candidates = bucketed_listings.join(
        F.broadcast(bucket_counts.filter(is_frequent)), "cell", "left_semi"
    )
    return (
        candidates.groupBy(*PRODUCT_KEY)
        .count()
        .filter(is_frequent)
        .withColumnRenamed("count", "sightings")
        .withColumn("total_rows", F.lit(total_rows).cast("bigint"))
    )
