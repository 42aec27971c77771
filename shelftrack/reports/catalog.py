"""Dashboard reports on the current catalog."""

from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.numbers import (
    ceil_div,
    widen_to_decimal,
    floor_div,
    floor_to_multiple,
    safe_divide,
    total,
)
from shelftrack.functions.text import has_text, concat_matching_names
from shelftrack.operators.joins import join_lookup
from shelftrack.operators.ordered import (
    order_statistics,
    running,
    top_per_group,
    with_range_blocks,
)
from shelftrack.schemas import API, WEB

_CUBE_DIMENSIONS = ("source", "category", "brand")


def volume_aggregates() -> list[Column]:
    """Return aggregate expressions for product count, units sold and estimated revenue."""
    return [
        F.count("*").alias("products"),
        total("sold_count").alias("units_sold"),
        total("est_monthly_revenue").alias("revenue"),
    ]


def cheaper_source(api_price: Column, web_price: Column) -> Column:
    """Return the cheaper source, ``same`` on a tie, or null if either price is null."""
    cheaper = F.when(api_price < web_price, API).when(web_price < api_price, WEB)
    return cheaper.when(api_price == web_price, "same").alias("cheaper_source")


def top_revenue(catalog: DataFrame, limit: int = 5) -> DataFrame:
    """Return the top products by estimated monthly revenue per source and category."""
    with_revenue = catalog.filter(F.col("est_monthly_revenue").isNotNull())
    group_cols = ["source", "category"]
    order_by = [F.desc("est_monthly_revenue"), "name"]
    return top_per_group(
        with_revenue, group_cols, order_by, limit, "revenue_rank"
    ).select(
        *group_cols,
        "revenue_rank",
        "name",
        "brand",
        "price",
        "sold_count",
        "est_monthly_revenue",
    )


def landed_price_compare(catalog: DataFrame) -> DataFrame:
    """Compare the two sources' mean prices, including shipping, by category and brand."""
    landed = catalog.withColumn(
        "landed", widen_to_decimal("price") + F.col("shipping_fee_est")
    ).filter(F.col("source").isin(API, WEB) & F.col("landed").isNotNull())
    api_price, web_price = (
        F.when(F.col("source") == source, F.col("landed")) for source in (API, WEB)
    )
    return landed.groupBy("category", "brand").agg(
        F.count(api_price).alias("api_products"),
        safe_divide(F.sum(api_price), F.count(api_price)).alias("api_mean"),
        F.count(web_price).alias("web_products"),
        safe_divide(F.sum(web_price), F.count(web_price)).alias("web_mean"),
        cheaper_source(
            F.sum(api_price) * F.count(web_price), F.sum(web_price) * F.count(api_price)
        ),
    )


def rating_quality(catalog: DataFrame) -> DataFrame:
    """Compute review totals, star shares and review-weighted mean score by source and brand."""
    total_reviews = total("review_count")
    count = F.col("review_count")
    score = F.col("review_score")
    weight = F.when((count > 0) & (score > 0), count)
    return catalog.groupBy("source", "brand").agg(
        F.count("*").alias("products"),
        total_reviews.alias("total_reviews"),
        safe_divide(total("rating_count_5s"), total_reviews).alias("five_star_share"),
        safe_divide(total("rating_count_1s"), total_reviews).alias("one_star_share"),
        safe_divide(F.sum(weight * score), F.sum(weight)).alias("mean_score"),
    )


def discount_profile(catalog: DataFrame, band_width: int = 10) -> DataFrame:
    """Aggregate product count, units sold and revenue by source and discount band."""
    band = floor_to_multiple(F.col("discount_rate"), band_width).alias("discount_band")
    return catalog.groupBy("source", band).agg(*volume_aggregates())


def market_cube(catalog: DataFrame) -> DataFrame:
    """Build a source/category/brand cube of totals, shop counts and exact median prices.

    The catalog is pre-aggregated by shop and by price before expanding into eight grouping sets.
    """
    grouping_label = concat_matching_names(
        {name: F.grouping(name) == 0 for name in _CUBE_DIMENSIONS}
    )
    grouped_by = (
        F.when(grouping_label == "", "total")
        .otherwise(grouping_label)
        .alias("grouped_by")
    )
    cube_keys = ["grouped_by", *_CUBE_DIMENSIONS]

    shop = F.when(has_text("shop_name"), F.col("shop_name")).alias("shop")
    by_shop = catalog.groupBy(*_CUBE_DIMENSIONS, shop).agg(*volume_aggregates())
    totals = by_shop.cube(*_CUBE_DIMENSIONS).agg(
        grouped_by,
        F.count_distinct("shop").alias("shops"),
        *[F.sum(name).alias(name) for name in ("products", "units_sold", "revenue")],
    )

    by_price = (
        catalog.filter(F.col("price") > 0).groupBy(*_CUBE_DIMENSIONS, "price").count()
    )
    grouping_sets = [
        [*subset, "price"]
        for size in range(len(_CUBE_DIMENSIONS) + 1)
        for subset in combinations(_CUBE_DIMENSIONS, size)
    ]
    price_counts = by_price.groupingSets(grouping_sets, *_CUBE_DIMENSIONS, "price").agg(
        grouped_by, F.sum("count").alias("count")
    )
    median_ranks = {
        "lower": lambda n: ceil_div(n, 2),
        "upper": lambda n: floor_div(n, 2) + 1,
    }
    medians = order_statistics(price_counts, cube_keys, "price", median_ranks)

    median = (widen_to_decimal("lower") + F.col("upper")).cast("double") / 2
    return join_lookup(totals, medians, cube_keys, "left").select(
        *cube_keys,
        "products",
        "shops",
        "units_sold",
        "revenue",
        median.alias("median_price"),
    )


def shop_leaderboard(catalog: DataFrame) -> DataFrame:
    """Rank each source's shops by revenue, with individual and cumulative revenue shares."""
    shops = (
        catalog.filter(has_text("shop_name"))
        .groupBy("source", "shop_name")
        .agg(*volume_aggregates())
    )
    order_by = [F.desc("revenue"), "shop_name"]
    blocks = with_range_blocks(shops.drop("units_sold"), ["source", *order_by])
    ranked = running(
        blocks.withColumn("shops", F.lit(1)),
        ["source"],
        F.col("block"),
        order_by,
        sums=["shops", "revenue"],
    )
    revenue = F.col("revenue")
    total_revenue = F.col("revenue_total")
    return ranked.select(
        "source",
        "shop_name",
        (F.col("shops_before") + 1).alias("shop_rank"),
        "products",
        "revenue",
        safe_divide(revenue, total_revenue).alias("revenue_share"),
        safe_divide(F.col("revenue_before") + revenue, total_revenue).alias(
            "cumulative_share"
        ),
    )
