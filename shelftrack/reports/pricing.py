"""Price comparison reports that avoid pairwise product joins."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrack.functions.numbers import (
    ceil_div,
    widen_to_decimal,
    floor_div,
    zero_if_null,
    total,
)
from shelftrack.functions.text import tokenize_title
from shelftrack.operators.joins import join_lookup
from shelftrack.operators.offers import filter_priced
from shelftrack.operators.ordered import magnitude_block, order_statistics, running
from shelftrack.reports.catalog import cheaper_source
from shelftrack.schemas import API, PRODUCT_KEY, WEB
from shelftrack.sources.scratch import materialize

_MAX_PRICE = 2**63 - 1
# A decimal(3,2) score has fewer than 2**10 positive values.
_SCORE_BITS = 10


def cross_source_price_gap(catalog: DataFrame) -> DataFrame:
    """Compare the lowest API and web prices of titles in both sources, ignoring case and accents."""
    api_price, web_price = (
        F.when(F.col("source") == source, F.col("price")) for source in (API, WEB)
    )
    title_prices = (
        filter_priced(catalog)
        .groupBy(F.array_join(tokenize_title("name"), " ").alias("match_key"))
        .agg(
            F.count(api_price).alias("api_products"),
            F.count(web_price).alias("web_products"),
            F.min(api_price).alias("api_price"),
            F.min(web_price).alias("web_price"),
            (F.min(web_price) - F.min(api_price)).alias("price_gap"),
            cheaper_source(F.min(api_price), F.min(web_price)),
        )
    )
    return title_prices.filter(
        F.least(F.length("match_key"), "api_products", "web_products") > 0
    )


def price_outliers(catalog: DataFrame, factor: int = 5) -> DataFrame:
    """Return products priced below ``q1 / factor`` or above ``q3 * factor`` for their category."""
    products = filter_priced(catalog)
    quartiles = order_statistics(
        products.groupBy("category", "price").count(),
        ["category"],
        "price",
        {"q1": lambda n: ceil_div(n, 4), "q3": lambda n: ceil_div(3 * n, 4)},
    )
    too_low = widen_to_decimal("price") * factor < F.col("q1")
    too_high = F.col("price") > widen_to_decimal("q3") * factor
    direction = F.when(too_low, "low").otherwise("high").alias("direction")
    outliers = join_lookup(products, quartiles, ["category"]).filter(too_low | too_high)
    return outliers.select(*PRODUCT_KEY, "price", "q1", "q3", "group_size", direction)


def competitor_price_band(catalog: DataFrame) -> DataFrame:
    """Summarize each product's rivals: other products in its category priced within 10%.

    Uses a sweep line: each distinct price emits a marker at both bounds of its band, and band
    totals are the difference between the cumulative sums at those markers.
    """
    products = filter_priced(catalog).filter(F.col("category").isNotNull())
    price = F.col("price")
    price_levels = products.groupBy("category", "price").agg(
        F.count("*").alias("offers"), total("sold_count").alias("units")
    )

    lower_marker, level_marker, upper_marker = range(3)
    half_width = floor_div(price, 10)
    upper_bound = F.coalesce(F.try_add(price, half_width), F.lit(_MAX_PRICE))
    markers = F.posexplode(F.array(price - half_width, price, upper_bound)).alias(
        "mark", "position"
    )
    is_level = F.col("mark") == level_marker
    events = price_levels.select("*", price.alias("level"), markers).withColumns(
        {name: F.when(is_level, F.col(name)) for name in ("offers", "units", "level")}
    )
    cumulative = running(
        events,
        ["category"],
        magnitude_block("position"),
        ["position", "mark"],
        sums=["offers", "units"],
        maxima=["level"],
    )

    def value_before(marker: int, name: str) -> Column:
        return F.max(F.when(F.col("mark") == marker, F.col(f"{name}_before")))

    bands = cumulative.groupBy("category", "price").agg(
        (
            value_before(upper_marker, "offers")
            - value_before(lower_marker, "offers")
            - 1
        ).alias("rivals"),
        (
            value_before(level_marker, "offers") - value_before(lower_marker, "offers")
        ).alias("cheaper_rivals"),
        (
            value_before(upper_marker, "units") - value_before(lower_marker, "units")
        ).alias("band_units"),
        value_before(level_marker, "level").alias("next_lower"),
    )
    return join_lookup(products, bands, ["category", "price"]).select(
        *PRODUCT_KEY,
        "category",
        "price",
        "rivals",
        "cheaper_rivals",
        (F.col("band_units") - zero_if_null("sold_count")).alias("rival_units"),
        F.when(F.col("cheaper_rivals") > 0, F.col("next_lower")).alias(
            "next_lower_price"
        ),
    )


def best_buy_frontier(catalog: DataFrame) -> DataFrame:
    """Return the Pareto frontier of price, review score and review count per category and brand."""
    group_cols = ["category", "brand"]
    point_cols = [*group_cols, "price", "review_score", "review_count"]
    candidates = filter_priced(catalog).filter(
        (F.col("review_score") > 0) & (F.col("review_count") > 0)
    )

    points = candidates.groupBy(*point_cols[:-1]).agg(
        F.max("review_count").alias("review_count")
    )
    pruned_points = materialize(_prune_locally_dominated(points, group_cols))
    running_maxima = running(
        _explode_score_buckets(pruned_points),
        [*group_cols, "contest"],
        magnitude_block("price"),
        ["price", F.desc("review_score")],
        maxima=["challenge"],
    )
    is_dominated = F.col("defends") & (
        zero_if_null("challenge_before") >= F.col("review_count")
    )
    frontier = (
        running_maxima.groupBy(*point_cols)
        .agg(F.bool_or(is_dominated).alias("beaten"))
        .filter("NOT beaten")
    )
    return join_lookup(candidates, frontier, point_cols).select(
        *PRODUCT_KEY, *point_cols
    )


def _prune_locally_dominated(points: DataFrame, group_cols: list[str]) -> DataFrame:
    """Drop points dominated within the same score and price block, as a cheap prefilter."""
    cheaper_window = (
        Window.partitionBy(*group_cols, "review_score", magnitude_block("price"))
        .orderBy("price")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    is_undominated = F.col("review_count") > zero_if_null(
        F.max("review_count").over(cheaper_window)
    )
    return points.withColumn("stands", is_undominated).filter("stands").drop("stands")


def _explode_score_buckets(points: DataFrame) -> DataFrame:
    """Explode each point into 11 score-prefix buckets (``contest``) for the dominance check.

    Two distinct scores are ordered by their highest differing bit. For each bit, scores with the
    same higher bits share a bucket. Points with the bit set supply their review count
    (``challenge``), and the rest are checked against it (``defends``). One extra bucket holds equal
    scores, which do both. This leaves only price and review count to compare, so a running
    maximum is enough.
    """
    encoded_score = (F.col("review_score") * 100).cast("int") + 2**_SCORE_BITS
    review_count = F.col("review_count")

    def build_entry(
        bucket: Column, competing_reviews: Column, check_dominance: Column
    ) -> Column:
        fields = {
            "contest": bucket,
            "challenge": competing_reviews,
            "defends": check_dominance,
        }
        return F.struct(*[value.alias(name) for name, value in fields.items()])

    entries = [build_entry(encoded_score, review_count, F.lit(True))]
    for bit in range(_SCORE_BITS):
        is_set = encoded_score.bitwiseAND(1 << bit) != 0
        entries.append(
            build_entry(
                F.shiftright(encoded_score, bit + 1),
                F.when(is_set, review_count),
                ~is_set,
            )
        )
    return points.select("*", F.inline(F.array(*entries)))
