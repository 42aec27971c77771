"""Metrics derived from a listing's own columns. These are heuristics, not observed values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.numbers import zero_if_null, safe_divide, truncate_to_bigint

METRIC_COLUMNS = (
    "discount_rate",
    "rating_count_1s",
    "rating_count_5s",
    "est_monthly_revenue",
)

# Assumed shares of one-star and five-star reviews, as (well-rated products, other products).
WELL_RATED_SCORE = 4.5
STAR_SHARES = {"rating_count_1s": (0.02, 0.3), "rating_count_5s": (0.9, 0.5)}

# Assumed share of a product's lifetime sales that falls in one month.
MONTHLY_SALES_SHARE = 0.05


def star_split(listings: DataFrame) -> DataFrame:
    """Estimate the one-star and five-star counts from the review count and the unrounded score."""
    score = F.col("review_score")
    is_well_rated = (score >= WELL_RATED_SCORE) & ~F.isnan(score)
    review_count = zero_if_null("review_count")
    return listings.withColumns(
        {
            name: truncate_to_bigint(
                review_count
                * F.when(is_well_rated, well_rated_share).otherwise(default_share)
            )
            for name, (well_rated_share, default_share) in STAR_SHARES.items()
        }
    )


def discount_rate(listings: DataFrame) -> DataFrame:
    """Set the integer discount percentage; it may be negative, and is null without a list price."""
    list_price = F.col("original_price").cast("double")
    discount = safe_divide(list_price - F.col("price"), list_price)
    return listings.withColumn("discount_rate", truncate_to_bigint(discount * 100))


def monthly_revenue(listings: DataFrame) -> DataFrame:
    """Set ``est_monthly_revenue`` from the price and the lifetime sold count."""
    monthly_units = F.col("sold_count") * MONTHLY_SALES_SHARE
    return listings.withColumn(
        "est_monthly_revenue", truncate_to_bigint(F.col("price") * monthly_units)
    )


def derive_metrics(listings: DataFrame) -> DataFrame:
    """Compute all four metric columns, overwriting any existing values."""
    return (
        listings.transform(discount_rate)
        .transform(star_split)
        .transform(monthly_revenue)
    )
