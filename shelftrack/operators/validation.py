"""Validate listings against warehouse constraints and split them into valid and rejected rows."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.numbers import zero_if_null
from shelftrack.schemas import CATALOG, PRODUCT_KEY

REJECT_REASON = "reject_reason"

_REQUIRED_COLUMNS = ("price", "sold_count", "brand", "category")
_INT32_COLUMNS = (
    "price",
    "sold_count",
    "review_count",
    "original_price",
    "shipping_fee_est",
)
_ZERO_DEFAULT_COLUMNS = (
    "review_count",
    "review_score",
    "rating_count_1s",
    "rating_count_5s",
    "est_monthly_revenue",
)
# Scores at or above this round to at least 10.00, which overflows decimal(3,2).
_SCORE_LIMIT = 9.995


def check_constraints(
    listings: DataFrame, custom_reason: Column | None = None, int32: bool = True
) -> DataFrame:
    """Add ``reject_reason``: the first constraint a listing violates, or null if it is valid.

    ``custom_reason`` rejects otherwise valid rows wherever it is not null.
    With ``int32``, prices and counts must fit in 32 bits; larger values are concatenated numbers.
    """
    violations = {
        "missing_key": reduce(or_, map(F.isnull, PRODUCT_KEY)),
        "missing_field": reduce(or_, map(F.isnull, _REQUIRED_COLUMNS)),
        # Spark treats NaN as greater than any number, so this also rejects NaN.
        "bad_score": F.abs("review_score") >= _SCORE_LIMIT,
    }
    if int32:
        min_value = F.least(*_INT32_COLUMNS)
        max_value = F.greatest(*_INT32_COLUMNS)
        violations["out_of_range"] = (min_value < -(2**31)) | (max_value >= 2**31)
    reasons = [
        F.when(is_violated, reason) for reason, is_violated in violations.items()
    ]
    if custom_reason is not None:
        reasons.append(custom_reason)
    return listings.withColumn(REJECT_REASON, F.coalesce(*reasons))


def apply_load_defaults(listings: DataFrame) -> DataFrame:
    """Default null counts and scores to 0 and cast to catalog types; ties round away from zero."""
    columns = [name for name in _ZERO_DEFAULT_COLUMNS if name in listings.columns]
    return listings.withColumns(
        {name: zero_if_null(name).cast(CATALOG[name]) for name in columns}
    )


def split_listings(
    listings: DataFrame, custom_reason: Column | None = None
) -> tuple[DataFrame, DataFrame]:
    """Return valid listings with defaults applied, and unmodified rejects with their reason."""
    checked = check_constraints(listings, custom_reason)
    is_valid = F.col(REJECT_REASON).isNull()
    return apply_load_defaults(
        checked.filter(is_valid).drop(REJECT_REASON)
    ), checked.filter(~is_valid)


def filter_valid_listings(listings: DataFrame) -> DataFrame:
    """Return the valid listings with defaults applied."""
    return split_listings(listings)[0]
