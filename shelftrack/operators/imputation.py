"""Impute missing listing fields with synthetic values so that dashboards have complete data.

The values are randomly generated, not estimated. Imputation is therefore opt-in and
deterministic, and every imputed column is recorded in the row's ``imputed_fields``.
"""

from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.draws import Draws
from shelftrack.functions.numbers import (
    floor_to_multiple,
    zero_if_null,
    truncate_to_bigint,
)
from shelftrack.functions.text import has_text
from shelftrack.operators.metrics import derive_metrics
from shelftrack.rules import IN_STOCK, LOW_STOCK, OUT_OF_STOCK
from shelftrack.schemas import API, IMPUTED_FIELDS, WEB

DEFAULT_SEED = 42

DEMAND_FIELDS = ("sold_count", "review_count", "review_score")
IMPUTABLE_FIELDS = (
    *DEMAND_FIELDS,
    "original_price",
    "shipping_fee_est",
    "stock_status",
)
SHOP_FIELDS = ("shop_name", "shop_location")

# Sampling ranges for imputed values.
LOW_SALES_RANGE = (50, 200)
HIGH_SALES_RANGE = (500, 5000)
REVIEWS_PER_SALE_RANGE = (0.05, 0.1)
MIN_REVIEWS_RANGE = (1, 10)
REVIEW_SCORE_RANGE = (3.5, 5.0)
LIST_PRICE_MARKUP = (1.1, 1.4)
LIST_PRICE_STEP = 1000

# Per source: the probability of free shipping and the possible fees otherwise.
SHIPPING_FEE_RULES = {API: (0.7, (12000, 15000)), WEB: (0.2, (25000, 32000, 45000))}

# Only products with a sold count above this can be imputed as low or out of stock.
BEST_SELLER_UNITS = 1000


@dataclass(frozen=True)
class ImputationConfig:
    """Imputation settings: the random seed and an optional table of shops to sample from."""

    seed: int = DEFAULT_SEED
    shop_pool: DataFrame | None = None


def is_missing(field: str) -> Column:
    """Return a non-null boolean column that is true where ``field`` is missing.

    Empty text and 0 count as missing, except that a shipping fee of 0 means free shipping. A list
    price at or below the selling price also counts as missing.
    """
    if field == "shipping_fee_est":
        return F.col(field).isNull()
    if field in (*SHOP_FIELDS, "stock_status"):
        return ~has_text(field)
    is_null_or_zero = zero_if_null(field) == 0
    if field == "original_price":
        return is_null_or_zero | F.coalesce(
            F.col(field) <= F.col("price"), F.lit(False)
        )
    return is_null_or_zero


def _imputation_source() -> Column:
    """Return the source whose imputation rules apply; any but the JSON API is treated as web."""
    return F.when(F.col("source") == API, API).otherwise(WEB)


def _sample_sold_count(draws: Draws) -> Column:
    """Sample a sold count from the low or high sales range with equal probability."""
    low = draws.integer("sold", *LOW_SALES_RANGE)
    high = draws.integer("sold", *HIGH_SALES_RANGE)
    return F.when(draws.chance("slow", 0.5), low).otherwise(high)


def _sample_review_count(draws: Draws) -> Column:
    """Sample a review count as a fraction of the sold count, with a fallback to avoid 0."""
    reviews = truncate_to_bigint(
        F.col("sold_count") * draws.uniform("reviews per sale", *REVIEWS_PER_SALE_RANGE)
    )
    return F.coalesce(
        F.nullifzero(reviews), draws.integer("fewest reviews", *MIN_REVIEWS_RANGE)
    )


def _sample_review_score(draws: Draws) -> Column:
    """Sample a review score rounded to one decimal place."""
    return F.rint(draws.uniform("score", *REVIEW_SCORE_RANGE) * 10) / 10


def _sample_original_price(draws: Draws) -> Column:
    """Apply a random markup to the price, floored to thousands; this fabricates a discount."""
    marked_up = truncate_to_bigint(
        F.col("price") * draws.uniform("markup", *LIST_PRICE_MARKUP)
    )
    return floor_to_multiple(marked_up, LIST_PRICE_STEP)


def _sample_shipping_fee(draws: Draws) -> Column:
    """Sample a shipping fee using the rules for the listing's source."""
    api_fee, web_fee = (
        F.when(draws.chance("free shipping", free_prob), 0).otherwise(
            draws.choice("fee", fees)
        )
        for free_prob, fees in (SHIPPING_FEE_RULES[API], SHIPPING_FEE_RULES[WEB])
    )
    return F.when(F.col("source") == API, api_fee).otherwise(web_fee)


def _sample_stock_status(draws: Draws) -> Column:
    """Sample a stock status for best sellers; all other products are in stock."""
    random_status = draws.choice("stock", (IN_STOCK, LOW_STOCK, OUT_OF_STOCK))
    return F.when(F.col("sold_count") > BEST_SELLER_UNITS, random_status).otherwise(
        IN_STOCK
    )


# The sampler for each field. The second step depends on the imputed sold count.
_IMPUTATION_STEPS = (
    {
        "sold_count": _sample_sold_count,
        "review_score": _sample_review_score,
        "original_price": _sample_original_price,
    },
    {
        "review_count": _sample_review_count,
        "shipping_fee_est": _sample_shipping_fee,
        "stock_status": _sample_stock_status,
    },
)


def _fill_missing(listings: DataFrame, fill_values: Mapping[str, Column]) -> DataFrame:
    """Fill missing fields and record them in ``imputed_fields``, skipping null fill values."""
    candidates = {
        f"_{field}": F.when(is_missing(field), value)
        for field, value in fill_values.items()
    }
    flags = F.array_compact(
        F.array(*[F.when(F.isnotnull(f"_{field}"), field) for field in fill_values])
    )
    if IMPUTED_FIELDS in listings.columns:
        flags = F.concat(F.coalesce(IMPUTED_FIELDS, F.array()), flags)
    filled = {field: F.coalesce(f"_{field}", field) for field in fill_values}
    return (
        listings.withColumns(candidates)
        .withColumns(filled | {IMPUTED_FIELDS: flags})
        .drop(*candidates)
    )


def impute(
    listings: DataFrame, fields: Collection[str], seed: int = DEFAULT_SEED
) -> DataFrame:
    """Impute missing values in ``fields``, which must be a subset of ``IMPUTABLE_FIELDS``."""
    if unsupported := set(fields) - set(IMPUTABLE_FIELDS):
        raise ValueError(f"There are no stand-ins for {sorted(unsupported)}")
    for step in _IMPUTATION_STEPS:
        if fill_values := {
            field: sampler(Draws(seed))
            for field, sampler in step.items()
            if field in fields
        }:
            listings = _fill_missing(listings, fill_values)
    return listings


def impute_shop(
    listings: DataFrame, shop_pool: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample a shop from the source's pool where the name is missing, keeping known locations."""
    shop = F.struct(*SHOP_FIELDS)
    shop_lists = [
        F.sort_array(F.collect_list(F.when(F.col("source") == source, shop)))
        for source in (API, WEB)
    ]
    pool = shop_pool.agg(
        F.map_from_arrays(F.lit([API, WEB]), F.array(*shop_lists))
    ).scalar()
    pool = pool[_imputation_source()]
    shop_index = (
        Draws(seed)
        .integer("shop", 0, F.greatest(F.size(pool), F.lit(1)) - 1)
        .cast("int")
    )
    with_shop = listings.withColumn(
        "_shop", F.when(is_missing("shop_name"), F.get(pool, shop_index))
    )
    return _fill_missing(
        with_shop, {field: F.col("_shop")[field] for field in SHOP_FIELDS}
    ).drop("_shop")


def enrich_products(
    listings: DataFrame, imputation: ImputationConfig | None = None
) -> DataFrame:
    """Derive the metrics, first imputing missing values if ``imputation`` is given."""
    if imputation:
        listings = impute(listings, IMPUTABLE_FIELDS, imputation.seed)
        if imputation.shop_pool is not None:
            listings = impute_shop(listings, imputation.shop_pool, imputation.seed)
    return derive_metrics(listings)
