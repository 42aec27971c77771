"""Queries for product matching, clustering and estimation."""

from pyspark.sql import DataFrame, SparkSession

from shelftrack.models import (
    elasticity,
    estimates,
    forecast,
    identity,
    matching,
    product_types,
    prominence,
    segments,
    tiers,
)
from shelftrack.operators import similarity
from shelftrack.sources.scratch import new_scratch_path
from shelftrack.sources.tables import read_table


def similar_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return near-duplicate title pairs across the two marketplaces, with both prices."""
    return similarity.similar_titles(read_table(spark, data_dir, "all_products"))


def product_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group catalog keys that refer to the same offer across title and URL changes."""
    return identity.product_identity_groups(read_table(spark, data_dir, "listings"))


def same_product_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a master catalog that groups all offers of the same physical product."""
    return matching.same_product_matching(
        read_table(spark, data_dir, "all_products"),
        read_table(spark, data_dir, "listings"),
    )


def search_prominence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each product's prominence across all searches."""
    return prominence.search_prominence(read_table(spark, data_dir, "listings"))


def price_tiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster each category's prices into four tiers, from budget to premium."""
    return tiers.price_tiers(read_table(spark, data_dir, "all_products"))


def title_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify market segments within the catch-all accessory category."""
    return segments.title_segments(read_table(spark, data_dir, "all_products"))


def product_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each title's product type with a classifier trained on hand-labelled titles."""
    return product_types.product_type_classifier(
        read_table(spark, data_dir, "title_labels"),
        read_table(spark, data_dir, "all_products"),
        new_scratch_path(spark, "product-types"),
    )


def sold_count_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's sold count from its reviews and price."""
    return estimates.sold_count_estimate(
        read_table(spark, data_dir, "all_products"),
        new_scratch_path(spark, "sold-counts"),
    )


def fair_price_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate a fair price from each product's features and compare it with the actual price."""
    return estimates.fair_price_estimate(
        read_table(spark, data_dir, "all_products"),
        new_scratch_path(spark, "fair-prices"),
    )


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the own-price elasticity of daily sales by source and category."""
    return elasticity.price_elasticity(read_table(spark, data_dir, "price_history"))


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next week's unit sales per product and backtest on the latest week."""
    return forecast.demand_forecast(
        read_table(spark, data_dir, "price_history"),
        read_table(spark, data_dir, "sale_periods"),
    )
