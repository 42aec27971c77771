"""Monitoring queries for crawls, tagging rules and the warehouse."""

from pyspark.sql import DataFrame, SparkSession

from shelftrack.reports import crawl, field_drift, keywords, quality
from shelftrack.sources.tables import read_pages, read_table


def crawl_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily fetches, failures and recoveries for API, search and product pages."""
    return crawl.crawl_health(
        read_table(spark, data_dir, "api_pages"),
        read_table(spark, data_dir, "search_pages"),
        read_table(spark, data_dir, "product_pages"),
    )


def crawl_plan_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much each search term and page depth contributes to product coverage."""
    return crawl.crawl_plan_yield(
        read_table(spark, data_dir, "listings"),
        read_table(spark, data_dir, "all_products"),
    )


def card_field_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-empty values extracted by each card selector per day."""
    return crawl.card_field_coverage(read_pages(spark, data_dir, "search_pages"))


def api_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report day-over-day schema drift in the JSON feed's item fields and types."""
    return field_drift.api_field_drift(read_pages(spark, data_dir, "api_pages"))


def brand_keyword_misfires(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count brand keyword matches that occur inside other words or shadow a later brand."""
    return keywords.brand_keyword_misfires(read_table(spark, data_dir, "all_products"))


def unknown_brand_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 title words associated with unbranded products."""
    return keywords.unknown_brand_words(read_table(spark, data_dir, "all_products"))


def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values in each field by day and feed."""
    return quality.missing_value_profile(read_table(spark, data_dir, "listings"))


def frozen_column_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored values that the merge never updates and that differ from newer listings."""
    return quality.frozen_column_drift(
        read_table(spark, data_dir, "all_products"),
        read_table(spark, data_dir, "listings"),
    )


def title_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find catalog key collisions caused by different sellers using the same title."""
    return quality.title_collisions(read_table(spark, data_dir, "listings"))


def stale_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products not seen for a week that are still carried forward in every snapshot."""
    return quality.stale_products(
        read_table(spark, data_dir, "all_products"),
        read_table(spark, data_dir, "price_history"),
    )


def catalog_history_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products that differ between the catalog and the latest snapshot."""
    return quality.catalog_history_reconcile(
        read_table(spark, data_dir, "all_products"),
        read_table(spark, data_dir, "price_history"),
    )
