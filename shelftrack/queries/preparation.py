"""Queries that clean, tag and enrich records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.operators import cleaning, imputation, metrics, tagging
from shelftrack.operators.imputation import DEMAND_FIELDS
from shelftrack.schemas import API, CATALOG, IMPUTED_FIELDS, PRODUCT_KEY, WEB
from shelftrack.sources.scratch import new_scratch_path, materialize
from shelftrack.sources.store import publish
from shelftrack.sources.tables import read_table

_FULFILMENT_COLUMNS = ("shipping_fee_est", "shop_name", "shop_location", "stock_status")
_CLEANED_COLUMNS = ("record_id", "name", "price", *DEMAND_FIELDS, "original_price")


def _flagged(listings: DataFrame, *columns: str) -> DataFrame:
    """Select the keys and ``columns``, plus imputation flags as a sorted, comma-separated string."""
    flags = F.array_join(F.sort_array(IMPUTED_FIELDS), ",").alias(IMPUTED_FIELDS)
    return listings.select("listing_id", *PRODUCT_KEY, *columns, flags)


def clean_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw JSON feed records, defaulting unparseable numbers to 0."""
    records = read_table(spark, data_dir, "raw_records").filter(F.col("source") == API)
    return cleaning.clean_api_records(records).select(*_CLEANED_COLUMNS, "shop_name")


def clean_web_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw HTML feed records, setting unparseable prices to null."""
    records = read_table(spark, data_dir, "raw_records").filter(F.col("source") == WEB)
    return cleaning.clean_web_records(records).select(
        *_CLEANED_COLUMNS, "shop_location"
    )


def tag_brand_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each raw record with a brand and category using the default keyword rules."""
    cleaned = cleaning.clean_names(read_table(spark, data_dir, "raw_records"))
    return tagging.tag_brand_category(cleaned).select("record_id", "brand", "category")


def retag_with_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the catalog retagged with analyst rules and return the new tags and rule IDs."""
    catalog = read_table(spark, data_dir, "all_products")
    rules = read_table(spark, data_dir, "keyword_rules")
    retagged = materialize(tagging.retag_with_rules(catalog, rules))
    new_tags = {"brand": F.col("new_brand"), "category": F.col("new_category")}
    publish(
        retagged.withColumns(new_tags).select(*CATALOG),
        new_scratch_path(spark, "retagged"),
    )
    return retagged.select(
        "id",
        "new_brand",
        "brand_rule_id",
        "new_category",
        "category_rule_id",
        "changed",
    )


def derive_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each listing's discount, star rating counts and estimated monthly revenue."""
    derived = metrics.derive_metrics(read_table(spark, data_dir, "listings"))
    return derived.select("listing_id", *metrics.METRIC_COLUMNS)


def impute_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and flag missing sold counts, review counts and review scores."""
    imputed = imputation.impute(read_table(spark, data_dir, "listings"), DEMAND_FIELDS)
    return _flagged(imputed, *DEMAND_FIELDS)


def impute_original_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and flag missing or invalid list prices, then compute the discount rate."""
    imputed = imputation.impute(
        read_table(spark, data_dir, "listings"), ["original_price"]
    )
    return _flagged(
        metrics.discount_rate(imputed), "price", "original_price", "discount_rate"
    )


def impute_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and flag missing shipping fees, shops and stock statuses."""
    listings = read_table(spark, data_dir, "listings")
    partially_imputed = imputation.impute(
        listings, ["shipping_fee_est", "stock_status"]
    )
    imputed = imputation.impute_shop(
        partially_imputed, read_table(spark, data_dir, "shop_pool")
    )
    return _flagged(imputed, *_FULFILMENT_COLUMNS)


def enrich_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and flag all missing listing values, then derive metrics from the result."""
    config = imputation.ImputationConfig(
        shop_pool=read_table(spark, data_dir, "shop_pool")
    )
    enriched = imputation.enrich_products(
        read_table(spark, data_dir, "listings"), config
    )
    return _flagged(
        enriched,
        "price",
        *DEMAND_FIELDS,
        "original_price",
        *_FULFILMENT_COLUMNS,
        *metrics.METRIC_COLUMNS
    )
