"""Schemas and column groups for the input and warehouse tables."""

from collections.abc import Mapping

Layout = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL types."""

API = "api"
WEB = "web"

PRODUCT_KEY = ("name", "source")
HISTORY_KEY = (*PRODUCT_KEY, "crawl_date")

# A run is identified by its crawl date and load time; runs are applied in this order.
RUN_KEY = ("crawl_date", "run_at")

SEARCH_TERMS = {"term_id": "bigint", "search_query": "string"}

API_PAGES = {
    "fetch_id": "bigint",
    "crawl_date": "date",
    "search_query": "string",
    "page": "int",
    "status": "int",
    "body": "string",
    "fetched_at": "timestamp",
}

SEARCH_PAGES = {
    "fetch_id": "bigint",
    "crawl_date": "date",
    "search_query": "string",
    "page": "int",
    "url": "string",
    "html": "string",
    "fetched_at": "timestamp",
}

PRODUCT_PAGES = {
    "fetch_id": "bigint",
    "crawl_date": "date",
    "product_url": "string",
    "attempt": "int",
    "status": "int",
    "html": "string",
    "fetched_at": "timestamp",
}

RAW_RECORDS = {
    "record_id": "bigint",
    "crawl_date": "date",
    "source": "string",
    "name_raw": "string",
    "price_number": "double",
    "price_raw": "string",
    "sold_number": "double",
    "sold_raw": "string",
    "review_count": "bigint",
    "review_score": "double",
    "original_price": "bigint",
    "original_price_raw": "string",
    "shop_name": "string",
    "shop_location_raw": "string",
}

# Offer attributes of a cleaned listing.
_OFFER_FIELDS = {
    "product_url": "string",
    "name": "string",
    "price": "bigint",
    "sold_count": "bigint",
    "review_count": "bigint",
    "review_score": "double",
    "brand": "string",
    "category": "string",
    "original_price": "bigint",
    "shop_name": "string",
    "shop_location": "string",
    "shipping_fee_est": "bigint",
    "stock_status": "string",
}

LISTINGS = {
    "listing_id": "bigint",
    "crawl_date": "date",
    "source": "string",
    "search_query": "string",
    "page_id": "bigint",
    "page": "int",
    "pos": "int",
    **_OFFER_FIELDS,
    "fetched_at": "timestamp",
    "landed_at": "timestamp",
}

FEED_LISTINGS = {
    "crawl_date": "date",
    "term_id": "bigint",
    "page": "int",
    "pos": "int",
    "source": "string",
    **_OFFER_FIELDS,
}

CATALOG = {
    "id": "bigint",
    "name": "string",
    "source": "string",
    "price": "bigint",
    "sold_count": "bigint",
    "review_count": "bigint",
    "review_score": "decimal(3,2)",
    "brand": "string",
    "category": "string",
    "original_price": "bigint",
    "discount_rate": "bigint",
    "shop_name": "string",
    "shop_location": "string",
    "shipping_fee_est": "bigint",
    "stock_status": "string",
    "rating_count_1s": "bigint",
    "rating_count_5s": "bigint",
    "est_monthly_revenue": "bigint",
    "crawled_at": "timestamp",
}

HISTORY = {
    "id": "bigint",
    "name": "string",
    "source": "string",
    "crawl_date": "date",
    "price": "bigint",
    "sold_count": "bigint",
    "review_count": "bigint",
    "review_score": "decimal(3,2)",
    "brand": "string",
    "category": "string",
    "est_monthly_revenue": "bigint",
    "created_at": "timestamp",
}

SALE_PERIODS = {
    "id": "bigint",
    "period_name": "string",
    "start_date": "date",
    "end_date": "date",
    "period_type": "string",
    "description": "string",
    "created_at": "timestamp",
}

TITLE_LABELS = {"label_id": "bigint", "name": "string", "product_type": "string"}

SHOP_POOL = {"shop_name": "string", "source": "string", "shop_location": "string"}

KEYWORD_RULES = {
    "rule_id": "bigint",
    "applies_to": "string",
    "tag": "string",
    "keyword": "string",
}

INPUT_TABLES = {
    "search_terms": SEARCH_TERMS,
    "api_pages": API_PAGES,
    "search_pages": SEARCH_PAGES,
    "product_pages": PRODUCT_PAGES,
    "raw_records": RAW_RECORDS,
    "listings": LISTINGS,
    "all_products": CATALOG,
    "price_history": HISTORY,
    "sale_periods": SALE_PERIODS,
    "title_labels": TITLE_LABELS,
    "shop_pool": SHOP_POOL,
    "keyword_rules": KEYWORD_RULES,
}

RUN_SUMMARY = {
    "run_date": "date",
    "run_at": "timestamp",
    "api_count": "bigint",
    "web_count": "bigint",
    "processed_total": "bigint",
    "rejected_total": "bigint",
    "products_after": "bigint",
    "history_added": "bigint",
}

DELIVERIES = {
    "call_date": "date",
    "crawl_date": "date",
    "loaded": "bigint",
    "rejected": "bigint",
    "late": "bigint",
    "stale": "bigint",
    "history_added": "bigint",
    "products_after": "bigint",
}

# Types of landed pages; each has its own fetch_id sequence.
PAGE_KINDS = ("api", "search", "product")

SEEN_FETCHES = {"crawl_date": "date", "kind": "string", "fetch_id": "bigint"}

LATE_PAGES = {
    "crawl_date": "date",
    "outcome": "string",
    "was_loaded": "boolean",
    **{f"{kind}_fetches": "bigint" for kind in PAGE_KINDS},
    "history_added": "bigint",
    "repriced": "bigint",
    "missed_products": "bigint",
}

# Lists the columns of a row whose values were imputed rather than observed.
IMPUTED_FIELDS = "imputed_fields"
IMPUTATION_FLAGS = {IMPUTED_FIELDS: "array<string>"}

# Catalog columns that every new listing of a product overwrites.
REFRESHED_COLUMNS = (
    "price",
    "sold_count",
    "review_count",
    "original_price",
    "discount_rate",
    "stock_status",
    "est_monthly_revenue",
    "crawled_at",
)

# Observed catalog columns that keep the value of a product's first listing.
FROZEN_COLUMNS = (
    "review_score",
    "brand",
    "category",
    "shop_name",
    "shop_location",
    "shipping_fee_est",
)

# Catalog columns that a daily snapshot copies into the history.
SNAPSHOT_COLUMNS = (
    "price",
    "sold_count",
    "review_count",
    "review_score",
    "brand",
    "category",
    "est_monthly_revenue",
)

# Defaults for columns missing from stored warehouse rows; unlisted columns default to null.
COLUMN_DEFAULTS = {
    "sold_count": 0,
    "review_count": 0,
    "review_score": 0,
    "rating_count_1s": 0,
    "rating_count_5s": 0,
    IMPUTED_FIELDS: [],
}


def to_ddl(schema: Layout) -> str:
    """Convert a schema mapping to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
