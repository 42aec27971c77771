"""Report what each search term in a feed contributed to the catalog."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.functions.numbers import total
from shelftrack.operators.validation import REJECT_REASON, check_constraints
from shelftrack.schemas import PRODUCT_KEY
from shelftrack.sources.frames import union_tables

_YIELD_METRICS = ("fetches", "delivered", "loaded", "inserted", "inserted_revenue")


def term_yield(
    terms: DataFrame,
    pages: DataFrame,
    listings: DataFrame,
    catalog_before: DataFrame,
    catalog_after: DataFrame,
) -> DataFrame:
    """Return yield metrics for each search term listed or fetched by a single feed.

    ``listings`` were extracted from ``pages``, and loading them turned ``catalog_before`` into
    ``catalog_after``. ``inserted`` attributes each new product to the term that supplied its first
    loaded listing. ``term_id`` is null for fetched terms that are not in ``terms``.
    """
    key = list(PRODUCT_KEY)
    one = F.lit(1)
    is_valid = F.isnull(REJECT_REASON)
    checked = check_constraints(listings)
    first_term_id = F.min(F.struct("crawl_date", "term_id"))["term_id"].alias("term_id")
    new_products = (
        checked.filter(is_valid)
        .groupBy(key)
        .agg(first_term_id)
        .join(catalog_before, key, "anti")
        .join(catalog_after, key)
    )
    revenue = F.col("est_monthly_revenue").alias("inserted_revenue")
    events = union_tables(
        checked.select(
            "term_id", one.alias("delivered"), is_valid.cast("int").alias("loaded")
        ),
        new_products.select("term_id", one.alias("inserted"), revenue),
    )
    term_metrics = events.groupBy("term_id").agg(
        *[F.sum(name).alias(name) for name in _YIELD_METRICS[1:]]
    )
    fetch_counts = pages.groupBy("search_query").agg(
        F.count_distinct("fetch_id").alias("fetches")
    )
    return (
        union_tables(terms.join(term_metrics, "term_id", "left"), fetch_counts)
        .groupBy("search_query")
        .agg(
            F.min("term_id").alias("term_id"),
            *[total(name).alias(name) for name in _YIELD_METRICS]
        )
    )
