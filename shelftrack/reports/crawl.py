"""Crawler monitoring reports: fetch failures, selector coverage and page yield."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrack.functions.text import has_text
from shelftrack.operators.fetches import fetch_failed
from shelftrack.operators.html_feed import Selectors, is_complete, parse_search_pages
from shelftrack.operators.offers import filter_named
from shelftrack.schemas import PRODUCT_KEY
from shelftrack.sources.frames import union_tables
from shelftrack.sources.scratch import materialize

_COVERED_FIELDS = {
    "with_name": "name_raw",
    "with_url": "product_url",
    "with_price": "price_raw",
    "with_sold": "sold_raw",
    "with_original_price": "original_price_raw",
    "with_location": "shop_location_raw",
}


def crawl_health(
    api_pages: DataFrame, search_pages: DataFrame, product_pages: DataFrame
) -> DataFrame:
    """Count fetches, failures and targets recovered on retry, per day and page kind."""

    def select_outcomes(
        pages: DataFrame, kind: str, target: Column, failed: Column
    ) -> DataFrame:
        page_kind = F.lit(kind).alias("page_kind")
        return pages.select(
            "crawl_date",
            page_kind,
            "fetch_id",
            target.alias("target"),
            failed.alias("failed"),
        )

    page_key = F.concat_ws(":", "page", "search_query")
    outcome_dfs = [
        select_outcomes(api_pages, "api", page_key, fetch_failed()),
        select_outcomes(search_pages, "search", page_key, ~has_text("html")),
        select_outcomes(product_pages, "product", F.col("product_url"), fetch_failed()),
    ]
    failed = F.col("failed")
    fetch_id = F.col("fetch_id")
    target_stats = (
        union_tables(*outcome_dfs)
        .distinct()
        .groupBy("crawl_date", "page_kind", "target")
        .agg(
            F.count("*").alias("fetches"),
            F.count_if(failed).alias("failures"),
            F.min(F.when(failed, fetch_id)).alias("first_failure"),
            F.max(F.when(~failed, fetch_id)).alias("last_success"),
        )
    )
    return target_stats.groupBy("crawl_date", "page_kind").agg(
        F.sum("fetches").alias("fetches"),
        F.sum("failures").alias("failed"),
        (F.sum("failures") / F.sum("fetches")).alias("failure_rate"),
        F.count("*").alias("targets"),
        F.count_if(F.col("last_success").isNull()).alias("lost_targets"),
        F.count_if(F.col("last_success") > F.col("first_failure")).alias(
            "recovered_targets"
        ),
    )


def card_field_coverage(
    search_pages: DataFrame, selectors: Selectors = None
) -> DataFrame:
    """Count non-empty values per card selector and day. A drop indicates a page layout change."""
    cards = F.col("cards")
    count_exprs = {
        "cards": F.size(cards),
        **{
            name: F.size(F.array_remove(cards[field], ""))
            for name, field in _COVERED_FIELDS.items()
        },
        "complete_cards": F.size(F.filter(cards, is_complete)),
    }
    page_stats = (
        parse_search_pages(search_pages, selectors)
        .select(
            "fetch_id",
            "crawl_date",
            *[expr.alias(name) for name, expr in count_exprs.items()],
        )
        .dropDuplicates(["fetch_id"])
    )
    return page_stats.groupBy("crawl_date").agg(
        F.count("*").alias("page_count"),
        F.count_if(cards == 0).alias("cardless_pages"),
        F.count_if((cards > 0) & (F.col("with_price") == 0)).alias("priceless_pages"),
        *[F.sum(name).alias(name) for name in count_exprs],
    )


def crawl_plan_yield(listings: DataFrame, catalog: DataFrame) -> DataFrame:
    """Measure product yield per search term and page to help tune crawl depth.

    For each term, a product counts as ``first_reached`` on the lowest page where it ever appears.
    It is new if it is not in the catalog, and exclusive if no other term returns it.
    """
    product_key = list(PRODUCT_KEY)
    page_key = ["source", "search_query", "page"]
    pages = F.collect_set("page").alias("pages")
    appearances = materialize(
        filter_named(listings).groupBy(*product_key, "search_query").agg(pages)
    )
    first_pages = appearances.select(
        *product_key, "search_query", F.array_min("pages").alias("page")
    )
    min_exprs = [F.min(name).alias(name) for name in ("search_query", "page")]
    term_counts = first_pages.groupBy(product_key).agg(
        *min_exprs, F.count("*").alias("terms")
    )
    metric_dfs = {
        "fetches": filter_named(listings).select(*page_key, "page_id").distinct(),
        "products": appearances.withColumn("page", F.explode("pages")),
        "first_reached": first_pages,
        "new_products": first_pages.join(catalog, product_key, "left_anti"),
        "exclusive_products": term_counts.filter("terms = 1"),
    }
    events = union_tables(
        *[df.select(*page_key, F.lit(1).alias(name)) for name, df in metric_dfs.items()]
    )
    term_window = Window.partitionBy("source", "search_query")
    reached_sum = F.sum("first_reached")
    coverage = reached_sum.over(term_window.orderBy("page")) / reached_sum.over(
        term_window
    )
    counts = events.groupBy(page_key).agg(
        *[F.count(name).alias(name) for name in metric_dfs]
    )
    return counts.withColumn("term_coverage", coverage)
