"""Filter landed fetches to the crawl plan, deduplicate retries and detect failures."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.operators.ordered import running, with_range_blocks
from shelftrack.operators.sieve import sieve
from shelftrack.schemas import SEARCH_TERMS
from shelftrack.sources.frames import literal_table

Terms = DataFrame | Sequence[str]
"""Search terms: a table of ``term_id`` and ``search_query``, or a list in crawl order."""

CRAWL_KEY = ("crawl_date", "term_id")
PAGE_KEY = (*CRAWL_KEY, "page")

_FIRST_ERROR_STATUS = 400


def fetch_failed() -> Column:
    """Return whether a fetch received no response or an HTTP error."""
    return F.col("status").isNull() | (F.col("status") >= _FIRST_ERROR_STATUS)


def build_term_table(spark: SparkSession, terms: Terms) -> DataFrame:
    """Build a deduplicated DataFrame of search terms, keeping the first occurrence of each."""
    if isinstance(terms, DataFrame):
        return terms.groupBy("search_query").agg(F.min("term_id").alias("term_id"))
    return literal_table(spark, enumerate(dict.fromkeys(terms), 1), SEARCH_TERMS)


def assign_term_ids(df: DataFrame, order_col: str = "search_query") -> DataFrame:
    """Assign 1-based ids to the distinct search terms, ordered by their minimum ``order_col``."""
    sort_cols = ["place", "search_query"]
    terms = df.groupBy("search_query").agg(F.min(order_col).alias("place"))
    blocks = with_range_blocks(terms.withColumn("terms", F.lit(1)), sort_cols)
    running_counts = running(blocks, [], F.col("block"), sort_cols, sums=["terms"])
    return running_counts.select(
        (F.col("terms_before") + 1).alias("term_id"), "search_query"
    )


def _within_page_limit(max_pages: int | None) -> Column:
    return F.col("page").between(1, max_pages) if max_pages else F.col("page") >= 1


def prefilter_fetches(
    fetches: DataFrame, terms: Terms, max_pages: int | None
) -> DataFrame:
    """Prefilter fetches by term and page for ``search_scope_filter``, without shuffling them."""
    fetches = fetches.filter(_within_page_limit(max_pages))
    if isinstance(terms, DataFrame):
        return sieve(fetches, terms, ["search_query"])
    return fetches.filter(F.col("search_query").isin(list(terms)))


def search_scope_filter(
    fetches: DataFrame, terms: Terms, max_pages: int | None, keep: Sequence[str] = ()
) -> DataFrame:
    """Return the latest fetch per crawl date, term and page, from page 1 to ``max_pages`` if set.

    The result has ``fetch_id``, the number of distinct ``fetches`` and the latest fetch's ``keep``
    columns. Parse pages first and keep the parsed columns to avoid shuffling response bodies.
    """
    fetches = fetches.filter(_within_page_limit(max_pages))
    if not isinstance(terms, DataFrame):
        fetches = prefilter_fetches(fetches, terms, max_pages)
        terms = build_term_table(fetches.sparkSession, terms)
    latest = fetches.groupBy("crawl_date", "search_query", "page").agg(
        F.max("fetch_id").alias("fetch_id"),
        F.count_distinct("fetch_id").alias("fetches"),
        *[F.max_by(name, "fetch_id").alias(name) for name in keep],
    )
    return latest.join(terms, "search_query").select(
        *PAGE_KEY, "fetch_id", "fetches", *keep
    )
