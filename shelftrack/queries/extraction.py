"""Queries that extract records and listings from landed pages."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.operators import fetches, html_feed, json_feed, ratings
from shelftrack.operators.fetches import PAGE_KEY
from shelftrack.plans import daily, feeds
from shelftrack.rules import API_PAGES_PER_TERM, WEB_PAGES_PER_TERM
from shelftrack.schemas import API, WEB
from shelftrack.sources.scratch import new_scratch_path, materialize
from shelftrack.sources.tables import read_pages, read_table


def search_scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest fetch of each result page in the crawl plan, for both feeds."""
    terms = read_table(spark, data_dir, "search_terms")

    def get_latest_fetches(source: str, table: str, max_pages: int) -> DataFrame:
        latest = fetches.search_scope_filter(
            read_table(spark, data_dir, table), terms, max_pages
        )
        return latest.select(F.lit(source).alias("source"), "*")

    api_fetches = get_latest_fetches(API, "api_pages", API_PAGES_PER_TERM)
    return api_fetches.union(
        get_latest_fetches(WEB, "search_pages", WEB_PAGES_PER_TERM)
    )


def valid_page_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the JSON pages before the first invalid page for each term and date."""
    terms = read_table(spark, data_dir, "search_terms")
    parsed = json_feed.parse_responses(read_pages(spark, data_dir, "api_pages"))
    with_item_count = parsed.withColumn("item_count", F.size("items"))
    pages = fetches.search_scope_filter(
        with_item_count, terms, API_PAGES_PER_TERM, keep=["problem", "item_count"]
    )
    return json_feed.valid_page_prefix(pages).select(
        *PAGE_KEY, "fetch_id", "item_count"
    )


def stopped_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid JSON page that truncated each term's crawl, with the failure reason."""
    terms = read_table(spark, data_dir, "search_terms")
    responses = feeds.extract_api_responses(
        read_pages(spark, data_dir, "api_pages"), terms
    )
    return json_feed.stopped_terms(responses)


def json_listing_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one raw record per product item from each valid JSON response."""
    return json_feed.json_listing_extract(read_pages(spark, data_dir, "api_pages"))


def html_card_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each product card and its six text fields from the search pages."""
    return html_feed.html_card_scan(read_pages(spark, data_dir, "search_pages"))


def complete_card_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cards that have the required listing fields: name, price text and URL."""
    return html_feed.complete_card_filter(html_card_scan(spark, data_dir))


def cap_per_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 180 complete cards per search term and date."""
    terms = read_table(spark, data_dir, "search_terms")
    cards = feeds.extract_search_cards(
        read_pages(spark, data_dir, "search_pages"), terms
    )
    return cards.select(
        *PAGE_KEY, "pos", "card_no", "name_raw", "price_raw", "product_url"
    )


def jsonld_rating_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the review count and score from each fetched product page's JSON-LD."""
    page_ratings = ratings.jsonld_rating_scan(
        read_pages(spark, data_dir, "product_pages")
    )
    return page_ratings.select("fetch_id", *ratings.RATING_COLUMNS).dropDuplicates(
        ["fetch_id"]
    )


def attach_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each card to the rating from the first successful fetch of its URL on the same date."""
    search_pages = read_pages(spark, data_dir, "search_pages")
    cards = html_feed.html_card_scan(search_pages, keep=["crawl_date"])
    card_urls = materialize(
        cards.select("fetch_id", "pos", "crawl_date", "product_url")
    )
    return ratings.attach_ratings(
        card_urls, read_pages(spark, data_dir, "product_pages")
    )


def json_feed_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform JSON feed responses into cleaned, tagged listings with derived metrics."""
    listings = feeds.run_json_feed(
        read_pages(spark, data_dir, "api_pages"),
        new_scratch_path(spark, "api-feed"),
        terms=read_table(spark, data_dir, "search_terms"),
    )
    return listings.drop(
        "product_url", "shop_location", "shipping_fee_est", "stock_status"
    )


def html_feed_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transform HTML feed pages into cleaned, tagged listings with ratings and derived metrics."""
    listings = feeds.run_html_feed(
        read_pages(spark, data_dir, "search_pages"),
        read_pages(spark, data_dir, "product_pages"),
        new_scratch_path(spark, "web-feed"),
        terms=read_table(spark, data_dir, "search_terms"),
    )
    return listings.drop("shop_name", "shipping_fee_est", "stock_status")


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both feeds' listings in the common schema that the daily run passes to the load."""
    return daily.union_feeds(
        daily.LandedPages.of(spark, data_dir), new_scratch_path(spark, "feeds")
    )
