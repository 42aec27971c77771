"""Transform each feed's landed pages into cleaned, tagged listings that are ready to load."""

import logging

from pyspark.sql import DataFrame

from shelftrack.operators import html_feed, json_feed
from shelftrack.operators.cleaning import (
    canonical_project,
    clean_api_records,
    clean_web_records,
)
from shelftrack.operators.fetches import (
    PAGE_KEY,
    Terms,
    search_scope_filter,
    prefilter_fetches,
)
from shelftrack.operators.imputation import ImputationConfig, enrich_products
from shelftrack.operators.ratings import attach_ratings
from shelftrack.operators.tagging import tag_brand_category
from shelftrack.rules import (
    API_PAGES_PER_TERM,
    CARDS_PER_TERM,
    DEFAULT_TERMS,
    WEB_PAGES_PER_TERM,
)
from shelftrack.schemas import API, WEB
from shelftrack.sources.scratch import materialize
from shelftrack.sources.store import publish

log = logging.getLogger(__name__)

FEED_ORDER = ("term_id", "page", "pos")
"""Sort columns that reproduce a feed's listing order within a crawl date."""


def extract_api_responses(
    api_pages: DataFrame,
    terms: Terms = DEFAULT_TERMS,
    pages: int | None = API_PAGES_PER_TERM,
) -> DataFrame:
    """Return the latest parsed response for each page in the crawl plan."""
    parsed = json_feed.parse_responses(prefilter_fetches(api_pages, terms, pages))
    return search_scope_filter(parsed, terms, pages, keep=["problem", "items"])


def extract_search_cards(
    search_pages: DataFrame,
    terms: Terms = DEFAULT_TERMS,
    pages: int | None = WEB_PAGES_PER_TERM,
    cap: int | None = CARDS_PER_TERM,
    selectors: html_feed.Selectors = None,
) -> DataFrame:
    """Return the first ``cap`` complete cards per term and date, using each page's latest fetch."""
    parsed = html_feed.parse_search_pages(
        prefilter_fetches(search_pages, terms, pages), selectors
    )
    cards = html_feed.explode_cards(
        search_scope_filter(parsed, terms, pages, ["cards"]), PAGE_KEY
    )
    return html_feed.cap_per_query(html_feed.complete_card_filter(cards), cap)


def _listings(
    cleaned: DataFrame,
    source: str,
    tag_rules: DataFrame | None,
    gap_filling: ImputationConfig | None,
) -> DataFrame:
    tagged = tag_brand_category(cleaned, tag_rules)
    return enrich_products(canonical_project(tagged, source), gap_filling)


def run_json_feed(
    api_pages: DataFrame,
    out_dir: str,
    *,
    terms: Terms = DEFAULT_TERMS,
    pages: int | None = API_PAGES_PER_TERM,
    tag_rules: DataFrame | None = None,
    gap_filling: ImputationConfig | None = None,
) -> DataFrame:
    """Write the JSON feed's listings to ``<out_dir>/listings`` and return the written table.

    An invalid page truncates its term's crawl for that date; see ``<out_dir>/stopped_terms``.
    """
    responses = materialize(
        extract_api_responses(api_pages, terms, pages).drop("fetches")
    )
    num_stopped = publish(
        json_feed.stopped_terms(responses), f"{out_dir}/stopped_terms"
    ).count()
    if num_stopped:
        log.warning(
            "Bad pages cut %d term crawls short; see %s/stopped_terms",
            num_stopped,
            out_dir,
        )
    items = json_feed.json_listing_scan(
        json_feed.valid_page_prefix(responses), PAGE_KEY
    )
    cleaned = clean_api_records(json_feed.json_field_project(items))
    return publish(
        _listings(cleaned, API, tag_rules, gap_filling), f"{out_dir}/listings"
    )


def run_html_feed(
    search_pages: DataFrame,
    product_pages: DataFrame,
    out_dir: str,
    *,
    term: str | None = None,
    terms: Terms | None = None,
    pages: int | None = WEB_PAGES_PER_TERM,
    cap: int | None = CARDS_PER_TERM,
    selectors: html_feed.Selectors = None,
    tag_rules: DataFrame | None = None,
    gap_filling: ImputationConfig | None = None,
) -> DataFrame:
    """Write the HTML feed's listings to ``<out_dir>/listings`` and return the written table.

    Pass either ``term`` or ``terms``. If neither is set, the default terms are used.
    """
    if term is not None and terms is not None:
        raise ValueError("Give either one term or a list of terms, not both")
    if terms is None:
        terms = DEFAULT_TERMS if term is None else [term]
    cards = materialize(
        extract_search_cards(search_pages, terms, pages, cap, selectors)
    )
    cleaned = clean_web_records(attach_ratings(cards, product_pages))
    return publish(
        _listings(cleaned, WEB, tag_rules, gap_filling), f"{out_dir}/listings"
    )
