"""Test product card extraction from HTML. All markup here, valid or malformed, is synthetic."""

import tracemalloc
import weakref

import pytest
from shelftrack.plans.feeds import run_html_feed, extract_search_cards
from shelftrack.queries import extraction, monitoring
from shelftrack.reports.crawl import card_field_coverage
from shelftrack.rules import CARD_SELECTORS
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    read_input_rows,
    table,
    collect_sorted_tuples,
)

URL = "https://shop.example/catalog/?q=laptop"
CARD_OPEN_TAG = '<div data-qa-locator="product-item">'


def card(name, price="1 ₫"):
    return f'{CARD_OPEN_TAG}<a title href="/{name}">{name}</a><span class=ooOxS>{price}</span></div>'


HTML_FRAGMENTS = [
    CARD_OPEN_TAG,
    "<DIV class=x DATA-QA-LOCATOR='product-item'>",
    "<div>",
    "</div>",
    '<a title="<t>" href="/p">',
    "<a href=q title>",
    "</a>",
    '<span class="ooOxS sales">',
    "<span class=del>",
    "</span>",
    "<br>",
    "<!-- </div> -->",
    "<script>'</div>'</script>",
    " text\u00a0",
    "&lt;&#7889;",
]


@pytest.mark.parametrize(("cap", "names"), [(2, "ac"), (0, "acd"), (None, "acd")])
def test_cap_counts_complete_cards_from_latest_fetches(spark, cap, names):
    fetches = [
        {"page": 1, "html": card("replaced")},
        {"page": 1, "html": card("a") + card("b", price="")},
        {"page": 2, "html": None},
        {"page": 4, "html": card("c") + card("d")},
        {"page": 7, "html": card("too far")},
        {"search_query": "Laptop", "html": card("not planned")},
    ]
    cards_df = extract_search_cards(table(spark, "search_pages", fetches), cap=cap)
    assert collect_sorted_tuples(cards_df, "card_no", "name_raw") == list(
        enumerate(names, 1)
    )


@pytest.fixture(scope="module")
def expected_cards(rough_dir):
    return brute_force.extract_all_cards(read_input_rows(rough_dir, "search_pages"))


def assert_projected_rows_equal(df, expected):
    assert (
        assert_rows_equal(
            df, [[row[column] for column in df.columns] for row in expected]
        )
        > 0
    )


def test_html_card_scan(spark, rough_dir, expected_cards):
    assert_projected_rows_equal(
        extraction.html_card_scan(spark, rough_dir), expected_cards
    )


def test_complete_card_filter(spark, rough_dir, expected_cards):
    complete_cards = filter(brute_force.is_complete, expected_cards)
    assert_projected_rows_equal(
        extraction.complete_card_filter(spark, rough_dir), complete_cards
    )


def test_cap_per_query(spark, rough_dir):
    pages = read_input_rows(rough_dir, "search_pages")
    terms = read_input_rows(rough_dir, "search_terms")
    capped_cards = brute_force.extract_capped_cards(pages, terms, 180)
    assert_projected_rows_equal(
        extraction.cap_per_query(spark, rough_dir), capped_cards
    )


def test_card_field_coverage(spark, rough_dir, expected_cards):
    cards_by_fetch = brute_force.group_rows(expected_cards, "fetch_id")
    fetches = brute_force.deduplicate_fetches(
        read_input_rows(rough_dir, "search_pages")
    )
    expected = []
    for (crawl_date,), daily_fetches in brute_force.group_rows(
        fetches, "crawl_date"
    ).items():
        pages = [cards_by_fetch[fetch["fetch_id"],] for fetch in daily_fetches]
        cards = [row for page in pages for row in page]
        n_pages_without_prices = sum(
            bool(page) and not any(row["price_raw"] for row in page) for page in pages
        )
        field_counts = [
            sum(row[field] != "" for row in cards) for field in list(CARD_SELECTORS)[1:]
        ]
        n_complete = sum(map(brute_force.is_complete, cards))
        expected.append(
            (
                crawl_date,
                len(pages),
                pages.count([]),
                n_pages_without_prices,
                len(cards),
                *field_counts,
                n_complete,
            )
        )
    assert_rows_equal(monitoring.card_field_coverage(spark, rough_dir), expected)
