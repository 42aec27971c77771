"""Test late-arriving pages and per-feed search terms."""

import json

import pytest

from shelftrack.cli import main
from shelftrack.operators.fetches import assign_term_ids
from shelftrack.sources.warehouse import Warehouse
from tests.brute_force import RowByRowWarehouse
from tests.support import day, records, table, collect_sorted_tuples, write_tables


def make_api_response(fetch_id, day_number, term="laptop", **price_by_name):
    body = json.dumps(
        {
            "data": [
                {"name": name, "price": price} for name, price in price_by_name.items()
            ]
        }
    )
    return {
        "fetch_id": fetch_id,
        "crawl_date": day(day_number),
        "search_query": term,
        "body": body,
    }


def make_search_page(fetch_id, day_number, term="laptop", **price_by_name):
    card_template = '<div data-qa-locator=product-item><a title href="/{0}">{0}</a><span class=ooOxS>{1}'
    html = "".join(
        card_template.format(*item) + "</span></div>" for item in price_by_name.items()
    )
    return {
        "fetch_id": fetch_id,
        "crawl_date": day(day_number),
        "search_query": term,
        "html": html,
    }


def test_each_feed_uses_its_configured_terms_in_order(spark, tmp_path, caplog):
    input_dir = str(tmp_path)
    warehouse_dir = f"{tmp_path}/warehouse"
    write_tables(
        spark,
        input_dir,
        api_pages=[
            make_api_response(1, 1, "tv", A=1),
            make_api_response(2, 1, A=2),
            make_api_response(3, 1, "TV", B=3),
        ],
        search_pages=[make_search_page(1, 1, "tv", C=4), make_search_page(2, 1, D=5)],
        product_pages=[],
        search_terms=[{}],
    )
    term_args = [f"--api-term={term}" for term in ("laptop", "tv", "radio", "laptop")]
    main(["daily-run", "--data", input_dir, "--warehouse", warehouse_dir, *term_args])
    warehouse = Warehouse(spark, warehouse_dir)
    assert collect_sorted_tuples(warehouse.catalog.read(), "name", "price") == [
        ("A", 1),
        ("D", 5),
    ]
    assert collect_sorted_tuples(
        warehouse.summaries.read(), "api_count", "web_count"
    ) == [(2, 1)]
    assert "delivered nothing: 'radio' (api)\n" in caplog.text


def test_term_ids_are_assigned_by_first_occurrence(spark):
    rows = [
        {"term_id": 9 - i, "search_query": term} for i, term in enumerate("b🙂aＡb")
    ]
    terms_df = table(spark, "search_terms", rows)
    assert collect_sorted_tuples(assign_term_ids(terms_df, "term_id")) == list(
        enumerate("bＡa🙂", 1)
    )
    assert collect_sorted_tuples(assign_term_ids(terms_df)) == list(
        enumerate("abＡ🙂", 1)
    )
