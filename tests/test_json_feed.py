"""Tests for extracting items from JSON responses. All bodies, valid or malformed, are synthetic."""

import json
from shelftrack.plans.feeds import run_json_feed
from tests.support import records, table, collect_sorted_tuples


def body(*items):
    return json.dumps({"data": items})


def test_malformed_page_stops_its_search_term_and_is_reported(spark, tmp_path):
    fetches = [
        {"page": 1, "status": 500},
        {"page": 1, "body": body({"name": "retried"})},
        {"page": 2, "body": body()},
        {"page": 4, "body": body({"name": "after a gap"})},
        {"page": 5, "body": "<html>"},
        {"page": 6, "body": body({"name": "after the stop"})},
        {"search_query": "tv", "page": 6, "body": body({"name": "other term"})},
        {"search_query": "tv", "page": 7, "body": body({"name": "beyond the plan"})},
    ]
    pages_df = table(spark, "api_pages", fetches)
    listings_df = run_json_feed(
        pages_df, str(tmp_path), terms=["tv", "laptop"], pages=6
    )
    assert collect_sorted_tuples(listings_df, "term_id", "page", "name") == [
        (1, 6, "other term"),
        (2, 1, "retried"),
        (2, 4, "after a gap"),
    ]
    stopped_terms_df = spark.read.parquet(f"{tmp_path}/stopped_terms")
    assert collect_sorted_tuples(stopped_terms_df, "term_id", "page", "problem") == [
        (2, 5, "not_a_json_object")
    ]
