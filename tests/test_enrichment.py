"""Tests for derived metrics and the ranges, distributions and flags of imputed values."""

import math
import statistics

import pytest

from shelftrack.operators.imputation import ImputationConfig, enrich_products
from shelftrack.operators.metrics import METRIC_COLUMNS, derive_metrics
from shelftrack.queries import preparation
from shelftrack.sources.tables import read_table
from tests.support import day, read_input_rows, records, table, collect_sorted_tuples

COLUMNS_BY_IMPUTER = {
    preparation.impute_demand: {"sold_count", "review_count", "review_score"},
    preparation.impute_original_price: {"original_price"},
    preparation.impute_fulfilment: {
        "shipping_fee_est",
        "shop_name",
        "shop_location",
        "stock_status",
    },
}
COLUMNS_BY_IMPUTER[preparation.enrich_products] = set().union(
    *COLUMNS_BY_IMPUTER.values()
)


def test_metrics_use_truncated_doubles(spark):
    columns = ("price", "original_price", "sold_count", "review_count", "review_score")
    cases = {
        (16390000, 19990000, 1200, 310, 4.8): (18, 6, 279, 983400000),
        (71000, 100000, 20, 100, 4.5): (28, 2, 90, 71000),
        (1200, 1000, 0, 100, 4.499): (-20, 30, 50, 0),
        (500, 0, 1, None, None): (None, 0, 0, 25),
        (None, 5, 1, 10, float("nan")): (None, 3, 5, None),
        (2**62, None, 2**62, 0, 0.0): (None, 0, 0, None),
    }
    metrics_df = derive_metrics(
        table(spark, "listings", [dict(zip(columns, case)) for case in cases])
    )
    actual = collect_sorted_tuples(metrics_df, "listing_id", *METRIC_COLUMNS)
    assert [row[1:] for row in actual] == list(cases.values())


def test_imputation_is_disabled_by_default(spark):
    enriched_df = enrich_products(table(spark, "listings", [{"sold_count": 0}]))
    assert "imputed_fields" not in enriched_df.columns
    assert collect_sorted_tuples(
        enriched_df, "sold_count", "review_count", "est_monthly_revenue"
    ) == [(0, None, 0)]


def find_missing_fields(listing):
    missing = {
        name
        for name in COLUMNS_BY_IMPUTER[preparation.enrich_products]
        if not listing[name]
    }
    if listing["shipping_fee_est"] == 0:
        missing.discard("shipping_fee_est")
    if listing["shop_name"]:
        missing.discard("shop_location")
    if listing["price"] is None:
        missing.discard("original_price")
    elif (listing["original_price"] or 0) <= listing["price"]:
        missing.add("original_price")
    return missing


@pytest.mark.parametrize("query", COLUMNS_BY_IMPUTER)
def test_imputes_and_flags_exactly_the_missing_fields(spark, rough_dir, query):
    listings = read_input_rows(rough_dir, "listings")
    listings_by_id = {row["listing_id"]: row for row in listings}
    imputed_rows = records(query(spark, rough_dir).drop(*METRIC_COLUMNS))
    assert len(imputed_rows) == len(listings)
    for row in imputed_rows:
        listing = listings_by_id[row["listing_id"]]
        missing = find_missing_fields(listing) & COLUMNS_BY_IMPUTER[query]
        assert row.pop("imputed_fields") == ",".join(sorted(missing))
        assert all(row[name] is not None for name in missing)
        assert all(
            repr(row[name]) == repr(listing[name]) for name in row.keys() - missing
        )


@pytest.fixture(scope="module")
def gap_filling(spark, rough_dir):
    return ImputationConfig(shop_pool=read_table(spark, rough_dir, "shop_pool"))


@pytest.fixture(scope="module")
def stand_ins(spark, gap_filling):
    incomplete_rows = [
        {"name": f"p{i}", "source": source, "sold_count": None, "price": 5_000_000}
        for i in range(3000)
        for source in ("api", "web", "app")
    ]
    return records(
        enrich_products(table(spark, "listings", incomplete_rows), gap_filling)
    )


def assert_distribution(values, probabilities):
    assert set(values) == set(probabilities)
    for value, probability in probabilities.items():
        std_error = math.sqrt(probability * (1 - probability) / len(values))
        assert values.count(value) / len(values) == pytest.approx(
            probability, abs=4 * std_error
        )


def test_imputed_demand_is_within_expected_ranges(stand_ins):
    sold_counts = [row["sold_count"] for row in stand_ins]
    assert {count for count in sold_counts if count < 500} == set(
        range(50, 201)
    ) and max(sold_counts) <= 5000
    assert_distribution(
        [count <= 200 for count in sold_counts], {True: 0.5, False: 0.5}
    )
    for row in stand_ins:
        assert row["sold_count"] // 20 <= row["review_count"] <= row["sold_count"] // 10
    scores = [row["review_score"] for row in stand_ins]
    assert set(scores) == {tenths / 10 for tenths in range(35, 51)}
    assert statistics.mean(scores) == pytest.approx(4.25, abs=0.02)
    assert abs(statistics.correlation(sold_counts, scores)) < 0.04


def test_imputed_original_prices_are_marked_up_to_whole_thousands(stand_ins):
    prices = [row["original_price"] for row in stand_ins]
    assert all(
        5_500_000 <= price <= 7_000_000 and price % 1000 == 0 for price in prices
    )
    assert statistics.mean(prices) == pytest.approx(6_250_000, rel=0.003)
    assert all(9 <= row["discount_rate"] <= 28 for row in stand_ins)


def test_imputed_fulfilment_matches_source_distribution(stand_ins, rough_dir):
    fee_probabilities = {
        "api": {0: 0.7, 12000: 0.15, 15000: 0.15},
        "web": {0: 0.2} | dict.fromkeys((25000, 32000, 45000), 0.8 / 3),
    }
    for source, profile in {"api": "api", "web": "web", "app": "web"}.items():
        source_rows = [row for row in stand_ins if row["source"] == source]
        assert_distribution(
            [row["shipping_fee_est"] for row in source_rows], fee_probabilities[profile]
        )
        pool = [
            shop
            for shop in read_input_rows(rough_dir, "shop_pool")
            if shop["source"] == profile
        ]
        shop_probabilities = {
            (shop["shop_name"], shop["shop_location"]): 1 / len(pool) for shop in pool
        }
        assert_distribution(
            [(row["shop_name"], row["shop_location"]) for row in source_rows],
            shop_probabilities,
        )
    assert {row["stock_status"] for row in stand_ins if row["sold_count"] <= 1000} == {
        "Còn hàng"
    }
    best_seller_statuses = [
        row["stock_status"] for row in stand_ins if row["sold_count"] > 1000
    ]
    assert_distribution(
        best_seller_statuses,
        dict.fromkeys(("Còn hàng", "Sắp hết hàng", "Hết hàng"), 1 / 3),
    )


def test_imputed_values_depend_only_on_seed_and_product(spark, gap_filling, stand_ins):
    later_listing = {
        "name": "p0",
        "sold_count": 0,
        "price": 5_000_000,
        "crawl_date": day(9),
    }
    listings_df = table(spark, "listings", [later_listing, later_listing])
    columns = sorted(COLUMNS_BY_IMPUTER[preparation.enrich_products])
    baseline = next(
        tuple(row[column] for column in columns)
        for row in stand_ins
        if row["listing_id"] == 1
    )
    assert collect_sorted_tuples(
        enrich_products(listings_df, gap_filling), *columns
    ) == [baseline, baseline]
    reseeded_config = ImputationConfig(seed=7, shop_pool=gap_filling.shop_pool)
    assert baseline not in collect_sorted_tuples(
        enrich_products(listings_df, reseeded_config), *columns
    )


def test_imputation_handles_small_values_and_empty_shop_pool(spark):
    listings_df = table(
        spark, "listings", [{"name": None, "price": 500, "sold_count": 3}]
    )
    (row,) = records(
        enrich_products(
            listings_df, ImputationConfig(shop_pool=table(spark, "shop_pool"))
        )
    )
    assert (row["original_price"], row["discount_rate"], row["shop_name"]) == (
        0,
        None,
        None,
    )
    assert 1 <= row["review_count"] <= 10
    assert "shop_name" not in row["imputed_fields"]
