"""Tests for listing validation and review score rounding."""

from decimal import ROUND_HALF_UP, Decimal

from shelftrack.operators.validation import check_constraints, filter_valid_listings
from tests.support import table, collect_sorted_tuples


def test_reject_reason_is_first_violated_constraint(spark):
    cases = [
        ({"name": "", "price": -(2**31), "sold_count": 2**31 - 1, "brand": ""}, None),
        ({"source": None, "price": None}, "missing_key"),
        ({"category": None, "review_score": 87.0}, "missing_field"),
        ({"review_score": float("nan"), "price": 2**31}, "bad_score"),
        ({"review_score": float("-inf")}, "bad_score"),
        ({"review_score": 9.995}, "bad_score"),
        ({"review_count": 2**31}, "out_of_range"),
        ({"shipping_fee_est": -(2**31) - 1}, "out_of_range"),
    ]
    checked_df = check_constraints(
        table(spark, "listings", [listing for listing, _ in cases])
    )
    actual = collect_sorted_tuples(checked_df, "listing_id", "reject_reason")
    assert [reason for _, reason in actual] == [reason for _, reason in cases]


def test_int32_range_check_can_be_disabled(spark):
    checked_df = check_constraints(
        table(spark, "listings", [{"price": 2**40}]), int32=False
    )
    assert collect_sorted_tuples(checked_df, "reject_reason") == [(None,)]


def test_review_scores_round_half_away_from_zero(spark):
    scores = [Decimal(thousandths) / 1000 for thousandths in range(-9990, 9995, 5)]
    listings_df = table(
        spark, "listings", [{"review_score": float(score)} for score in scores]
    )
    expected = [(score.quantize(Decimal("0.01"), ROUND_HALF_UP),) for score in scores]
    assert (
        collect_sorted_tuples(filter_valid_listings(listings_df), "review_score")
        == expected
    )
