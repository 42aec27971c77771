"""Validate models against exact counts, pure-Python references and holdout sets."""

import math
import re
from collections import Counter, defaultdict
from datetime import timedelta
from statistics import fmean, median
from unittest.mock import patch

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shelftrack.models import estimates, forecast, matching, product_types, segments
from shelftrack.queries import market, modelling
from shelftrack.sources.tables import read_table
from tests.brute_force import group_rows
from tests.support import (
    assert_rows_equal,
    data_dir,
    day,
    read_input_rows,
    records,
    table,
    collect_sorted_tuples,
)

DAILY_GROUP_KEY = ("source", "category", "crawl_date")


def read_priced_rows(input_dir, table_name):
    return [
        row for row in read_input_rows(input_dir, table_name) if (row["price"] or 0) > 0
    ]


def read_named_listings(input_dir):
    return [
        row for row in read_input_rows(input_dir, "listings") if row["name"] is not None
    ]


def test_approx_distinct_products(spark, rough_dir):
    groups = group_rows(read_named_listings(rough_dir), *DAILY_GROUP_KEY)
    actual = collect_sorted_tuples(market.approx_distinct_products(spark, rough_dir))
    assert {row[:3]: row[3] for row in actual} == {
        key: len(rows) for key, rows in groups.items()
    }
    for source, category, date, _, *estimated in actual:
        week = [
            groups.get((source, category, date - timedelta(lag)), [])
            for lag in range(7)
        ]
        exact = [
            len({row["name"] for rows in span for row in rows})
            for span in (week[:1], week)
        ]
        assert estimated == pytest.approx(exact, rel=0.02)


def test_approx_price_quantiles(spark, rough_dir):
    groups = group_rows(read_priced_rows(rough_dir, "price_history"), *DAILY_GROUP_KEY)
    actual = collect_sorted_tuples(market.approx_price_quantiles(spark, rough_dir))
    assert len(actual) == len(groups)
    for row in actual:
        prices = sorted(record["price"] for record in groups[row[:3]])
        size = len(prices)
        assert row[3:6] == (size, prices[0], prices[-1])
        for quantile, estimate in zip((0.1, 0.5, 0.9, 0.99), row[6:]):
            ranks = [rank for rank, price in enumerate(prices, 1) if price == estimate]
            assert (
                min(abs(rank - quantile * size) for rank in ranks) <= 0.005 * size + 1
            )


def test_search_prominence(spark, rough_dir):
    edges = defaultdict(Counter)
    for row in {r["listing_id"]: r for r in read_named_listings(rough_dir)}.values():
        term = row["search_query"]
        offer = (row["name"], row["source"])
        edges[term][offer] += 1 / ((row["page"] - 1) * 40 + row["pos"] + 1)
        edges[offer][term] = edges[term][offer]
    out_weights = {node: neighbors.total() for node, neighbors in edges.items()}
    scores = dict.fromkeys(edges, 1 / len(edges))
    for _ in range(20):
        scores = {
            node: 0.15 / len(edges)
            + 0.85
            * sum(
                scores[v] * weight / out_weights[v] for v, weight in neighbors.items()
            )
            for node, neighbors in edges.items()
        }
    expected = [(*v, len(edges[v]), scores[v]) for v in edges if isinstance(v, tuple)]
    assert_rows_equal(modelling.search_prominence(spark, rough_dir), expected)


def test_price_tiers(spark, rough_dir):
    expected = []
    for (category,), rows in group_rows(
        read_priced_rows(rough_dir, "all_products"), "category"
    ).items():
        prices = sorted(row["price"] for row in rows)
        seed_ranks = {t: math.ceil(len(prices) * (2 * t - 1) / 8) for t in (1, 2, 3, 4)}
        centroids = {
            tier: math.log(prices[rank - 1]) for tier, rank in seed_ranks.items()
        }
        for _ in range(15):
            tiers = defaultdict(list)
            for price in prices:
                dists = {
                    t: abs(math.log(price) - centroid)
                    for t, centroid in centroids.items()
                }
                tiers[
                    min(t for t in dists if dists[t] <= min(dists.values()) + 1e-9)
                ].append(price)
            centroids |= {
                tier: fmean(map(math.log, cluster)) for tier, cluster in tiers.items()
            }
        expected += [
            (
                category,
                tier,
                len(cluster),
                cluster[0],
                cluster[-1],
                math.exp(centroids[tier]),
            )
            for tier, cluster in tiers.items()
        ]
    assert_rows_equal(modelling.price_tiers(spark, rough_dir), expected)


@pytest.mark.parametrize(
    ("scale", "share_of_guessing"), [("sf0.01", 0.5), ("sf0.1", 0.25)]
)
def test_type_classifier_beats_majority_class_baseline(
    spark, tmp_path, scale, share_of_guessing
):
    input_dir = data_dir(scale)
    labels, catalog = (
        read_table(spark, input_dir, t) for t in ("title_labels", "all_products")
    )
    predictions_df = product_types.product_type_classifier(
        labels, catalog, str(tmp_path)
    )
    by_name = {row["name"]: row for row in records(predictions_df)}

    labelled = [
        row for row in read_input_rows(input_dir, "title_labels") if row["product_type"]
    ]
    test_set = [row for row in labelled if row["label_id"] % 5 == 0]
    held_out = {row["name"] for row in test_set}
    assert {name for name, row in by_name.items() if row["held_out"]} == held_out
    mode = Counter(
        r["product_type"] for r in labelled if r["name"] not in held_out
    ).most_common(1)
    errors = sum(
        by_name[r["name"]]["predicted_type"] != r["product_type"] for r in test_set
    )
    assert errors <= share_of_guessing * sum(
        r["product_type"] != mode[0][0] for r in test_set
    )
    assert all(0 <= row["confidence"] <= 1 for row in by_name.values())
    metrics = spark.read.parquet(f"{tmp_path}/quality").first()
    assert metrics.accuracy == pytest.approx(1 - errors / len(test_set))


def test_type_classifier_excludes_holdout_from_training_and_can_be_reloaded(
    spark, tmp_path
):
    rows = [
        ("Ốp lưng A", "case"),
        ("Laptop B", "laptop"),
        *[("Ốp lưng C", "leaked")] * 3,
    ]
    labels = table(
        spark, "title_labels", [dict(zip(("name", "product_type"), r)) for r in rows]
    )
    catalog = table(spark, "all_products", [{"name": "OP LUNG D"}, {"name": ""}])
    predictions_df = product_types.product_type_classifier(
        labels, catalog, str(tmp_path)
    )
    types = dict(collect_sorted_tuples(predictions_df, "name", "predicted_type"))
    assert types["Ốp lưng C"] == types["OP LUNG D"] == "case" and types[""] in (
        "case",
        "laptop",
    )
    rescored_df = product_types.predict_types(
        PipelineModel.load(f"{tmp_path}/model"), catalog
    )
    assert (
        dict(collect_sorted_tuples(rescored_df, "name", "predicted_type")).items()
        <= types.items()
    )

    untrained_df = product_types.product_type_classifier(
        labels.limit(0), catalog, str(tmp_path)
    )
    assert (
        collect_sorted_tuples(untrained_df, "predicted_type", "confidence")
        == [(None, None)] * 2
    )


def test_sold_count_estimate(spark, tmp_path):
    catalog = read_table(spark, data_dir(), "all_products")
    estimates_df = estimates.sold_count_estimate(catalog, str(tmp_path))
    splits = group_rows(records(catalog.join(estimates_df, "id")), "split")
    baseline = math.log1p(median(row["sold_count"] for row in splits["train",]))
    test_set = [
        (math.log1p(row["sold_count"]), row["estimated_sold"])
        for row in splits["test",]
    ]
    mae = fmean(abs(label - math.log1p(estimate)) for label, estimate in test_set)
    assert mae <= 0.5 * fmean(abs(label - baseline) for label, _ in test_set)
    assert all(0 <= row["estimated_sold"] < math.inf for row in splits["missing",])

    perturbed_df = catalog.withColumn(
        "sold_count", F.expr("if(id % 5 = 0, 9, 1) * sold_count")
    )
    assert collect_sorted_tuples(
        estimates.sold_count_estimate(perturbed_df, str(tmp_path))
    ) == collect_sorted_tuples(estimates_df)


def test_fair_price_estimate(spark, tmp_path):
    catalog = read_table(spark, data_dir("sf0.1"), "all_products")
    estimates_df = estimates.fair_price_estimate(catalog, str(tmp_path))
    splits = group_rows(records(catalog.join(estimates_df, "id")), "split")
    medians = {
        category: median(row["price"] for row in rows)
        for (category,), rows in group_rows(splits["train",], "category").items()
    }
    baseline = fmean(
        abs(math.log(r["price"] / medians[r["category"]])) for r in splits["test",]
    )
    assert (
        fmean(abs(math.log(r["price_ratio"])) for r in splits["test",])
        <= 0.5 * baseline
    )
    assert all(
        r["fair_price"] > 0 and r["price_ratio"] is None for r in splits["missing",]
    )

    perturbed_df = catalog.withColumn(
        "price", F.expr("if(id % 5 = 0, 9, 1) * price")
    ).repartition(5)
    rerun_df = estimates.fair_price_estimate(perturbed_df, str(tmp_path))
    assert collect_sorted_tuples(rerun_df, "id", "fair_price") == collect_sorted_tuples(
        estimates_df, "id", "fair_price"
    )


def test_fair_price_estimate_learns_from_rare_tokens(spark, tmp_path):
    def make_offer(index):
        model_id = index % 401
        common_tokens = " ".join(
            f"common{(7 * index + 13 * i) % 300}" for i in range(5)
        )
        return {
            "name": f"{common_tokens} model{model_id}",
            "price": 10 ** (4 + model_id % 2),
        }

    catalog = table(spark, "all_products", map(make_offer, range(401 * 20)))
    estimates_df = estimates.fair_price_estimate(catalog, str(tmp_path)).filter(
        "split = 'test'"
    )
    assert estimates_df.agg(F.avg(F.abs(F.log10("price_ratio")))).first()[0] < 0.15


def test_tokens_beyond_solver_feature_limit_are_fitted_on_executors(spark, tmp_path):
    def make_offer(index):
        model_id = index % 101
        return {
            "name": f"model{model_id} serial{index}",
            "price": 10 ** (4 + model_id % 2),
        }

    catalog = table(spark, "all_products", map(make_offer, range(101 * 20)))
    feature_counts = []
    original_fit = estimates.LinearRegression.fit

    def spy_fit(estimator, train_df):
        model = original_fit(estimator, train_df)
        feature_counts.append(model.numFeatures)
        return model

    def estimate_fair_prices():
        estimates_df = estimates.fair_price_estimate(catalog, str(tmp_path))
        return dict(collect_sorted_tuples(estimates_df, "id", "fair_price"))

    expected = estimate_fair_prices()
    with (
        patch.object(estimates, "_SOLVER_WEIGHTS", 32, create=True),
        patch.object(estimates.LinearRegression, "fit", spy_fit),
    ):
        actual = estimate_fair_prices()
    assert set(feature_counts) == {32}
    assert actual == pytest.approx(expected, rel=0.05)


def test_estimates_with_zero_or_one_training_row(spark, tmp_path):
    blank = {"id": 5, "name": "", "brand": None, "category": None}
    for rows, expected in [
        ([blank], (None, None)),
        ([{}, blank], pytest.approx((10, 100), 1e-5)),
    ]:
        catalog = table(spark, "all_products", rows)
        estimates_df = estimates.sold_count_estimate(catalog, str(tmp_path)).join(
            estimates.fair_price_estimate(catalog, str(tmp_path)), "id"
        )
        for row in records(estimates_df):
            assert (row["estimated_sold"], row["fair_price"]) == expected


@pytest.mark.parametrize(
    ("scale", "weeks_back"), [("sf0.01", 0), ("sf0.01", 1), ("sf0.01", 2), ("sf0.1", 0)]
)
def test_forecast_beats_naive_baseline_without_data_leakage(spark, scale, weeks_back):
    history = read_table(spark, data_dir(scale), "price_history")
    calendar = read_table(spark, data_dir(scale), "sale_periods")
    as_of_date = history.agg(F.max("crawl_date")).first()[0] - timedelta(
        weeks=weeks_back
    )
    history = history.filter(F.col("crawl_date") <= as_of_date)
    forecast_df = forecast.demand_forecast(history, calendar)
    rows = collect_sorted_tuples(forecast_df)

    counts = {
        (row["name"], row["source"], (as_of_date - row["crawl_date"]).days): row[
            "sold_count"
        ]
        for row in records(history.filter("sold_count > 0"))
    }

    def weekly_units(key, lag):
        endpoints = counts.get((*key, lag)), counts.get((*key, lag + 7))
        return max(endpoints[0] - endpoints[1], 0) if all(endpoints) else None

    expected = {
        k[:2]: (weekly_units(k[:2], 0), weekly_units(k[:2], 7))
        for k in counts
        if k[2] == 0
    }
    assert {row[:2]: row[2:4] for row in rows} == expected
    assert all(0 <= value < math.inf for row in rows for value in row[4:])
    scored = [row[2:5] for row in rows if None not in row]
    error = sum(abs(actual - predicted) for actual, _, predicted in scored)
    assert error < sum(abs(actual - naive) for actual, naive, _ in scored)

    multiplier = F.when(F.col("crawl_date") > as_of_date - timedelta(7), 9).otherwise(1)
    perturbed_df = history.withColumn("sold_count", F.col("sold_count") * multiplier)
    rerun_df = forecast.demand_forecast(perturbed_df, calendar)
    backtest_cols = ("name", "source", "backtest_units")
    assert collect_sorted_tuples(rerun_df, *backtest_cols) == collect_sorted_tuples(
        forecast_df, *backtest_cols
    )


def test_matching_links_reworded_titles_but_not_variants(spark):
    offers = [
        ("phone", "Điện thoại Nova Kiru 12 8GB/128GB Đen NV1200", "/1"),
        ("phone", "DIEN THOAI NOVA KIRU 12 8GB 128GB DEN - NV1200", None),
        (
            "phone",
            "[Giao nhanh] Điện thoại Nova Kiru 12 8GB/128GB Đen NV1200 giá sốc",
            "/1",
        ),
        ("larger phone", "Điện thoại Nova Kiru 12 8GB/256GB Đen NV1200", None),
        ("cable on a reused link", "Cáp sạc Belo 1m Trắng BL0007", "/1"),
        ("no words", "…", "/1"),
    ]
    rows = [
        {"name": name, "product_url": url, "crawl_date": day(2)}
        for _, name, url in offers
    ]
    matched_df = matching.same_product_matching(
        table(spark, "all_products"), table(spark, "listings", rows)
    )
    master_ids = dict(collect_sorted_tuples(matched_df, "name", "master_id"))
    assert len(set(master_ids.values())) == 4
    assert len({(label, master_ids[name]) for label, name, _ in offers}) == 4


def test_generic_title_does_not_link_variants_or_suppress_matches(spark):
    groups = [
        [("Apple iPhone 15", 19_000_000)],
        [
            ("Apple iPhone 15 128GB", 19_000_000),
            ("Điện thoại Apple iPhone 15 128GB", 19_500_000),
        ],
        [("Apple iPhone 15 256GB", 22_000_000)],
        [("Apple iPhone 14 128GB", 17_000_000)],
        [("Điện thoại Apple iPhone 15 Pro Max 128GB", 29_000_000)],
        [("Ốp lưng điện thoại Apple iPhone 15 128GB", 90_000)],
        [("Zumo Veka Tilo", 50_000)],
        [
            ("Loa Zumo Veka Tilo âm trầm gỗ sồi", 900_000),
            ("Loa gỗ sồi Zumo Veka Tilo âm trầm Đen", 950_000),
        ],
        [("Đồng hồ Kiraxo Velum thép mạ", 9_000_000)],
        [("Dây đồng hồ Kiraxo Velum thép mạ", 200_000)],
    ]
    rows = [{"name": name, "price": price} for group in groups for name, price in group]
    catalog = read_table(spark, data_dir(), "all_products")
    matched_df = matching.same_product_matching(catalog, table(spark, "listings", rows))
    master_ids = dict(collect_sorted_tuples(matched_df, "name", "master_id"))
    ids_per_group = [{master_ids[name] for name, _ in group} for group in groups]
    assert all(len(ids) == 1 for ids in ids_per_group)
    assert len(set.union(*ids_per_group[1:])) == len(groups) - 1


def test_matching_agrees_with_model_codes_in_sample_titles(spark):
    def count_pairs(labels):
        return sum(math.comb(size, 2) for size in Counter(labels).values())

    matched = collect_sorted_tuples(
        modelling.same_product_matching(spark, data_dir()), "name", "master_id"
    )
    code_re = re.compile(r"[A-Z]{2}\d{4}")
    labelled = [
        (code[0], master_id)
        for name, master_id in matched
        if (code := code_re.search(name))
    ]
    codes, master_ids = zip(*labelled)
    assert count_pairs(labelled) >= 0.95 * max(
        count_pairs(codes), count_pairs(master_ids)
    )


def test_segments_align_with_product_types(spark):
    input_dir = data_dir("sf0.1")
    assignments_df = segments.assign_segments(
        read_table(spark, input_dir, "all_products")
    )
    labels = read_table(spark, input_dir, "title_labels").dropna()
    labelled = records(
        assignments_df.join(labels, "name").select("segment", "product_type")
    )
    majority_count = sum(
        max(Counter(row["product_type"] for row in rows).values())
        for (segment,), rows in group_rows(labelled, "segment").items()
        if segment != segments.UNSEGMENTED
    )
    assert majority_count >= 0.9 * len(labelled)
    for (label,), rows in group_rows(labelled, "product_type").items():
        if len(rows) > 50:
            assert max(Counter(row["segment"] for row in rows).values()) >= 0.7 * len(
                rows
            ), label

    summary = records(modelling.title_segments(spark, input_dir))
    assert 6 <= len(summary) <= 12
    assert sum(row["products"] for row in summary) == assignments_df.count()
