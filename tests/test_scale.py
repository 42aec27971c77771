"""Tests for the correctness of skew-resistant operators and the efficiency of query plans."""

import random
import re
from fractions import Fraction
from itertools import product
from unittest.mock import patch

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shelftrack.operators.graph import connected_components
from shelftrack.operators.joins import join_lookup
from shelftrack.operators.merge import upsert_products
from shelftrack.operators.ordered import running, surrogate_id, with_range_blocks
from shelftrack.operators.similarity import similar_titles
from shelftrack.plans.load import prepare_listings
from shelftrack.queries import (
    extraction,
    loading,
    market,
    load_reference_sql,
    preparation,
)
from shelftrack.reports import rivals
from shelftrack.reports.rivals import co_listed_rivals
from shelftrack.session import default_settings
from shelftrack.sources.frames import literal_table
from shelftrack.sources.tables import read_table
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    data_dir,
    table,
    collect_sorted_tuples,
)


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_blockwise_running_totals_match_single_window(spark):
    df = spark.range(3000).select(
        "id",
        F.when(F.col("id") > 50, F.col("id") > 200).alias("group"),
        (F.col("id") > 2900).alias("mostly_tied"),
        F.nullifzero(F.hash("id") % 7).alias("value"),
    )
    order = [F.desc("mostly_tied"), "id"]
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        blocks = with_range_blocks(
            df.withColumn("peak", F.hash("id")), ["group", *order]
        )
    assert blocks.groupBy("block").count().agg(F.max("count")).first()[0] < 1000

    result_df = running(
        blocks, ["group"], F.col("block"), order, sums=["value"], maxima=["peak"]
    )
    group_window = Window.partitionBy("group")
    preceding_window = group_window.orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1
    )
    expected_df = blocks.select(
        "id",
        F.zeroifnull(F.sum("value").over(preceding_window)),
        F.sum("value").over(group_window),
        F.max("peak").over(preceding_window),
    )
    assert collect_sorted_tuples(
        result_df, "id", "value_before", "value_total", "peak_before"
    ) == collect_sorted_tuples(expected_df)


def test_surrogate_ids_are_unique_and_deterministic(spark):
    result_dfs = [
        spark.range(0, 20_000, 1, n_parts).select("id", surrogate_id(["id"]))
        for n_parts in (1, 7)
    ]
    assert collect_sorted_tuples(result_dfs[0]) == collect_sorted_tuples(result_dfs[1])
    assert len({row_id for _, row_id in collect_sorted_tuples(result_dfs[0])}) == 20_000


def test_skewed_key_is_split_when_lookup_is_too_large_to_broadcast(spark):
    join_key = F.when(F.col("id") % 3 > 0, F.col("id")).alias("key")
    facts = spark.range(60_000).select(
        join_key, F.sha1(F.col("id").cast("string")).alias("payload")
    )
    joined_df = join_lookup(facts, facts.groupBy("key").count(), ["key"], "left")
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with default_settings(spark, skew_join_conf):
        assert sum(row["count"] == 20_000 for row in joined_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined_df)


def test_connected_components_of_long_chains_stars_and_cycles(spark):
    nodes = random.Random(2).sample(range(-20_000, 20_000), 20_000)
    chain = sorted(nodes[:15_000])
    star = nodes[15_000:19_900]
    cycle = nodes[19_900:]
    edges = [*zip(chain, chain[1:]), *((star[0], leaf) for leaf in star)]
    edges += zip(cycle, cycle[1:] + cycle)
    result_df = connected_components(
        literal_table(spark, edges * 2, {"a": "bigint", "b": "bigint"})
    )
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    ]
    assert_rows_equal(
        result_df, [(node, root) for node, root in expected if node != root]
    )


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 2)])
def test_similar_titles_matches_brute_force_for_any_title_length(spark, threshold):
    rng = random.Random(4)
    offers = []
    for size, source, _ in product(
        [0, 1, 2, 4, 5, 9, 18, 60, 66, 75], ["api", "web"], range(6)
    ):
        tokens = rng.sample(range(size + size // 7 + 1), size)
        offers.append((len(offers) + 1, source, {f"w{token}" for token in tokens}))
    rows = [
        {"source": source, "name": " ".join(tokens)} for _, source, tokens in offers
    ]
    expected = [
        (api_id, web_id, len(left & right) / len(left | right))
        for (api_id, left_source, left), (web_id, right_source, right) in product(
            offers, offers
        )
        if (left_source, right_source) == ("api", "web") and left
        if len(left & right) >= threshold * len(left | right)
    ]
    result_df = similar_titles(table(spark, "all_products", rows), threshold)
    assert (
        assert_rows_equal(result_df.select("api_id", "web_id", "similarity"), expected)
        > 100
    )


@pytest.mark.parametrize("crowded_above", [0, 15])
def test_rivals_are_independent_of_large_page_threshold(spark, crowded_above):
    input_dir = data_dir("sf0.001")
    result_df = co_listed_rivals(
        read_table(spark, input_dir, "listings"), crowded_above=crowded_above
    )
    assert_matches_sql(result_df, load_reference_sql("co_listed_rivals"), input_dir)


def test_rival_candidates_are_pruned_before_name_lookup(spark):
    rows = [
        {"name": f"p{i:02d}", "page_id": page}
        for i in range(2, 32)
        for page in range(i)
    ]
    with patch.object(
        rivals, "top_per_group", wraps=rivals.top_per_group
    ) as ranking_spy:
        result_df = co_listed_rivals(table(spark, "listings", rows))
    # Of the 870 pairs, 150 rank in a product's top five and a few more tie with them.
    assert ranking_spy.call_args.args[0].count() < 180 and result_df.count() == 150
    top_rivals = collect_sorted_tuples(
        result_df.filter("name = 'p31'"), "rival_rank", "rival_name", "shared_pages"
    )
    assert top_rivals == [(rank, f"p{31 - rank}", 31 - rank) for rank in range(1, 6)]


def test_rivals_on_two_huge_pages_avoid_all_pairs_join(spark):
    listings = spark.range(200_000).select(
        F.col("id").alias("listing_id"),
        (F.col("id") % 2).alias("page_id"),
        F.format_string("p%06d", F.expr("id div 2")).alias("name"),
        F.lit("web").alias("source"),
    )
    result_df = co_listed_rivals(listings).groupBy("rival_name").count()
    assert collect_sorted_tuples(result_df) == [
        *((f"p00000{n}", 99_999) for n in range(5)),
        ("p000005", 5),
    ]


def test_rivals_on_random_large_pages_are_exact_with_subquadratic_candidates(spark):
    def compute_rivals(num_products):
        rng = random.Random(5)
        masks = {f"p{i:05d}": rng.getrandbits(16) for i in range(num_products)}
        rows = [
            (name, i)
            for name, mask in masks.items()
            for i in range(16)
            if mask >> i & 1
        ]
        listings = table(
            spark, "listings", [{"name": name, "page_id": i} for name, i in rows]
        )
        with (
            patch.object(rivals, "_near_rivals", wraps=rivals._near_rivals) as near,
            patch.object(
                rivals, "_far_candidates", wraps=rivals._far_candidates
            ) as far,
        ):
            result_df = co_listed_rivals(listings)
        return (
            masks,
            result_df,
            sum(spy(*spy.call_args.args).count() for spy in (near, far)),
        )

    masks, result_df, candidate_count = compute_rivals(1200)
    expected = []
    for name, mask in masks.items():
        counts = [
            (key, (mask & m).bit_count(), (mask | m).bit_count())
            for key, m in masks.items()
        ]
        ranked = sorted(
            (-shared / union, -shared, key)
            for key, shared, union in counts
            if shared > 1
        )
        top_rivals = [rival for *_, rival in ranked if rival != name]
        expected += [
            (name, rank, rival) for rank, rival in enumerate(top_rivals[:5], 1)
        ]
    assert (
        collect_sorted_tuples(result_df, "name", "rival_rank", "rival_name") == expected
    )
    # An all-pairs join would produce four times as many candidates for twice the products.
    assert compute_rivals(2400)[2] < 2.5 * candidate_count


def test_upsert_shuffles_catalog_once_and_assigns_ids_only_to_inserts(spark):
    catalog = table(spark, "all_products", [{"id": 7}])
    changes, _ = prepare_listings(table(spark, "listings", [{}, {"name": "B"}]))
    merged_df = upsert_products(catalog, changes)
    assert get_physical_plan(merged_df).count("Exchange hashpartitioning") == 1
    assert [
        row_id > 7 for _, row_id in collect_sorted_tuples(merged_df, "name", "id")
    ] == [False, True]


def test_run_summary_does_not_build_snapshots(spark):
    assert not re.search(
        "Join|Window|sequence",
        get_physical_plan(loading.run_summary(spark, data_dir())),
    )


@pytest.mark.parametrize(
    ("query", "parser"),
    [
        (extraction.cap_per_query, "ArrowEvalPython"),
        (extraction.stopped_terms, "parseJson"),
    ],
)
def test_pages_outside_crawl_plan_are_filtered_before_parsing(spark, query, parser):
    with default_settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        _, before_parsing = get_physical_plan(query(spark, data_dir())).split(parser)
    assert re.search("BroadcastHashJoin .* LeftSemi", before_parsing)


def test_top_revenue_pushes_down_filter_and_limits_before_shuffle(spark):
    post_shuffle, pre_shuffle = get_physical_plan(
        market.top_revenue(spark, data_dir())
    ).split("Exchange")
    assert (
        "WindowGroupLimit" in pre_shuffle
        and "IsNotNull(est_monthly_revenue)" in pre_shuffle
    )
    assert "shop_name" not in post_shuffle + pre_shuffle


@pytest.mark.parametrize(
    "query",
    [
        preparation.clean_web_records,
        preparation.tag_brand_category,
        preparation.impute_demand,
    ],
)
def test_row_wise_jobs_avoid_shuffles_and_python_udfs(spark, query):
    assert not re.search("Exchange|Python", get_physical_plan(query(spark, data_dir())))


def test_pages_are_parsed_once(spark):
    with default_settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        assert (
            get_physical_plan(extraction.cap_per_query(spark, data_dir())).count(
                "ArrowEvalPython"
            )
            == 1
        )
        assert (
            get_physical_plan(extraction.json_listing_extract(spark, data_dir())).count(
                "parseJson"
            )
            == 1
        )
        assert (
            get_physical_plan(extraction.attach_ratings(spark, data_dir())).count(
                "parseJson"
            )
            == 1
        )
