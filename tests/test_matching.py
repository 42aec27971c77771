"""Check master product groups against brute-force pairwise title matching. The titles are synthetic."""

import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shelftrack.models import matching
from shelftrack.operators.similarity import sort_words_by_rarity
from shelftrack.rules import TIER_WORDS
from shelftrack.sources.tables import read_table
from tests.support import data_dir, records, table, collect_sorted_tuples


def find_matching_pairs(offers, urls_by_product):
    titles = [
        offer | {name: set(offer[name]) for name in ("words", "variant")}
        for offer in offers
    ]
    titles = sorted(
        (title for title in titles if title["words"]),
        key=lambda title: len(title["variant"]),
    )
    doc_frequencies = Counter(word for title in titles for word in title["words"])
    idf = {
        word: math.log1p(len(titles) / count) for word, count in doc_frequencies.items()
    }

    def sum_idf(words):
        return sum(map(idf.get, words))

    weights = {title["node"]: sum_idf(title["words"]) for title in titles}
    for left, right in combinations(titles, 2):
        if left["kind"] != right["kind"] or not left["variant"] <= right["variant"]:
            continue
        overlap = sum_idf(left["words"] & right["words"])
        min_weight, max_weight = sorted([weights[left["node"]], weights[right["node"]]])
        if overlap / min_weight < 0.6 or (right["variant"] - left["variant"]) & set(
            TIER_WORDS
        ):
            continue
        prices = [title["price"] for title in (left, right) if title["price"]] or [1]
        is_similar = (
            max(prices) <= 3 * min(prices)
            and overlap / min_weight >= 0.7
            and overlap / max_weight >= 0.5
        )
        shared_urls = (
            urls_by_product[left["name"], left["source"]]
            & urls_by_product[right["name"], right["source"]]
        )
        has_model_code = any(
            re.fullmatch("[a-z]+[0-9]{3,}", word) for word in left["variant"]
        )
        if (
            left["words"] == right["words"]
            or is_similar
            or shared_urls
            or has_model_code
        ):
            yield left["node"], right["node"], left["variant"] == right["variant"]


def assert_masters_match_brute_force(catalog_df, listings_df):
    offers = records(matching._build_offers(catalog_df, listings_df))
    urls_by_product = defaultdict(set)
    for name, source, url in collect_sorted_tuples(
        listings_df, "name", "source", "product_url"
    ):
        if url:
            urls_by_product[name, source].add((source, url))
    components = {offer["node"]: frozenset([offer["node"]]) for offer in offers}

    def merge_components(edges):
        for left, right in edges:
            if right not in components[left]:
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))

    pairs = list(find_matching_pairs(offers, urls_by_product))
    specific_variants = defaultdict(set)
    merge_components(
        (left, right) for left, right, same_variant in pairs if same_variant
    )
    for left, right, same_variant in pairs:
        if not same_variant:
            specific_variants[min(components[left])].add(min(components[right]))
    merge_components(
        (generic, *candidates)
        for generic, candidates in specific_variants.items()
        if len(candidates) == 1
    )

    node_ids = {(offer["name"], offer["source"]): offer["node"] for offer in offers}
    nodes_by_master = defaultdict(set)
    for row in records(matching.same_product_matching(catalog_df, listings_df)):
        nodes_by_master[row["master_id"]].add(node_ids[row["name"], row["source"]])
    assert len(nodes_by_master) == len(set(components.values()))
    assert set(map(frozenset, nodes_by_master.values())) == set(components.values())


def test_matches_thousands_of_titles_with_common_words(spark):
    rng = random.Random(1)
    words = [
        prefix + suffix
        for prefix in "bcdfgh"
        for suffix in ("ax", "ex", "ix", "ox", "ux")
    ]
    rows = [
        {
            "name": " ".join(rng.sample(words, 11)),
            "price": 4 ** (i % 25),
            "product_url": None,
        }
        for i in range(3000)
    ]
    assert_masters_match_brute_force(
        table(spark, "all_products"), table(spark, "listings", rows)
    )


def test_matches_near_duplicates_urls_model_codes_and_variants_across_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(matching, "_TILE_SIDE", 3)
    rng, rows = random.Random(2), []
    for _ in range(60):
        base_words = [f"w{i}x" for i in rng.sample(range(50), rng.randint(2, 9))]
        variants = rng.sample(
            ["", "", "64GB", "64GB 5", "Pro", "ZX100", "ZX100 64GB", "7"], 2
        )
        for _ in range(25):
            unique_words = [
                f"own{len(rows)}x{i}" for i in range(rng.choice([0, 1, 1, 1, 2, 5]))
            ]
            name = " ".join(
                [*base_words[rng.random() < 0.2 :], rng.choice(variants), *unique_words]
            )
            price = None if rng.random() < 0.03 else int(10 ** rng.uniform(3, 5.5))
            url = f"/{rng.randrange(3)}" if rng.random() < 0.3 else None
            rows.append({"name": name, "price": price, "product_url": url})
    assert_masters_match_brute_force(
        table(spark, "all_products"), table(spark, "listings", rows)
    )


@pytest.fixture
def short_and_long_titles(spark, monkeypatch):
    monkeypatch.setattr(matching, "_TILE_SIDE", 100)
    rng = random.Random(3)
    words = [
        prefix + suffix
        for prefix in "bcdfgh"
        for suffix in ("ax", "ex", "ix", "ox", "ux")
    ]
    names = [" ".join(rng.sample(words, rng.randint(2, 20))) for _ in range(900)]
    rows = [
        {"name": name, "price": 4 ** rng.randrange(25), "product_url": None}
        for name in names
    ]
    return table(spark, "all_products"), table(spark, "listings", rows)


def test_weight_bucketing_preserves_all_matches(short_and_long_titles):
    assert_masters_match_brute_force(*short_and_long_titles)


def test_titles_with_incompatible_weights_share_no_prefix_key(
    spark, short_and_long_titles
):
    offers_df = matching._build_offers(*short_and_long_titles)
    titles_df = sort_words_by_rarity(offers_df, ["node"]).join(
        offers_df.select("node", "kind", "variant"), "node"
    )
    empty_links_df = spark.range(0).selectExpr("id AS node", "id AS block")
    title_count = titles_df.count()
    block_members_df = matching._blocks(titles_df, empty_links_df, title_count)
    min_weights_df, max_weights_df = (
        matching._generate_prefix_keys(block_members_df, title_count, is_lighter)
        .groupBy("key")
        .agg(agg_fn("title.weight"))
        for is_lighter, agg_fn in [(True, F.min), (False, F.max)]
    )
    ratios = [
        max_weight / min_weight
        for _, min_weight, max_weight in collect_sorted_tuples(
            min_weights_df.join(max_weights_df, "key")
        )
    ]
    assert 2 < max(ratios) < 3


def test_sample_data_masters_match_brute_force(spark):
    tables = [
        read_table(spark, data_dir(), name) for name in ("all_products", "listings")
    ]
    assert_masters_match_brute_force(*tables)
