"""Tests for segmenting long-tail categories, using synthetic titles and terms."""

import random

import numpy as np
import pytest

from shelftrack.models import segments
from shelftrack.rules import OTHER_CATEGORY
from shelftrack.sources.frames import literal_table
from tests.support import table, collect_sorted_tuples


def test_discovers_all_long_tail_segments(spark):
    segment_prices = {f"kind{i} sort{i}": 1000 * 2 ** (i % 8) for i in range(320)}
    rows = [
        {"name": f"{segment} own{i}", "price": price, "category": OTHER_CATEGORY}
        for segment, price in segment_prices.items()
        for i in range(10)
    ]
    result_df = segments.title_segments(table(spark, "all_products", rows))
    assert dict(
        collect_sorted_tuples(result_df, "segment", "products")
    ) == dict.fromkeys(segment_prices, 10)


def test_empty_category_has_no_segments(spark):
    assert (
        collect_sorted_tuples(segments.title_segments(table(spark, "all_products")))
        == []
    )


@pytest.mark.parametrize("pairs_per_task", [0, 60, 10_000])
def test_merge_groups_matches_greedy_agglomerative_clustering(
    spark, monkeypatch, pairs_per_task
):
    monkeypatch.setattr(segments, "_PAIRS_PER_TASK", pairs_per_task)
    monkeypatch.setattr(segments, "_TILE_SIDE", 2)
    rng = random.Random(1)
    counts = np.zeros((20, 12), int)
    for term_counts in counts:
        term_counts[rng.sample(range(12), 3)] = rng.sample(range(1, 99), 3)
    affinity, clusters = counts / counts.sum(axis=0) @ counts.T, [
        [i] for i in range(20)
    ]

    def lift(pair):
        a, b = pair
        return (
            affinity[np.ix_(a, b)].sum()
            * affinity.sum()
            / (affinity[a].sum() * affinity[b].sum())
        )

    while (
        lift(
            best := max(((a, b) for a in clusters for b in clusters if a < b), key=lift)
        )
        >= 1.2
    ):
        clusters = [cluster for cluster in clusters if cluster not in best] + [
            best[0] + best[1]
        ]

    rows = [(f"t{j}", f"g{i:02}", int(n)) for (i, j), n in np.ndenumerate(counts) if n]
    profiles = literal_table(
        spark, rows, {"term": "string", "group": "string", "count": "bigint"}
    )
    result_df = segments._merge_groups(segments._with_term_share(profiles))
    expected = {
        f"g{i:02}": f"g{min(cluster):02}" for cluster in clusters for i in cluster
    }
    assert dict(collect_sorted_tuples(result_df, "group", "segment")) == expected
