"""Check that the range join matches an all-pairs comparison regardless of partitioning."""

import math
from unittest.mock import patch

import numpy as np
import pytest

from shelftrack.llm import embedding_dedup
from shelftrack.llm.embedding_dedup import find_near_duplicate_vectors
from shelftrack.llm.pivots import Pivots, normalize_rows
from shelftrack.sources.frames import literal_table
from tests.llm.support import with_conflicting_columns
from tests.support import assert_rows_equal, collect_sorted_tuples

EMBEDDING_SCHEMA = {"vec_id": "bigint", "embedding": "array<double>"}
INVALID_EMBEDDINGS = [
    None,
    None,
    [],
    [0.0, -0.0],
    [0.0, -0.0],
    [1.0, None],
    [math.nan, 1.0],
    [math.inf],
]


def cluster_by_brute_force(rows, min_cosine):
    def normalize(vector):
        is_valid = (
            vector
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )
        return [x / math.hypot(*vector) for x in vector] if is_valid else None

    unit_vectors = [normalize(vector) for _, vector in rows]
    neighbors = [
        {
            j
            for j, right in enumerate(unit_vectors)
            if left and right and i != j and dot_product(left, right) >= min_cosine
        }
        for i, left in enumerate(unit_vectors)
    ]
    for index, (vec_id, _) in enumerate(rows):
        visited, frontier = set(), {index}
        while frontier:
            visited |= frontier
            frontier = set().union(*[neighbors[node] for node in frontier]) - visited
        component_id = min(
            (rows[node][0] for node in visited if rows[node][0] is not None),
            default=None,
        )
        yield vec_id, len(
            neighbors[index]
        ), component_id, vec_id is not None and vec_id == component_id


def dot_product(left, right):
    return math.fsum(x * y for x, y in zip(left, right))


def generate_clustered_vectors(seed, n_clusters, cluster_size, dim, spread):
    rng = np.random.default_rng(seed)
    centroids = normalize_rows(rng.normal(size=(n_clusters, dim))).repeat(
        cluster_size, axis=0
    )
    return centroids + rng.normal(size=centroids.shape) * spread / math.sqrt(dim)


@pytest.mark.parametrize(
    ("width", "cosine", "cut"),
    [
        (3, 0.99, {"cell_rows": 8}),
        (6, 0.9, {"cell_rows": 30, "tile_components": 60}),
        (24, 0.9, {"cell_rows": 1, "max_pivots": 3, "tile_components": 500}),
        (8, -0.2, {}),
    ],
)
def test_links_and_components_match_brute_force(spark, width, cosine, cut):
    clusters = [
        generate_clustered_vectors(1, 30, 4, width, 0.3),
        generate_clustered_vectors(2, 1, 90, width, 0.25),
    ]
    vectors = np.vstack(
        [*clusters, generate_clustered_vectors(3, 80, 1, width, 0)]
    ).tolist()
    scaled = [[x * factor for x in vectors[0]] for factor in (1e300, 1e-300, -1)]
    rows = list(
        enumerate(
            [
                *INVALID_EMBEDDINGS,
                *vectors,
                *scaled,
                *[vectors[5]] * 20,
                vectors[7][:-1],
            ],
            -9,
        )
    )
    rows += [rows[20], (rows[21][0], vectors[-1]), (None, vectors[-2]), (None, None)]
    input_df = with_conflicting_columns(
        literal_table(spark, rows, EMBEDDING_SCHEMA), "kept", "n_links", "node", "home"
    )
    assert_rows_equal(
        find_near_duplicate_vectors(input_df.repartition(3), cosine, **cut),
        cluster_by_brute_force(rows, cosine),
    )


def test_threshold_is_compared_in_double_precision(spark):
    def make_unit_vector(cosine, axis):
        return [cosine, *[0.0] * axis, math.sqrt(1 - cosine**2)]

    rows = enumerate(
        [[1.0], make_unit_vector(0.9 + 1e-12, 0), make_unit_vector(0.9 - 1e-12, 1)]
    )
    result_df = find_near_duplicate_vectors(
        literal_table(spark, rows, EMBEDDING_SCHEMA)
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 1, 0, True),
        (1, 1, 0, False),
        (2, 0, 2, True),
    ]


def test_dense_cluster_is_linked_without_pairwise_comparison(spark):
    input_df = literal_table(
        spark,
        enumerate(generate_clustered_vectors(4, 1, 30_000, 16, 0.01).tolist()),
        EMBEDDING_SCHEMA,
    )
    with patch.object(
        embedding_dedup, "_joined", wraps=embedding_dedup._joined
    ) as join_spy:
        result_df = find_near_duplicate_vectors(input_df, tile_components=2**16)
    assert collect_sorted_tuples(
        result_df.groupBy("n_links", "component_id").count()
    ) == [(29_999, 0, 30_000)]
    assert join_spy(*join_spy.call_args.args).isEmpty()


def test_only_boundary_points_are_replicated():
    points = normalize_rows(generate_clustered_vectors(5, 200, 20, 64, 0.15))
    pivots = Pivots.among(points[::20], 0.9)
    assigned_cells, distances = pivots.homes(points)
    assert not pivots.visits(
        points, assigned_cells, np.full(200, distances.max())
    ).any()


def test_handles_high_dimensional_vectors(spark):
    input_df = literal_table(
        spark,
        enumerate(generate_clustered_vectors(6, 3, 4, 200_000, 0.3).tolist()),
        EMBEDDING_SCHEMA,
    )
    assert_rows_equal(
        find_near_duplicate_vectors(input_df),
        [(i, 3, i // 4 * 4, i % 4 == 0) for i in range(12)],
    )


@pytest.mark.parametrize("vectors", [[], INVALID_EMBEDDINGS])
def test_handles_input_without_valid_vectors(spark, vectors):
    result_df = find_near_duplicate_vectors(
        literal_table(spark, enumerate(vectors), EMBEDDING_SCHEMA)
    )
    assert collect_sorted_tuples(result_df) == [
        (i, 0, i, True) for i in range(len(vectors))
    ]
    assert [dtype for _, dtype in result_df.dtypes] == [
        "bigint",
        "bigint",
        "bigint",
        "boolean",
    ]
