"""Test vector codes against a reference product quantiser that uses exact Python integers."""

import math
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from shelftrack.llm import queries
from shelftrack.llm.vector_codes import (
    compress_vectors,
    decompress_vectors,
    train_codebooks,
    read_codebooks,
    write_codebooks,
)
from shelftrack.llm.walsh import nearest_entries, transform
from shelftrack.sources.frames import literal_table
from tests.llm.support import with_conflicting_columns
from tests.support import (
    assert_rows_equal,
    data_dir,
    read_input_rows,
    collect_sorted_tuples,
)

EMBEDDING_SCHEMA = {"vec_id": "bigint", "embedding": "array<double>"}
INVALID_EMBEDDINGS = [
    None,
    [1.0, None],
    [math.nan],
    [math.inf, 0.0],
    [-math.inf],
    [1e300],
]


def nearest(subvector, codebook):
    distances = [
        sum((x - y) ** 2 for x, y in zip(subvector, centroid)) for centroid in codebook
    ]
    return distances.index(min(distances)), min(distances)


def compute_reference_codes(rows, n_subvectors, n_centroids, n_iterations):
    """Return the (vec_id, code, error) tuples for all rows, along with the trained codebooks."""
    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0, row[1]))
    width = -(-max(len(vector) for _, vector in rows) // n_subvectors)
    padded = [
        [math.floor(1024 * x) for x in vector] + [0] * n_subvectors * width
        for _, vector in rows
    ]
    assignments, codebooks = [], []
    for offset in range(0, n_subvectors * width, width):
        subvectors = [vector[offset : offset + width] for vector in padded]
        codebook = subvectors[:n_centroids]
        for _ in range(n_iterations):
            clusters = [[] for _ in codebook]
            for subvector in subvectors:
                clusters[nearest(subvector, codebook)[0]].append(subvector)
            means = [
                [sum(column) // len(cluster) for column in zip(*cluster)]
                for cluster in clusters
            ]
            codebook = [mean or centroid for mean, centroid in zip(means, codebook)]
        assignments.append([nearest(subvector, codebook) for subvector in subvectors])
        codebooks.append(codebook)
    codes = [
        (
            vec_id,
            bytes(index for index, _ in row_assignments),
            sum(error for _, error in row_assignments),
        )
        for (vec_id, _), row_assignments in zip(rows, zip(*assignments))
    ]
    return codes, codebooks


@pytest.mark.parametrize("length", [1, 2, 4, 8, 32])
def test_walsh_transform_is_orthogonal_and_in_sequency_order(length):
    basis = transform(np.eye(length, dtype=np.int64)).T
    assert (basis @ basis.T == length * np.eye(length)).all()
    assert np.count_nonzero(np.diff(basis), axis=1).tolist() == list(range(length))


@given(st.integers(1, 20), st.integers(1, 60), st.integers(0, 47), st.integers(0, 99))
def test_pruned_search_finds_first_nearest_centroid_at_any_magnitude(
    width, n_centroids, bits, seed
):
    rng = np.random.default_rng(seed)
    subvectors, codebook = (
        rng.integers(-(2**bits), 2**bits + 1, (n_rows, width))
        for n_rows in (12, n_centroids)
    )
    actual = zip(*[values.tolist() for values in nearest_entries(subvectors, codebook)])
    assert list(actual) == [
        nearest(subvector, codebook.tolist()) for subvector in subvectors.tolist()
    ]


@pytest.mark.parametrize(("parts", "entries"), [(4, 8), (3, 256), (1, 1)])
def test_codes_match_reference_on_edge_cases(spark, parts, entries):
    rng = random.Random(1)
    vectors = [
        [rng.choice([-0.5, 0, 0.3, rng.random()]) for _ in range(10)] for _ in range(60)
    ]
    rows = list(
        enumerate([*vectors, [], [0.25], [-1e-9] * 10, [9e5] * 10, *vectors[:3]], -4)
    )
    rows += [rows[0], (rows[1][0], vectors[9]), (None, vectors[5])]
    vectors_df = literal_table(
        spark, [*rows, *enumerate(INVALID_EMBEDDINGS, -20)], EMBEDDING_SCHEMA
    )
    vectors_df = with_conflicting_columns(
        vectors_df.repartition(3), "code", "error", "cell", "total"
    )
    codebooks = train_codebooks(vectors_df, parts, entries, passes=3)
    expected, expected_codebooks = compute_reference_codes(rows, parts, entries, 3)
    assert codebooks.entries.tolist() == expected_codebooks
    codes_df = compress_vectors(vectors_df, codebooks)
    assert_rows_equal(codes_df.select("vec_id", "code", "error"), expected)
    assert collect_sorted_tuples(codes_df.select("total").distinct()) == [("mine",)]


def test_reported_error_matches_reconstruction_error_for_high_dimensional_vectors(
    spark,
):
    vectors = np.random.default_rng(2).normal(size=(30, 50_000))
    vectors_df = literal_table(spark, enumerate(vectors.tolist()), EMBEDDING_SCHEMA)
    codebooks = train_codebooks(vectors_df, parts=100, entries=3, passes=1)
    for vec_id, code, error in collect_sorted_tuples(
        compress_vectors(vectors_df, codebooks), "vec_id", "code", "error"
    ):
        assert (
            (np.floor(1024 * vectors[vec_id]) - 1024 * codebooks.decode(code)) ** 2
        ).sum() == error


def test_error_is_null_on_int64_overflow(spark):
    vectors_df = literal_table(spark, [(1, [1e10]), (2, [-1e10])], EMBEDDING_SCHEMA)
    codes_df = compress_vectors(
        vectors_df, train_codebooks(vectors_df, parts=1, entries=1)
    )
    assert collect_sorted_tuples(codes_df, "code", "error") == [(b"\0", None)] * 2


@pytest.mark.parametrize("vectors", [[], INVALID_EMBEDDINGS])
def test_empty_or_invalid_input_produces_no_codes(spark, vectors):
    vectors_df = literal_table(spark, enumerate(vectors), EMBEDDING_SCHEMA)
    assert compress_vectors(vectors_df, train_codebooks(vectors_df)).isEmpty()


def test_vector_codes_query_matches_reference_on_sample_embeddings(spark):
    rows = read_input_rows(data_dir("sf0.001"), "embeddings")
    labels = {row["vec_id"]: row["label"] for row in rows}
    codes, codebooks = compute_reference_codes(
        [(row["vec_id"], row["embedding"]) for row in rows], 4, 256, 4
    )
    digest = sha256(
        ",".join(map(str, np.ravel(codebooks).tolist())).encode()
    ).hexdigest()
    error_by_label = Counter()
    for vec_id, _, error in codes:
        error_by_label[labels[vec_id]] += error
    expected = [
        (vec_id, code.hex(), error, error_by_label[labels[vec_id]], digest)
        for vec_id, code, error in codes
    ]
    assert_rows_equal(queries.vector_codes(spark, data_dir("sf0.001")), expected)


def test_reloaded_codebooks_reconstruct_vectors_with_reported_error(spark, tmp_path):
    vectors_df = queries.read_corpus_table(spark, data_dir("sf0.001"), "embeddings")
    codebooks = train_codebooks(vectors_df, entries=16, passes=1)
    write_codebooks(spark, codebooks, f"{tmp_path}/books")
    loaded_codebooks = read_codebooks(spark, f"{tmp_path}/books")
    assert (loaded_codebooks.digest(), loaded_codebooks.scale) == (
        codebooks.digest(),
        codebooks.scale,
    )

    codes_df = compress_vectors(vectors_df, codebooks).withColumnRenamed(
        "embedding", "given"
    )
    rows = (
        decompress_vectors(codes_df, loaded_codebooks)
        .select("given", "embedding", "error")
        .collect()
    )
    assert len(rows) == codes_df.count() > 0
    for original, reconstructed, error in rows:
        assert (
            sum(
                (1024 * x // 1 - 1024 * y) ** 2 for x, y in zip(original, reconstructed)
            )
            == error
        )


@pytest.mark.parametrize("vectors", [[[1.0, 2.0], [3.0, -4.5]], []])
def test_invalid_codes_decode_to_null(spark, tmp_path, vectors):
    codebooks = train_codebooks(
        literal_table(spark, enumerate(vectors), EMBEDDING_SCHEMA), parts=2, passes=0
    )
    write_codebooks(spark, codebooks, f"{tmp_path}/books")
    loaded_codebooks = read_codebooks(spark, f"{tmp_path}/books")
    codes = [None, b"", b"\0", b"\0\1", b"\0\2", b"\0\1\0", b"\0\1"]
    codes_df = literal_table(
        spark, enumerate(codes), {"vec_id": "bigint", "code": "binary"}
    )
    result_df = decompress_vectors(
        with_conflicting_columns(codes_df, "embedding"), loaded_codebooks
    ).orderBy("vec_id")
    expected = [[1.0, -4.5] if vectors and code == b"\0\1" else None for code in codes]
    assert [row["embedding"] for row in result_df.collect()] == expected
    assert decompress_vectors(codes_df.limit(0), loaded_codebooks).isEmpty()
