"""Compress embeddings to a few bytes each using integer product quantisation.

A vector is split into subvectors, and each is replaced by the index of the nearest centroid in its
subspace's codebook. Exact integer arithmetic makes the codes reproducible on any cluster.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelftrack.llm.arrays import sizes_to_offsets
from shelftrack.llm.columns import arrow_schema, limit_arrow_batches, with_struct_fields
from shelftrack.llm.vectors import max_abs_component, to_padded_matrix
from shelftrack.llm.walsh import nearest_entries
from shelftrack.sources.frames import literal_table

_MAX_SCALED_COMPONENT = 2**48
# Chunk size limits that keep component sums from overflowing 64 bits.
_WORKING_CELLS, _MOST_ROWS = 2**19, 2**13

_CODES_SCHEMA = "code binary, error bigint"
_TOTALS_SCHEMA = "cell int, total decimal(38,0)"
_CODEBOOKS_SCHEMA = {
    "shape": "array<int>",
    "components": "array<bigint>",
    "scale": "bigint",
}


@dataclass(frozen=True)
class Codebooks:
    """Product quantisation codebooks.

    ``entries`` has shape (subspace, centroid, dimension) and stores x as floor(scale * x).
    """

    entries: np.ndarray
    scale: int

    def digest(self) -> str:
        """Fingerprint the codebooks: the SHA-256 of all components as comma-separated decimals."""
        return sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def decode(self, code: bytes) -> np.ndarray:
        """Reconstruct a vector from its code."""
        return self.entries[np.arange(len(code)), list(code)].ravel() / self.scale

    def cut(self, vectors: pa.Array) -> np.ndarray:
        """Split vectors into scaled integer subvectors with shape (subspace, vector, dimension)."""
        parts, _, width = self.entries.shape
        scaled = np.floor(to_padded_matrix(vectors, parts * width) * self.scale).astype(
            np.int64
        )
        return scaled.reshape(len(vectors), parts, width).swapaxes(0, 1)

    def assign(
        self, vectors: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the subvectors, nearest centroid indices and squared distances for each chunk."""
        parts, _, width = self.entries.shape
        chunk_size = min(_MOST_ROWS, _WORKING_CELLS // (parts * width) + 1)
        for start in range(0, len(vectors), chunk_size):
            subvectors = self.cut(vectors[start : start + chunk_size])
            yield subvectors, *map(
                np.array, zip(*map(nearest_entries, subvectors, self.entries))
            )


def train_codebooks(
    vectors: DataFrame,
    parts: int = 4,
    entries: int = 256,
    passes: int = 4,
    scale: int = 1024,
) -> Codebooks:
    """Train a k-means codebook for each of ``parts`` equal subspaces of ``embedding``.

    Centroids are seeded from the ``entries`` rows with the smallest ``vec_id``, or all rows if
    there are fewer. Null ids sort last, and ties are broken by vector. Each of the ``passes`` moves
    every centroid to the floored mean of its assigned subvectors; unused centroids are unchanged.
    Rows are not deduplicated. If there are no valid rows, the codebooks are empty.

    Each pass scans all valid rows once and shuffles only per-task partial sums, not vectors.
    See ``compress_vectors`` for which rows are valid.
    """
    if parts < 1 or not 1 <= entries <= 256:
        raise ValueError(
            "A code needs at least one part, and from 1 to 256 entries for each"
        )
    valid_vectors = _filter_valid_vectors(vectors.select("vec_id", "embedding"), scale)
    max_dim = valid_vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    codebooks = Codebooks(np.zeros((parts, 0, -(-max_dim // parts)), np.int64), scale)
    seeds = (
        valid_vectors.orderBy(F.asc_nulls_last("vec_id"), "embedding")
        .limit(entries)
        .toArrow()
    )
    codebooks = replace(codebooks, entries=codebooks.cut(seeds["embedding"]))
    for _ in range(passes if len(seeds) else 0):
        codebooks = _refine_codebooks(codebooks, valid_vectors.select("embedding"))
    return codebooks


def compress_vectors(vectors: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Add ``code``, one byte per ``embedding`` subvector, and the squared quantisation ``error``.

    Ties go to the lowest centroid index. Rows are dropped if the vector is null, exceeds the
    codebook dimension, or has a component that is null, non-finite or scales to 2^48 or more.
    Shorter and empty vectors are zero-padded. Each task holds one batch at a time, regardless of
    vector length. ``error`` is null if it overflows 64 bits.

    All other rows, including duplicates, and input columns are preserved, but existing output
    columns are overwritten. Empty input or empty codebooks return no rows.
    """
    limit_arrow_batches()
    schema, (parts, n_centroids, width) = (
        arrow_schema(_CODES_SCHEMA),
        codebooks.entries.shape,
    )

    @F.arrow_udf(StructType.fromDDL(_CODES_SCHEMA))
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for _, indices, distances in codebooks.assign(batch):
                codes = [row.tobytes() for row in indices.T.astype(np.uint8)]
                errors = distances.sum(axis=0, dtype=object)
                columns = [codes, np.where(errors < 2**63, errors, None)]
                yield pa.record_batch(columns, schema=schema).to_struct_array()

    valid_vectors = _filter_valid_vectors(vectors, codebooks.scale).filter(
        F.size("embedding") <= parts * width
    )
    return with_struct_fields(
        valid_vectors.filter(F.lit(n_centroids > 0)),
        encode.asNondeterministic()("embedding"),
    )


def decompress_vectors(codes: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Reconstruct ``embedding`` from each row's ``code``, without a shuffle.

    The embedding is null if the code is null, has the wrong length or has an out-of-range index.
    All rows, including duplicates, and other columns are preserved. Empty input returns no rows.
    """
    parts, n_centroids, width = codebooks.entries.shape
    chunk_size = _WORKING_CELLS // (parts * width) + 1

    def decode_chunk(chunk: pa.Array) -> pa.Array:
        has_valid_length = pc.binary_length(chunk).fill_null(0).to_numpy() == parts
        code_bytes = np.frombuffer(
            b"".join(chunk.filter(has_valid_length).to_pylist()), np.uint8
        )
        indices = np.full((len(chunk), parts), n_centroids)
        indices[has_valid_length] = code_bytes.reshape(-1, parts)
        is_valid = (indices < n_centroids).all(axis=1)
        components = (
            codebooks.entries[np.arange(parts), indices[is_valid]].ravel()
            / codebooks.scale
        )
        offsets = sizes_to_offsets(is_valid * parts * width)
        return pa.ListArray.from_arrays(offsets, components, mask=pa.array(~is_valid))

    @F.arrow_udf("array<double>")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                yield decode_chunk(batch[start : start + chunk_size])

    return codes.withColumn("embedding", decode("code"))


def write_codebooks(spark: SparkSession, codebooks: Codebooks, path: str) -> None:
    """Write codebooks to a new Parquet directory, so later jobs can decode or encode vectors."""
    row = (
        list(codebooks.entries.shape),
        codebooks.entries.ravel().tolist(),
        codebooks.scale,
    )
    literal_table(spark, [row], _CODEBOOKS_SCHEMA).write.parquet(path)


def read_codebooks(spark: SparkSession, path: str) -> Codebooks:
    """Read codebooks written by ``write_codebooks``."""
    shape, components, scale = (
        spark.read.parquet(path).select(*_CODEBOOKS_SCHEMA).first()
    )
    return Codebooks(np.array(components, np.int64).reshape(shape), scale)


def _filter_valid_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    return vectors.filter(
        max_abs_component("embedding") * scale < _MAX_SCALED_COMPONENT
    )


def _refine_codebooks(codebooks: Codebooks, vectors: DataFrame) -> Codebooks:
    """Run one k-means iteration. Each centroid's count is accumulated as an extra component."""
    schema, (parts, n_centroids, width) = (
        arrow_schema(_TOTALS_SCHEMA),
        codebooks.entries.shape,
    )
    shape = (parts, n_centroids, width + 1)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(shape, object)
        for batch in batches:
            for subvectors, indices, _ in codebooks.assign(batch["embedding"]):
                with_counts = np.pad(
                    subvectors, [(0, 0), (0, 0), (0, 1)], constant_values=1
                )
                sums = np.zeros(shape, np.int64)
                np.add.at(sums, (np.arange(parts)[:, None], indices), with_counts)
                totals += sums
        cells = np.flatnonzero(totals)
        yield pa.record_batch([cells, totals.ravel()[cells].tolist()], schema=schema)

    limit_arrow_batches()
    cell_totals = (
        vectors.mapInArrow(aggregate_partition, _TOTALS_SCHEMA)
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros(shape, object)
    totals.ravel()[cell_totals[0].to_numpy()] = [
        int(total) for total in cell_totals[1].to_pylist()
    ]
    sums, counts = totals[..., :-1], totals[..., -1:]
    means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    return replace(codebooks, entries=means.astype(np.int64))
