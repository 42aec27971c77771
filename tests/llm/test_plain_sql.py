"""Compare SQL-expressible corpus jobs with DuckDB reference queries, including edge cases."""

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelftrack.llm import plain_sql, queries
from tests.llm.support import EDGE_CASE_TEXTS
from tests.support import assert_rows_equal, data_dir

SQL_BY_QUERY = {
    queries.quality_verdicts: plain_sql.QUALITY_VERDICTS_SQL,
    queries.benchmark_overlap: plain_sql.BENCHMARK_OVERLAP_SQL,
    queries.near_duplicate_groups: plain_sql.NEAR_DUPLICATE_GROUPS_SQL,
    queries.vector_codes: plain_sql.VECTOR_CODES_SQL,
    queries.near_duplicate_vectors: plain_sql.NEAR_DUPLICATE_VECTORS_SQL,
}
EXTRA_TEXTS_BY_TABLE = {
    "documents": EDGE_CASE_TEXTS * 2,
    "benchmark": [None, "?!", "two, words", "Ünï"],
}


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("corpus")
    for table_name, texts in EXTRA_TEXTS_BY_TABLE.items():
        table = pq.read_table(f"{data_dir()}/{table_name}.parquet")
        id_field = table.schema[0]
        edge_cases = pa.table(
            {
                id_field.name: pa.array(range(-len(texts), 0)).cast(id_field.type),
                "text": texts,
            }
        )
        combined = pa.concat_tables([table, edge_cases], promote_options="permissive")
        pq.write_table(combined, output_dir / f"{table_name}.parquet")

    vectors = pq.read_table(f"{data_dir()}/embeddings.parquet")
    first, second = np.array(vectors["embedding"][:2].to_pylist())
    edge_case_vectors = [
        None,
        [0.0] * len(first),
        [None, *first[1:]],
        [np.nan, *first[1:]],
        *np.linspace(first, second, 9),
    ]
    rows = [
        {"vec_id": -i, "embedding": vector}
        for i, vector in enumerate(edge_case_vectors, 1)
    ]
    combined = pa.concat_tables([vectors, pa.Table.from_pylist(rows, vectors.schema)])
    pq.write_table(combined, output_dir / "embeddings.parquet")
    return str(output_dir)


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, corpus_dir, query):
    with duckdb.connect() as connection:
        for table_name in (*EXTRA_TEXTS_BY_TABLE, "embeddings"):
            connection.read_parquet(f"{corpus_dir}/{table_name}.parquet").create_view(
                table_name
            )
        result_df = query(spark, corpus_dir)
        expected = connection.sql(SQL_BY_QUERY[query])
        assert result_df.columns == expected.columns
        assert assert_rows_equal(result_df, expected.fetchall()) > len(
            EXTRA_TEXTS_BY_TABLE["documents"]
        )
