"""Helpers for building small test tables and comparing results."""

import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, date, datetime, timedelta

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from shelftrack.schemas import INPUT_TABLES
from shelftrack.sources.frames import literal_table


def data_dir(scale_factor: str = "sf0.01") -> str:
    """Return the sample data directory for the given scale factor."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale_factor)


def read_input_rows(input_dir: str, table_name: str) -> list[dict]:
    """Read an input table's rows without using Spark."""
    return pq.read_table(f"{input_dir}/{table_name}.parquet").to_pylist()


def day(day_number: int) -> date:
    """Return the date of the given test day, where day 1 is 1 March 2025."""
    return date(2025, 2, 28) + timedelta(days=day_number)


def at(day_number: int, seconds: float = 0) -> datetime:
    """Return the timestamp ``seconds`` after 00:00 UTC on the given test day."""
    return datetime(2025, 2, 28, tzinfo=UTC) + timedelta(
        days=day_number, seconds=seconds
    )


_DEFAULT_VALUES = {
    "crawl_date": day(1),
    "fetched_at": at(1),
    "landed_at": at(1),
    "source": "api",
    "search_query": "laptop",
    "page_id": 1,
    "page": 1,
    "pos": 0,
    "status": 200,
    "attempt": 1,
    "url": "https://shop.example/catalog/?q=laptop",
    "name": "A",
    "price": 100,
    "sold_count": 10,
    "brand": "Dell",
    "category": "Laptop",
    "period_type": "Flash",
}


def table(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping] = ()
) -> DataFrame:
    """Build an input table, numbering rows from 1 and filling omitted columns with defaults or null."""
    schema = INPUT_TABLES[table_name]
    id_column = next(iter(schema))
    filled_rows = [
        {**_DEFAULT_VALUES, id_column: row_number, **row}
        for row_number, row in enumerate(rows, 1)
    ]
    return literal_table(
        spark, [[row.get(column) for column in schema] for row in filled_rows], schema
    )


def write_tables(
    spark: SparkSession, target_dir: os.PathLike, **rows_by_table: Iterable[Mapping]
) -> None:
    """Append rows to the input tables in ``target_dir``, using ``table`` to fill in defaults."""
    for table_name, rows in rows_by_table.items():
        table(spark, table_name, rows).coalesce(1).write.parquet(
            f"{target_dir}/{table_name}.parquet", "append"
        )


def records(df: DataFrame) -> list[dict]:
    """Collect the rows as dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def _sort_key(row: tuple) -> tuple:
    exact_values = [value for value in row if not isinstance(value, float)]
    rounded_floats = [f"{value:+.6e}" for value in row if isinstance(value, float)]
    return [
        (type(value).__name__, 0 if value is None else value) for value in exact_values
    ], rounded_floats


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted((tuple(row.values()) for row in records(selected_df)), key=_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> int:
    """Assert that ``df`` has exactly the expected rows, in any order, and return the row count."""
    actual_rows = collect_sorted_tuples(df)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"
    return len(actual_rows)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``input_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for table_name in INPUT_TABLES:
        path = f"{input_dir}/{table_name}.parquet"
        file_pattern = f"{path}/*.parquet" if os.path.isdir(path) else path
        connection.execute(
            f"CREATE VIEW {table_name} AS FROM read_parquet('{file_pattern}')"
        )
    return connection


def assert_matches_sql(df: DataFrame, sql: str, input_dir: str) -> int:
    """Assert that ``df`` matches a DuckDB query's columns and rows, and return the row count."""
    with connect_duckdb(input_dir) as connection:
        expected = connection.sql(sql)
        assert (
            df.columns == expected.columns
        ), f"{df.columns} against {expected.columns}"
        return assert_rows_equal(df, expected.fetchall())
