"""Helpers to create DataFrames, conform them to a schema and union them by column name."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftrack.schemas import Layout, to_ddl


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], layout: Layout
) -> DataFrame:
    """Create a small DataFrame from local rows, with size statistics for the optimizer."""
    schema = StructType.fromDDL(to_ddl(layout))
    records = [dict(zip(layout, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def conform_to_schema(
    df: DataFrame, layout: Layout, defaults: Mapping | None = None
) -> DataFrame:
    """Select and cast the columns in ``layout``, filling missing ones with a default or null."""
    if df.dtypes == list(layout.items()):
        return df
    source_types = dict(df.dtypes)

    def conform_column(name: str, dtype: str) -> Column | str:
        if source_types.get(name) == dtype:
            return name
        column = (
            F.col(name) if name in source_types else F.lit((defaults or {}).get(name))
        )
        return column.cast(dtype).alias(name)

    return df.select(*[conform_column(name, dtype) for name, dtype in layout.items()])


def union_tables(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
