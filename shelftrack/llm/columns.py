"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator, Mapping
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelftrack.llm.arrays import slice_by_budget
from shelftrack.session import default_settings
from shelftrack.sources.scratch import materialize_measured

_SLICE_BYTES = 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage, and let Spark clean up its upstream shuffle files."""
    with default_settings(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_measured(df)


def limit_arrow_batches() -> None:
    """Limit Arrow batches sent to Python to 8 MB, unless the session already sets a limit.

    Several copies of each batch are held off-heap. Spark reads the setting at execution time,
    so it is left set on the session.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_BYTES)


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid4().hex}"


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether ``crc32(str(doc_id)) % num_folds`` equals ``fold``; false for a null ID."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if it is used in a lambda."""
    return F.transform(F.array(value), body)[0]


def remove_at_positions(array_col: Column, positions: Column) -> Column:
    """Remove the elements at the zero-based ``positions`` from a non-empty array."""

    def select_remaining(array: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(array) - 1), positions
        )
        return F.transform(remaining_indices, lambda index: array[index])

    return let(array_col, select_remaining)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, replacing any existing column of the same name."""
    temp_col = temp_column_name()
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def text_slices(column: pa.Array) -> Iterator[slice]:
    """Split a text array into slices of about 1 MB of whole texts to bound task memory usage."""
    return slice_by_budget(
        pc.binary_length(column).fill_null(0).to_numpy(), _SLICE_BYTES
    )


def make_text_udf(
    process_slice: Callable[..., Mapping], ddl: str
) -> Callable[..., Column]:
    """Build an Arrow UDF that maps a text column and any extra columns to a ``ddl`` struct.

    ``process_slice`` is called once per slice from ``text_slices`` and returns one array per field.
    """
    limit_arrow_batches()
    schema = arrow_schema(ddl)

    @F.arrow_udf(StructType.fromDDL(ddl))
    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for row_slice in text_slices(columns[0]):
                result = process_slice(*[column[row_slice] for column in columns])
                yield pa.RecordBatch.from_pydict(result, schema).to_struct_array()

    # Mark as nondeterministic so the optimizer does not rerun the UDF for a filter on its result.
    text_udf = process_batches.asNondeterministic()
    return lambda text_col, *cols: text_udf(
        F.struct(F.col(text_col).cast("string"), *cols)
    )
