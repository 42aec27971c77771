"""Batch and streaming readers for input tables, using their declared schemas."""

from pyspark.sql import DataFrame, SparkSession

from shelftrack.schemas import INPUT_TABLES, to_ddl
from shelftrack.sources.warehouse import NAMED_TABLES, named_table


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a warehouse table from ``data_dir``, falling back to ``<table_name>.parquet``."""
    if (
        table_name in NAMED_TABLES
        and (table := named_table(spark, data_dir, table_name)).labels()
    ):
        return table.read()
    return spark.read.schema(to_ddl(INPUT_TABLES[table_name])).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_pages(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read raw pages with enough partitions to parse them in parallel.

    Pages compress so well that a few file splits can take minutes to parse. The table is
    repartitioned across all cores if it has fewer splits than cores; otherwise it is not shuffled.
    """
    pages_df = read_table(spark, data_dir, table_name)
    num_cores = spark.sparkContext.defaultParallelism
    if pages_df.rdd.getNumPartitions() < num_cores:
        return pages_df.repartition(num_cores, "fetch_id")
    return pages_df


def read_landing(
    spark: SparkSession,
    landing_dir: str,
    table_name: str,
    max_files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet files from ``landing_dir`` using the schema of ``table_name``."""
    reader = spark.readStream.schema(to_ddl(INPUT_TABLES[table_name]))
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(landing_dir)
