"""A Parquet table with atomic partition replacement, for streams that update earlier results."""

from collections.abc import Collection
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.schemas import Layout, to_ddl
from shelftrack.sources import files
from shelftrack.sources.frames import conform_to_schema, literal_table

_WRITE_COLUMN = "write"


@dataclass(frozen=True)
class PartitionFolders:
    """A table that reads each partition from its latest committed ``<by>=<value>/write=<id>``.

    A write commits all its partitions atomically by creating ``_writes/<id>/_SUCCESS``. Operations
    on specific partitions list only their directories, regardless of the table's age.
    """

    spark: SparkSession
    path: str
    layout: Layout
    by: str = "day"

    def read(
        self, partition_values: Collection | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the given partitions (default: all), optionally as they were prior to ``before``."""
        paths = self.live_folders(partition_values, before)
        if not paths:
            return literal_table(self.spark, [], self.layout)
        reader = self.spark.read.schema(to_ddl(self.layout)).option(
            "basePath", self.path
        )
        return reader.parquet(*paths).select(*self.layout)

    def rewrite(self, partition_values: Collection, df: DataFrame, label: str) -> None:
        """Replace the given partitions with ``df``. Labels must increase lexicographically."""
        write_id = f"{label}-{uuid4().hex}"
        output_df = conform_to_schema(df, self.layout).filter(
            F.col(self.by).isin(list(partition_values))
        )
        if len(partition_values) > 1:
            output_df = output_df.hint("rebalance", self.by)
        writer = output_df.withColumn(_WRITE_COLUMN, F.lit(write_id)).write
        writer = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(self.path, "append", [self.by, _WRITE_COLUMN])
        for value in partition_values:
            files.make_folder(
                self.spark, f"{self.path}/{self.by}={value}/{_WRITE_COLUMN}={write_id}"
            )
        files.touch(self.spark, self._marker(write_id))

    def live_folders(
        self, partition_values: Collection | None = None, before: str | None = None
    ) -> list[str]:
        """Return the exact directories a Parquet reader must scan for the given partitions."""
        latest_paths = {}
        for value in ["*"] if partition_values is None else partition_values:
            matches = files.glob_path_parts(
                self.spark, f"{self.path}/{self.by}={value}/{_WRITE_COLUMN}=*"
            )
            for *_, partition, write_dir in sorted(matches, reverse=True):
                write_id = write_dir.partition("=")[2]
                is_candidate = partition not in latest_paths and (
                    before is None or write_id < before
                )
                if is_candidate and files.exists(self.spark, self._marker(write_id)):
                    latest_paths[partition] = f"{self.path}/{partition}/{write_dir}"
        return sorted(latest_paths.values())

    def superseded_folders(self) -> list[str]:
        """Return the directories that are safe to delete, even if the last write is replayed."""
        write_ids = [path.rpartition("=")[2] for path in self.live_folders()]
        retained_paths = self.live_folders(
            before=max(write_ids, default="").rpartition("-")[0]
        )
        oldest_retained = dict(path.split("/")[-2:] for path in retained_paths)
        matches = files.glob_path_parts(
            self.spark, f"{self.path}/{self.by}=*/{_WRITE_COLUMN}=*"
        )
        return [
            f"{self.path}/{partition}/{write_dir}"
            for *_, partition, write_dir in sorted(matches)
            if write_dir < oldest_retained.get(partition, "")
        ]

    def _marker(self, write_id: str) -> str:
        return f"{self.path}/_writes/{write_id}/_SUCCESS"
