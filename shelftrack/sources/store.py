"""Versioned Parquet tables that stay readable during writes and after failed writes.

Each write goes to a new subdirectory and is committed by Spark's ``_SUCCESS`` marker. Nothing is
overwritten, renamed or deleted. Concurrent writers to the same table are not supported.
"""

from collections.abc import Collection
from dataclasses import dataclass
from typing import NamedTuple
from uuid import uuid4
from zlib import crc32

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from shelftrack.schemas import Layout, to_ddl
from shelftrack.sources import files
from shelftrack.sources.frames import conform_to_schema, literal_table

APPEND = "append"
REPLACE = "replace"
VERSION = "version"


class Version(NamedTuple):
    """Metadata for a single table write, encoded in its directory name."""

    number: int
    mode: str
    layout_id: str
    label: str

    @classmethod
    def parse(cls, dir_name: str) -> "Version":
        """Parse a version from its directory name."""
        number, *rest = dir_name.removeprefix(f"{VERSION}=").split("-", 3)
        return cls(int(number), *rest)

    @property
    def name(self) -> str:
        """The version string, which sorts lexicographically in write order."""
        return f"{self.number:09d}-{self.mode}-{self.layout_id}-{self.label}"


@dataclass
class StoredTable:
    """A versioned table made up of its latest ``replace`` write and all subsequent appends.

    A write's optional label acts as an idempotency key. Writing with an already committed label
    is a no-op, so loads can be retried and micro-batches replayed safely.
    """

    spark: SparkSession
    path: str
    layout: Layout
    partition_by: str | None = None

    def labels(self) -> list[str]:
        """Return the labels of all committed writes, oldest first."""
        return [version.label for version in self._finished()]

    def live_versions(self, before: str | None = None) -> list[Version]:
        """Return the versions in the current snapshot, or the one preceding label ``before``."""
        versions = []
        for version in self._finished():
            if version.label == before:
                break
            if version.mode == REPLACE:
                versions.clear()
            versions.append(version)
        return versions

    def live_folders(self) -> list[str]:
        """Return the exact directories a Parquet reader must scan for the current snapshot."""
        return [self._folder(version) for version in self.live_versions()]

    def superseded_folders(self, keep: int = 1) -> list[str]:
        """Return directories safe to delete, retaining ``keep`` old snapshots for slow readers."""
        replace_numbers = [v.number for v in self._finished() if v.mode == REPLACE]
        oldest_retained = (
            min(replace_numbers[-keep - 1 :]) if len(replace_numbers) > keep else 0
        )
        return [self._folder(v) for v in self._started() if v.number < oldest_retained]

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current snapshot, or the one preceding the write labelled ``before``."""
        return self._read(self.live_versions(before))

    def read_labelled(self, labels: Collection[str]) -> DataFrame:
        """Read only the rows written with the given labels."""
        return self._read([v for v in self._finished() if v.label in labels])

    def uses_layout(self) -> bool:
        """Return whether any live version was written with exactly the columns in ``layout``."""
        return any(
            v.layout_id.startswith(self._columns_id) for v in self.live_versions()
        )

    def create(self) -> None:
        """Create an empty table if it does not exist."""
        if not self._finished():
            self.replace(literal_table(self.spark, [], self.layout))

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        """Append rows without modifying existing data."""
        self._write(self._by_partition(rows), APPEND, self._columns_id, label)

    def replace(self, rows: DataFrame, label: str | None = None) -> None:
        """Replace the table contents with ``rows``, which may be derived from this table."""
        self._write(self._by_partition(rows), REPLACE, self._columns_id, label)

    def save(self, rows: DataFrame, folder: str) -> None:
        """Write one version's data files, followed by its ``_SUCCESS`` marker."""
        self._writer(conform_to_schema(rows, self.layout)).save(folder)

    @property
    def _columns_id(self) -> str:
        return f"{crc32(','.join(sorted(self.layout)).encode()):08x}"

    def _by_partition(self, rows: DataFrame) -> DataFrame:
        return rows.hint("rebalance", self.partition_by) if self.partition_by else rows

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        writer = (
            rows.write.partitionBy(self.partition_by)
            if self.partition_by
            else rows.write
        )
        writer_with_marker = writer.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        return writer_with_marker.format("parquet")

    def _write(
        self, rows: DataFrame, mode: str, layout_id: str, label: str | None
    ) -> None:
        if label and label in self.labels():
            return
        next_number = (
            max((version.number for version in self._started()), default=0) + 1
        )
        self.save(
            rows,
            self._folder(Version(next_number, mode, layout_id, label or uuid4().hex)),
        )

    def _folder(self, version: Version) -> str:
        return f"{self.path}/{VERSION}={version.name}"

    def _read(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return literal_table(self.spark, [], self.layout)
        reader = self.spark.read.schema(to_ddl(self.layout)).option(
            "basePath", self.path
        )
        return reader.parquet(*map(self._folder, versions)).select(*self.layout)

    def _started(self) -> list[Version]:
        matches = files.glob_path_parts(self.spark, f"{self.path}/{VERSION}=*")
        return sorted(Version.parse(parts[-1]) for parts in matches)

    def _finished(self) -> list[Version]:
        matches = files.glob_path_parts(self.spark, f"{self.path}/{VERSION}=*/_SUCCESS")
        return sorted(Version.parse(parts[-2]) for parts in matches)


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``rows`` and return the data read back from storage."""
    table = StoredTable(rows.sparkSession, path, dict(rows.dtypes))
    table.replace(rows)
    return table.read()
