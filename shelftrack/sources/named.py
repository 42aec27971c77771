"""Versioned tables registered in the Spark catalog, with bucketing and column defaults.

Committed version directories are partitions of an external table, and a view selects the live
ones. Each write ends by altering that view, which makes it atomic for readers. The directories
remain the source of truth: a session without a metastore re-registers table and view on first use.
"""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from hashlib import sha256
from threading import RLock
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelftrack.schemas import to_ddl
from shelftrack.sources import files
from shelftrack.sources.frames import conform_to_schema, union_tables
from shelftrack.sources.store import APPEND, REPLACE, VERSION, StoredTable, Version

DATABASE = "shelftrack"
"""Database for the tables and views of all warehouses. A path hash keeps their names unique."""

# Separates the schema id from the bucket count in a version directory name.
_BUCKET_SEPARATOR = "x"


@dataclass
class NamedTable(StoredTable):
    """A versioned table that is read through the Spark catalog.

    If ``bucket_by`` is set, files are bucketed and sorted by those columns, so joins and
    aggregations on them avoid a shuffle. ``buckets`` takes effect on the next ``replace``. By
    default an existing table keeps its bucket count, and a new table gets one bucket per core.

    Columns missing from a data file are read as their value in ``defaults``, or null.
    """

    defaults: Mapping = field(default_factory=dict)
    bucket_by: Sequence[str] = ()
    buckets: int | None = None
    _declared: list[Version] = field(default_factory=list, init=False, repr=False)
    _lock: RLock = field(default_factory=RLock, init=False, repr=False)

    @cached_property
    def view(self) -> str:
        """The qualified name of the view over the live versions."""
        digest = sha256(self._location.encode()).hexdigest()[:16]
        return f"{DATABASE}.{self._location.rpartition('/')[2]}_{digest}"

    def declare(self, add_columns: bool = True) -> list[str]:
        """Sync the Spark catalog with the version directories and return any added columns.

        With ``add_columns``, schema columns missing from the catalog table are added with their
        defaults. This is a metadata-only change.
        """
        with self._lock:
            versions = self.live_versions()
            if versions == self._declared:
                return []
            table = self._create_table(_get_bucket_count(versions[0]))
            columns = [
                name for name in self.spark.table(table).columns if name != VERSION
            ]
            added_columns = [
                name for name in self.layout if add_columns and name not in columns
            ]
            if added_columns:
                self.spark.sql(
                    f"ALTER TABLE {table} ADD COLUMNS ({self._definitions(added_columns)})"
                )
            self._add_partitions(
                table, [v for v in versions if v not in self._declared]
            )
            column_order = dict.fromkeys([*self.layout, *columns])
            select_list = ", ".join(
                f"`{name}`" for name in column_order if name in columns + added_columns
            )
            query = f"SELECT {select_list} FROM {table} WHERE {_version_range_predicate(versions[0], versions[-1])}"
            command = "ALTER" if self.spark.catalog.tableExists(self.view) else "CREATE"
            self.spark.sql(f"{command} VIEW {self.view} AS {query}")
            self._declared = versions if add_columns else []
            return added_columns

    def bucket_count(self) -> int:
        """Return the bucket count of the live versions, or 0 if unbucketed or never written."""
        versions = self.live_versions()
        return _get_bucket_count(versions[0]) if versions else 0

    def partitions(self) -> list[str]:
        """Return the distinct partition values as strings, in ascending order."""
        return sorted({value for _, value in self._partitions(self.live_versions())})

    def read_partitions(
        self, partition_values: Collection, before: str | None = None
    ) -> DataFrame:
        """Read the given partitions. Partition pruning avoids listing or scanning the others."""
        return self.read(before).filter(
            F.col(self.partition_by).isin(list(partition_values))
        )

    def append(
        self,
        rows: DataFrame,
        label: str | None = None,
        in_buckets: int = 0,
        min_tasks: int = 1,
    ) -> None:
        """Append rows, skipping the shuffle if they are already bucketed like this table.

        ``in_buckets`` is the source table's bucket count. If it differs, the rows are
        repartitioned, using at least ``min_tasks`` tasks for a partitioned table.
        """
        versions = self.live_versions()
        num_buckets = (
            _get_bucket_count(versions[0]) if versions else self._next_bucket_count()
        )
        self._write_buckets(rows, APPEND, label, num_buckets, in_buckets, min_tasks)

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        in_buckets: int = 0,
        min_tasks: int = 1,
    ) -> None:
        """Replace the table contents. See ``append`` for ``in_buckets`` and ``min_tasks``."""
        self._write_buckets(
            rows, REPLACE, label, self._next_bucket_count(), in_buckets, min_tasks
        )

    def missing_columns(self) -> set[str]:
        """Return the schema columns that are missing from any live data files."""
        paths_by_layout = {}
        for version in self.live_versions():
            if not version.layout_id.startswith(self._columns_id):
                paths_by_layout.setdefault(version.layout_id, []).append(
                    self._folder(version)
                )
        missing = set()
        for paths in paths_by_layout.values():
            reader = self.spark.read.schema(to_ddl(self.layout)).option(
                "basePath", self.path
            )
            if reader.parquet(*paths).inputFiles():
                stored_df = self.spark.read.option("basePath", self.path).parquet(
                    *paths
                )
                missing |= self.layout.keys() - stored_df.columns
        return missing

    def migrate(self) -> set[str]:
        """Rewrite the table if files lack columns or the bucket count has changed.

        Returns the backfilled columns. Loads never require this. It is meant for consumers that
        read the files directly, and for tables that have outgrown their bucket count.
        """
        missing = self.missing_columns()
        if missing or (
            self.buckets and self.bucket_count() != self._next_bucket_count()
        ):
            self.replace(self.read())
        return missing

    def save(self, rows: DataFrame, folder: str) -> None:
        """Write one version, using the bucket count encoded in its directory name."""
        writer = self._writer(conform_to_schema(rows, self.layout, self.defaults))
        num_buckets = _get_bucket_count(Version.parse(folder.rpartition("/")[2]))
        if not num_buckets:
            writer.save(folder)
            return
        # Bucketed writes require saveAsTable. Dropping an external table leaves its files in place.
        temp_table = f"{DATABASE}.write_{uuid4().hex}"
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
        bucketed_writer = writer.bucketBy(num_buckets, *self.bucket_by).sortBy(
            *self.bucket_by
        )
        bucketed_writer.saveAsTable(
            temp_table, path=files.qualify_path(self.spark, folder)
        )
        self.spark.sql(f"DROP TABLE {temp_table}")

    @cached_property
    def _location(self) -> str:
        return files.qualify_path(self.spark, self.path)

    def _next_bucket_count(self) -> int:
        if not self.bucket_by:
            return 0
        return (
            self.buckets
            or self.bucket_count()
            or self.spark.sparkContext.defaultParallelism
        )

    def _write_buckets(
        self,
        rows: DataFrame,
        mode: str,
        label: str | None,
        num_buckets: int,
        in_buckets: int,
        min_tasks: int,
    ) -> None:
        if num_buckets and in_buckets != num_buckets:
            rows = self._one_task_a_file(rows, num_buckets, min_tasks)
        self._write(
            rows, mode, f"{self._columns_id}{_BUCKET_SEPARATOR}{num_buckets}", label
        )
        self.declare()

    def _one_task_a_file(
        self, rows: DataFrame, num_buckets: int, min_tasks: int
    ) -> DataFrame:
        if not self.partition_by:
            return rows.repartition(num_buckets, *self.bucket_by)
        num_tasks = max(
            min_tasks, num_buckets, self.spark.sparkContext.defaultParallelism
        )
        return rows.repartition(
            num_tasks, self.partition_by, F.pmod(F.hash(*self.bucket_by), num_buckets)
        )

    def _read(self, versions: list[Version]) -> DataFrame:
        if not versions:
            return super()._read(versions)
        self.declare()
        dfs = []
        for num_buckets in sorted(set(map(_get_bucket_count, versions))):
            matching_versions = [
                v for v in versions if _get_bucket_count(v) == num_buckets
            ]
            if superseded := [v for v in matching_versions if v not in self._declared]:
                self._add_partitions(self._create_table(num_buckets), superseded)
            df = self.spark.table(self._table(num_buckets))
            filtered_df = df.filter(
                f"{VERSION} IN ({', '.join(_sql_literal(v.name) for v in matching_versions)})"
            )
            dfs.append(conform_to_schema(filtered_df, self.layout, self.defaults))
        return union_tables(*dfs)

    def _table(self, num_buckets: int) -> str:
        return f"{self.view}_in_{num_buckets}"

    def _create_table(self, num_buckets: int) -> str:
        table = self._table(num_buckets)
        bucket_key = ", ".join(self.bucket_by)
        if not self.spark.catalog.tableExists(table):
            bucket_clause = f"CLUSTERED BY ({bucket_key}) SORTED BY ({bucket_key}) INTO {num_buckets} BUCKETS"
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {DATABASE}")
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table}"
                f" ({self._definitions(self.layout)}, {VERSION} string) USING parquet"
                f" PARTITIONED BY ({', '.join(filter(None, [VERSION, self.partition_by]))})"
                f" {bucket_clause if num_buckets else ''} LOCATION {_sql_literal(self._location)}"
            )
        return table

    def _definitions(self, columns: Collection[str]) -> str:
        def build_default_clause(name: str) -> str:
            value = self.defaults.get(name)
            return (
                ""
                if value is None
                else f" DEFAULT {'array()' if value == [] else value}"
            )

        return ", ".join(
            f"`{name}` {self.layout[name]}{build_default_clause(name)}"
            for name in columns
        )

    def _add_partitions(self, table: str, versions: list[Version]) -> None:
        if self.partition_by:
            specs = [
                f"{VERSION} = {_sql_literal(version.name)}, {self.partition_by} = {_sql_literal(value)}"
                for version, value in self._partitions(versions)
            ]
        else:
            specs = [
                f"{VERSION} = {_sql_literal(version.name)}" for version in versions
            ]
        if specs:
            partition_clauses = " ".join(f"PARTITION ({spec})" for spec in specs)
            self.spark.sql(f"ALTER TABLE {table} ADD IF NOT EXISTS {partition_clauses}")

    def _partitions(self, versions: list[Version]) -> list[tuple[Version, str]]:
        return [
            (version, parts[-1].partition("=")[2])
            for version in versions
            for parts in files.glob_path_parts(
                self.spark, f"{self._folder(version)}/*=*"
            )
        ]


def _get_bucket_count(version: Version) -> int:
    return int(version.layout_id.partition(_BUCKET_SEPARATOR)[2] or 0)


def _version_range_predicate(first: Version, last: Version) -> str:
    return f"{VERSION} >= {_sql_literal(first.name)} AND {VERSION} <= {_sql_literal(last.name)}"


def _sql_literal(value: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
