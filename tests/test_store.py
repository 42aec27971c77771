"""Tests for stored tables, atomic partition overwrites and warehouse setup."""

import re
from contextlib import contextmanager
from decimal import Decimal
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from shelftrack.schemas import CATALOG, HISTORY
from shelftrack.sources import files
from shelftrack.sources.frames import literal_table
from shelftrack.sources.partitions import PartitionFolders
from shelftrack.sources.scratch import new_scratch_path, get_scratch_root
from shelftrack.sources.store import StoredTable
from shelftrack.sources.tables import read_table
from shelftrack.sources.warehouse import ConstraintError, Warehouse
from tests.support import day, table, collect_sorted_tuples

ID_SCHEMA = {"id": "bigint"}


def get_file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*")}


def test_read_returns_last_overwrite_plus_later_appends(spark, tmp_path):
    target = StoredTable(spark, str(tmp_path / "with space"), ID_SCHEMA)
    assert collect_sorted_tuples(target.read()) == []
    target.append(spark.range(1))
    target.replace(spark.range(1, 2), "second")
    target.append(spark.range(2, 3), "third")
    target.append(spark.range(9, 10), "third")
    assert collect_sorted_tuples(target.read()) == [(1,), (2,)]
    assert collect_sorted_tuples(target.read(before="second")) == [(0,)]
    assert collect_sorted_tuples(target.read_labelled(["third"])) == [(2,)]


def test_failed_write_raises_and_preserves_existing_rows(spark, tmp_path):
    target = StoredTable(spark, str(tmp_path), ID_SCHEMA)
    target.replace(spark.range(2))
    failing_col = F.when(F.col("id") < 90, F.col("id")).otherwise(
        F.raise_error("disk full")
    )
    with pytest.raises(SparkRuntimeException, match="disk full"):
        target.replace(spark.range(100).select(failing_col.alias("id")), "retried")
    assert collect_sorted_tuples(target.read()) == [(0,), (1,)]
    target.replace(spark.range(1), "retried")
    assert collect_sorted_tuples(target.read()) == [(0,)]


def test_only_rewritten_partitions_change(spark, tmp_path):
    schema = {"key": "string", "part": "int"}
    target = PartitionFolders(spark, str(tmp_path / "with space"), schema, "part")
    initial_rows = [(None, 3), ("a", 1), ("b", 2)]
    target.rewrite([1, 2, 3], literal_table(spark, initial_rows, schema), "batch0")
    for _ in range(2):
        new_df = target.read([3], before="batch1").union(
            literal_table(spark, [("d", 3)], schema)
        )
        target.rewrite([2, 3], new_df, "batch1")
    assert collect_sorted_tuples(target.read()) == [(None, 3), ("a", 1), ("d", 3)]
    assert collect_sorted_tuples(target.read(before="batch1")) == initial_rows
    assert ["batch1" in path for path in target.read([2, 3, 4]).inputFiles()] == [True]

    assert target.superseded_folders() == []
    target.rewrite([1], literal_table(spark, [], schema), "batch2")
    superseded = re.findall(
        r"part=(\d)/write=batch(\d)", str(target.superseded_folders())
    )
    assert superseded == [("2", "0"), ("2", "1"), ("3", "0"), ("3", "1")]
    assert not set(target.superseded_folders()).intersection(
        target.live_folders(before="batch2")
    )


def test_partitions_without_commit_marker_are_ignored(spark, tmp_path):
    target = PartitionFolders(
        spark, str(tmp_path), {"id": "bigint", "part": "int"}, "part"
    )
    df = spark.range(4).withColumn("part", F.col("id") % 2)
    target.rewrite([0, 1], df.filter("id < 2"), "batch0")
    with patch.object(files, "touch", side_effect=OSError), pytest.raises(OSError):
        target.rewrite([0, 1], df, "batch1")
    assert collect_sorted_tuples(target.read()) == [(0, 0), (1, 1)]


def test_live_and_superseded_folders(spark, tmp_path):
    target = StoredTable(spark, str(tmp_path), ID_SCHEMA)
    target.append(spark.range(1))
    target.replace(spark.range(1, 2))
    assert target.superseded_folders() == []
    target.replace(spark.range(2, 3))
    target.append(spark.range(3, 4))
    assert collect_sorted_tuples(spark.read.parquet(*target.live_folders())) == [
        (2,),
        (3,),
    ]
    assert collect_sorted_tuples(spark.read.parquet(*target.superseded_folders())) == [
        (0,)
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(*target.superseded_folders(keep=0))
    ) == [(0,), (1,)]


def test_bootstrap_creates_empty_tables_idempotently(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.bootstrap()
    initial_mtimes = get_file_mtimes(tmp_path)
    warehouse.bootstrap()
    assert get_file_mtimes(tmp_path) == initial_mtimes
    assert dict(warehouse.catalog.read().dtypes) == CATALOG
    assert dict(warehouse.history.read().dtypes) == HISTORY
    assert (
        warehouse.history.read().isEmpty() and warehouse.latest_snapshot_date() is None
    )


def test_imported_tables_round_trip(spark, tmp_path, rough_dir):
    names = ("all_products", "price_history", "sale_periods")
    source_dfs = [read_table(spark, rough_dir, name) for name in names]
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.import_tables(*source_dfs)
    for name, df in zip(names, source_dfs):
        assert collect_sorted_tuples(
            read_table(spark, warehouse.root, name)
        ) == collect_sorted_tuples(df)

    latest_date = warehouse.latest_snapshot_date()
    paths_df = warehouse.history.read_partitions([latest_date]).select(
        F.input_file_name()
    )
    in_partition = [
        f"crawl_date={latest_date}" in path
        for (path,) in collect_sorted_tuples(paths_df.distinct())
    ]
    assert in_partition == [True] * warehouse.history.bucket_count()


@pytest.mark.parametrize(
    ("rows", "complaint"),
    [
        ([{"name": "A"}, {"name": "A"}], "repeated key"),
        ([{"id": 1, "name": "A"}, {"id": 1, "name": "B"}], "repeated key"),
        ([{"crawl_date": None}], "a null"),
    ],
)
def test_import_writes_nothing_on_constraint_violation(
    spark, tmp_path, rows, complaint
):
    catalog = table(spark, "all_products", [{}])
    history = table(spark, "price_history", rows)
    with pytest.raises(ConstraintError, match=complaint):
        Warehouse(spark, str(tmp_path)).import_tables(catalog, history)
    assert get_file_mtimes(tmp_path) == {}


def test_migration_applies_defaults_to_old_rows_only(spark, tmp_path):
    history = Warehouse(spark, str(tmp_path)).history
    new_cols = {"review_count", "review_score", "brand"}
    old_schema = {
        name: dtype for name, dtype in HISTORY.items() if name not in new_cols
    }
    old_table = StoredTable(spark, history.path, old_schema, "crawl_date")
    old_table.create()
    old_table.append(table(spark, "price_history", [{"sold_count": None}]))
    history.append(table(spark, "price_history", [{"crawl_date": day(2)}]))

    assert history.migrate() == new_cols
    migrated_mtimes = get_file_mtimes(tmp_path)
    assert history.migrate() == set() and get_file_mtimes(tmp_path) == migrated_mtimes
    assert collect_sorted_tuples(
        history.read(), "crawl_date", "sold_count", *sorted(new_cols)
    ) == [
        (day(1), None, None, 0, Decimal(0)),
        (day(2), 10, "Dell", None, None),
    ]


def test_scratch_paths_are_unique_and_under_scratch_root(spark):
    first = new_scratch_path(spark, "test")
    second = new_scratch_path(spark, "test")
    assert first != second and first.startswith(get_scratch_root(spark))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))


@contextmanager
def shuffles_of(frame):
    """Record ``(df.columns, num_partitions)`` for each ``repartition`` with an explicit count."""
    original_repartition = type(frame).repartition
    calls = []

    def spy_repartition(df, num_partitions, *keys):
        if isinstance(num_partitions, int):
            calls.append((df.columns, num_partitions))
        return original_repartition(df, num_partitions, *keys)

    with patch.object(type(frame), "repartition", spy_repartition):
        yield calls


def test_import_validates_and_writes_with_bounded_partition_size(spark, tmp_path):
    history = table(spark, "price_history", [{"name": f"p{i}"} for i in range(199)])
    warehouse = Warehouse(spark, str(tmp_path), buckets=2)
    with patch("shelftrack.session._ROWS_PER_TASK", 2, create=True), shuffles_of(
        history
    ) as calls:
        warehouse.import_tables(history=history)
    assert calls == [(["hash"], 100), (["hash"], 100), (history.columns, 100)]
    assert collect_sorted_tuples(warehouse.history.read()) == collect_sorted_tuples(
        history
    )
