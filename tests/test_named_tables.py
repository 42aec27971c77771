"""Tests for warehouse tables in Spark's catalog: refresh on load, schema evolution and bucketing."""

import re
import subprocess
import sys
from contextlib import contextmanager
from dataclasses import replace
from decimal import Decimal
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from shelftrack.cli import main
from shelftrack.operators.imputation import ImputationConfig, enrich_products
from shelftrack.plans import load
from shelftrack.reports.dashboard import product_coverage
from shelftrack.schemas import CATALOG, HISTORY
from shelftrack.session import default_settings
from shelftrack.sources.store import StoredTable
from shelftrack.sources.warehouse import Warehouse
from tests.support import at, day, table, collect_sorted_tuples
from tests.test_load import offers, prices
from tests.test_store import get_file_mtimes


@pytest.fixture
def warehouse(spark, tmp_path):
    """Yield a three-bucket warehouse with special characters in its path, then drop ``shop``."""
    instance = Warehouse(spark, str(tmp_path / "it's 100% mine"), buckets=3)
    yield instance
    spark.sql("DROP DATABASE IF EXISTS shop CASCADE")


def test_registered_tables_reflect_each_load_without_duplicates(spark, warehouse):
    warehouse.expose("shop")
    reader = spark.newSession()
    assert reader.table("shop.all_products").dtypes == list(CATALOG.items())
    assert reader.table("shop.price_history").dtypes == list(HISTORY.items())
    assert product_coverage(reader, "shop").isEmpty()

    sales = [
        {"period_name": name, "start_date": day(2), "end_date": day(9)} for name in "ab"
    ]
    warehouse.calendar.append(table(spark, "sale_periods", sales))
    load.daily_load(Warehouse(spark, warehouse.root), offers(spark, (1, "A", 10)))
    initial_coverage_df = product_coverage(reader, "shop")
    load.daily_load(Warehouse(spark, warehouse.root), offers(spark, (2, "A", 20)))
    load.daily_load(warehouse, offers(spark, (2, "A", 21), (2, "B", 22)), rerun=True)
    assert collect_sorted_tuples(initial_coverage_df) == [
        ("A", "api", 10, at(1), 1, 1, 0, day(1))
    ]
    assert collect_sorted_tuples(product_coverage(reader, "shop")) == [
        ("A", "api", 21, at(2), 2, 2, 1, day(2)),
        ("B", "api", 22, at(2), 1, 1, 1, day(2)),
    ]


@pytest.mark.parametrize(
    "step, name", [("catalog", "all_products"), ("history", "price_history")]
)
def test_failed_write_leaves_registered_table_unchanged(spark, warehouse, step, name):
    def fail_before_commit(df, path):
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer.parquet(path, partitionBy=target.partition_by)
        raise InterruptedError

    load.daily_load(warehouse, offers(spark, (1, "A", 10)))
    warehouse.expose("shop")
    target = getattr(warehouse, step)
    with patch.object(target, "save", fail_before_commit), pytest.raises(
        InterruptedError
    ):
        load.daily_load(warehouse, offers(spark, (2, "A", 20)))
    assert collect_sorted_tuples(spark.table(f"shop.{name}"), "price") == [(10,)]
    load.recover(Warehouse(spark, warehouse.root))
    assert collect_sorted_tuples(
        spark.table(f"shop.{name}").filter("price <> 10"), "price"
    ) == [(20,)]


def test_load_adds_columns_without_rewriting_existing_partitions(
    spark, warehouse, caplog
):
    new_cols = ["review_count", "review_score", "brand"]
    old_schema = {
        name: dtype for name, dtype in HISTORY.items() if name not in new_cols
    }
    replace(warehouse.history, layout=old_schema).replace(
        table(spark, "price_history", [{}])
    )
    warehouse.expose("shop")
    assert spark.table("shop.price_history").columns == list(old_schema)
    (old_dir,) = warehouse.history.live_folders()
    old_mtimes = get_file_mtimes(Path(old_dir))

    listing = {
        "crawl_date": day(2),
        "review_count": 7,
        "review_score": 4.0,
        "sold_count": 0,
    }
    listing |= {
        "original_price": 200,
        "shipping_fee_est": 0,
        "stock_status": "Còn hàng",
    }
    enriched_df = enrich_products(
        table(spark, "listings", [listing]), ImputationConfig()
    )
    with caplog.at_level("INFO", logger="shelftrack"):
        load.daily_load(
            Warehouse(spark, warehouse.root, flag_imputed=True), enriched_df
        )
    assert (
        "Added the columns review_count, review_score, brand, imputed_fields"
        in caplog.text
    )
    assert collect_sorted_tuples(
        spark.table("shop.price_history"), "crawl_date", *new_cols, "imputed_fields"
    ) == [
        (day(1), 0, Decimal(0), None, []),
        (day(2), 7, Decimal(4), "Dell", ["sold_count"]),
    ]
    assert spark.table("shop.price_history").filter("review_count = 0").count() == 1
    assert get_file_mtimes(Path(old_dir)) == old_mtimes
    assert len(list(Path(warehouse.history.path).glob(f"*/crawl_date={day(1)}"))) == 1


def test_new_session_resolves_tables_by_name(spark, warehouse, tmp_path):
    old_schema = {
        name: dtype for name, dtype in HISTORY.items() if name != "review_count"
    }
    replace(warehouse.history, layout=old_schema).replace(
        table(spark, "price_history", [{}])
    )
    for day_number in (2, 3):
        load.daily_load(warehouse, offers(spark, (day_number, "A", day_number)))
    query = (
        "SELECT format_string('%d rows, %d reviewed, now %d', count(*), count(h.review_count),"
        " max(p.price)) AS answer FROM price_history h JOIN all_products p USING (name, source)"
    )
    command = [
        "-m",
        "shelftrack",
        "--master",
        "local[1]",
        "sql",
        "--warehouse",
        warehouse.root,
    ]
    with patch.dict("os.environ", PYTHONPATH=str(Path(__file__).parent.parent)):
        output = subprocess.check_output(
            [sys.executable, *command, query], cwd=tmp_path
        )
    assert b"3 rows, 3 reviewed, now 3" in output


@contextmanager
def plans_written_to(*tables):
    """Capture the physical plans of writes to ``tables``, with auto-broadcast joins disabled."""
    plans, original_save = [], type(tables[0]).save

    def spy_save(target, df, path):
        if any(target is tracked for tracked in tables):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_save(target, df, path)

    no_broadcast = default_settings(
        tables[0].spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    with no_broadcast, patch.object(type(tables[0]), "save", spy_save):
        yield plans


def get_scan_shuffle_flags(plan):
    """Return whether each catalog or history scan feeds a shuffle, ignoring subqueries."""
    scans, stack = [], []
    for line in plan.splitlines():
        depth = len(re.match(r"[ :+-]*", line)[0])
        stack = [*(entry for entry in stack if entry[0] < depth), (depth, line[depth:])]
        operators = [node.split(" ")[0] for _, node in stack]
        scan_match = re.match(
            r"FileScan parquet \S+\.(all_products|price_history)_", line[depth:]
        )
        if scan_match and "Subquery" not in operators:
            scans.append(
                (scan_match[1], "shuffled" if "Exchange" in operators else "in place")
            )
    return scans


@pytest.mark.parametrize("days", [[1], [1, 2, 3]])
def test_rerun_and_backfill_do_not_shuffle_catalog_or_history(spark, warehouse, days):
    load.daily_load(warehouse, offers(spark, *[(1, f"old {i}", 1) for i in range(60)]))
    batch = [
        (d, name, 2)
        for d in days
        for name in ("old 0", *[f"new {n}" for n in range(30)])
    ]
    with plans_written_to(warehouse.catalog, warehouse.history) as plans:
        load.daily_load(warehouse, offers(spark, *batch), rerun=True)
    merge_plan, snapshot_plan = plans
    assert (
        get_scan_shuffle_flags(merge_plan) == [("all_products", "in place")]
        and "Exchange hashpartitioning" in merge_plan
    )
    assert set(get_scan_shuffle_flags(snapshot_plan)) == {
        ("all_products", "in place"),
        ("price_history", "in place"),
    }
    assert len(days) > 1 or "Exchange" not in snapshot_plan

    assert warehouse.history.read().count() == 90 * len(days)
    for target, file_count in (
        (warehouse.catalog, 3),
        (warehouse.history, 3 * len(days)),
    ):
        assert (
            len(list(Path(target.live_folders()[-1]).rglob("*.parquet"))) == file_count
        )
        bucket = F.regexp_extract(F.input_file_name(), r"_(\d+)\.c\d+", 1).cast("int")
        assert (
            target.read()
            .filter(bucket != F.pmod(F.hash("name", "source"), 3))
            .isEmpty()
        )


def test_summary_metrics_are_collected_during_writes(spark, warehouse):
    load.daily_load(warehouse, offers(spark, (1, "A", 10)))
    original_append = warehouse.history.append

    def append_then_corrupt(*args, **kwargs):
        """Append the snapshots, then deliberately corrupt every Parquet file in the warehouse."""
        original_append(*args, **kwargs)
        for path in Path(warehouse.root).rglob("*.parquet"):
            path.write_bytes(b"made unreadable by the test")

    batch = offers(
        spark, (2, "A", 20), (2, "B", 21), (2, "C", None), (3, None, 1), (4, "C", 42)
    )
    with patch.object(warehouse.history, "append", append_then_corrupt):
        summaries = load.daily_load(warehouse, batch)
    assert collect_sorted_tuples(summaries.drop("run_at")) == [
        (day(2), 3, 0, 2, 1, 2, 2),
        (day(3), 1, 0, 0, 1, 2, 0),
        (day(4), 1, 0, 1, 0, 3, 3),
    ]


def test_unbucketed_tables_can_be_loaded_and_rebucketed(spark, warehouse):
    seed_df = table(spark, "price_history", [{"name": name} for name in "ABCDEFGH"])
    StoredTable(spark, warehouse.catalog.path, CATALOG).replace(seed_df)
    StoredTable(spark, warehouse.history.path, HISTORY, "crawl_date").replace(seed_df)
    warehouse.expose("shop")
    load.daily_load(warehouse, offers(spark, (1, "A", 1), (1, "I", 1)))
    prices_before = prices(warehouse)
    assert [len(rows) for rows in prices_before] == [9, 9]

    main(["rebucket", "--warehouse", warehouse.root, "5"])
    reopened = Warehouse(spark, warehouse.root)
    assert (reopened.catalog.bucket_count(), reopened.history.bucket_count()) == (5, 5)
    assert load.take_snapshot(reopened, day(1)) == 0
    assert (
        prices(reopened) == prices_before
        and spark.table("shop.price_history").count() == 9
    )
