"""Check that a backlog yields the daily load's history for any split into files, batches and loads."""

from unittest.mock import patch

import pytest

from shelftrack.cli import main
from shelftrack.sources.store import StoredTable
from shelftrack.sources.tables import read_landing
from shelftrack.streaming import incremental
from shelftrack.streaming.incremental import IncrementalLoad
from tests.support import day, table, collect_sorted_tuples
from tests.test_load import assert_loaded, offers, prices, generate_listings


def fail_on_nth_call(target, name, call_number):
    """Patch a function to raise on its nth call, simulating a process crash."""
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == call_number:
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    return patch.object(target, name, wrapper)


def test_backlog_matches_daily_load_across_batches_and_restarts(spark, tmp_path):
    landing_dir = f"{tmp_path}/listings"
    listings_df = generate_listings(spark)
    listings_df.repartition(6, "listing_id").write.parquet(landing_dir)

    def make_job():
        return IncrementalLoad(spark, f"{tmp_path}/warehouse", listings_per_load=60)

    with fail_on_nth_call(IncrementalLoad, "write_batch", 2), pytest.raises(
        Exception, match="stopped"
    ):
        make_job().work_off(landing_dir, max_files_per_batch=2)
    assert make_job().read().isEmpty()
    with pytest.raises(RuntimeError, match="work_off"):
        make_job().catch_up(read_landing(spark, landing_dir, "listings"))
    with fail_on_nth_call(incremental, "load_batch", 2), pytest.raises(
        InterruptedError
    ):
        make_job().work_off(landing_dir, max_files_per_batch=2)
    assert make_job().warehouse.latest_snapshot_date() == day(2)

    make_job().work_off(landing_dir, max_files_per_batch=2)
    assert len(list(tmp_path.glob("warehouse/progress/commits/[0-9]*"))) == 3
    assert len(make_job().warehouse.loads()) == 2
    assert_loaded(make_job().warehouse, listings_df)


def test_stream_resumes_after_backlog(spark, tmp_path):
    landing_dir = f"{tmp_path}/listings"
    warehouse_dir = f"{tmp_path}/warehouse"
    for listing_id, price in ((1, 10), (2, 11)):
        listings_df = table(
            spark, "listings", [{"listing_id": listing_id, "price": price}]
        )
        listings_df.coalesce(1).write.parquet(landing_dir, "append")
    command = [
        "stream",
        "incremental-load",
        "--landing",
        str(tmp_path),
        "--out",
        warehouse_dir,
    ]
    main([*command, "--max-files", "1"])
    offers(spark, (2, "A", 20)).write.parquet(landing_dir, "append")
    main(command)
    warehouse = IncrementalLoad(spark, warehouse_dir).warehouse
    assert prices(warehouse) == ([("A", 20)], [(1, "A", 11), (2, "A", 20)])
    assert collect_sorted_tuples(warehouse.rejects()) == []


def test_backlog_is_partitioned_by_date_without_shuffle(spark, tmp_path):
    landing_dir = f"{tmp_path}/listings"
    listings_df = generate_listings(spark)
    plans = []
    listings_df.repartition(2, "listing_id").write.parquet(landing_dir)
    original_save = StoredTable.save

    def record_plan_and_save(stored_table, df, folder):
        if "held_listings" in folder:
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_save(stored_table, df, folder)

    job = IncrementalLoad(spark, f"{tmp_path}/warehouse")
    with patch.object(StoredTable, "save", record_plan_and_save):
        job.work_off(landing_dir, max_files_per_batch=1)
    assert plans and not any("Exchange" in plan for plan in plans)
    assert (
        len(list(tmp_path.glob(f"warehouse/held_listings/*/crawl_date={day(2)}"))) == 2
    )
    assert_loaded(job.warehouse, listings_df)
