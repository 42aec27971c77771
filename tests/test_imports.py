"""Tests for importing a legacy warehouse with different source labels into a live warehouse."""

from unittest.mock import patch

import pytest

from shelftrack.cli import main
from shelftrack.plans.imports import import_warehouse
from shelftrack.sources.warehouse import ConstraintError, Warehouse
from tests.support import at, day, table, collect_sorted_tuples, write_tables
from tests.test_store import shuffles_of

LABELS = {"feed": "api"}


def product(name, source, price, brand, crawl_day):
    crawled_at = at(crawl_day) if crawl_day else None
    return {
        "name": name,
        "source": source,
        "price": price,
        "brand": brand,
        "crawled_at": crawled_at,
    }


def make_period(name, day_number):
    return {
        "period_name": name,
        "start_date": day(day_number),
        "end_date": day(day_number),
    }


def test_import_merges_products_and_history_idempotently(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    live_products = [
        product(name, "api", 2, "running", 2)
        for name in ("later", "tie", "undated", "own")
    ]
    warehouse.import_tables(
        table(spark, "all_products", live_products),
        table(
            spark, "price_history", [{"name": "tie", "crawl_date": day(2), "price": 2}]
        ),
        table(spark, "sale_periods", [make_period("ours", 1)]),
    )
    crawl_days = {"later": 3, "tie": 2, "undated": None, "only old": 1}
    legacy_products = [
        product(name, "feed", 1, None, crawl_day)
        for name, crawl_day in crawl_days.items()
    ]
    snapshots = [
        {**legacy_products[1], "crawl_date": day(day_number)} for day_number in (1, 2)
    ]
    periods = [make_period(name, 2) for name in ("theirs", "ours")]
    legacy_tables = (
        table(
            spark,
            "all_products",
            [*legacy_products, product("own", "shop", 1, None, 1)],
        ),
        table(spark, "price_history", snapshots),
        table(spark, "sale_periods", periods),
    )
    target_tables = (warehouse.catalog, warehouse.history, warehouse.calendar)

    assert collect_sorted_tuples(
        import_warehouse(warehouse, *legacy_tables, LABELS)
    ) == [("shop", 1)]
    assert collect_sorted_tuples(
        warehouse.catalog.read(), "name", "source", "price", "brand"
    ) == [
        ("later", "api", 1, None),
        ("only old", "api", 1, None),
        ("own", "api", 2, "running"),
        ("own", "shop", 1, None),
        ("tie", "api", 2, None),
        ("undated", "api", 2, None),
    ]
    assert collect_sorted_tuples(warehouse.history.read(), "source", "price") == [
        ("api", 1),
        ("api", 2),
    ]
    calendar = collect_sorted_tuples(
        warehouse.calendar.read(), "period_name", "start_date"
    )
    assert calendar == [("ours", day(1)), ("theirs", day(2))]
    after_first_import = [
        collect_sorted_tuples(target.read()) for target in target_tables
    ]
    assert all(
        len({row[0] for row in rows}) == len(rows) for rows in after_first_import
    )

    import_warehouse(warehouse, *legacy_tables, LABELS)
    assert [
        collect_sorted_tuples(target.read()) for target in target_tables
    ] == after_first_import


def test_rejects_label_mapping_that_creates_duplicate_keys(spark, tmp_path):
    catalog_df = table(spark, "all_products", [{"source": "api"}, {"source": "feed"}])
    history_df = table(spark, "price_history")
    with pytest.raises(ConstraintError, match="repeated key"):
        import_warehouse(
            Warehouse(spark, str(tmp_path)), catalog_df, history_df, None, LABELS
        )


def test_cli_maps_labels_and_lists_live_folders(spark, tmp_path, capsys):
    catalog = [{"source": "feed"}]
    write_tables(
        spark, tmp_path, all_products=catalog, price_history=[], sale_periods=[]
    )
    warehouse_args = ["--warehouse", f"{tmp_path}/warehouse"]
    for _ in range(2):
        main(
            ["import", "--data", str(tmp_path), *warehouse_args, "--source", "feed=web"]
        )
    main(["folders", "catalog", *warehouse_args])
    assert collect_sorted_tuples(
        spark.read.parquet(*capsys.readouterr().out.split()), "source"
    ) == [("web",)]


def test_history_import_shuffles_limit_rows_per_task(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    catalog_df = table(spark, "all_products", [{}])
    warehouse.import_tables(
        catalog_df, table(spark, "price_history", [{"name": "p0", "price": 1}])
    )
    legacy_df = table(spark, "price_history", [{"name": f"p{i}"} for i in range(199)])
    with patch("shelftrack.session._ROWS_PER_TASK", 2, create=True), shuffles_of(
        legacy_df
    ) as shuffles:
        import_warehouse(warehouse, catalog_df, legacy_df)
    assert [
        num_tasks for columns, num_tasks in shuffles if "crawl_date" in columns
    ] == [100] * 3
    history_df = warehouse.history.read()
    assert collect_sorted_tuples(history_df, "price") == [(1,)] + [(100,)] * 198
    assert len(set(collect_sorted_tuples(history_df, "id"))) == 199
