"""Test the CLI end to end, from import through a daily run to a warehouse report."""

import pytest
from pyspark.sql import functions as F

from shelftrack.cli import main
from shelftrack.sources.tables import read_table
from shelftrack.sources.warehouse import Warehouse
from shelftrack.streaming.rating_join import RatingJoin
from shelftrack.streaming.responses import JsonListings
from tests.support import at, data_dir, day, table, collect_sorted_tuples, write_tables


def test_daily_run_with_gap_filling_is_idempotent(spark, tmp_path, capsys):
    input_dir = data_dir("sf0.001")
    warehouse_dir = str(tmp_path / "warehouse")
    run_date = (
        read_table(spark, input_dir, "search_pages").agg(F.max("crawl_date")).first()[0]
    )
    run_args = [
        "daily-run",
        "--data",
        input_dir,
        "--warehouse",
        warehouse_dir,
        "--date",
        str(run_date),
        "--fill-gaps",
    ]

    def read_warehouse_tables():
        warehouse = Warehouse(spark, warehouse_dir)
        tables = (warehouse.catalog, warehouse.history, warehouse.calendar)
        return [
            collect_sorted_tuples(warehouse_table.read()) for warehouse_table in tables
        ]

    main(["import", "--data", input_dir, "--warehouse", warehouse_dir])
    main(run_args)
    assert capsys.readouterr().out.startswith(f"{run_date}: loaded ")
    catalog, history, calendar = read_warehouse_tables()
    assert any(flags for *_, flags in catalog)
    assert "Tết Nguyên Đán 2025" in {name for _, name, *_ in calendar}

    main([*run_args, "--rerun"])
    assert capsys.readouterr().out.endswith("the history gained 0 rows\n")
    assert read_warehouse_tables() == [catalog, history, calendar]

    main(
        ["query", "price_trend", "--data", warehouse_dir, "--out", f"{tmp_path}/trend"]
    )
    assert spark.read.parquet(f"{tmp_path}/trend").count() == len(history)


def test_crawl_settings_and_tag_rules_are_passed_to_feeds(spark, tmp_path):
    render_card = '<div data-qa-locator=product-item><a title href="/{0}">{0}</a><b>5</b></div>'.format
    write_tables(
        spark,
        tmp_path,
        api_pages=[{"page": 2, "body": '{"data": [{"name": "too deep", "price": 7}]}'}],
        search_pages=[
            {"page": 9, "html": render_card("first") + render_card("second")}
        ],
        product_pages=[],
        search_terms=[{}],
        keyword_rules=[{"applies_to": "category", "tag": "Own", "keyword": "fir"}],
    )
    warehouse_dir = f"{tmp_path}/warehouse"
    rules_path = f"{tmp_path}/keyword_rules.parquet"
    config_args = "--api-pages 1 --web-pages 0 --cap 1 --selector price_raw=b".split()
    path_args = [
        "--data",
        str(tmp_path),
        "--warehouse",
        warehouse_dir,
        "--tag-rules",
        rules_path,
    ]
    main(["daily-run", *path_args, *config_args])
    assert collect_sorted_tuples(
        Warehouse(spark, warehouse_dir).catalog.read(), "name", "category"
    ) == [("first", "Own")]


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    table(spark, "listings", [{}, {}]).write.parquet(f"{tmp_path}/listings")
    main(
        [
            "stream",
            "hourly-volume",
            "--landing",
            str(tmp_path),
            "--out",
            f"{tmp_path}/job",
        ]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/job/hours"), "listing_count"
    ) == [(2,)]


def test_future_dated_listing_does_not_block_incremental_load(spark, tmp_path):
    warehouse_dir = f"{tmp_path}/warehouse"
    first_batch = [{"crawl_date": day(2)}, {"name": "misdated", "crawl_date": day(400)}]
    second_batch = [
        {"listing_id": 3, "name": "B", "crawl_date": day(3), "landed_at": at(3)}
    ]
    for rows in (first_batch, second_batch):
        table(spark, "listings", rows).write.parquet(f"{tmp_path}/listings", "append")
        main(
            [
                "stream",
                "incremental-load",
                "--landing",
                str(tmp_path),
                "--out",
                warehouse_dir,
            ]
        )
    warehouse = Warehouse(spark, warehouse_dir)
    assert collect_sorted_tuples(warehouse.catalog.read(), "name") == [("A",), ("B",)]
    assert collect_sorted_tuples(warehouse.rejects(), "name", "reject_reason") == [
        ("misdated", "future_date")
    ]


def test_tag_rules_and_selectors_are_passed_to_streams(spark, tmp_path):
    rows_by_table = {
        "api_pages": [{"body": '{"data": [{"name": "first", "price": 7}]}'}],
        "search_pages": [
            {"html": '<li class=offer><a title href="/first">first</a></li>'}
        ],
        "product_pages": [],
        "keyword_rules": [{"applies_to": "category", "tag": "Own", "keyword": "fir"}],
    }
    for table_name, rows in rows_by_table.items():
        table(spark, table_name, rows).write.parquet(f"{tmp_path}/{table_name}")
    config_args = [
        "--tag-rules",
        f"{tmp_path}/keyword_rules",
        "--selector",
        "card=li.offer",
    ]
    for job in ("json-listings", "rating-join"):
        main(
            [
                "stream",
                job,
                "--landing",
                str(tmp_path),
                "--out",
                f"{tmp_path}/{job}",
                *config_args,
            ]
        )
    assert collect_sorted_tuples(
        JsonListings(spark, f"{tmp_path}/json-listings").read(), "category"
    ) == [("Own",)]
    cards_df = RatingJoin(spark, f"{tmp_path}/rating-join").read()
    assert collect_sorted_tuples(cards_df, "product_url") == [
        ("https://shop.example/first",)
    ]


def test_unknown_query_is_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["query", "nothing", "--data", "anywhere"])
    assert "top_revenue" in capsys.readouterr().err
