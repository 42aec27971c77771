"""Check that loads match row-by-row upserts regardless of batching, interruptions or reruns."""

import json
import random
from collections import Counter, defaultdict
from decimal import Decimal
from unittest.mock import patch

import pytest

from shelftrack.operators.imputation import ImputationConfig, enrich_products
from shelftrack.operators.merge import upsert_products
from shelftrack.operators.metrics import derive_metrics
from shelftrack.plans import load
from shelftrack.queries import extraction, loading, load_reference_sql, preparation
from shelftrack.schemas import CATALOG, HISTORY_KEY, REFRESHED_COLUMNS, SNAPSHOT_COLUMNS
from shelftrack.sources.warehouse import Warehouse
from tests.brute_force import RowByRowWarehouse, group_rows
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    at,
    day,
    read_input_rows,
    records,
    table,
    collect_sorted_tuples,
    write_tables,
)

VALUE_COLUMNS = [name for name in CATALOG if name != "id"]


def run_by_date(model, listings, *sort_columns):
    for _, batch in sorted(group_rows(listings, "crawl_date").items()):
        model.run(sorted(batch, key=lambda row: [row[name] for name in sort_columns]))
    return model


@pytest.fixture(scope="module")
def listings(spark):
    return generate_listings(spark)


def generate_listings(spark):
    rng = random.Random(1)
    rows = [
        {
            "crawl_date": day(rng.choice([1, 2, 5])),
            "name": rng.choice([None, "", "a", "A", "a ", *"bcdefghij"]),
            "source": rng.choice(["api", "web"]),
            "price": rng.choice([None, 2**31, *range(10)]),
            "original_price": rng.choice([None, 0, 20]),
            "review_count": rng.choice([None, 100]),
            "review_score": rng.choice([None, 1.005, 4.499, 4.5, 87.0]),
            "shop_name": rng.choice([None, "x", "y"]),
            "stock_status": rng.choice([None, "Hết hàng"]),
        }
        for _ in range(80)
    ]
    return table(spark, "listings", [*rows, {"crawl_date": day(3), "price": None}])


def assert_loaded(warehouse, listings):
    model = run_by_date(
        RowByRowWarehouse(), records(derive_metrics(listings)), "listing_id"
    )
    catalog_df = warehouse.catalog.read()
    history_df = warehouse.history.read()
    assert_rows_equal(
        catalog_df.select(*VALUE_COLUMNS),
        [map(row.get, VALUE_COLUMNS) for row in model.catalog.values()],
    )
    snapshots = [(*key, *row.values()) for key, row in model.history.items()]
    assert_rows_equal(history_df.select(*HISTORY_KEY, *SNAPSHOT_COLUMNS), snapshots)
    assert len(set(collect_sorted_tuples(catalog_df, "id"))) == len(model.catalog)
    assert len(set(collect_sorted_tuples(history_df, "id"))) == len(model.history)

    summaries = records(warehouse.summaries.read().orderBy("run_date"))
    assert [run["run_date"] for run in summaries] == [day(1), day(2), day(3), day(5)]
    assert summaries[-1]["products_after"] == len(model.catalog)
    assert sum(run["history_added"] for run in summaries) == len(model.history)
    assert (
        sum(run["rejected_total"] for run in summaries) == warehouse.rejects().count()
    )
    assert (
        sum(run["api_count"] + run["web_count"] for run in summaries)
        == listings.count()
    )


def offers(spark, *rows):
    """Build a listings DataFrame from (day number, name, price) tuples."""
    listing_rows = [
        {"crawl_date": day(day_number), "name": name, "price": price}
        for day_number, name, price in rows
    ]
    return table(spark, "listings", listing_rows)


def prices(warehouse):
    history = collect_sorted_tuples(
        warehouse.history.read(), "crawl_date", "name", "price"
    )
    daily_prices = [((date - day(0)).days, *rest) for date, *rest in history]
    return (
        collect_sorted_tuples(warehouse.catalog.read(), "name", "price"),
        daily_prices,
    )


def test_already_loaded_dates_are_skipped_and_logged(spark, tmp_path, listings, caplog):
    warehouse = Warehouse(spark, str(tmp_path))
    assert load.daily_load(warehouse, listings, day(1), day(1)).count() == 1
    assert load.daily_load(warehouse, listings).count() == 3
    with_late_row_df = listings.union(offers(spark, (2, "late", 1)))
    with caplog.at_level("INFO", logger="shelftrack"):
        caplog.clear()
        assert load.daily_load(warehouse, with_late_row_df).count() == 0
    skip_logs = [
        (record.args[0], record.levelname)
        for record in caplog.records
        if "Skipping" in record.message
    ]
    assert skip_logs == [
        (day(1), "INFO"),
        (day(2), "WARNING"),
        (day(3), "INFO"),
        (day(5), "INFO"),
    ]
    assert_loaded(warehouse, listings)


def test_rejected_rows_do_not_block_loads_for_any_date(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    first_batch_df = offers(
        spark, (1, "A", 10), (2, "A", None), (900, "A", None), (901, "A", 5)
    )
    load.daily_load(warehouse, first_batch_df, today=day(2))
    load.daily_load(warehouse, offers(spark, (2, "A", 20)))
    assert prices(warehouse) == ([("A", 20)], [(1, "A", 10), (2, "A", 20)])
    assert ("future_date", day(901)) in collect_sorted_tuples(
        warehouse.rejects(), "reject_reason", "crawl_date"
    )


def test_missed_day_is_backfilled_without_overwriting_newer_prices(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    load.daily_load(warehouse, offers(spark, (1, "A", 10), (1, "B", 11), (3, "A", 30)))
    load.daily_load(warehouse, offers(spark, (2, "A", 20), (2, "C", 22), (4, "B", 41)))
    history = [(1, "A", 10), (1, "B", 11), (2, "A", 20), (2, "B", 11), (2, "C", 22)]
    history += [(3, "A", 30), (3, "B", 11), (4, "A", 30), (4, "B", 41), (4, "C", 22)]
    expected = [("A", 30), ("B", 41), ("C", 22)], history
    assert prices(warehouse) == expected
    load.daily_load(warehouse, offers(spark, (1, "A", 99)), rerun=True)
    assert prices(warehouse) == expected
    assert len(set(collect_sorted_tuples(warehouse.history.read(), "id"))) == len(
        history
    )


def test_interrupted_backfill_is_recovered_as_backfill(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.import_tables(
        table(spark, "all_products", [{"price": 30, "crawled_at": at(3)}])
    )
    warehouse.bootstrap()
    with patch.object(warehouse.catalog, "save", side_effect=OSError), pytest.raises(
        OSError
    ):
        load.backfill(warehouse, offers(spark, (2, "A", 20)), [day(2)])
    load.recover(Warehouse(spark, str(tmp_path)))
    assert prices(warehouse) == ([("A", 30)], [(2, "A", 20)])


def test_load_by_arrival_accounts_for_every_row(spark, tmp_path):
    batches_by_arrival_day = {
        2: [(1, "A", 10), (2, "A", None), (9, "A", 90)],
        4: [(1, "B", 11), (1, "B", None), (2, "A", 20), (4, "C", 42)],
        5: [(3, "A", 30), (4, "C", 42)],
    }
    rows = [
        {
            "landed_at": at(arrival_day, 60),
            "crawl_date": day(crawl_day),
            "name": name,
            "price": price,
        }
        for arrival_day, batch in batches_by_arrival_day.items()
        for crawl_day, name, price in batch
    ]
    write_tables(spark, tmp_path, listings=rows, all_products=[], price_history=[])
    assert collect_sorted_tuples(loading.load_by_arrival(spark, str(tmp_path))) == [
        (day(2), day(1), 1, 0, 0, 0, 1, 1),
        (day(2), day(2), 0, 1, 0, 0, 0, 1),
        (day(2), day(9), 0, 1, 0, 0, 0, 1),
        (day(4), day(1), 0, 1, 1, 0, 0, 1),
        (day(4), day(2), 1, 0, 0, 0, 1, 1),
        (day(4), day(4), 1, 0, 0, 0, 2, 2),
        (day(5), day(3), 0, 0, 0, 1, 0, 2),
        (day(5), day(4), 0, 0, 1, 0, 0, 2),
    ]


@pytest.mark.parametrize(
    "step", ["changes", "quarantine", "catalog", "history", "summaries"]
)
def test_load_interrupted_at_any_write_completes_after_restart(
    spark, tmp_path, listings, step
):
    def fail_mid_write(df, folder):
        writer_without_marker = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
        )
        writer_without_marker.parquet(folder)
        raise InterruptedError

    interrupted_warehouse = Warehouse(spark, str(tmp_path))
    interrupted_warehouse.bootstrap()
    target_table = getattr(interrupted_warehouse, step)
    with patch.object(target_table, "save", fail_mid_write), pytest.raises(
        InterruptedError
    ):
        load.daily_load(interrupted_warehouse, listings)
    assert target_table.read().isEmpty()

    restarted_warehouse = Warehouse(spark, str(tmp_path))
    if step in ("changes", "quarantine"):
        load.daily_load(restarted_warehouse, listings)
    else:
        load.recover(restarted_warehouse)
    assert_loaded(restarted_warehouse, listings)


def test_rerun_updates_catalog_but_not_existing_snapshots(spark, tmp_path):
    def run_load(*products):
        rows = [
            dict(zip(("name", "price", "review_score"), product))
            for product in products
        ]
        summary_df = load.daily_load(
            warehouse, table(spark, "listings", rows), rerun=True
        )
        return collect_sorted_tuples(
            summary_df, "processed_total", "products_after", "history_added"
        )

    warehouse = Warehouse(spark, str(tmp_path))
    assert run_load(("A", 100, 4.0), ("B", 50, 3.0), ("A", 90, 5.0)) == [(3, 2, 2)]
    assert run_load(("A", 80, 1.0), ("C", 10, 2.0)) == [(2, 3, 1)]
    columns = ("name", "price", "review_score")
    assert collect_sorted_tuples(warehouse.catalog.read(), *columns) == [
        ("A", 80, 4),
        ("B", 50, 3),
        ("C", 10, 2),
    ]
    assert collect_sorted_tuples(warehouse.history.read(), *columns) == [
        ("A", 90, 4),
        ("B", 50, 3),
        ("C", 10, 2),
    ]

    assert [load.take_snapshot(warehouse, day(2)) for _ in range(2)] == [3, 0]
    assert collect_sorted_tuples(
        warehouse.history.read().select("created_at").distinct()
    ) == [(at(1),), (at(2),)]


def test_upsert_refreshed_columns_are_configurable(spark):
    catalog_df = table(
        spark, "all_products", [{"review_score": Decimal(3), "price": 1}]
    )
    changes_df, _ = load.prepare_listings(
        table(spark, "listings", [{"review_score": 5.0}])
    )
    merged_df = upsert_products(catalog_df, changes_df, refreshed=["review_score"])
    assert collect_sorted_tuples(merged_df, "id", "review_score", "price") == [
        (1, 5, 1)
    ]


def test_warehouse_preserves_imputation_flags(spark, tmp_path):
    base_row = {
        "review_count": 1,
        "original_price": 200,
        "shipping_fee_est": 0,
        "stock_status": "x",
    }
    rows = [
        {**base_row, "sold_count": 0},
        {**base_row, "review_score": 4.0, "crawl_date": day(2)},
    ]
    imputed_df = enrich_products(table(spark, "listings", rows), ImputationConfig())
    unflagged_warehouse = Warehouse(spark, str(tmp_path))
    unflagged_warehouse.import_tables(table(spark, "all_products", [{"name": "old"}]))
    with pytest.raises(ValueError, match="flag_imputed"):
        load.load_batch(unflagged_warehouse, imputed_df)

    load.daily_load(Warehouse(spark, str(tmp_path), flag_imputed=True), imputed_df)
    reopened_warehouse = Warehouse(spark, str(tmp_path))
    flags = collect_sorted_tuples(
        reopened_warehouse.catalog.read(), "name", "imputed_fields"
    )
    assert flags == [("A", ["review_score"]), ("old", [])]
    assert collect_sorted_tuples(
        reopened_warehouse.history.read().filter("name = 'A'"),
        "crawl_date",
        "imputed_fields",
    ) == [
        (day(1), ["review_score", "sold_count"]),
        (day(2), ["review_score"]),
    ]


def test_replay_uses_custom_page_depth_card_limit_selectors_and_tags(spark, tmp_path):
    def make_card(name, price_class):
        content = (
            f'<a title href="/{name}">{name}</a><span class="{price_class}">5</span>'
        )
        return f"<div data-qa-locator=product-item>{content}</div>"

    def make_body(*names):
        return json.dumps({"data": [{"name": name, "price": 7} for name in names]})

    html = (
        make_card("renamed", "pq3Zk")
        + make_card("usual", "ooOxS") * 180
        + make_card("capped", "ooOxS")
    )
    write_tables(
        spark,
        tmp_path,
        api_pages=[
            {"body": make_body("Nova cable")},
            {"page": 9, "body": make_body("deep")},
        ],
        search_pages=[{"html": html}],
        product_pages=[],
        search_terms=[{}],
        keyword_rules=[{"applies_to": "brand", "tag": "Nova", "keyword": "NOVA"}],
    )
    comparison_df = loading.replay_with_settings(spark, str(tmp_path))
    assert collect_sorted_tuples(
        comparison_df, "name", "change_type", "brand", "default_brand", "history_rows"
    ) == [
        ("Nova cable", "changed", "Nova", "Unknown", 1),
        ("capped", "gained", "Unknown", None, 1),
        ("deep", "gained", "Unknown", None, 1),
        ("renamed", "gained", "Unknown", None, 1),
        ("usual", "same", "Unknown", "Unknown", 1),
    ]


def test_imputed_catalog_matches_reference(spark, rough_dir):
    listings_by_id = {
        row["listing_id"]: row for row in read_input_rows(rough_dir, "listings")
    }
    enriched_rows = records(preparation.enrich_products(spark, rough_dir))
    imputed_rows = [listings_by_id[row["listing_id"]] | row for row in enriched_rows]
    model = RowByRowWarehouse(read_input_rows(rough_dir, "all_products"))
    existing_keys = set(model.catalog)
    products = run_by_date(model, imputed_rows, "listing_id").catalog
    loaded_by_key = group_rows(
        filter(model.stored_form, imputed_rows), "name", "source"
    )

    def get_expected_flags(key):
        sorted_rows = sorted(
            loaded_by_key[key], key=lambda row: (row["crawl_date"], row["listing_id"])
        )
        flag_sets = [
            set(row["imputed_fields"].split(",")) - {""} for row in sorted_rows
        ] or [set()]
        insert_only_flags = (
            set()
            if key in existing_keys
            else flag_sets[0].difference(REFRESHED_COLUMNS)
        )
        return ",".join(
            sorted(insert_only_flags | flag_sets[-1].intersection(REFRESHED_COLUMNS))
        )

    expected = [
        (*map(row.get, VALUE_COLUMNS), get_expected_flags(key))
        for key, row in products.items()
    ]
    assert len({row[-1] for row in expected}) > 10
    assert_rows_equal(loading.filled_catalog(spark, rough_dir), expected)


def test_imputation_exposure_matches_reference(spark, rough_dir):
    listings_by_id = {
        row["listing_id"]: row for row in read_input_rows(rough_dir, "listings")
    }
    enriched_rows = records(preparation.enrich_products(spark, rough_dir))
    valid_rows = [
        row
        for row in enriched_rows
        if RowByRowWarehouse.stored_form(listings_by_id[row["listing_id"]])
    ]
    imputed_rows = [listings_by_id[row["listing_id"]] | row for row in valid_rows]
    catalog = {
        (row["name"], row["source"]): (
            row["category"],
            set(),
            set(),
            row["est_monthly_revenue"],
        )
        for row in read_input_rows(rough_dir, "all_products")
    }
    totals = defaultdict(Counter)
    for (date,), batch in sorted(group_rows(imputed_rows, "crawl_date").items()):
        for row in sorted(batch, key=lambda listing: listing["listing_id"]):
            key, flags = (row["name"], row["source"]), set(
                row["imputed_fields"].split(",")
            ) - {""}
            refreshed_flags = flags.intersection(REFRESHED_COLUMNS)
            insert_only = catalog.get(key, (row["category"], flags - refreshed_flags))[
                :2
            ]
            catalog[key] = (*insert_only, refreshed_flags, row["est_monthly_revenue"])
        for (_, source), (
            category,
            insert_only,
            refreshed_flags,
            revenue,
        ) in catalog.items():
            group = totals[date, source, category]
            group.update(
                [
                    "products",
                    *(f"filled_{name}" for name in insert_only | refreshed_flags),
                ]
            )
            group["filled_products"] += bool(insert_only | refreshed_flags)
            group[
                (
                    "stand_in_revenue"
                    if "sold_count" in refreshed_flags
                    else "real_revenue"
                )
            ] += (revenue or 0)
    actual_df = loading.stand_in_exposure(spark, rough_dir)
    measures = actual_df.columns[3:]
    assert_rows_equal(
        actual_df,
        [
            (*key, *(counter[name] for name in measures))
            for key, counter in totals.items()
        ],
    )


def test_union_contains_exactly_the_rows_of_both_feeds(spark, rough_dir):
    feeds_df = extraction.union_feeds(spark, rough_dir)
    api_df = extraction.json_feed_etl(spark, rough_dir)
    web_df = extraction.html_feed_etl(spark, rough_dir)
    actual_api_df = feeds_df.filter("source = 'api'").select(api_df.columns)
    assert (
        assert_matches_sql(
            actual_api_df, load_reference_sql("json_feed_etl"), rough_dir
        )
        > 0
    )
    assert (
        assert_rows_equal(
            feeds_df.filter("source != 'api'").select(web_df.columns),
            collect_sorted_tuples(web_df),
        )
        > 0
    )


def test_daily_run_matches_reference(spark, rough_dir):
    existing_tables = (
        read_input_rows(rough_dir, name) for name in ("all_products", "price_history")
    )
    feed_rows = records(extraction.union_feeds(spark, rough_dir))
    assert {row["source"] for row in feed_rows} == {"api", "web"}
    model = run_by_date(
        RowByRowWarehouse(*existing_tables),
        feed_rows,
        "source",
        "term_id",
        "page",
        "pos",
    )
    snapshot_counts = Counter(key[:2] for key in model.history)
    expected = [
        (*map(row.get, VALUE_COLUMNS), snapshot_counts[key])
        for key, row in model.catalog.items()
    ]
    assert_rows_equal(loading.daily_run(spark, rough_dir), expected)
