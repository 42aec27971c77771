"""Streaming jobs produce correct tables despite late data, duplicates, restarts and replays."""

import random
from contextlib import contextmanager
from itertools import pairwise
from unittest.mock import patch

import pytest

from shelftrack.sources.tables import read_landing
from shelftrack.sources.warehouse import Warehouse
from shelftrack.streaming import price_changes
from shelftrack.streaming.incremental import IncrementalLoad
from shelftrack.streaming.listings import HourlyVolume, LiveCatalog
from shelftrack.streaming.price_changes import PriceChanges
from shelftrack.streaming.rating_join import RatingJoin
from shelftrack.streaming.responses import CrawlSessions, JsonListings
from tests.support import assert_rows_equal, at, day, table, collect_sorted_tuples


@pytest.fixture
def deliver(spark, tmp_path):
    """Append rows to the landing tables, process them with a new job instance, and return it.

    With ``replay``, a first run fails after writing its batch but before the checkpoint commit.
    """

    def land_and_run(job_class, replay=False, **rows_by_table):
        streams = []
        for name, rows in rows_by_table.items():
            table(spark, name, rows).coalesce(1).write.mode("append").parquet(
                f"{tmp_path}/{name}"
            )
            streams.append(read_landing(spark, f"{tmp_path}/{name}", name))

        class FailingJob(job_class):
            def write_batch(self, batch_df, label):
                super().write_batch(batch_df, label)
                raise InterruptedError("stopped by the test")

        if replay:
            with pytest.raises(Exception, match="stopped by the test"):
                FailingJob(spark, f"{tmp_path}/job").catch_up(*streams)
        job = job_class(spark, f"{tmp_path}/job")
        job.catch_up(*streams)
        return job

    return land_and_run


def test_incremental_load(spark, tmp_path, deliver):
    existing_rows = [{"name": "old", "crawl_date": day(2)}]
    Warehouse(spark, f"{tmp_path}/job").import_tables(
        table(spark, "all_products", existing_rows),
        table(spark, "price_history", existing_rows),
    )
    first_batch = [
        {"name": "old", "crawl_date": day(1), "price": 1},
        {"name": "new", "crawl_date": day(2), "price": 2},
        {"name": "old", "crawl_date": day(3), "price": 3},
        {"name": None, "crawl_date": day(3)},
    ]
    deliver(IncrementalLoad, replay=True, listings=first_batch)
    job = deliver(
        IncrementalLoad, listings=[{"name": "new", "crawl_date": day(5), "price": 5}]
    )
    assert collect_sorted_tuples(job.read(), "crawl_date", "name", "price") == [
        (day(2), "new", 2),
        (day(3), "new", 2),
        (day(3), "old", 3),
        (day(5), "new", 5),
        (day(5), "old", 3),
    ]
    assert collect_sorted_tuples(job.warehouse.rejects(), "reject_reason") == [
        ("missing_key",),
        ("stale",),
    ]


def test_live_catalog(deliver):
    latest = {"listing_id": 1, "crawl_date": day(3), "price": 30, "shop_name": "newest"}
    late = {
        "listing_id": 2,
        "crawl_date": day(1),
        "price": 10,
        "stock_status": "Hết hàng",
    }
    rejected = {"listing_id": 3, "crawl_date": day(4), "price": None}
    deliver(LiveCatalog, replay=True, listings=[latest, {"listing_id": 4, "name": ""}])
    catalog_df = deliver(LiveCatalog, listings=[late, rejected, late]).read()
    assert collect_sorted_tuples(
        catalog_df, "name", "first_date", "shop_name", "price", "stock_status"
    ) == [
        ("", day(1), None, 100, None),
        ("A", day(1), None, 30, None),
    ]


def test_hourly_volume(deliver):
    on_time = {"listing_id": 1, "price": 10, "landed_at": at(1, 3600)}
    late = {
        "listing_id": 2,
        "price": 25,
        "fetched_at": at(1, 3599.9),
        "landed_at": at(30),
    }
    unpriced = {"listing_id": 3, "price": 0, "category": None, "fetched_at": at(20)}
    deliver(HourlyVolume, listings=[on_time, unpriced])
    assert collect_sorted_tuples(
        deliver(HourlyVolume, replay=True, listings=[late, on_time]).read()
    ) == [
        (at(1), "api", "Laptop", 2, 1, 10, 25, 17.5),
        (at(20), "api", None, 1, 0, None, None, None),
    ]


def test_json_listings(deliver):
    valid = {
        "fetch_id": 1,
        "body": '{"data": [0, {"name": " iPad... ", "price": "9.000 ₫"}]}',
    }
    # Synthetic truncated response body.
    malformed = {"fetch_id": 2, "body": '{"data": [{"na'}
    deliver(JsonListings, replay=True, api_pages=[valid, malformed])
    job = deliver(
        JsonListings,
        api_pages=[valid, malformed, {**valid, "fetch_id": 3, "status": 503}],
    )
    assert collect_sorted_tuples(job.read(), "pos", "name", "price", "brand") == [
        (1, "iPad", 9000, "Apple")
    ]
    assert collect_sorted_tuples(
        job.quarantine.read(), "fetch_id", "problem", "body"
    ) == [
        (2, "not_a_json_object", malformed["body"]),
        (3, "failed_request", valid["body"]),
    ]


def test_json_listings_support_custom_tag_rules_and_duplicate_keys(spark, deliver):
    class CustomTagListings(JsonListings):
        def __init__(self, session, folder):
            rules = [{"applies_to": "brand", "tag": "Own", "keyword": "LAST"}]
            super().__init__(session, folder, table(session, "keyword_rules", rules))

    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    job = deliver(
        CustomTagListings,
        api_pages=[{"body": '{"data": [{"name": "first", "name": "last"}]}'}],
    )
    assert collect_sorted_tuples(job.read(), "name", "brand") == [("last", "Own")]


def test_crawl_sessions(deliver):
    def make_fetch(fetch_id, seconds, **overrides):
        return {
            "fetch_id": fetch_id,
            "page": fetch_id,
            "fetched_at": at(2, seconds),
            **overrides,
        }

    first_batch = [
        make_fetch(1, -70),
        make_fetch(2, 50, status=None),
        make_fetch(3, 110.000001),
        make_fetch(4, 500_000),
    ]
    assert deliver(CrawlSessions, api_pages=first_batch).read().count() == 4
    deliver(
        CrawlSessions, replay=True, api_pages=[make_fetch(5, -10), make_fetch(1, -70)]
    )
    assert collect_sorted_tuples(
        deliver(CrawlSessions, api_pages=[make_fetch(6, 499_990)]).read()
    ) == [
        ("laptop", at(2, -70), at(2, 50), 3, 1, 5),
        ("laptop", at(2, 110.000001), at(2, 110.000001), 1, 0, 3),
        ("laptop", at(2, 499_990), at(2, 500_000), 2, 0, 6),
    ]


def test_price_changes(deliver):
    rng = random.Random(3)
    listing_ids = iter(rng.sample(range(1000), 1000))
    all_rows = []
    for days in ([1, 2, 5], [7, 8], [3, 5, 6], [0, 4]):
        batch = [
            {
                "listing_id": next(listing_ids),
                "product_url": rng.choice(["", None, "hot", "hot", "hot", *"abcdefgh"]),
                "fetched_at": at(rng.choice(days), rng.choice([0, 10, 7200])),
                "price": rng.choice([None, 0, 100, 100, 104, 105, 95]),
            }
            for _ in range(40)
        ] + all_rows[-5:]
        all_rows += batch
        job = deliver(PriceChanges, replay=3 in days, listings=batch)

        valid_rows = {
            (row["product_url"], row["fetched_at"], row["listing_id"], row["price"])
            for row in all_rows
            if row["product_url"] and row["price"]
        }
        expected = [
            (
                listing_id,
                url,
                fetched_at,
                price,
                prev_price,
                100 * (price - prev_price) / prev_price,
            )
            for (prev_url, _, _, prev_price), (
                url,
                fetched_at,
                listing_id,
                price,
            ) in pairwise(sorted(valid_rows))
            if prev_url == url and 20 * abs(price - prev_price) >= prev_price
        ]
        assert assert_rows_equal(job.read(), expected) > 0


def test_rating_join(deliver):
    def make_search_page(fetch_id, seconds, *links):
        cards = [
            f'<div data-qa-locator=product-item><a title href="{link}"></div>'
            for link in links
        ]
        return {
            "fetch_id": fetch_id,
            "fetched_at": at(2, seconds),
            "html": "".join(cards),
        }

    def make_product_page(fetch_id, seconds, link, status=200):
        rating = f'{{"aggregateRating": {{"reviewCount": {fetch_id}}}}}'
        return {
            "fetch_id": fetch_id,
            "fetched_at": at(2, seconds),
            "product_url": f"https://shop.example{link}",
            "status": status,
            "html": f'<script type="application/ld+json">{rating}</script>',
        }

    before_midnight = make_search_page(1, -100, "/a", "/b", "/c", "")
    early_pages = [
        make_product_page(11, 200, "/a"),
        make_product_page(12, 150, "/b"),
        make_product_page(13, 900, "/a"),
    ]
    deliver(RatingJoin, search_pages=[before_midnight], product_pages=early_pages)
    late_pages = [
        make_product_page(14, -100, "/b"),
        make_product_page(15, -100, "/b"),
        make_product_page(16, -100.001, "/c"),
        make_product_page(17, 200.001, "/c"),
        make_product_page(18, 0, "/c", status=404),
    ]
    search_pages = [before_midnight, make_search_page(2, 800, "/a")]
    rated_df = deliver(
        RatingJoin, replay=True, search_pages=search_pages, product_pages=late_pages
    ).read()
    assert collect_sorted_tuples(
        rated_df, "fetch_id", "pos", "rating_fetch_id", "review_count"
    ) == [
        (1, 0, 11, 11),
        (1, 1, 14, 14),
        (1, 2, None, 0),
        (2, 0, 13, 13),
    ]


@contextmanager
def unreadable(folder, spared):
    """Temporarily corrupt a job's Parquet files, except paths containing any of ``spared``."""
    files = [
        path
        for path in folder.rglob("*.parquet")
        if not any(part in str(path) for part in spared)
    ]
    assert len(files) > 5
    contents = {path: path.read_bytes() for path in files}
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in contents.items():
        path.write_bytes(content)


def get_partition_suffixes(*days):
    """Return the partition directory suffixes for the given days."""
    return [f"={day(day_number)}/" for day_number in days]


def test_late_listing_reads_only_its_date_partition(deliver, tmp_path):
    deliver(
        HourlyVolume, listings=[{"fetched_at": at(1, 80_000 * i)} for i in range(12)]
    )
    with unreadable(tmp_path / "job", get_partition_suffixes(1)):
        job = deliver(HourlyVolume, listings=[{"listing_id": 99}])
    assert collect_sorted_tuples(job.read(), "hour_start", "listing_count")[:2] == [
        (at(1), 2),
        (at(1, 79_200), 1),
    ]


def test_large_offer_batch_reads_only_its_date_partition(deliver, tmp_path):
    def make_listings(first_id, price, get_day):
        return [
            {"listing_id": first_id + i, "product_url": f"/{i}", "price": price}
            | {"fetched_at": at(get_day(i))}
            for i in range(3000)
        ]

    deliver(PriceChanges, listings=make_listings(0, 100, lambda offer: offer % 9))
    with unreadable(tmp_path / "job", get_partition_suffixes(8)):
        job = deliver(PriceChanges, listings=make_listings(3000, 50, lambda offer: 8))
    assert collect_sorted_tuples(job.read(), "listing_id", "change_pct") == [
        (i, -50) for i in range(3000, 6000)
    ]


def test_late_observation_reads_only_own_and_next_observation_partitions(
    deliver, tmp_path
):
    other_listings = [{"product_url": "/other", "fetched_at": at(i)} for i in range(9)]
    deliver(
        PriceChanges,
        listings=[{"product_url": "/own", "fetched_at": at(5)}, *other_listings],
    )
    with unreadable(tmp_path / "job", get_partition_suffixes(1, 5)):
        late = {"listing_id": 2**62 + 1, "product_url": "/own", "price": 2**62 + 1}
        job = deliver(PriceChanges, listings=[late])
    assert collect_sorted_tuples(job.read(), "listing_id", "previous_price") == [
        (1, 2**62 + 1)
    ]


def test_product_page_reads_only_its_date_partition(deliver, tmp_path):
    card = '<div data-qa-locator=product-item><a title href="/a"></div>'
    pages = [{"html": card, "fetched_at": at(1, 1800 + 80_000 * i)} for i in range(12)]
    deliver(RatingJoin, search_pages=pages, product_pages=[])
    with unreadable(tmp_path / "job", get_partition_suffixes(1)):
        fetch = {
            "fetch_id": 99,
            "product_url": "https://shop.example/a",
            "fetched_at": at(1, 1900),
        }
        job = deliver(RatingJoin, search_pages=[], product_pages=[fetch])
    assert collect_sorted_tuples(
        job.read().filter("rating_fetch_id = 99"), "fetch_id"
    ) == [(1,)]


def test_late_fetch_merges_multi_day_sessions_and_reads_only_their_partitions(
    deliver, tmp_path
):
    session_fetches = [
        {"fetched_at": at(1, 60 * minute)}
        for minute in range(720, 3600)
        if minute != 2160
    ]
    deliver(
        CrawlSessions,
        api_pages=session_fetches + [{"fetched_at": at(i, 500)} for i in range(5, 12)],
    )
    with unreadable(tmp_path / "job", get_partition_suffixes(1, 2, 3)):
        job = deliver(
            CrawlSessions, api_pages=[{"fetch_id": 9999, "fetched_at": at(2, 43_200)}]
        )
    merged_session, *other_sessions = collect_sorted_tuples(
        job.read(), "started_at", "ended_at", "fetches"
    )
    assert (
        merged_session == (at(1, 43_200), at(3, 43_140), 2880)
        and len(other_sessions) == 7
    )


def test_dedup_state_expiry_does_not_drop_late_listings(deliver):
    class ShortTtlHourlyVolume(HourlyVolume):
        def __init__(self, session, folder):
            super().__init__(session, folder, forget_after="1 hour")

    deliver(ShortTtlHourlyVolume, listings=[{"fetched_at": at(300)}])
    job = deliver(
        ShortTtlHourlyVolume, listings=[{"fetched_at": at(300)}, {"fetched_at": at(1)}]
    )
    assert collect_sorted_tuples(job.read(), "hour_start", "listing_count") == [
        (at(1), 1),
        (at(300), 1),
    ]


def test_offer_state_row_count_is_bounded(spark, tmp_path):
    listings = [
        {
            "product_url": f"/{offer}",
            "fetched_at": at(day_number),
            "price": day_number * offer,
        }
        for offer in range(1, 3001)
        for day_number in (1, 2)
    ]
    table(spark, "listings", listings).write.parquet(f"{tmp_path}/listings")
    job = PriceChanges(spark, f"{tmp_path}/job")
    query = job.start(read_landing(spark, f"{tmp_path}/listings", "listings"))
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numRowsTotal <= 1024
    assert collect_sorted_tuples(job.read(), "previous_price", "price") == [
        (i, 2 * i) for i in range(1, 3001)
    ]


def test_hot_key_handling_produces_same_alerts(deliver):
    hot_key_rows = [
        {
            "product_url": "/hot",
            "fetched_at": at(1, 2000 * i),
            "price": 100 + 100 * (i % 2),
        }
        for i in range(60)
    ]
    normal_rows = [{"product_url": "/calm", "price": price} for price in (10, 20)]
    with patch.object(price_changes, "_FLOOD", 5):
        job = deliver(PriceChanges, listings=hot_key_rows + normal_rows)
    expected = [(i + 1, 200 - 100 * (i % 2)) for i in range(1, 60)]
    assert collect_sorted_tuples(job.read(), "listing_id", "previous_price") == [
        *expected,
        (62, 10),
    ]
