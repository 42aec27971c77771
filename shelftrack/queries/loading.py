"""Queries that set up a warehouse and load listings into it."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.functions.dates import utc_date, utc_midnight
from shelftrack.functions.numbers import total
from shelftrack.operators import fetches, imputation, merge, validation
from shelftrack.plans import daily, load
from shelftrack.reports import replays, stand_ins, terms
from shelftrack.schemas import API, HISTORY_KEY, IMPUTED_FIELDS, SNAPSHOT_COLUMNS, WEB
from shelftrack.session import run_concurrently
from shelftrack.sources.frames import union_tables
from shelftrack.sources.scratch import new_scratch_path, materialize_measured
from shelftrack.sources.store import StoredTable, publish
from shelftrack.sources.tables import read_table
from shelftrack.sources.warehouse import Warehouse

_INPUT_TABLE_NAMES = {
    "catalog": "all_products",
    "history": "price_history",
    "calendar": "sale_periods",
}
_FIRST_SNAPSHOT_DATE = date(2025, 1, 1)
# Match a card's price element in both the standard and the newer page layout.
_COMBINED_PRICE_SELECTORS = {"price_raw": "span.ooOxS, span.pq3Zk"}


def create_imported_warehouse(
    spark: SparkSession, data_dir: str, *tables: str
) -> Warehouse:
    """Create a warehouse and import the given tables (``catalog``, ``history``, ``calendar``)."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    inputs = {
        table: read_table(spark, data_dir, _INPUT_TABLE_NAMES[table])
        for table in tables
    }
    warehouse.import_tables(**inputs, verify=False)
    return warehouse


def read_appended_rows(table: StoredTable) -> DataFrame:
    """Read the rows appended to a table since its initial import."""
    return table.read_labelled({version.label for version in table.live_versions()[1:]})


def _with_added_flag(table: StoredTable) -> DataFrame:
    """Return all rows with an ``added`` flag marking those appended after the import."""
    imported = table.read_labelled([table.live_versions()[0].label])
    appended = read_appended_rows(table).withColumn("added", F.lit(True))
    return imported.withColumn("added", F.lit(False)).union(appended)


def warehouse_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a warehouse, import the three tables and return their control totals."""
    warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
    warehouse.bootstrap()
    warehouse.import_tables(
        **{
            table: read_table(spark, data_dir, _INPUT_TABLE_NAMES[table])
            for table in _INPUT_TABLE_NAMES
        }
    )
    warehouse.bootstrap()

    def build_totals(
        table: str, slice_name: Column, name_column: str, price: Column
    ) -> list[Column]:
        return [
            F.lit(table).alias("table_name"),
            slice_name.alias("slice_name"),
            F.count("*").alias("row_count"),
            total(F.length(name_column)).alias("name_chars"),
            total(price).alias("price_sum"),
            F.count_if(price.isNull()).alias("null_prices"),
        ]

    all_slice = F.lit("all")
    day = F.col("crawl_date").cast("string")
    price = F.col("price")
    catalog = warehouse.catalog.read().agg(
        *build_totals("all_products", all_slice, "name", price)
    )
    periods = warehouse.calendar.read().agg(
        *build_totals("sale_periods", all_slice, "period_name", F.lit(0))
    )
    by_date = warehouse.history.read().groupBy("crawl_date")
    history = by_date.agg(*build_totals("price_history", day, "name", price)).drop(
        "crawl_date"
    )
    return union_tables(catalog, periods, history)


def seed_sale_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert any missing standard sale periods, matched by name, and return the calendar."""
    warehouse = create_imported_warehouse(spark, data_dir, "calendar")
    load.seed_calendar(warehouse)
    return _with_added_flag(warehouse.calendar).drop("id", "created_at")


def validate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and rejected listings separately and return each listing's validation result."""
    out_dir = new_scratch_path(spark, "validated")
    accepted, rejected = validation.split_listings(
        read_table(spark, data_dir, "listings")
    )
    accepted, rejected = run_concurrently(
        spark,
        partial(publish, accepted, f"{out_dir}/loadable"),
        partial(publish, rejected, f"{out_dir}/rejected"),
    )
    return union_tables(
        rejected.select("listing_id", validation.REJECT_REASON),
        accepted.select("listing_id", "review_count", "review_score"),
    )


def collapse_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate valid listings to one row per product and crawl date."""
    return merge.collapse_batch(
        validation.filter_valid_listings(read_table(spark, data_dir, "listings"))
    )


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert valid listings into the catalog and write the result alongside the rejected rows."""
    out_dir = new_scratch_path(spark, "merged")
    catalog = read_table(spark, data_dir, "all_products")
    accepted, rejected = load.prepare_listings(read_table(spark, data_dir, "listings"))
    merged, _ = run_concurrently(
        spark,
        partial(
            publish, merge.upsert_listings(catalog, accepted), f"{out_dir}/all_products"
        ),
        partial(publish, rejected, f"{out_dir}/rejected"),
    )
    return merged.drop("id")


def _read_imputed_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    config = imputation.ImputationConfig(
        shop_pool=read_table(spark, data_dir, "shop_pool")
    )
    checked = validation.check_constraints(read_table(spark, data_dir, "listings"))
    return imputation.enrich_products(checked, config)


def filled_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert imputed listings and return the catalog with each row's imputed fields listed."""
    accepted, _ = load.prepare_listings(_read_imputed_listings(spark, data_dir))
    merged = merge.upsert_listings(
        read_table(spark, data_dir, "all_products"), accepted
    )
    return merged.drop("id").withColumn(
        IMPUTED_FIELDS, F.array_join(IMPUTED_FIELDS, ",")
    )


def stand_in_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report imputed value counts, and the revenue that depends on them, after each load.

    Listings are validated before imputation.
    """
    valid = _read_imputed_listings(spark, data_dir).filter(
        F.isnull(validation.REJECT_REASON)
    )
    run_columns = dict.fromkeys(["run_at", "crawled_at"], utc_midnight("crawl_date"))
    listings = validation.apply_load_defaults(valid).withColumns(run_columns)
    return stand_ins.stand_in_exposure(
        read_table(spark, data_dir, "all_products"), listings
    )


def catalog_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalog inserts and updates for each crawl date, excluding no-op updates."""
    listings = validation.filter_valid_listings(read_table(spark, data_dir, "listings"))
    return merge.catalog_change_feed(
        read_table(spark, data_dir, "all_products"), listings
    )


def snapshot_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retry the latest snapshot, take the next day's and return the history for both dates."""
    warehouse = create_imported_warehouse(spark, data_dir, "catalog", "history")
    retry_date = warehouse.latest_snapshot_date() or _FIRST_SNAPSHOT_DATE
    load.take_snapshot(warehouse, retry_date)
    load.take_snapshot(warehouse, retry_date + timedelta(days=1))
    snapshots = _with_added_flag(warehouse.history).filter(
        F.col("crawl_date") >= retry_date
    )
    return snapshots.select(*HISTORY_KEY, *SNAPSHOT_COLUMNS, "added")


def daily_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the listings for every crawl date and return the resulting history."""
    warehouse = create_imported_warehouse(spark, data_dir, "catalog", "history")
    load.daily_load(warehouse, read_table(spark, data_dir, "listings"))
    return warehouse.history.read().select(*HISTORY_KEY, *SNAPSHOT_COLUMNS)


def loaded_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all listings and return the bucketed catalog with snapshot counts per product."""
    warehouse = create_imported_warehouse(spark, data_dir, "catalog", "history")
    load.daily_load(warehouse, read_table(spark, data_dir, "listings"))
    return replays.with_history_stats(
        warehouse.catalog.read(), warehouse.history.read()
    ).drop("id")


def observed_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the run summaries observed during a load, with late listings in a second run."""
    warehouse = create_imported_warehouse(spark, data_dir, "catalog", "history")
    return load.daily_load(
        warehouse, load.with_late_runs(read_table(spark, data_dir, "listings"))
    )


def load_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load listings as one delivery per landing date and return their counts by outcome."""
    root = create_imported_warehouse(spark, data_dir, "catalog", "history").root
    listings = read_table(spark, data_dir, "listings")
    landed_on = utc_date("landed_at")
    for day in sorted(listings.agg(F.collect_set(landed_on)).first()[0]):
        load.load_delivery(
            Warehouse(spark, root), listings.filter(landed_on == day), day
        )
    return Warehouse(spark, root).deliveries.read()


def same_day_rerun(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history rows added when each date's late listings are loaded in a second run."""
    warehouse = create_imported_warehouse(spark, data_dir, "catalog", "history")
    load.daily_load(
        warehouse, load.with_late_runs(read_table(spark, data_dir, "listings"))
    )
    run_no = F.when(F.col("created_at") == utc_midnight("crawl_date"), 1).otherwise(2)
    appended = read_appended_rows(warehouse.history)
    return appended.select(*HISTORY_KEY, *SNAPSHOT_COLUMNS, run_no.alias("run_no"))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the processed, rejected and added row counts for each crawl date."""
    summaries = load.preview_load(
        read_table(spark, data_dir, "all_products"),
        read_table(spark, data_dir, "price_history"),
        read_table(spark, data_dir, "listings"),
    )
    return summaries.drop("run_at")


def daily_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process every landed date and return the catalog with snapshot counts per product."""
    warehouse = create_imported_warehouse(spark, data_dir, *_INPUT_TABLE_NAMES)
    daily.daily_run(spark, data_dir, warehouse.root)
    with_stats = replays.with_history_stats(
        warehouse.catalog.read(), warehouse.history.read()
    )
    return with_stats.drop("id", "first_date")


def run_with_feed_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report yield per term, using the planned terms for JSON and all fetched terms for HTML."""
    warehouse = create_imported_warehouse(spark, data_dir, *_INPUT_TABLE_NAMES)
    landed = daily.LandedPages.of(spark, data_dir)
    before = warehouse.catalog.read()
    term_tables = fetches.assign_term_ids(
        landed.terms, "term_id"
    ), fetches.assign_term_ids(landed.search)
    api_terms, web_terms = map(materialize_measured, term_tables)
    settings = daily.FeedSettings(api_terms=api_terms, web_terms=web_terms)
    daily.daily_run(spark, landed, warehouse.root, settings=settings)
    listings = daily.latest_listings(spark, warehouse.root)
    after = warehouse.catalog.read()

    def build_report(source: str, feed_terms: DataFrame, pages: DataFrame) -> DataFrame:
        feed_listings = listings.filter(F.col("source") == source)
        term_yields = terms.term_yield(feed_terms, pages, feed_listings, before, after)
        return term_yields.select(F.lit(source).alias("source"), "*")

    report = build_report(API, api_terms, landed.api).union(
        build_report(WEB, web_terms, landed.search)
    )
    return report.withColumnRenamed("term_id", "term_no")


def replay_with_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the default catalog against an uncapped replay with both price selectors and custom tags."""

    def rebuild_catalog(settings: daily.FeedSettings) -> DataFrame:
        warehouse = Warehouse(spark, new_scratch_path(spark, "warehouse"))
        daily.daily_run(spark, data_dir, warehouse.root, settings=settings)
        return replays.with_history_stats(
            warehouse.catalog.read(), warehouse.history.read()
        )

    custom_settings = daily.FeedSettings(
        api_pages=None,
        web_pages=None,
        cap=None,
        selectors=_COMBINED_PRICE_SELECTORS,
        tag_rules=read_table(spark, data_dir, "keyword_rules"),
    )
    return replays.compare_catalogs(
        rebuild_catalog(custom_settings), rebuild_catalog(daily.FeedSettings())
    )
