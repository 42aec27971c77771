"""Run Shelftrack's jobs from a shell or a scheduler."""

import argparse
import logging
import os
from collections.abc import Sequence
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from shelftrack.operators.imputation import DEFAULT_SEED, ImputationConfig
from shelftrack.plans.daily import FeedSettings, daily_run, describe_run
from shelftrack.plans.export import bi_database_export, bi_schema_upgrade
from shelftrack.plans.imports import import_warehouse
from shelftrack.plans.late_pages import load_late_pages
from shelftrack.plans.load import backfill, daily_load, load_delivery
from shelftrack.queries import all_queries
from shelftrack.session import build_session
from shelftrack.sources.database import Database
from shelftrack.sources.store import publish
from shelftrack.sources.tables import read_landing, read_table
from shelftrack.sources.warehouse import Warehouse
from shelftrack.streaming.incremental import IncrementalLoad
from shelftrack.streaming.listings import HourlyVolume, LiveCatalog
from shelftrack.streaming.price_changes import PriceChanges
from shelftrack.streaming.rating_join import RatingJoin
from shelftrack.streaming.responses import CrawlSessions, JsonListings

# Maps each streaming job name to its class and its input tables in the landing directory.
_STREAMING_JOBS = {
    "incremental-load": (IncrementalLoad, ["listings"]),
    "live-catalog": (LiveCatalog, ["listings"]),
    "hourly-volume": (HourlyVolume, ["listings"]),
    "price-changes": (PriceChanges, ["listings"]),
    "json-listings": (JsonListings, ["api_pages"]),
    "crawl-passes": (CrawlSessions, ["api_pages"]),
    "rating-join": (RatingJoin, ["search_pages", "product_pages"]),
}

# Read database credentials from the environment to keep them out of the process list.
_CREDENTIAL_ENV_VARS = {
    "user": "SHELFTRACK_DB_USER",
    "password": "SHELFTRACK_DB_PASSWORD",
}


def _print_run_summaries(summaries: DataFrame) -> None:
    lines = [describe_run(run) for run in sorted(summaries.collect())]
    print("\n".join(lines) or "No dates were due")


def _create_database(spark: SparkSession, url: str) -> Database:
    credentials = {
        key: os.environ[name]
        for key, name in _CREDENTIAL_ENV_VARS.items()
        if name in os.environ
    }
    return Database(spark, url, credentials)


def _tag_rules(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    return spark.read.parquet(args.tag_rules) if args.tag_rules else None


def _run_import(spark: SparkSession, args: argparse.Namespace) -> None:
    """Import an existing catalog, history and calendar from a directory or a database."""
    tables = ("all_products", "price_history", "sale_periods")
    if args.url:
        source_dfs = map(_create_database(spark, args.url).read_by_id, tables)
    else:
        source_dfs = (read_table(spark, args.data, table) for table in tables)
    warehouse = Warehouse(spark, args.warehouse, buckets=args.buckets)
    import_warehouse(warehouse, *source_dfs, source_labels=dict(args.source))


def _build_feed_settings(spark: SparkSession, args: argparse.Namespace) -> FeedSettings:
    imputation_config = None
    if args.fill_gaps:
        imputation_config = ImputationConfig(
            args.seed, read_table(spark, args.data, "shop_pool")
        )
    return FeedSettings(
        api_pages=args.api_pages,
        web_pages=args.web_pages,
        cap=args.cap,
        selectors=dict(args.selector),
        tag_rules=_tag_rules(spark, args),
        gap_filling=imputation_config,
        api_terms=args.api_term,
        web_terms=args.web_term,
    )


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest landed pages from the JSON and HTML feeds into the warehouse."""
    settings = _build_feed_settings(spark, args)
    options = {
        "rerun": args.rerun,
        "settings": settings,
        "today": _get_max_crawl_date(),
    }
    _print_run_summaries(
        daily_run(spark, args.data, args.warehouse, *_get_date_range(args), **options)
    )


def _run_late_pages(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load pages that arrived after their daily run, and report those too late to load."""
    options = {
        "settings": _build_feed_settings(spark, args),
        "today": _get_max_crawl_date(),
    }
    report_df = load_late_pages(spark, args.data, args.warehouse, **options)
    report_df.orderBy("crawl_date").show(report_df.count())


def _run_load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load cleaned listings into the warehouse."""
    warehouse = Warehouse(spark, args.warehouse)
    listings = read_table(spark, args.data, "listings")
    _print_run_summaries(
        daily_load(
            warehouse,
            listings,
            *_get_date_range(args),
            args.rerun,
            today=_get_max_crawl_date(),
        )
    )


def _run_deliver(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load newly landed listings, and quarantine late or stale records."""
    listings = read_table(spark, args.data, "listings")
    load_delivery(Warehouse(spark, args.warehouse), listings, args.today).show()


def _run_backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Backfill cleaned listings for missed dates without overwriting newer prices."""
    listings = read_table(spark, args.data, "listings")
    inserted_df = backfill(Warehouse(spark, args.warehouse), listings, args.dates)
    print(f"The history gained {inserted_df.count():,} rows")


def _run_folders(spark: SparkSession, args: argparse.Namespace) -> None:
    """List a table's live directories, or the superseded ones that are safe to delete."""
    table = getattr(Warehouse(spark, args.warehouse), args.table)
    for folder in (
        table.superseded_folders() if args.superseded else table.live_folders()
    ):
        print(folder)


def _run_expose(spark: SparkSession, args: argparse.Namespace) -> None:
    """Register the warehouse tables in a metastore database."""
    Warehouse(spark, args.warehouse).expose(args.database)


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a SQL statement against all_products, price_history and sale_periods."""
    _run_expose(spark, args)
    spark.catalog.setCurrentDatabase(args.database)
    spark.sql(args.statement).show(args.rows, truncate=60)


def _run_rebucket(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rewrite the catalog and history tables with a new bucket count."""
    Warehouse(spark, args.warehouse).rebucket(args.buckets)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a directory of input tables or a warehouse, and show or save the result."""
    result = all_queries()[args.name](spark, args.data)
    if args.out:
        publish(result, args.out)
    else:
        result.show(truncate=60)


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that land in <landing>/<table>."""
    job_class, tables = _STREAMING_JOBS[args.job]
    dedup_options = {"forget_after": args.forget_after}
    settings = {
        IncrementalLoad: {"refuse_future": True},
        HourlyVolume: dedup_options,
        CrawlSessions: dedup_options,
        JsonListings: {"tag_rules": _tag_rules(spark, args), **dedup_options},
        RatingJoin: {"selectors": dict(args.selector)},
    }.get(job_class, {})
    job, max_files = job_class(spark, args.out, **settings), args.max_files
    if max_files and job_class is IncrementalLoad:
        # Once the backlog is loaded, each micro-batch must read all available files again.
        job.work_off(f"{args.landing}/listings", max_files)
        max_files = None
    streams = [
        read_landing(spark, f"{args.landing}/{table}", table, max_files)
        for table in tables
    ]
    job.start(*streams, interval=args.interval).awaitTermination()


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Export the warehouse to the BI database."""
    warehouse = Warehouse(spark, args.warehouse)
    tables = [
        table.read()
        for table in (warehouse.catalog, warehouse.history, warehouse.calendar)
    ]
    bi_database_export(
        _create_database(spark, args.url), *tables, args.history_from
    ).show()


def _run_upgrade(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add missing columns and rows to outdated published tables."""
    warehouse = Warehouse(spark, args.warehouse)
    target = (
        _create_database(spark, args.url) if args.url else Warehouse(spark, args.folder)
    )
    upgraded_df = bi_schema_upgrade(
        target, warehouse.catalog.read(), warehouse.history.read()
    )
    upgraded_df.groupBy("action").count().show()


def _get_max_crawl_date() -> date:
    """Return the latest possible crawl date: today in the easternmost time zone (UTC+14)."""
    return (datetime.now(UTC) + timedelta(hours=14)).date()


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _get_date_range(args: argparse.Namespace) -> tuple[date | None, date | None]:
    return args.date or args.first, args.date or args.last


def _build_parser() -> argparse.ArgumentParser:
    data = argparse.ArgumentParser(add_help=False)
    data.add_argument("--data", required=True, help="folder of the input tables")
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("--warehouse", required=True, help="folder of the warehouse")
    dates = argparse.ArgumentParser(add_help=False)
    dates.add_argument(
        "--date", type=date.fromisoformat, help="run this crawl date only"
    )
    dates.add_argument(
        "--first", type=date.fromisoformat, help="first crawl date of a range"
    )
    dates.add_argument(
        "--last", type=date.fromisoformat, help="last crawl date of a range"
    )
    dates.add_argument(
        "--rerun", action="store_true", help="also run dates that are loaded"
    )
    kv_options = {"type": _parse_key_value, "action": "append", "default": []}
    feed = argparse.ArgumentParser(add_help=False)
    feed.add_argument(
        "--selector", metavar="FIELD=CSS", help="replace a card selector", **kv_options
    )
    feed.add_argument(
        "--tag-rules", help="Parquet table of keyword rules to replace the defaults"
    )

    run = argparse.ArgumentParser(add_help=False)
    defaults = FeedSettings()
    run.add_argument(
        "--api-pages", type=int, default=defaults.api_pages, help="per term; 0 for all"
    )
    run.add_argument(
        "--web-pages", type=int, default=defaults.web_pages, help="per term; 0 for all"
    )
    run.add_argument(
        "--cap",
        type=int,
        default=defaults.cap,
        help="cards per term and day; 0 for all",
    )
    run.add_argument(
        "--api-term", action="append", help="the JSON feed's own terms, in order"
    )
    run.add_argument(
        "--web-term", action="append", help="the HTML feed's own terms, in order"
    )
    run.add_argument(
        "--fill-gaps", action="store_true", help="fill gaps with flagged stand-ins"
    )
    run.add_argument(
        "--seed", type=int, default=DEFAULT_SEED, help="seed of the stand-ins"
    )
    metastore = argparse.ArgumentParser(add_help=False)
    metastore.add_argument(
        "--database", default="shelftrack", help="where the three names go"
    )

    parser = argparse.ArgumentParser(prog="shelftrack", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default, that of spark-submit"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, parents=parents, help=handler.__doc__)
        subparser.set_defaults(action=handler)
        return subparser

    import_cmd = add_command("import", _run_import, warehouse)
    import_cmd.add_argument(
        "--source", metavar="OLD=NEW", help="map a source label", **kv_options
    )
    import_cmd.add_argument(
        "--buckets", type=int, help="of a new warehouse; by default, the cores"
    )
    source_group = import_cmd.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--data", help="folder of the three tables")
    source_group.add_argument(
        "--url", help="JDBC URL of a database with the three tables"
    )

    add_command("load", _run_load, data, warehouse, dates)

    deliver_cmd = add_command("deliver", _run_deliver, data, warehouse)
    deliver_cmd.add_argument(
        "--today", type=date.fromisoformat, required=True, help="day of landing"
    )

    backfill_cmd = add_command("backfill", _run_backfill, data, warehouse)
    backfill_cmd.add_argument(
        "dates", type=date.fromisoformat, nargs="+", help="the missed crawl dates"
    )

    folders_cmd = add_command("folders", _run_folders, warehouse)
    folders_cmd.add_argument(
        "table", choices=["catalog", "history", "calendar", "summaries"]
    )
    folders_cmd.add_argument(
        "--superseded", action="store_true", help="list the removable folders"
    )

    add_command("daily-run", _run_daily, data, warehouse, dates, feed, run)
    add_command("late-pages", _run_late_pages, data, warehouse, feed, run)
    add_command("expose", _run_expose, warehouse, metastore)
    add_command("rebucket", _run_rebucket, warehouse).add_argument("buckets", type=int)

    sql_cmd = add_command("sql", _run_sql, warehouse, metastore)
    sql_cmd.add_argument("statement")
    sql_cmd.add_argument("--rows", type=int, default=100, help="the most rows to show")

    query_cmd = add_command("query", _run_query, data)
    query_cmd.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query_cmd.add_argument("--out", help="folder to store the result in")

    stream_cmd = add_command("stream", _run_stream, feed)
    stream_cmd.add_argument("job", choices=_STREAMING_JOBS)
    stream_cmd.add_argument(
        "--landing", required=True, help="folder with one sub-folder per table"
    )
    stream_cmd.add_argument(
        "--out", required=True, help="folder of the job's tables and progress"
    )
    stream_cmd.add_argument(
        "--interval", help='such as "5 minutes"; without it, stop when caught up'
    )
    stream_cmd.add_argument(
        "--max-files", type=int, help="the most files of a table in one batch"
    )
    stream_cmd.add_argument(
        "--forget-after", help='how long copies are recognised, such as "30 days"'
    )

    export_cmd = add_command("export", _run_export, warehouse)
    export_cmd.add_argument("--url", required=True, help="JDBC URL of the database")
    export_cmd.add_argument(
        "--history-from", type=date.fromisoformat, help="send again from this date"
    )

    target_group = add_command(
        "upgrade", _run_upgrade, warehouse
    ).add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--url", help="JDBC URL of the database with the published tables"
    )
    target_group.add_argument("--folder", help="folder of the published tables")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. Exceptions propagate so that a scheduler sees a non-zero exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelftrack").setLevel(logging.INFO)
    args.action(build_session(args.master), args)
