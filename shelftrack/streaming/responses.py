"""Streaming jobs that derive listings and crawl sessions from landed JSON feed responses."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelftrack.functions.dates import MINUTE, exceeds_time_gap, time_slot, utc_date
from shelftrack.operators.cleaning import clean_api_records
from shelftrack.operators.fetches import fetch_failed
from shelftrack.operators.json_feed import (
    json_field_project,
    json_listing_scan,
    parse_responses,
)
from shelftrack.operators.tagging import tag_brand_category
from shelftrack.schemas import API_PAGES
from shelftrack.sources.frames import union_tables
from shelftrack.sources.partitions import PartitionFolders
from shelftrack.streaming.job import (
    StreamingJob,
    collect_distinct_dates,
    deduplicate_stream,
)

_LISTINGS_SCHEMA = {
    "fetch_id": "bigint",
    "pos": "int",
    "search_query": "string",
    "fetched_at": "timestamp",
    "name": "string",
    "price": "bigint",
    "sold_count": "bigint",
    "review_count": "bigint",
    "review_score": "double",
    "brand": "string",
    "category": "string",
    "batch": "string",
}
_QUARANTINE_SCHEMA = {**API_PAGES, "problem": "string", "batch": "string"}

_SESSION_GAP = MINUTE
_SESSIONS_SCHEMA = {
    "search_query": "string",
    "started_at": "timestamp",
    "ended_at": "timestamp",
    "fetches": "bigint",
    "failed": "bigint",
    "last_page": "int",
    "day": "date",
}


class JsonListings(StreamingJob):
    """Parse, clean and tag incoming responses, deduplicated by fetch ID.

    Failed and malformed responses are written in full to ``quarantine``, with the reason in
    ``problem``. If given, the ``tag_rules`` table replaces the default keywords. See
    ``deduplicate_stream`` for ``forget_after``.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tag_rules: DataFrame | None = None,
        forget_after: str | None = None,
    ):
        super().__init__(spark, folder)
        self._tag_rules = tag_rules
        self._forget_after = forget_after
        self._listings = PartitionFolders(
            spark, f"{folder}/listings", _LISTINGS_SCHEMA, "batch"
        )
        self.quarantine = PartitionFolders(
            spark, f"{folder}/rejected", _QUARANTINE_SCHEMA, "batch"
        )

    def plan(self, api_pages: DataFrame) -> DataFrame:
        # Parse before deduplicating, so that raw bodies are shuffled only for invalid responses.
        parsed = parse_responses(api_pages.withColumn("raw_body", F.col("body")))
        invalid_body = F.when(F.col("problem").isNotNull(), F.col("raw_body"))
        responses = parsed.withColumn("body", invalid_body).drop("raw_body")
        return deduplicate_stream(responses, "fetch_id", self._forget_after)

    def write_batch(self, batch: DataFrame, label: str) -> None:
        responses = batch.withColumn("batch", F.lit(label))
        items = json_listing_scan(
            responses, ["fetch_id", "search_query", "fetched_at", "batch"]
        )
        cleaned = clean_api_records(json_field_project(items))
        self._listings.rewrite(
            [label], tag_brand_category(cleaned, self._tag_rules), label
        )
        self.quarantine.rewrite(
            [label], responses.filter(F.col("problem").isNotNull()), label
        )

    def read(self) -> DataFrame:
        """Return one row per item in each valid response."""
        return self._listings.read().drop("batch")


class CrawlSessions(StreamingJob):
    """Sessionize fetches by search query, starting a new session after a gap of over a minute.

    Fetches in the same clock minute always share a session, so each micro-batch is pre-aggregated
    by query and minute. A session is stored in every day partition where a fetch could extend it,
    and a batch rewrites the partitions of all sessions it may affect. A late fetch can extend a
    session or merge two sessions. See ``deduplicate_stream`` for ``forget_after``.
    """

    def __init__(
        self, spark: SparkSession, folder: str, forget_after: str | None = None
    ):
        super().__init__(spark, folder)
        self._forget_after = forget_after
        self._passes = PartitionFolders(spark, f"{folder}/passes", _SESSIONS_SCHEMA)

    def plan(self, api_pages: DataFrame) -> DataFrame:
        fetches = api_pages.select(
            "fetch_id",
            "search_query",
            "page",
            "fetched_at",
            fetch_failed().alias("failed"),
        )
        return deduplicate_stream(fetches, "fetch_id", self._forget_after)

    def write_batch(self, batch: DataFrame, label: str) -> None:
        if days := collect_distinct_dates(
            batch, _explode_dates_within_gap("fetched_at", "fetched_at")
        ):
            session_days = _explode_dates_within_gap("started_at", "ended_at")
            days |= collect_distinct_dates(
                self._passes.read(days, before=label), session_days
            )
            existing = self._passes.read(days, before=label).drop("day").distinct()
            sessions = _merge_sessions(
                union_tables(existing, _aggregate_by_minute(batch))
            )
            self._passes.rewrite(days, sessions.withColumn("day", session_days), label)

    def read(self) -> DataFrame:
        """Return one row per session, including sessions that may still be open."""
        return (
            self._passes.read()
            .filter(F.col("day") == utc_date("started_at"))
            .drop("day")
        )


def _explode_dates_within_gap(start_column: str, end_column: str) -> Column:
    """Explode a time range, padded by the session gap on both sides, into one row per UTC date."""
    gap = F.make_dt_interval(secs=F.lit(_SESSION_GAP))
    return F.explode(
        F.sequence(
            utc_date(F.col(start_column) - gap), utc_date(F.col(end_column) + gap)
        )
    )


def _aggregate_by_minute(fetches: DataFrame) -> DataFrame:
    return fetches.groupBy(
        "search_query", time_slot("fetched_at", _SESSION_GAP).alias("minute")
    ).agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.count("*").alias("fetches"),
        F.count_if("failed").alias("failed"),
        F.max("page").alias("last_page"),
    )


def _merge_sessions(intervals: DataFrame) -> DataFrame:
    """Merge time intervals into sessions. Each query has at most a few intervals per minute."""
    window = Window.partitionBy("search_query").orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        exceeds_time_gap("started_at", max_previous_end, _SESSION_GAP), F.lit(True)
    )
    sessionized = intervals.withColumn(
        "opening", F.when(is_new_session, F.col("started_at"))
    ).withColumn("pass_start", F.max("opening").over(window))
    return sessionized.groupBy(
        "search_query", F.col("pass_start").alias("started_at")
    ).agg(
        F.max("ended_at").alias("ended_at"),
        F.sum("fetches").alias("fetches"),
        F.sum("failed").alias("failed"),
        F.max("last_page").alias("last_page"),
    )
