"""Join the stream of product cards with the product pages fetched shortly after them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.functions.dates import MINUTE, exceeds_time_gap, time_slot, utc_date
from shelftrack.operators.html_feed import Selectors, explode_cards, parse_search_pages
from shelftrack.operators.ordered import running
from shelftrack.operators.ratings import successful_ratings, unpack_rating
from shelftrack.sources.frames import union_tables
from shelftrack.sources.partitions import PartitionFolders
from shelftrack.streaming.job import StreamingJob, collect_distinct_dates

_MAX_DELAY = 5 * MINUTE

_SLOT_KEY = ("product_url", "slot")
_EVENTS_SCHEMA = {
    "product_url": "string",
    "fetched_at": "timestamp",
    "fetch_id": "bigint",
    "pos": "int",
    "rating": "struct<fetch_id:bigint,review_count:bigint,review_score:double>",
    "slot": "bigint",
    "day": "date",
}
_RATED_CARDS_SCHEMA = {
    "fetch_id": "bigint",
    "pos": "int",
    "product_url": "string",
    "rating_fetch_id": "bigint",
    "review_count": "bigint",
    "review_score": "double",
    "day": "date",
}


class RatingJoin(StreamingJob):
    """Join each card to the rating from its URL's first successful fetch in the next five minutes.

    Either side may arrive first, with unbounded lateness. Both are stored as compact events
    partitioned by day, and each micro-batch recomputes the join for the affected days. A card's
    review count and score are zero until its rating arrives.
    """

    def __init__(self, spark: SparkSession, folder: str, selectors: Selectors = None):
        super().__init__(spark, folder)
        self._selectors = selectors
        self._events = PartitionFolders(spark, f"{folder}/events", _EVENTS_SCHEMA)
        self._cards = PartitionFolders(
            spark, f"{folder}/rated_cards", _RATED_CARDS_SCHEMA
        )

    def plan(self, search_pages: DataFrame, product_pages: DataFrame) -> DataFrame:
        pages = parse_search_pages(search_pages, self._selectors)
        cards = explode_cards(pages, ["fetch_id", "fetched_at"]).filter(
            F.col("product_url") != ""
        )
        ratings = successful_ratings(product_pages).select(
            "product_url", "fetched_at", "rating"
        )
        day = utc_date(F.timestamp_seconds(F.col("slot") * _MAX_DELAY))
        return (
            _assign_time_slots(union_tables(cards, ratings))
            .withColumn("day", day)
            .select(*_EVENTS_SCHEMA)
        )

    def write_batch(self, batch: DataFrame, label: str) -> None:
        if days := collect_distinct_dates(batch):
            events = union_tables(
                self._events.read(days, before=label), batch
            ).distinct()
            self._events.rewrite(days, events, label)
            self._cards.rewrite(
                days, _match_ratings_to_cards(self._events.read(days)), label
            )

    def read(self) -> DataFrame:
        """Return one row per card that has a product URL."""
        return self._cards.read().drop("day")


def _assign_time_slots(events: DataFrame) -> DataFrame:
    """Assign time slots, copying ratings to the previous slot since its cards may also match."""
    slot = time_slot("fetched_at", _MAX_DELAY)
    first_slot = F.when(F.col("rating").isNull(), slot).otherwise(slot - 1)
    return events.withColumn("slot", F.explode(F.sequence(first_slot, slot)))


def _match_ratings_to_cards(events: DataFrame) -> DataFrame:
    """Match each card to the next rating within ``_MAX_DELAY`` (a forward as-of join).

    Scanning each slot in reverse time order avoids a many-to-many join of cards and pages for hot
    URLs such as sponsored links. The scan is bucketed by second to spread bursts across tasks.
    """
    is_card = F.col("rating").isNull()
    # Invert both fields so that the maximum is the earliest fetch, with ties broken by lowest ID.
    priority = -F.unix_micros("fetched_at"), F.bitwise_not("rating.fetch_id")
    prioritized = events.withColumn(
        "page", F.when(~is_card, F.struct(*priority, "fetched_at", "rating"))
    )
    reverse_order = [F.desc("fetched_at"), is_card]
    with_next_page = running(
        prioritized,
        _SLOT_KEY,
        -time_slot("fetched_at", 1),
        reverse_order,
        maxima=["page"],
    )
    cards = with_next_page.filter(is_card).withColumnRenamed("page_before", "next")
    within_max_delay = ~exceeds_time_gap("next.fetched_at", "fetched_at", _MAX_DELAY)
    return unpack_rating(
        cards.withColumn("rating", F.when(within_max_delay, F.col("next.rating")))
    )
