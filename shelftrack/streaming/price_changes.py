"""Alert on price changes between consecutive observations of an offer, in event-time order."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from shelftrack.functions.dates import DAY, HOUR, time_slot, utc_date
from shelftrack.functions.numbers import widen_to_decimal, percent
from shelftrack.functions.text import has_text
from shelftrack.operators.ordered import running
from shelftrack.sources.frames import union_tables
from shelftrack.sources.partitions import PartitionFolders
from shelftrack.sources.scratch import materialize
from shelftrack.streaming.job import StreamingJob, collect_distinct_dates

_ORDER_COLUMNS = ("fetched_at", "listing_id")
_OBSERVATIONS_SCHEMA = {
    "listing_id": "bigint",
    "product_url": "string",
    "fetched_at": "timestamp",
    "price": "bigint",
    "day": "date",
}
_ALERTS_SCHEMA = {
    **_OBSERVATIONS_SCHEMA,
    "previous_price": "bigint",
    "change_pct": "double",
}

# Python call overhead far exceeds the work per offer, so offers are hashed into this many state
# entries. Changing the value invalidates checkpointed state.
_STATE_SHARDS = 1024
# Skew threshold: an offer with more observations than this in one day is split across tasks.
_FLOOD = 100_000


class PriceChanges(StreamingJob):
    """Maintain alerts for price changes of at least ``min_percent`` between observations.

    Spark's state store holds each offer's last observation per day, which gives the opening price
    for its next observed day. Days can therefore be processed independently: a micro-batch reads
    and rewrites only the days it contains, plus an offer's next day if its closing price changes.
    A late observation is ordered by event time, and can add, update or retract the alert for the
    observation that follows it.
    """

    def __init__(self, spark: SparkSession, folder: str, min_percent: int = 5):
        super().__init__(spark, folder)
        self._min_percent = min_percent
        self._sightings = PartitionFolders(
            spark, f"{folder}/sightings", _OBSERVATIONS_SCHEMA
        )
        self._alerts = PartitionFolders(spark, f"{folder}/alerts", _ALERTS_SCHEMA)

    def plan(self, listings: DataFrame) -> DataFrame:
        valid_listings = listings.where((F.col("price") > 0) & has_text("product_url"))
        observations = valid_listings.withColumn("day", utc_date("fetched_at")).select(
            *_OBSERVATIONS_SCHEMA
        )
        return union_tables(observations, _stream_opening_prices(observations))

    def write_batch(self, batch: DataFrame, label: str) -> None:
        if days := collect_distinct_dates(batch):
            existing = self._sightings.read(days, before=label).withColumn(
                "new", F.lit(False)
            )
            combined = union_tables(existing, batch.withColumn("new", F.lit(True)))
            latest_price = F.max_by("price", "new").alias("price")
            observations = combined.groupBy("day", "product_url", *_ORDER_COLUMNS).agg(
                latest_price
            )
            self._sightings.rewrite(days, observations, label)
            self._alerts.rewrite(
                days, self._alerts_in(self._sightings.read(days)), label
            )

    def read(self) -> DataFrame:
        """Return the current alerts, based on all observations processed so far."""
        return self._alerts.read().drop("day")

    def _alerts_in(self, observations: DataFrame) -> DataFrame:
        price_change = widen_to_decimal("price") - F.col("previous_price")
        return (
            _with_previous_price(observations)
            .where(
                F.abs(price_change) * 100
                >= widen_to_decimal("previous_price") * self._min_percent
            )
            .withColumn("change_pct", percent(price_change, F.col("previous_price")))
        )


def _with_previous_price(observations: DataFrame) -> DataFrame:
    """Add ``previous_price`` per offer and day. Opening prices have null times and sort first."""
    key_columns = ["product_url", "day"]
    # Sort by a hash first to avoid comparing URLs with long common prefixes.
    key_hash = F.xxhash64(*key_columns)
    previous_price = F.lag("price").over(
        Window.partitionBy(key_hash, *key_columns).orderBy(*_ORDER_COLUMNS)
    )
    key_counts = observations.groupBy(key_hash.alias("digest")).count()
    hot_keys = materialize(key_counts.where(F.col("count") > _FLOOD))
    if hot_keys.isEmpty():
        return observations.withColumn("previous_price", previous_price)
    hot_keys, join_condition = F.broadcast(hot_keys), key_hash == F.col("digest")
    unskewed, skewed = (
        observations.join(hot_keys, join_condition, how) for how in ("anti", "semi")
    )
    packed = skewed.withColumn("sighting", F.struct(*_ORDER_COLUMNS, "price"))
    lagged = running(
        packed,
        key_columns,
        time_slot("fetched_at", HOUR),
        _ORDER_COLUMNS,
        maxima=["sighting"],
    )
    return union_tables(
        unskewed.withColumn("previous_price", previous_price),
        lagged.select(
            *observations.columns,
            F.col("sighting_before.price").alias("previous_price"),
        ),
    )


def _stream_opening_prices(observations: DataFrame) -> DataFrame:
    """Emit an offer's opening ``price`` for a ``day`` whenever it is first known or changes."""
    closing_columns = ("day", "micros", "listing_id", "price")

    # Both functions are nested so that they are pickled by value for the executors.
    def keep_latest_per_day(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            sorted_pdf = pdf.sort_values(["micros", "listing_id"])
            yield sorted_pdf.drop_duplicates(["product_url", "day"], keep="last")

    def update_state(
        _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
    ) -> Iterator:
        serialized = state.get[0] if state.exists else {}
        closings_by_url = {}
        updates = []

        def load_closings(url: str) -> dict[int, list]:
            rows = np.frombuffer(serialized.get(url, b""), "<i8").reshape(
                -1, len(closing_columns)
            )
            return {row[0]: row for row in rows.tolist()}

        def get_openings(closings: dict[int, list]) -> set[tuple]:
            return {
                (day, closings[prev_day][-1])
                for prev_day, day in pairwise(sorted(closings))
            }

        for pdf in batches:
            for url, *row in zip(
                *(pdf[name].tolist() for name in ("product_url", *closing_columns))
            ):
                closings = closings_by_url.get(url) or closings_by_url.setdefault(
                    url, load_closings(url)
                )
                closings[row[0]] = max(closings.get(row[0], row), row)
        for url, closings in closings_by_url.items():
            updates += [
                (url, *opening)
                for opening in get_openings(closings) - get_openings(load_closings(url))
            ]
            serialized[url] = np.array(list(closings.values()), "<i8").tobytes()
        state.update((serialized,))
        if updates:
            yield pd.DataFrame(updates, columns=["product_url", "day", "price"])

    day = time_slot("fetched_at", DAY).alias("day")
    micros = F.unix_micros("fetched_at")
    prices = observations.select(
        "product_url", day, micros.alias("micros"), "listing_id", "price"
    )
    shard = F.pmod(F.xxhash64("product_url"), F.lit(_STATE_SHARDS))
    # Reduce each Arrow batch to one row per offer and day before the shuffle, to limit skew.
    latest_prices = (
        prices.dropna()
        .mapInPandas(keep_latest_per_day, prices.schema)
        .withColumn("shard", shard)
    )
    changes = latest_prices.groupBy("shard").applyInPandasWithState(
        update_state,
        outputStructType="product_url string, day int, price bigint",
        stateStructType="closings map<string,binary>",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )
    return changes.withColumn("day", F.date_from_unix_date("day"))
