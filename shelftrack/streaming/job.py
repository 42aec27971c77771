"""Base class and helpers for streaming jobs with checkpointing and exactly-once batch writes.

Crawl results can arrive days late and must not be dropped, so no job sets an event-time watermark.
State is therefore kept in RocksDB rather than on the heap.
"""

from abc import ABC, abstractmethod

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shelftrack.session import default_settings
from shelftrack.sources.partitions import PartitionFolders
from shelftrack.sources.scratch import materialize
from shelftrack.sources.store import StoredTable

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A streaming job that stores its tables and checkpoint under one directory.

    Restarting a job with the same directory resumes from its checkpoint.
    """

    output_mode = "append"

    compute_once = True
    """Whether to materialize each micro-batch before use. Required for stateful queries unless
    ``write_batch`` consumes the entire batch exactly once."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def plan(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``write_batch``."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, label: str) -> None:
        """Write a micro-batch. Labels increase, and a batch replayed on restart keeps its label."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the job's current output."""

    def start(self, *streams: DataFrame, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger ``interval`` (e.g. ``"5 minutes"``) or ``availableNow``."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.plan(*streams)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .foreachBatch(self._process)
        )
        with default_settings(self.spark, _STATE_SETTINGS):
            return writer.start()

    def catch_up(self, *streams: DataFrame) -> None:
        """Process all data that has arrived since the last run, blocking until it is written."""
        self.start(*streams).awaitTermination()

    def superseded_folders(self) -> list[str]:
        """Return the directories of this job's tables that are safe to delete."""
        tables = [
            attr
            for attr in vars(self).values()
            if isinstance(attr, PartitionFolders | StoredTable)
        ]
        return [path for table in tables for path in table.superseded_folders()]

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        self.write_batch(
            materialize(batch) if self.compute_once else batch, f"batch{batch_id:09d}"
        )


def deduplicate_stream(
    stream_df: DataFrame, id_column: str, state_ttl: str | None
) -> DataFrame:
    """Keep the first row for each id, tracking seen ids in Spark's state store.

    By default ids never expire. With ``state_ttl``, such as ``"30 days"``, an id is evicted that
    long after it was processed. This bounds the state without dropping late rows, but misses
    duplicates that arrive after eviction.
    """
    if not state_ttl:
        return stream_df.dropDuplicates([id_column])
    watermarked_df = stream_df.withColumn("_seen", F.current_timestamp()).withWatermark(
        "_seen", state_ttl
    )
    return watermarked_df.dropDuplicatesWithinWatermark([id_column]).drop("_seen")


def collect_distinct_dates(df: DataFrame, date_column: Column | str = "day") -> set:
    """Collect the distinct values of ``date_column`` to the driver."""
    return {day for (day,) in df.select(date_column).distinct().collect()}
