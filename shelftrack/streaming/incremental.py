"""Incrementally load listings into the warehouse, always in complete crawl dates."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelftrack.functions.dates import utc_date
from shelftrack.operators.ordered import batch_keys_by_size
from shelftrack.plans.load import FUTURE_DATE, STALE, load_batch, recover
from shelftrack.schemas import LISTINGS
from shelftrack.session import default_settings
from shelftrack.sources.frames import literal_table
from shelftrack.sources.store import APPEND, StoredTable
from shelftrack.sources.tables import read_landing
from shelftrack.sources.warehouse import Warehouse
from shelftrack.streaming.job import StreamingJob

LISTINGS_PER_LOAD = 2_000_000_000

# A write task falls back to sorting only if it has more date partitions than this.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "32"}


class _StagedListings(StoredTable):
    """Staged listings. The data is temporary, so it is partitioned by date without a shuffle."""

    def save(self, rows: DataFrame, folder: str) -> None:
        with default_settings(rows.sparkSession, _CONCURRENT_WRITER_SETTINGS):
            super().save(rows, folder)

    def _by_partition(self, rows: DataFrame) -> DataFrame:
        return rows


class IncrementalLoad(StreamingJob):
    """Merge and snapshot listings into the warehouse at ``folder`` as crawl dates arrive.

    Each date must arrive complete, because only its first snapshot is kept. A multi-date batch is
    split into loads of at most ``listings_per_load`` rows, or of a single date, and a restart
    resumes after the last completed load. Use ``work_off`` to limit the micro-batch size itself.

    Listings older than the latest snapshot would overwrite newer prices, so they are quarantined
    as ``stale``. A single listing misdated far in the future would thus make all later ones stale.
    With ``refuse_future``, a listing dated more than one day after its arrival is quarantined
    instead. The one-day tolerance allows for crawlers in time zones ahead of UTC.
    """

    compute_once = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        refuse_future: bool = False,
        listings_per_load: int = LISTINGS_PER_LOAD,
    ):
        super().__init__(spark, folder)
        self._refuse_future = refuse_future
        self._listings_per_load = listings_per_load
        self._held = _StagedListings(
            spark, f"{folder}/held_listings", LISTINGS, "crawl_date"
        )
        self._holding = False
        self.warehouse = Warehouse(spark, folder)

    def plan(self, listings: DataFrame) -> DataFrame:
        if self._last_held() and not self._holding:
            raise RuntimeError(
                "A backlog is half taken in; finish it with work_off first"
            )
        return listings

    def write_batch(self, batch: DataFrame, label: str) -> None:
        if self._holding:
            self._held.append(batch, label)
        else:
            self._load_whole_dates(batch, label)

    def work_off(self, landing: str, max_files_per_batch: int) -> None:
        """Process the backlog in ``landing`` in bounded micro-batches. Files may hold any dates.

        The file limit can split a date across batches, so batches are staged by date and loaded
        only once the whole backlog is staged. Call this again to resume after an interruption.
        """
        last_label = self._last_held()
        if last_label and self._loaded_through(last_label):
            self._release()
        if not self._last_held():
            self._held.append(literal_table(self.spark, [], LISTINGS))
        self._holding = True
        try:
            self.catch_up(
                read_landing(self.spark, landing, "listings", max_files_per_batch)
            )
        finally:
            self._holding = False
        self._release()

    def read(self) -> DataFrame:
        """Return the price history rows appended by loads."""
        return self.warehouse.history.read_labelled(self.warehouse.loads())

    def _last_held(self) -> str | None:
        """Return the label of the latest staged write, or ``None`` if no backlog is pending."""
        staged_labels = [
            v.label for v in self._held.live_versions() if v.mode == APPEND
        ]
        return staged_labels[-1] if staged_labels else None

    def _release(self) -> None:
        self._load_whole_dates(self._held.read(), self._last_held())
        self._held.replace(literal_table(self.spark, [], LISTINGS))

    def _loaded_through(self, label: str) -> date | None:
        """Return the latest date loaded from a batch, parsed from its load labels' date suffixes."""
        end_dates = [
            load.partition("_")[2]
            for load in self.warehouse.loads()
            if load.startswith(f"{label}_")
        ]
        return max(map(date.fromisoformat, end_dates), default=None)

    def _load_whole_dates(self, listings: DataFrame, label: str) -> None:
        recover(self.warehouse)
        crawl_date = F.col("crawl_date")
        if last_loaded_date := self._loaded_through(label):
            listings = listings.filter(crawl_date > last_loaded_date)
        is_future = F.lit(self._refuse_future) & (
            crawl_date > F.date_add(utc_date("landed_at"), 1)
        )
        counts_by_date = dict(listings.groupBy(crawl_date).count().collect())
        for dates, _ in batch_keys_by_size(counts_by_date, self._listings_per_load):
            is_stale = crawl_date < self.warehouse.latest_snapshot_date()
            reject_reason = F.when(is_future, FUTURE_DATE).when(is_stale, STALE)
            load_df = listings.filter(crawl_date.between(dates[0], dates[-1]))
            load_batch(
                self.warehouse,
                load_df,
                refusal=reject_reason,
                label=f"{label}_{dates[-1]}",
            )
