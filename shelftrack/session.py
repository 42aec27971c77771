"""Spark session configuration and concurrent job execution."""

from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Adaptive query execution splits skewed join keys across multiple tasks.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default batch of 4096 rows would use gigabytes when each row holds a whole web page.
    "spark.sql.parquet.columnarReaderBatchSize": "512",
    # The JVM does not JIT-compile methods above this size, so larger generated code is split up.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # A load generates over 100 classes, so the default cache size would force recompiling them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Let Spark clean up a micro-batch's checkpoint once the batch completes.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for each expression slows down building the larger plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8 * 2**20
_ROWS_PER_TASK = 500_000


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Build a session with the recommended settings; ``master`` defaults to spark-submit's value."""
    builder = SparkSession.builder.appName("shelftrack")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 8 MB, unless a limit is already configured.

    Several copies of each batch are held off-heap. Spark reads the setting at execution time, so
    it is not restored. ``spark`` must be the session running the plan, which may not be the active one.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def estimate_num_tasks(num_rows: int) -> int:
    """Estimate the tasks needed to sort or group ``num_rows`` rows with low memory use per task.

    Spark sizes partitions by compressed bytes, which underestimates rows with long repeated titles.
    """
    return 1 + num_rows // _ROWS_PER_TASK


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> list:
    """Run independent jobs concurrently and return their results, raising the first failure."""
    with ThreadPoolExecutor(max_workers=len(jobs) or 1) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
