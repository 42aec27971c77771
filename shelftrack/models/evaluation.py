"""Define the train/test split and report model metrics on the test set."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelftrack.sources.store import publish

log = logging.getLogger(__name__)

_TEST_SPLIT_MODULUS = 5


def is_test_row(id_column: str) -> Column:
    """Return whether a row is in the 20% holdout set, which is scored but never trained on."""
    return F.col(id_column) % _TEST_SPLIT_MODULUS == 0


def report_quality(model_name: str, metrics: DataFrame, out_dir: str) -> None:
    """Write a row of test metrics to ``<out_dir>/quality`` and log it."""
    metrics_row = publish(metrics, f"{out_dir}/quality").first()
    log.info("Test results for %s: %s", model_name, metrics_row.asDict())
