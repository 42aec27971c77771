"""Shared pytest fixtures."""

import pytest
from pyspark.sql import SparkSession

from shelftrack.session import build_session
from tests.roughen import write_dirty_copy
from tests.support import data_dir


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    settings = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("spark")),
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def rough_dir(tmp_path_factory) -> str:
    """Return a directory of sample tables with added nulls, duplicates, outliers and hot keys."""
    output_dir = str(tmp_path_factory.mktemp("rough"))
    write_dirty_copy(data_dir(), output_dir)
    return output_dir
