"""Tests for running corpus jobs from the command line."""

import pyarrow.parquet as pq

from shelftrack.llm.__main__ import main
from tests.llm.support import sample_documents
from tests.support import data_dir


def test_job_writes_output(spark, tmp_path):
    main(
        [
            "benchmark_overlap",
            "--data",
            data_dir("sf0.001"),
            "--out",
            str(tmp_path / "out"),
        ]
    )
    assert len(pq.read_table(tmp_path / "out")) == len(sample_documents())
