"""Test that less common operator code paths run on executors that cannot import the package."""

import os
import subprocess
import sys
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from shelftrack.llm.conversation_repair import repair_conversations, build_repair_report
from shelftrack.llm.decontamination import find_contamination
from shelftrack.session import build_session
from shelftrack.sources.frames import literal_table
from tests.llm.brute_force import find_benchmark_hits
from tests.llm.support import documents, generate_text
from tests.llm.test_conversation_repair import (
    CONVERSATION_SCHEMA,
    generate_conversations,
    build_expected_reports,
)
from tests.llm.test_decontamination import benchmark
from tests.support import assert_rows_equal


def run_without_the_package_on_workers():
    spark = build_session("local[2]", {"spark.sql.shuffle.partitions": "2"})
    spark.sparkContext.setLogLevel("OFF")
    with pytest.raises(PythonException, match="No module named 'shelftrack'"):
        spark.range(1).mapInArrow(
            lambda _: __import__("shelftrack"), "id long"
        ).collect()

    items = [(item_id, generate_text(-item_id, 20)) for item_id in range(1, 13)]
    rows = [(1, generate_text(1, 50)), (2, f"{items[0][1]} {items[7][1]}")]
    contamination = find_contamination(
        documents(spark, rows), benchmark(spark, items), automaton_bytes=200
    )
    actual = contamination.select("doc_id", "n_words", "hit_words", "items")
    assert_rows_equal(actual, find_benchmark_hits(rows, items, 13))

    turns = list(generate_conversations(1, [3, 12]))
    repaired = repair_conversations(
        literal_table(spark, turns, CONVERSATION_SCHEMA), whole_turns=4, piece_turns=4
    )
    assert_rows_equal(build_repair_report(repaired), build_expected_reports(turns))


def test_sharded_benchmark_and_long_conversation_run_without_package(tmp_path):
    script = (
        f"import sys; sys.path.append({str(Path(__file__).parents[2])!r}); "
        f"import {__name__} as own; own.run_without_the_package_on_workers()"
    )
    paths = os.environ.get("PYTHONPATH", "").split(os.pathsep)
    library_paths = [
        path for path in paths if path and not Path(path, "shelftrack").exists()
    ]
    isolated_env = os.environ | {"PYTHONPATH": os.pathsep.join(library_paths)}
    subprocess.run(
        [sys.executable, "-c", script], cwd=tmp_path, env=isolated_env, check=True
    )
