"""Compare every query that has reference SQL against DuckDB, using deliberately dirty data."""

from importlib.resources import files

import pytest

from shelftrack.queries import all_queries, load_reference_sql
from tests.support import assert_matches_sql, data_dir
from tests.ties import write_tables_with_ties

QUERIES = all_queries()
QUERIES_WITH_SQL = [
    name
    for name in QUERIES
    if (files("shelftrack.queries") / f"sql/{name}.sql").is_file()
]
ANALYSIS_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if QUERIES[name].__module__.endswith(("market", "monitoring", "modelling"))
]


@pytest.fixture(autouse=True)
def far_from_utc(spark):
    """Use a non-UTC session time zone to verify that results do not depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kathmandu")
    yield
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(spark, rough_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, rough_dir), load_reference_sql(name), rough_dir
        )
        > 0
    )


@pytest.fixture(scope="module")
def tied_dir(tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("tied"))
    write_tables_with_ties(data_dir("sf0.001"), output_dir)
    return output_dir


@pytest.mark.parametrize("name", ANALYSIS_QUERIES)
def test_ties_and_boundary_values_match_reference_sql(spark, tied_dir, name):
    assert (
        assert_matches_sql(
            QUERIES[name](spark, tied_dir), load_reference_sql(name), tied_dir
        )
        > 0
    )
