"""Compare queries with their reference SQL, where it exists, and check that they handle empty input."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from reefwright.named_queries import AREAS, get_all_queries
from tests import awkward_data
from tests.support import as_if_large, assert_same_rows, data_dir, run_sql

QUERIES = get_all_queries()

# Columns that hold the processing time, which the reference SQL cannot reproduce.
WALL_CLOCK_COLUMNS = {
    "score_readings": "processed_at",
    "stream_scores": "processed_at",
    "plan_summary": "timestamp",
}

REFERENCE_SQL = {
    name: statement
    for area in AREAS
    for constant, statement in vars(
        importlib.import_module(f"reefwright.{area}.sql")
    ).items()
    if (name := constant.removesuffix("_WITHOUT_CLOCK").lower()) in QUERIES
}


def run_selected_queries(request, spark, data_path):
    """Run the queries selected for a test class concurrently, since each thread mostly waits on Spark."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_path).toArrow(), QUERIES[name]
            )
            for name in names
        }


def assert_matches_sql(name, result, data_path):
    if name in WALL_CLOCK_COLUMNS:
        assert (
            result[WALL_CLOCK_COLUMNS[name]].null_count == 0
            and len(result[WALL_CLOCK_COLUMNS[name]].unique()) == 1
        )
        result = result.drop_columns(WALL_CLOCK_COLUMNS[name])
    expected = run_sql(REFERENCE_SQL[name], data_path)
    assert expected.num_rows > 0
    assert_same_rows(result, expected)


class TestSampleData:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark):
        return run_selected_queries(request, spark, data_dir("sf0.001"))

    @pytest.mark.parametrize("name", REFERENCE_SQL)
    def test_matches_sql(self, results, name):
        assert_matches_sql(name, results[name].result(), data_dir("sf0.001"))


class TestAwkwardDataSplitOverTasks:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, awkward_dir):
        with as_if_large(spark):
            return run_selected_queries(request, spark, awkward_dir)

    @pytest.mark.parametrize("name", REFERENCE_SQL)
    def test_matches_sql(self, results, awkward_dir, name):
        assert_matches_sql(name, results[name].result(), awkward_dir)


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def results(cls, request, spark, tmp_path_factory):
        return run_selected_queries(
            request, spark, awkward_data.write(tmp_path_factory.mktemp("empty"), {})
        )

    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if not name.startswith("daily_run")]
    )
    def test_only_fixed_size_reports_return_rows(self, results, name):
        assert results[name].result().num_rows == {
            "risk_overview": 1,
            "check_output": 3,
        }.get(name, 0)
