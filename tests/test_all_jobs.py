"""Tests that every job matches its SQL definition and handles empty input tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import pytest

from ordermart.definitions import has_sql_definition, sql_definition
from ordermart.jobs import discover_jobs
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_tables_equal,
    get_physical_plan,
    run_sql,
    settings,
)
from tests.tables import write_tables

JOBS = discover_jobs()
JOBS_WITH_SQL_DEFINITION = [
    name for name, job in JOBS.items() if has_sql_definition(job)
]

# These jobs report on a fixed set of items, so they return rows even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "silver_layer_build": 35,
    "join_key_audit": 7,
    "feature_correlation_matrix": 25,
    "price_driver_regression": 5,
}

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


@contextmanager
def running(request: pytest.FixtureRequest, folder: str) -> Iterator[dict[str, Future]]:
    """Run the selected jobs concurrently, since each spends most of its time idle on small tables."""
    spark = request.getfixturevalue("spark")
    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]

    def run_job(name: str) -> tuple:
        result_df = JOBS[name](spark, folder)
        return result_df.toArrow(), get_physical_plan(result_df)

    pool = ThreadPoolExecutor(4)
    try:
        job_names = [test.callspec.params["name"] for test in selected_tests]
        yield {name: pool.submit(run_job, name) for name in job_names}
    finally:
        pool.shutdown(cancel_futures=True)


class TestOrdinaryTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def ordinary_results(request, sample):
        with running(request, sample) as results:
            yield results

    @pytest.mark.parametrize("name", JOBS_WITH_SQL_DEFINITION)
    def test_matches_sql(self, name, sample, ordinary_results):
        result, _ = ordinary_results[name].result()
        assert_tables_equal(result, run_sql(sql_definition(JOBS[name]), sample))


class TestAwkwardTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def awkward_results(request, spark, awkward):
        with settings(spark, CLUSTER_LIKE_CONF), running(request, awkward) as results:
            yield results

    # Exclude parse_timestamps, which fails by design on the malformed timestamps in these tables.
    @pytest.mark.parametrize(
        "name",
        [name for name in JOBS_WITH_SQL_DEFINITION if name != "parse_timestamps"],
    )
    def test_matches_sql_with_a_scalable_plan(self, name, awkward, awkward_results):
        result, plan = awkward_results[name].result()
        assert result.num_rows > 0
        assert_tables_equal(result, run_sql(sql_definition(JOBS[name]), awkward))
        assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def empty_results(request, tmp_path_factory):
        with running(
            request, write_tables(tmp_path_factory.mktemp("empty"), {})
        ) as results:
            yield results

    @pytest.mark.parametrize("name", JOBS)
    def test_returns_expected_row_count(self, name, empty_results):
        result, _ = empty_results[name].result()
        assert result.num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
