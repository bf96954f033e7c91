"""Check catalog queries against their equivalent SQL on sample and edge-case tables, and run them on empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from plyflow.operators.skew import BLOCK_ROWS_SETTING
from plyflow.plans.catalog import QUERIES
from plyflow.plans.sql import sql_files
from tests.support import assert_matches_sql, settings, write_tables

QUERIES_WITH_SQL = [name for name in QUERIES if name in sql_files()]
SLOW_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


def submit_query_checks(request, check):
    """Yield a future per selected query in the test class. Small jobs mostly wait, so checks run concurrently."""
    query_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


def make_sql_check(spark, data_dir):
    def check_query(name):
        result_df = QUERIES[name](spark, data_dir)
        assert_matches_sql(result_df, data_dir, name)
        plan = result_df._jdf.queryExecution().executedPlan().toString()
        assert not [operator for operator in SLOW_OPERATORS if operator in plan]

    return check_query


class TestSampleTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, spark, data_root):
        yield from submit_query_checks(
            request, make_sql_check(spark, f"{data_root}/sf0.01")
        )

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, checks, name):
        checks[name].result()


class TestAwkwardTables:
    """Run with skewed groups split, automatic broadcast joins disabled and a DST transition within the data."""

    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, spark, awkward_dir):
        large_scale_conf = {
            BLOCK_ROWS_SETTING: 1,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.session.timeZone": "America/St_Johns",
        }
        with settings(spark, large_scale_conf):
            yield from submit_query_checks(request, make_sql_check(spark, awkward_dir))

    @pytest.mark.parametrize("name", QUERIES_WITH_SQL)
    def test_matches_sql(self, checks, name):
        checks[name].result()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @staticmethod
    def results(request, spark, tmp_path_factory):
        data_dir = write_tables(tmp_path_factory.mktemp("empty"))
        yield from submit_query_checks(
            request, lambda name: QUERIES[name](spark, data_dir).collect()
        )

    @pytest.mark.parametrize("name", QUERIES)
    def test_returns_no_rows_except_grand_totals(self, results, name):
        expected_totals = {
            "avg_moves": [(None, None)],
            "daily_activity_rollup": [(None, None, 0, 0, 0, 0, None)],
        }
        expected_totals["refresh_dashboard_tables"] = [
            (refresh_no, *[0] * 7) for refresh_no in range(4)
        ]
        assert results[name].result() == expected_totals.get(name, [])
