"""Compare every built-in query with its DuckDB reference SQL on sample, edge-case and empty data."""

from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest

from footfall.plans.index import get_all_queries, get_reference_sql
from tests.support import assert_rows_equal, run_duckdb_query, collect_rows

QUERIES = get_all_queries()
UNSCALABLE_OPERATORS = ("CartesianProduct", "NestedLoopJoin", "EvalPython")


def assert_scalable_plan(df):
    """Assert the plan has no unscalable operator and return ``df``. ALS's intended blockwise scoring is exempt."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    assert "collect_top_k" in plan or not any(
        map(plan.count, UNSCALABLE_OPERATORS)
    ), plan
    return df


@pytest.fixture(scope="module")
def guarded_plans(spark):
    """Check every plan that is written or checkpointed, since those do most of a job's work."""
    df_class = type(spark.range(0))
    write = df_class.write.fget
    checkpoint = df_class.checkpoint
    with (
        patch.object(
            df_class, "write", property(lambda df: write(assert_scalable_plan(df)))
        ),
        patch.object(
            df_class, "checkpoint", lambda df: checkpoint(assert_scalable_plan(df))
        ),
    ):
        yield


def test_plan_guard_rejects_unscalable_plan_on_write(spark, guarded_plans):
    with pytest.raises(AssertionError, match="NestedLoopJoin"):
        spark.range(3).crossJoin(spark.range(3).toDF("other")).write.format("noop")


@pytest.fixture(scope="module")
def outcomes(request, spark, guarded_plans):
    """Run the selected cases concurrently, since a single case leaves most cores idle."""

    def run_query(name, data_dir):
        result_df = assert_scalable_plan(QUERIES[name](spark, data_dir))
        return result_df.columns, collect_rows(result_df)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if "outcomes" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["data"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["data"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["small_data", "awkward_data", "empty_data"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(request, outcomes, name, data):
    columns, rows = outcomes[name, data].result()
    if sql := get_reference_sql(QUERIES[name]):
        expected_columns, expected_rows = run_duckdb_query(
            request.getfixturevalue(data), sql
        )
        assert columns == expected_columns
        assert_rows_equal(rows, expected_rows)
    elif data == "empty_data":
        assert rows == []
