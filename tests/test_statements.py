"""Check that every query with a SQL equivalent matches its results and has a scalable plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from reeltide.operators.joins import physical_plan
from reeltide.plans.registry import QUERIES
from reeltide.plans.statements import get_query_sql
from tests.comparison import assert_same_table, run_duckdb_query

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_query_sql(query)]
DISALLOWED_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
)


def assert_scalable_plan(df):
    plan = physical_plan(df)
    assert "Physical Plan" in plan and not [
        operator for operator in DISALLOWED_OPERATORS if operator in plan
    ]


@pytest.fixture(scope="module")
def checked_writes():
    """Check the plan of every Parquet write, since a query's final plan may be just a file scan."""
    original_write = DataFrameWriter.parquet

    def check_and_write(writer, *args):
        assert_scalable_plan(writer._df)
        original_write(writer, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", check_and_write)
        yield


@pytest.fixture(scope="module")
def runs(request, spark, checked_writes):
    """Run the selected cases four at a time, since a single small query leaves most cores idle."""

    def run_case(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return (
            result_df,
            result_df.toArrow(),
            run_duckdb_query(get_query_sql(QUERIES[name]), data_dir),
        )

    items = (item for item in request.session.items if item.module is request.module)
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"]) for item in items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (name, tables): pool.submit(run_case, name, request.getfixturevalue(tables))
        for name, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_query_matches_reference_sql(runs, tables, name):
    result_df, actual, expected = runs[name, tables].result()
    assert_same_table(actual, expected)
    assert_scalable_plan(result_df)
