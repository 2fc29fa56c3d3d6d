"""Every query with a single exact result matches its DuckDB reference SQL."""

from importlib import import_module

import pytest

from panelspark.queries.catalogue import all_queries
from tests.comparison import assert_same_rows, run_sql

QUERY_SQL_CASES = [
    pytest.param(query, sql, id=name)
    for name, query in all_queries().items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
]


@pytest.mark.parametrize(("query", "sql"), QUERY_SQL_CASES)
def test_query_matches_sql(spark, awkward_dir, query, sql):
    result_df = query(spark, awkward_dir)
    assert_same_rows(result_df, run_sql(sql, awkward_dir))

    plan = result_df._jdf.queryExecution().executedPlan().toString()
    for slow_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert slow_operator not in plan
