"""Check that each query with a DuckDB reference statement returns the same rows and columns as that statement."""

from importlib import import_module

import pytest

from tests.support.compare import assert_same_rows
from tests.support.tables import run_sql

PLAN_MODULES = (
    "results",
    "reports",
    "training",
    "reviews",
    "messages",
    "crawl",
    "streams",
    "charts",
    "steps",
)
SQL_QUERY_CASES = [
    pytest.param(
        getattr(import_module(f"reelmood.plans.{module}"), name.lower()),
        sql,
        id=name.lower(),
    )
    for module in PLAN_MODULES
    for name, sql in vars(import_module(f"reelmood.plans.{module}_sql")).items()
    if name.isupper()
    and hasattr(import_module(f"reelmood.plans.{module}"), name.lower())
]


@pytest.mark.parametrize(("query", "sql"), SQL_QUERY_CASES)
def test_query_matches_reference_sql(spark, data_dir, query, sql):
    expected = run_sql(data_dir, sql)
    actual_df = query(spark, data_dir)
    assert expected.num_rows > 0
    assert actual_df.columns == expected.column_names
    assert_same_rows(actual_df, expected.to_pylist())
