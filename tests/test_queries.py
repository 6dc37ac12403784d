"""Tests that each query matches its reference SQL, where one is defined."""

import pytest

from tallyflow.registry import all_queries
from tests.support.comparison import assert_same_rows, run_sql

QUERIES_WITH_SQL = {name: query for name, query in all_queries().items() if query.sql}
each_query = pytest.mark.parametrize(
    "query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL
)


@each_query
def test_matches_sql(spark, small_data_dir, query):
    assert_same_rows(
        query.run(spark, small_data_dir), run_sql(query.sql, small_data_dir)
    )


@each_query
@pytest.mark.usefixtures("as_if_large")
def test_large_data_plan_matches_sql_on_edge_cases(spark, odd_dir, query):
    assert_same_rows(query.run(spark, odd_dir), run_sql(query.sql, odd_dir))
