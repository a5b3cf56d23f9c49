"""Tests that compare each query with its reference SQL, where one is defined."""

import inspect

import pytest
from reelwise.plans import index
from tests.support.comparison import assert_matches_sql


def get_reference_sql(query):
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


QUERIES_WITH_SQL = {
    name: query for name, query in index.queries().items() if get_reference_sql(query)
}
parametrize_queries = pytest.mark.parametrize(
    "query", QUERIES_WITH_SQL.values(), ids=list(QUERIES_WITH_SQL)
)


@parametrize_queries
def test_query_matches_sql_on_sample_data(spark, sample_dir, query):
    assert_matches_sql(query(spark, sample_dir), sample_dir, get_reference_sql(query))


@parametrize_queries
def test_query_matches_sql_on_edge_case_data(spark, odd_dir, any_shape, query):
    assert_matches_sql(query(spark, odd_dir), odd_dir, get_reference_sql(query))
