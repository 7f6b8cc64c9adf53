"""Tests that each query with a SQL equivalent returns the same result as that statement."""

import pytest

from credlens.queries.catalog import named_queries
from credlens.queries.sql import load_statements
from tests.support.comparison import assert_matches_sql

STATEMENTS = load_statements()
QUERIES = named_queries()


@pytest.mark.parametrize("tables", ["realistic", "awkward", "empty"])
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql(spark, folders, name, tables):
    assert_matches_sql(
        QUERIES[name](spark, folders[tables]), STATEMENTS[name], folders[tables]
    )


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_with_salted_joins(spark, folders, without_broadcasts, name):
    folder = folders["awkward"]
    assert_matches_sql(QUERIES[name](spark, folder), STATEMENTS[name], folder)
