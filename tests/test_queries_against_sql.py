"""Test that each query with a reference SQL implementation returns the same result."""

import pytest

from breachlens.queries.index import QUERIES
from breachlens.queries.sql import list_sql_queries, render_sql
from tests.support import assert_rows_equal, run_sql


def assert_matches_reference_sql(spark, data_dir: str, name: str) -> None:
    expected = run_sql(data_dir, render_sql(name))
    actual = QUERIES[name](spark, data_dir)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, expected)


@pytest.mark.parametrize("name", list_sql_queries())
@pytest.mark.parametrize("dataset", ["medium", "empty"])
def test_query_matches_reference_sql(spark, request, dataset, name):
    assert_matches_reference_sql(spark, request.getfixturevalue(dataset), name)


@pytest.mark.parametrize("name", list_sql_queries())
def test_large_data_path_matches_reference_sql_on_edge_cases(
    spark, awkward, as_if_large, name
):
    assert_matches_reference_sql(spark, awkward, name)
