"""Test exact queries against SQL or brute-force references, and all queries on empty tables."""

import pytest

from larder.queries import get_all_queries, get_sql_definitions
from tests.support.expected import REFERENCE_IMPLEMENTATIONS, expected_rows
from tests.support.rows import assert_same_rows, write_dataset

QUERIES = get_all_queries()


@pytest.mark.parametrize("name", get_sql_definitions())
def test_query_matches_sql_reference(spark, folder, name):
    actual = QUERIES[name](spark, folder).toArrow()
    expected = expected_rows(name, folder)
    assert expected.num_rows > 0
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", REFERENCE_IMPLEMENTATIONS)
def test_query_matches_brute_force_reference(spark, folder, name):
    expected = expected_rows(name, folder)
    assert expected
    assert_same_rows(QUERIES[name](spark, folder), expected, tolerance=0)


@pytest.fixture(scope="module")
def empty_folder(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).collect() == []
