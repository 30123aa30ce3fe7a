"""Test every query on empty input tables."""

import pytest

from newsloom.plans import catalog
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    side_by_side,
    fetch_sql_rows,
)


@pytest.fixture(scope="module")
def results_without_input(request, spark, empty_dir):
    with side_by_side(
        request,
        lambda name: collect_sorted_rows(catalog.queries()[name](spark, empty_dir)),
    ) as futures:
        yield futures


@pytest.mark.parametrize("name", catalog.queries())
def test_query_handles_empty_input(results_without_input, empty_dir, name):
    expected = fetch_sql_rows(empty_dir, name) if catalog.has_sql(name) else []
    assert_same_rows(results_without_input[name].result(), expected)
