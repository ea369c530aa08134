"""Test that each query with an exact result matches the names, types and rows of its reference SQL."""

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import nullcontext

import pytest

from tests.support import QUERIES, SQL, assert_matches_sql, lowered_limits


@pytest.fixture(
    scope="module",
    params=[
        "sample_tables",
        "awkward_tables",
        "awkward_tables as_if_large",
        "empty_tables",
    ],
)
def comparisons(request, spark) -> dict[str, Future]:
    """Return a future per selected query. Queries run concurrently since each uses few cores."""
    fixture_name, _, as_if_large = request.param.partition(" ")
    tables = request.getfixturevalue(fixture_name)
    cases = [
        test.callspec.params
        for test in request.session.items
        if test.path == request.path
    ]
    names = [case["name"] for case in cases if case["comparisons"] == request.param]

    def compare(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, tables), SQL[name], tables)

    with lowered_limits(spark) if as_if_large else nullcontext(), ThreadPoolExecutor(
        6
    ) as pool:
        return {name: pool.submit(compare, name) for name in names}


@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
