"""Test that every query with reference SQL exactly matches DuckDB on sample, edge-case and empty tables."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from snapledger.queries.directory import all_queries, get_query_sql
from tests.cross_check import assert_same_rows, connect

QUERIES = {name: query for name, query in all_queries().items() if get_query_sql(query)}


@pytest.fixture(scope="module")
def results(request, spark, data_dir) -> Iterator[dict[str, Future]]:
    """Yield a future per selected query. Planning dominates at this data size, so queries run concurrently."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda query=QUERIES[name]: query(spark, data_dir).toArrow()
            )
            for name in dict.fromkeys(selected_names)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(name, data_dir, results):
    with connect(data_dir) as connection:
        assert_same_rows(
            connection, results[name].result(), get_query_sql(QUERIES[name])
        )
