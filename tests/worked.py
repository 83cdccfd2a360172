"""Helper for running multiple queries against one small test dataset."""

from collections.abc import Collection
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

from snapledger.queries.directory import all_queries
from tests.builders import collect_sorted_rows


def collect_query_results(
    spark: SparkSession,
    data_dir: str,
    query_names: Collection[str],
    **columns_by_query: list[str]
) -> dict[str, list[tuple]]:
    """Return each query's sorted rows, selecting only the columns in ``columns_by_query`` if specified.

    Queries run concurrently because most of their time is spent waiting on query planning.
    """
    with ThreadPoolExecutor(6) as pool:
        results = pool.map(
            lambda name: collect_sorted_rows(
                all_queries()[name](spark, data_dir), *columns_by_query.get(name, ())
            ),
            query_names,
        )
        return dict(zip(query_names, results, strict=True))
