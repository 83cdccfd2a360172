"""Connected components of a graph given as an edge list.

The algorithm alternates the large-star and small-star steps from Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), which converge in a polylogarithmic number of iterations regardless of graph diameter. Each
iteration first runs union-find within each partition, so most of the graph is contracted without a join.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.operators.joins import null_safe_join
from snapledger.session import pin

_EDGE_SCHEMA = "node bigint, parent bigint"


def connected_components(
    df: DataFrame, src: str, dst: str, edges_per_task: int = 2_000_000
) -> DataFrame:
    """Return ``(node, component)`` for all connected nodes except each component's smallest, which is used as its ID.

    A task holds at most about ``edges_per_task`` edges in memory. Partitions are coalesced to that size because
    merging more edges locally reduces the number of iterations.
    """
    edges = df.filter(F.col(src) != F.col(dst)).select(
        F.greatest(src, dst).cast("bigint").alias("node"),
        F.least(src, dst).cast("bigint").alias("parent"),
    )
    while True:
        edges = pin(edges.distinct())
        n_partitions = edges.count() // edges_per_task + 1
        # The local merge depends on edge order, so materialize its output before any shuffle.
        edges = pin(
            _merge_within_partitions(edges.coalesce(n_partitions), edges_per_task)
        )
        if n_partitions == 1 or _is_forest_of_stars(edges := edges.distinct()):
            return edges.withColumnRenamed("parent", "component")
        edges = _small_star(pin(_large_star(edges)))


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each node's parent with that parent's smallest parent, if it has one."""
    joined = null_safe_join(
        edges,
        _min_parents(edges).withColumnRenamed("node", "parent"),
        ["parent"],
        "left",
    )
    return joined.select("node", F.coalesce("least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its other parents to its smallest parent."""
    joined = null_safe_join(edges, _min_parents(edges), ["node"])
    return joined.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )


def _is_forest_of_stars(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (id, is_child)"
    )
    node_flags = endpoints.groupBy("id").agg(
        F.expr("bool_or(is_child) AND count(*) > 1").alias("tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def _merge_within_partitions(edges: DataFrame, edges_per_task: int) -> DataFrame:
    def union_find(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(batches)
        ids, endpoints = np.unique(
            np.concatenate([table["node"], table["parent"]]), return_inverse=True
        )
        src, dst = np.split(endpoints, 2)
        root = np.arange(len(ids))
        while not np.array_equal(root[src], root[dst]):
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while not np.array_equal(root, compressed := root[root]):
                root = compressed
        is_child = root != np.arange(len(ids))
        return pa.record_batch({"node": ids[is_child], "parent": ids[root[is_child]]})

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, n_buffered = [], 0
        for batch in batches:
            buffer.append(batch)
            n_buffered += batch.num_rows
            if n_buffered >= edges_per_task:
                yield union_find(buffer)
                buffer, n_buffered = [], 0
        if buffer:
            yield union_find(buffer)

    return edges.mapInArrow(merge_partition, _EDGE_SCHEMA)
