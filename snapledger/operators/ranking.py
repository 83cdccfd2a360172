"""Rank, number and deduplicate rows within groups without shuffling an entire group to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.text import Cell, as_column
from snapledger.operators.joins import null_safe_join, broadcast_if_small
from snapledger.session import pin


def top_n_per_group(
    df: DataFrame, group_by: Sequence[Cell], order_by: Sequence[Cell], n: int
) -> DataFrame:
    """Return the first ``n`` rows of each group, with their 1-based ``position``.

    Spark also applies the limit before the shuffle, so each task emits at most ``n`` rows per group.
    """
    position = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= n)


def keep_first(
    df: DataFrame, key: Sequence[Cell], order_by: Sequence[Cell]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the first row according to ``order_by``."""
    return top_n_per_group(df, key, order_by, 1).drop("position")


def keep_last(
    df: DataFrame, key: Sequence[Cell], order_by: Sequence[Cell]
) -> DataFrame:
    """Deduplicate by ``key``, keeping the last row according to ``order_by``."""
    return keep_first(df, key, [as_column(col).desc() for col in order_by])


def _range_partition(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Cell]
) -> DataFrame:
    """Range-partition and sort ``df``, adding a partition ID ``_slice`` and a sequential ``_serial`` within each.

    Large groups span consecutive partitions. The result is materialized because range boundaries are sampled and
    could change on recomputation.
    """
    ordered = df.repartitionByRange(*group_by, *order_by).sortWithinPartitions(
        *group_by, *order_by
    )
    return pin(
        ordered.withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )


def with_row_number(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Cell],
    name: str = "position",
) -> DataFrame:
    """Add a 1-based row number within groups of any size. ``order_by`` must not produce ties.

    Only a group's per-partition row counts go to a single task, where they determine each partition's offset.
    """
    partitioned = _range_partition(df, group_by, order_by)
    stats = partitioned.groupBy(*group_by, "_slice").agg(
        F.count("*").alias("size"), F.min("_serial").alias("start")
    )
    rows_before = F.sum("size").over(
        Window.partitionBy(*group_by).orderBy("_slice")
    ) - F.col("size")
    offsets = stats.select(
        *group_by, "_slice", (rows_before - F.col("start") + 1).alias("_shift")
    )
    return (
        null_safe_join(partitioned, broadcast_if_small(offsets), [*group_by, "_slice"])
        .withColumn(name, F.col("_serial") + F.col("_shift"))
        .drop("_slice", "_serial", "_shift")
    )


def with_running_max(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Cell],
    value: str,
    name: str,
) -> DataFrame:
    """Add the running maximum of ``value`` within groups of any size. ``order_by`` must not produce ties."""
    partitioned = _range_partition(df, group_by, order_by)
    prior_partitions = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_maxima = partitioned.groupBy(*group_by, "_slice").agg(
        F.max(value).alias("peak")
    )
    prior_maxima = partition_maxima.select(
        *group_by, "_slice", F.max("peak").over(prior_partitions).alias("_carried")
    )
    local_running_max = F.max(value).over(
        Window.partitionBy(*group_by, "_slice").orderBy("_serial")
    )
    return (
        null_safe_join(partitioned, prior_maxima, [*group_by, "_slice"])
        .withColumn(name, F.greatest("_carried", local_running_max))
        .drop("_slice", "_serial", "_carried")
    )


def exact_median(
    df: DataFrame, group_by: Sequence[str], value: str, unique: str
) -> DataFrame:
    """Compute the exact ``median`` of each group's non-null values. Spark's built-in collects a group in one task.

    ``unique`` identifies rows within a group, which lets the sort spread even a skewed value across partitions.
    """
    ranked = with_row_number(
        df.select(*group_by, value, unique).filter(F.isnotnull(value)),
        group_by,
        [value, unique],
    )
    sizes = ranked.groupBy(*group_by).agg(F.count("*").alias("_size"))
    middle = null_safe_join(ranked, sizes, group_by).filter(
        F.abs(2 * F.col("position") - F.col("_size") - 1) <= 1
    )
    return middle.groupBy(*group_by).agg(F.avg(value).alias("median"))
