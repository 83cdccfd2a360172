"""Randomly sample rows up to a per-group budget, without sorting them.

Each row gets a ``ticket``, a hash of its id, and a group's sample is the rows whose hash is at most a threshold. Sizes
are summed per group and hash prefix; the cumulative sum of this histogram identifies the bucket that exceeds the
budget, and only that bucket is refined, until it holds a single hash value. The sample for a smaller budget is
therefore a subset of the sample for a larger one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.operators.joins import null_safe_join, broadcast_if_small
from snapledger.session import pin

_HASH_BITS = 63


def ticket(seed: int) -> Column:
    """Return a non-negative sampling hash that depends only on ``doc_id`` and the seed."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col("doc_id")), 1)


def compute_hash_thresholds(
    df: DataFrame, budgets: DataFrame, group_col: str, bucket_bits: int = 12
) -> DataFrame:
    """Find each group's ``threshold`` so the total size of rows with ``ticket <= threshold`` is closest to its budget.

    ``df`` has ``ticket`` and ``size``, and ``budgets`` has ``budget``; both have ``group_col``, which is nullable.
    Groups whose budget covers all their rows are omitted. A task holds at most one group's ``2 ** bucket_bits`` sums.
    """
    candidates = df.filter("size > 0")
    remaining = budgets.select(group_col, "budget")
    bucket_window = Window.partitionBy(group_col).orderBy("bucket")
    for shift in range(_HASH_BITS - bucket_bits, -bucket_bits, -bucket_bits):
        histogram = candidates.groupBy(
            group_col, F.shiftright("ticket", max(shift, 0)).alias("bucket")
        ).agg(
            F.sum("size").alias("total"),
            F.min("ticket").alias("low"),
            F.max("ticket").alias("high"),
        )
        boundaries = broadcast_if_small(
            null_safe_join(histogram, remaining, [group_col])
            .withColumn(
                "budget",
                F.col("budget") - (F.sum("total").over(bucket_window) - F.col("total")),
            )
            .filter("0 <= budget AND budget < total")
        )
        if boundaries.filter("low < high").isEmpty():
            break
        in_bucket = null_safe_join(candidates, boundaries, [group_col]).filter(
            "ticket BETWEEN low AND high"
        )
        candidates = pin(in_bucket.select(group_col, "ticket", "size"))
        remaining = boundaries.select(group_col, "budget")
    return boundaries.select(
        group_col, F.expr("if(2 * budget >= total, low, low - 1)").alias("threshold")
    )
