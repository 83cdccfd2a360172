"""Counts, rankings and shares by category."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.text import Cell, fill_null
from snapledger.model import NOT_AVAILABLE
from snapledger.operators.ranking import top_n_per_group, with_row_number


def count_by_category(
    df: DataFrame, category: str, within: Sequence[str] = ()
) -> DataFrame:
    """Count the rows in each non-null category as ``n``."""
    return (
        df.filter(F.isnotnull(category))
        .groupBy(*within, category)
        .agg(F.count("*").alias("n"))
    )


def count_distinct_keys_by_category(
    df: DataFrame, category: str, key: str, null_label: str
) -> DataFrame:
    """Count distinct keys per category as ``n``, omitting categories with none. Count rows if ``key`` is missing."""
    if key not in df.columns:
        return count_by_category(
            df.withColumn(category, fill_null(category, null_label)), category
        )
    labelled = df.filter(F.isnotnull(key)).withColumn(
        category, fill_null(category, null_label)
    )
    return labelled.groupBy(category).agg(F.count_distinct(key).alias("n"))


def top_values(
    df: DataFrame, column: str, limit: int, within: Sequence[str]
) -> DataFrame:
    """Return a column's most frequent values per group, with their count ``n`` and rank ``position``.

    Ties are broken by ascending value. The result is empty if the column does not exist.
    """
    if column not in df.columns:
        df = df.limit(0).withColumn(column, F.lit(NOT_AVAILABLE))
    counts = count_by_category(
        df.withColumn(column, fill_null(column, NOT_AVAILABLE)), column, within
    )
    return top_n_per_group(counts, within, [F.desc("n"), column], limit)


def sort_series(
    points: DataFrame, series_columns: Sequence[str], order_by: Sequence[Cell]
) -> DataFrame:
    """Add each point's ``position`` within its chart series. Labels are free text, so series size is unbounded."""
    return with_row_number(points, series_columns, order_by)


def with_share(counts: DataFrame, within: Sequence[str]) -> DataFrame:
    """Add ``share``, each aggregated count ``n`` as a fraction of its group total."""
    return counts.withColumn(
        "share", F.col("n") / F.sum("n").over(Window.partitionBy(*within))
    )
