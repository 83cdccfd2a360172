"""Identify and drop the footer notice rows at the end of exported files.

``file`` lists the columns that identify a source file. If it is empty, all rows are treated as a single file.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.model import NOTICE_ROWS
from snapledger.operators.joins import broadcast_if_small
from snapledger.operators.ranking import top_n_per_group


def footer_rows(
    df: DataFrame, file: Sequence[str] = ("file_id",), length: int = NOTICE_ROWS
) -> DataFrame:
    """Return the last ``length`` rows of each file by ``row_pos``, regardless of content."""
    if not file:
        return df.orderBy(F.desc("row_pos")).limit(length)
    return top_n_per_group(df, file, [F.desc("row_pos")], length).drop("position")


def mark_footer(
    df: DataFrame, file: Sequence[str] = ("file_id",), length: int = NOTICE_ROWS
) -> DataFrame:
    """Add an ``is_footer`` flag, shuffling only a few row positions per file instead of the full rows."""
    footers = footer_rows(df.select(*file, "row_pos"), file, length)
    footer_starts = footers.groupBy(*file).agg(F.min("row_pos").alias("footer_start"))
    if file:
        marked = df.join(broadcast_if_small(footer_starts), list(file), "left")
    else:
        marked = df.withColumn(
            "footer_start", F.lit(footer_starts.first().footer_start).cast("bigint")
        )
    return marked.withColumn(
        "is_footer", F.expr("(row_pos >= footer_start) IS TRUE")
    ).drop("footer_start")


def drop_footer(
    df: DataFrame, file: Sequence[str] = ("file_id",), length: int = NOTICE_ROWS
) -> DataFrame:
    """Drop the last ``length`` rows of each file."""
    return mark_footer(df, file, length).filter("NOT is_footer").drop("is_footer")
