"""Line-level deduplication: remove repeated runs of lines, such as menus, footers and copied paragraphs.

Every sliding window of consecutive lines is hashed. The first occurrence of a window is kept, and the lines covered by
later occurrences are merged into intervals and removed. A single duplicate line is not enough to trigger removal.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.llm.documents import (
    WORD_CHARACTER,
    text_checksum,
    window_starts,
    join_document_results,
)
from snapledger.operators.joins import null_safe_join
from snapledger.session import materialize

_LINE_WHITE_SPACE = " \t\v\f\r"


def remove_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Remove from ``text`` each line covered by a window of ``width`` lines that occurred earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by line number. Lines are split on line feeds and trimmed before
    comparison; an all-blank window is never a duplicate. Duplicates are detected on the original input. Adds
    ``n_lines``, ``n_removed`` and ``removed``, the zero-based intervals ``start <= line < end``.

    Rows with the same id and text count once and get the same result. Rows with a null ``doc_id``, and texts that are
    null, empty (no lines) or shorter than a window, are unchanged. If every line is removed, the text becomes empty.
    """
    joined, result_col = _with_intervals(docs, width)
    intervals = F.col(result_col)["removed"]
    removed = F.coalesce(
        intervals, F.array().cast("array<struct<start: int, end: int>>")
    )
    n_newlines = F.octet_length("text") - F.octet_length(F.replace("text", F.lit("\n")))
    return joined.withColumns(
        {
            "text": F.when(
                intervals.isNotNull(), _remove_intervals(intervals)
            ).otherwise(F.col("text")),
            "n_lines": F.when(F.col("text") != "", n_newlines + 1)
            .otherwise(0)
            .cast("bigint"),
            "n_removed": F.aggregate(
                removed,
                F.lit(0).cast("bigint"),
                lambda acc, span: acc + span["end"] - span["start"],
            ),
            "removed": removed,
        }
    ).drop(result_col)


def drop_repeated_lines(docs: DataFrame, width: int = 3) -> DataFrame:
    """Deduplicate like ``remove_repeated_lines``, but add no columns and drop rows that become blank.

    If an ``n_chars`` column exists, it is recomputed for the modified rows.
    """
    joined, result_col = _with_intervals(docs, width)
    is_modified = F.isnotnull(result_col)
    deduped = joined.withColumn(
        "text",
        F.when(is_modified, _remove_intervals(F.col(result_col)["removed"])).otherwise(
            F.col("text")
        ),
    )
    if "n_chars" in docs.columns:
        deduped = deduped.withColumn(
            "n_chars", F.when(is_modified, F.length("text")).otherwise(F.col("n_chars"))
        )
    return deduped.filter(~is_modified | F.col("text").rlike(WORD_CHARACTER)).drop(
        result_col
    )


def repeated_line_intervals(docs: DataFrame, width: int = 3) -> DataFrame:
    """Return ``doc_id``, the text ``checksum`` and the ``removed`` intervals for documents with duplicate windows."""
    if width < 1:
        raise ValueError("A window needs at least one line.")
    windows = _hash_line_windows(docs, width)
    position = F.struct("doc_id", "checksum", "start")
    duplicate_hashes = (
        windows.groupBy("hash")
        .agg(F.min(position).alias("first"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    duplicates = null_safe_join(windows, duplicate_hashes, ["hash"]).filter(
        position != F.col("first")
    )

    window_spec = Window.partitionBy("doc_id", "checksum").orderBy("start")
    after_gap = F.col("start") - F.lag("start").over(window_spec) > width
    return materialize(
        duplicates.select("doc_id", "checksum", "start", after_gap.alias("after_gap"))
        .withColumn("interval", F.count_if("after_gap").over(window_spec))
        .groupBy("doc_id", "checksum", "interval")
        .agg(F.min("start").alias("start"), (F.max("start") + width).alias("end"))
        .groupBy("doc_id", "checksum")
        .agg(F.sort_array(F.collect_list(F.struct("start", "end"))).alias("removed"))
    )


def _with_intervals(docs: DataFrame, width: int) -> tuple[DataFrame, str]:
    join_keys = {"doc_id": F.col("doc_id"), "checksum": text_checksum()}
    return join_document_results(docs, repeated_line_intervals(docs, width), join_keys)


def _split_lines() -> Column:
    return F.split("text", "\n")


def _hash_line_windows(docs: DataFrame, width: int) -> DataFrame:
    lines = [
        F.btrim(F.get("lines", F.col("start") + offset), F.lit(_LINE_WHITE_SPACE))
        for offset in range(width)
    ]
    content = F.concat_ws("\n", *lines)
    return (
        docs.filter(F.isnotnull("doc_id"))
        .select(
            "doc_id", text_checksum().alias("checksum"), _split_lines().alias("lines")
        )
        .withColumn("start", F.explode(window_starts(F.array_size("lines"), width)))
        .filter(F.octet_length(content) >= width)
        .select("doc_id", "checksum", "start", F.unhex(F.md5(content)).alias("hash"))
    )


def _remove_intervals(intervals: Column) -> Column:
    """Return the text without the lines in ``intervals``."""
    starts = F.array_prepend(intervals["end"], 0)

    def select_remaining_lines(lines: Column) -> Column:
        stops = F.array_append(intervals["start"], F.array_size(lines))
        return F.flatten(
            F.zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(lines, start + 1, stop - start),
            )
        )

    # Wrap the lines in a single-element array so the text is split once rather than once per interval.
    return F.array_join(
        F.transform(F.array(_split_lines()), select_remaining_lines)[0], "\n"
    )
