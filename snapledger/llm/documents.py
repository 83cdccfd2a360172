"""Shared helpers for document DataFrames: reading text and attaching operator results."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.operators.joins import MAX_BROADCAST_POSITIONS, broadcast_if_small

WHITE_SPACE = r"\x20\x09-\x0D"
WORD_CHARACTER = f"[^{WHITE_SPACE}]"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def valid_utf8_text() -> Column:
    """Return ``text`` as valid UTF-8, replacing null with an empty string."""
    return F.make_valid_utf8(F.coalesce(F.col("text"), F.lit("")))


def text_checksum() -> Column:
    """Hash ``text`` to distinguish rows with the same ``doc_id``, so offsets are never applied to the wrong text."""
    return F.xxhash64("text")


def extract_words(text: Column, char_class: str = WORD_CHARACTER) -> Column:
    """Extract all maximal runs of characters matching ``char_class``."""
    return F.regexp_extract_all(text, F.lit(f"{char_class}+"), 0)


def window_starts(length: Column, width: Column | int) -> Column:
    """Return the zero-based start of each sliding window of size ``width``, or null if the sequence is too short."""
    return F.when(length >= width, F.sequence(F.lit(0), length - width))


def unique_column_name(docs: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with any column in ``docs``."""
    existing = {name.lower() for name in docs.columns}
    while candidate in existing:
        candidate += "_"
    return candidate


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(docs, "result")
    df = docs.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def join_document_results(
    docs: DataFrame, results: DataFrame, key: Mapping[str, Column]
) -> tuple[DataFrame, str]:
    """Left-join ``results`` to ``docs`` as one struct column. Return the joined DataFrame and that column's name.

    ``key`` maps join key columns in ``results`` to expressions on ``docs``. The results are broadcast if their measured
    size is within the limits of ``broadcast_if_small``, which avoids shuffling the text.
    """
    result_col = unique_column_name(docs, "finding")
    packed = broadcast_if_small(results, MAX_BROADCAST_POSITIONS).select(
        F.struct(*results.columns).alias(result_col)
    )
    return (
        docs.join(
            packed,
            [F.col(result_col)[column] == expr for column, expr in key.items()],
            "left",
        ),
        result_col,
    )
