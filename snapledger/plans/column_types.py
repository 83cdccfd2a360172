"""Infer a sheet's column types from its cell types and find mismatched cells.

The plain scan reads every cell as text and returns nothing for errors or unevaluated formulas. That hides why a value
was loaded as empty, and whether a column changed from numeric to text between two downloads.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.dates import parse_date_multi
from snapledger.functions.numbers import try_parse_decimal
from snapledger.model import NOTICE_ROWS
from snapledger.operators.joins import null_safe_join, broadcast_if_small
from snapledger.plans.ingest import PROGRAM_SHEET
from snapledger.sources.sheets import read_typed_cells
from snapledger.sources.xlsx import BOOLEAN, DATE, NUMBER, TEXT

# Cell types that hold a value, in tie-break order for picking a column's most common type.
VALUE_KINDS = (NUMBER, DATE, BOOLEAN, TEXT)

_COLUMN_KEY = ["workbook_id", "column_pos"]


def extract_data_cells(
    workbooks_df: DataFrame,
    sheet: str = PROGRAM_SHEET,
    header_names: Mapping[str, str] | None = None,
    footer_rows: int = NOTICE_ROWS,
) -> DataFrame:
    """Read the typed cells and drop the footer: the ``footer_rows`` rows ending at the last row with a value."""
    cells_df = read_typed_cells(workbooks_df, sheet, header_names)
    last_rows_df = (
        cells_df.filter(_has_value())
        .groupBy("workbook_id")
        .agg(F.max("row_pos").alias("last_row"))
    )
    is_footer = (F.col("last_row") - F.col("row_pos")).between(0, footer_rows - 1)
    joined_df = cells_df.join(broadcast_if_small(last_rows_df), "workbook_id", "left")
    return joined_df.filter(~is_footer.eqNullSafe(True)).drop("last_row")


def infer_column_types(cells_df: DataFrame) -> DataFrame:
    """Count cells by type for each column in ``cells_df`` and infer the narrowest type that fits them all.

    ``column_type`` is ``integer``, ``decimal``, ``date``, ``boolean``, ``text``, ``mixed``, or ``empty`` if every cell
    is an error or unevaluated formula (counted in ``n_lost``). ``n_numerals`` and ``n_written_dates`` count the text
    cells that parse as numbers and dates, respectively.
    """
    kind = F.col("kind")
    counts_df = cells_df.groupBy(*_COLUMN_KEY, "header").agg(
        *_counts_by_kind(),
        F.count_if(~_has_value()).alias("n_lost"),
        F.count_if(_is_text_parsable_as(F.lit(NUMBER))).alias("n_numerals"),
        F.count_if(_is_text_parsable_as(F.lit(DATE))).alias("n_written_dates"),
        F.bool_or((kind == NUMBER) & F.col("value").contains(".")).alias(
            "has_fraction"
        ),
    )
    n_kinds = sum((F.col(f"n_{name}") > 0).cast("int") for name in VALUE_KINDS)
    column_type = (
        F.when(n_kinds == 0, "empty")
        .when(n_kinds > 1, "mixed")
        .when(F.col("has_fraction"), "decimal")
        .when(F.col(f"n_{NUMBER}") > 0, "integer")
        .otherwise(_most_common_kind())
    )
    return counts_df.withColumn("column_type", column_type).drop("has_fraction")


def find_type_mismatches(cells_df: DataFrame) -> DataFrame:
    """Return cells whose ``kind`` differs from their column's most common value type, with an A1-style ``address``.

    Errors and unevaluated formulas are always included. ``is_readable`` flags text that parses as the ``usual_kind``.
    """
    most_common_kinds_df = (
        cells_df.groupBy(*_COLUMN_KEY)
        .agg(*_counts_by_kind())
        .select(*_COLUMN_KEY, _most_common_kind().alias("usual_kind"))
    )
    mismatches_df = null_safe_join(
        cells_df, broadcast_if_small(most_common_kinds_df), _COLUMN_KEY
    ).filter("NOT kind <=> usual_kind")
    return mismatches_df.select(
        "workbook_id",
        F.concat(_column_letters(F.col("column_pos")), "row_pos").alias("address"),
        "header",
        "kind",
        "usual_kind",
        "value",
        _is_text_parsable_as(F.col("usual_kind")).alias("is_readable"),
    )


def _has_value() -> Column:
    return F.col("kind").isin(*VALUE_KINDS)


def _counts_by_kind() -> list[Column]:
    return [
        F.count_if(F.col("kind") == name).alias(f"n_{name}") for name in VALUE_KINDS
    ]


def _most_common_kind() -> Column:
    max_count = F.nullifzero(F.greatest(*(f"n_{name}" for name in VALUE_KINDS)))
    return F.coalesce(
        *(F.when(F.col(f"n_{name}") == max_count, name) for name in VALUE_KINDS)
    )


def _is_text_parsable_as(target_kind: Column) -> Column:
    return (
        F.when(F.col("kind") != TEXT, False)
        .when(target_kind == NUMBER, F.isnotnull(try_parse_decimal("value")))
        .when(target_kind == DATE, F.isnotnull(parse_date_multi("value")))
        .otherwise(False)
    )


def _column_letters(column_pos: Column) -> Column:
    """Convert a 1-based column position to letters: A to Z, AA to ZZ, then AAA up to a sheet's last column."""
    letters = []
    for _ in range(3):
        letters.insert(
            0, F.when(column_pos > 0, F.char((column_pos - 1) % 26 + ord("A")))
        )
        column_pos = F.floor((column_pos - 1) / 26)
    return F.concat_ws("", *letters)
