"""Workbook layout reports: a sheet inventory and schema drift in the programme sheet.

Both help diagnose loads that rejected files or left columns empty, and show which header mappings were needed.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.model import REQUIRED_SHEET_COLUMNS, SHEET_COLUMNS
from snapledger.operators.ranking import keep_last
from snapledger.plans.ingest import LOOKUP_SHEET, PROGRAM_SHEET, division_column
from snapledger.sources.archive import get_dated_files
from snapledger.sources.sheets import (
    list_sheets,
    has_missing_headers,
    scan_sheet_metadata,
)


def sheet_inventory(
    workbooks: DataFrame, header_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Return one row per workbook sheet, with its size and the content type inferred from its header.

    ``content`` is ``programs``, ``lookup``, ``other``, ``empty`` or ``unreadable``. ``is_misnamed`` flags programme
    and lookup sheets not named as jobs expect. A file that cannot be opened yields a single row, as sheet 0.
    """
    sheets = list_sheets(
        workbooks.select("workbook_id", "folder", "file_name", "file_bytes"),
        header_names,
    )
    content = (
        F.when(F.isnotnull("fault"), F.col("fault"))
        .when(~has_missing_headers(REQUIRED_SHEET_COLUMNS), "programs")
        .when(
            ~has_missing_headers(["field_detailed"]) & (division_column() > 0), "lookup"
        )
        .when(F.col("n_columns") > 0, "other")
        .otherwise("empty")
    )
    expected_name = F.when(F.col("content") == "programs", PROGRAM_SHEET).when(
        F.col("content") == "lookup", LOOKUP_SHEET
    )
    is_misnamed = F.coalesce(F.col("sheet") != expected_name, F.lit(False))
    return (
        sheets.withColumn("content", content)
        .withColumn("is_misnamed", is_misnamed)
        .drop("header", "fault")
    )


def header_drift(
    workbooks: DataFrame,
    sheet: str = PROGRAM_SHEET,
    header_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the headers ``added``, ``dropped`` or ``moved`` between consecutive snapshot dates in each folder.

    Each date uses its last file with a readable sheet. Duplicate headers resolve to the leftmost one. Moves are
    measured relative to the headers common to both files, so inserting a column does not mark the others as moved.
    """
    dated_files = get_dated_files(workbooks).select(
        "workbook_id", "folder", "snapshot_date", "suffix", "file_bytes"
    )
    readable_files = scan_sheet_metadata(dated_files, sheet, header_names).filter(
        F.isnull("fault")
    )
    # Deduplicate to one row per folder and date, so the number of dates bounds each window partition below.
    latest_files = keep_last(
        readable_files, ["folder", "snapshot_date"], ["suffix", "workbook_id"]
    )
    folder_window = Window.partitionBy("folder").orderBy("snapshot_date")
    header_pairs = latest_files.select(
        "folder",
        "snapshot_date",
        F.lag("snapshot_date").over(folder_window).alias("previous_date"),
        F.col("header").alias("new"),
        F.lag("header").over(folder_window).alias("old"),
    ).filter("old IS NOT NULL AND NOT old <=> new")

    def get_position(headers: Column | str) -> Column:
        return F.nullifzero(F.array_position(headers, F.col("header"))).cast("int")

    def get_relative_position(headers: str, other_headers: str) -> Column:
        return get_position(F.array_intersect(F.array_compact(headers), other_headers))

    change = (
        F.when(F.isnull(get_position("old")), "added")
        .when(F.isnull(get_position("new")), "dropped")
        .when(
            get_relative_position("old", "new") != get_relative_position("new", "old"),
            "moved",
        )
    )
    return (
        header_pairs.withColumn(
            "header", F.explode(F.array_compact(F.array_union("old", "new")))
        )
        .select(
            "folder",
            "snapshot_date",
            "previous_date",
            "header",
            change.alias("change"),
            get_position("new").alias("column_pos"),
            get_position("old").alias("column_pos_prev"),
            F.col("header").isin(*SHEET_COLUMNS).alias("is_working_column"),
        )
        .filter(F.isnotnull("change"))
    )
