"""Read one named sheet from every workbook in a DataFrame as rows of string cells.

Python only decodes bytes into a stream of cells; casting and validation run in Spark. A sheet is a single compressed
stream, so the workbook is the unit of parallelism: a task holds its bytes in memory, but at most one batch of its rows.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from snapledger.operators.joins import broadcast_if_small
from snapledger.session import pin, estimate_parallelism
from snapledger.sources import sheet_batches, xlsx
from snapledger.sources.sheet_batches import (
    RECORD,
    SHEET_EXTENT,
    SheetDecoder,
    measure_sheets,
)

# Pickle the decoder modules by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)
cloudpickle.register_pickle_by_value(sheet_batches)


@dataclass(frozen=True)
class SheetScan:
    """Result of scanning a table of workbooks. Both DataFrames keep all input columns except ``file_bytes``."""

    files: DataFrame
    """One row per workbook, as returned by :func:`scan_sheet_metadata`."""
    rows: DataFrame
    """Non-empty data rows from the workbooks that were read successfully, with their row number in ``row_pos``."""


def scan_sheets(
    workbooks_df: DataFrame,
    sheet: str | None,
    header_names: Mapping[str, str] | None = None,
    columns: Sequence[str] | None = None,
    footer_rows: int = 0,
) -> SheetScan:
    """Decode the named sheet (or the first) of each workbook in a single pass. ``header_names`` renames headers.

    Rows get a string column for each of ``columns``: duplicate headers use the leftmost, and missing ones yield null.
    Without ``columns``, rows get the ``cells`` and ``header`` arrays. The last ``footer_rows`` rows are skipped.

    A corrupt workbook may emit rows before the read fails. These are removed with an anti join on ``workbook_id``.
    """
    return _scan_with_decoder(
        workbooks_df,
        SheetDecoder(sheet, dict(header_names or {}), columns, footer_rows),
    )


def _scan_with_decoder(workbooks_df: DataFrame, decoder: SheetDecoder) -> SheetScan:
    records_df = pin(_decode_workbooks(workbooks_df, decoder))
    columns = decoder.columns
    status_df = pin(records_df.where(F.isnull("row_pos")))
    rows_df = records_df.where(F.isnotnull("row_pos"))
    partially_read_df = status_df.where("fault IS NOT NULL AND n_rows > 0").select(
        "workbook_id"
    )
    if not partially_read_df.isEmpty():
        rows_df = rows_df.join(
            broadcast_if_small(partially_read_df), "workbook_id", "left_anti"
        )
    metadata_columns = [f"`{name}`" for name in workbooks_df.drop("file_bytes").columns]
    cell_exprs = [
        f"get(cells, {index}) AS `{name}`" for index, name in enumerate(columns or ())
    ] or ["cells", "header"]
    return SheetScan(
        _to_file_metadata(status_df),
        rows_df.selectExpr(*metadata_columns, "row_pos", *cell_exprs),
    )


def scan_sheet_metadata(
    workbooks_df: DataFrame,
    sheet: str | None,
    header_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Return the sheet's ``header``, last non-empty row (``last_row``) and ``n_rows`` per workbook, emitting no data rows.

    If the sheet could not be read in full, ``fault`` is ``unreadable`` or ``no_sheet``, and ``detail`` gives the error
    and its location. Such a sheet is treated as empty.
    """
    return _to_file_metadata(
        _decode_workbooks(
            workbooks_df,
            SheetDecoder(sheet, dict(header_names or {}), verdicts_only=True),
        )
    )


def list_sheets(
    workbooks_df: DataFrame, header_names: Mapping[str, str] | None = None
) -> DataFrame:
    """List every ``sheet`` of each workbook with its 1-based ``sheet_pos``, ``header`` and size, emitting no data rows.

    ``n_rows`` and ``n_cells`` count non-empty rows and cells below the header, and ``n_columns`` is the last used column.
    A corrupt sheet has a ``fault``, is treated as empty and does not affect the others. A file with no sheets yields
    one such error row.
    """
    schema = StructType(
        [*workbooks_df.drop("file_bytes").schema, *from_arrow_schema(SHEET_EXTENT)]
    )
    return workbooks_df.mapInArrow(
        partial(measure_sheets, header_names=dict(header_names or {})), schema
    )


def _decode_workbooks(workbooks_df: DataFrame, decoder: SheetDecoder) -> DataFrame:
    schema = StructType(
        [*workbooks_df.drop("file_bytes").schema, *from_arrow_schema(RECORD)]
    )
    return workbooks_df.mapInArrow(decoder.decode, schema)


def _to_file_metadata(status_df: DataFrame) -> DataFrame:
    return status_df.drop("row_pos", "cells").withColumn(
        "n_rows", F.expr("if(fault IS NULL, n_rows, 0)")
    )


def repartition_for_decoding(workbooks_df: DataFrame) -> DataFrame:
    """Repartition stored workbooks to use every core. Input splits are sized by bytes, but workbooks are slow to decode."""
    target_partitions = estimate_parallelism(workbooks_df.sparkSession)
    return (
        workbooks_df
        if workbooks_df.rdd.getNumPartitions() >= target_partitions
        else workbooks_df.repartition(target_partitions, "workbook_id")
    )


def cell_at(position: Column) -> Column:
    """Return the cell at a 1-based column position, or null if the position is 0 or past the end of the row."""
    return F.get("cells", (position - 1).cast("int"))


def missing_headers(names: Sequence[str]) -> Column:
    """Return the names missing from the sheet's header, in the order given."""
    return F.array_except(F.lit(list(names)), "header")


def has_missing_headers(names: Sequence[str]) -> Column:
    """Return whether any of the names is missing from the sheet's header."""
    return F.size(missing_headers(names)) > 0


def read_sheet_cells(workbooks_df: DataFrame, sheet: str) -> DataFrame:
    """Return ``(workbook_id, row_pos, column_pos, header, value)`` for every non-empty cell below the header."""
    return _explode_cells(
        scan_sheets(workbooks_df.select("workbook_id", "file_bytes"), sheet).rows
    )


def read_typed_cells(
    workbooks_df: DataFrame, sheet: str, header_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Like :func:`read_sheet_cells`, but add each cell's stored ``kind``: ``text``, ``number``, ``date`` or ``boolean``.

    Also returns a row for each ``error`` cell, with its code, and each ``uncomputed`` formula, with its source.
    """
    decoder = SheetDecoder(sheet, dict(header_names or {}), tagged=True)
    cells_df = _explode_cells(
        _scan_with_decoder(
            workbooks_df.select("workbook_id", "file_bytes"), decoder
        ).rows
    )
    untagged_value = F.substr("value", F.instr("value", ":") + 1)
    return cells_df.withColumns(
        {"value": untagged_value, "kind": F.substring_index("value", ":", 1)}
    )


def _explode_cells(rows_df: DataFrame) -> DataFrame:
    cells_df = rows_df.selectExpr("*", "posexplode(cells) AS (index, value)").where(
        F.isnotnull("value")
    )
    return cells_df.selectExpr(
        "workbook_id",
        "row_pos",
        "index + 1 AS column_pos",
        "get(header, index) AS header",
        "value",
    )
