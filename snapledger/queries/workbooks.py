"""Queries that read, validate, ingest and compare downloaded workbooks, and onboard offices from their workbooks."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.model import MODIFIED
from snapledger.plans import column_types, ingest, onboarding, workbook_layouts
from snapledger.plans.office_report import build_office_pages
from snapledger.plans.take_over import take_over
from snapledger.session import new_work_dir
from snapledger.sources import schemas
from snapledger.sources.archive import compute_file_sizes
from snapledger.sources.ledger import ORIGIN_LEDGER, to_ledger_entries, cast_entries
from snapledger.sources.sheets import (
    read_sheet_cells,
    scan_sheet_metadata,
    repartition_for_decoding,
)
from snapledger.sources.store import Store
from snapledger.sources.tables import Tables
from snapledger.sources.workbook_tree import WorkbookTree

OFFICE_ENTRY = (
    "folder",
    "origin",
    "change_type",
    "run_date",
    "row_pos",
    "program_id",
    "status",
    "division",
    "program_name",
    "municipality",
    "change_summary",
)


def _load_workbook_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_for_decoding(Tables(spark, data_dir).workbooks())


def _load_workbook_files(
    spark: SparkSession, data_dir: str, table: str = "workbooks"
) -> DataFrame:
    """Unpack the workbook table into a directory tree and read it back the same way as downloaded files."""
    tree = WorkbookTree(spark, new_work_dir(spark, "workbooks"))
    tree.unpack(Tables(spark, data_dir).workbooks(table))
    return tree.read()


def workbook_scan(
    spark: SparkSession, data_dir: str, sheet: str = ingest.PROGRAM_SHEET
) -> DataFrame:
    """Read every cell of the given sheet in each workbook as text, with its row, column and header."""
    return read_sheet_cells(_load_workbook_files(spark, data_dir), sheet)


def workbook_schema_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each workbook's header against the programme columns."""
    return ingest.check_headers(_load_workbook_table(spark, data_dir))


def sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every workbook sheet with its size, content type and whether the jobs skip it because of its name."""
    return workbook_layouts.sheet_inventory(_load_workbook_table(spark, data_dir)).drop(
        "detail"
    )


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect columns added, removed or reordered between consecutive download dates in each folder."""
    return workbook_layouts.header_drift(_load_workbook_table(spark, data_dir))


def workbook_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of each column in every workbook's programme sheet, with cell counts per type."""
    return column_types.infer_column_types(
        column_types.extract_data_cells(_load_workbook_table(spark, data_dir))
    )


def stray_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate cells whose type differs from their column's dominant type, flagging whether they can still be parsed."""
    return column_types.find_type_mismatches(
        column_types.extract_data_cells(_load_workbook_table(spark, data_dir))
    )


def lookup_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the workbooks whose lookup sheet contains each (field, division) pair."""
    lookup_rows = ingest.extract_lookup_rows(_load_workbook_table(spark, data_dir))
    return lookup_rows.groupBy("field_detailed", "division").agg(
        F.count_distinct("workbook_id").alias("n_workbooks")
    )


def resolve_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the division column of each lookup sheet, omitting sheets without one."""
    workbooks = _load_workbook_table(spark, data_dir).select(
        "workbook_id", "file_bytes"
    )
    headers = scan_sheet_metadata(workbooks, ingest.LOOKUP_SHEET)
    resolved = headers.withColumn(
        "column_pos", ingest.division_column().cast("int")
    ).filter("column_pos > 0")
    return resolved.select(
        "workbook_id",
        "column_pos",
        F.element_at("header", F.col("column_pos")).alias("header"),
    )


def import_workbook_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each folder's workbooks into the two archive tables and list each file with its clean row count."""
    imported = Tables(spark, new_work_dir(spark, "import"))
    onboarding.import_archive(_load_workbook_table(spark, data_dir), imported)
    row_counts = compute_file_sizes(imported.of_all_offices("archive_rows"))
    return (
        imported.of_all_offices("archive_files")
        .drop("clean_rows")
        .join(row_counts, "file_id", "left")
        .select(
            "folder",
            "file_id",
            "file_name",
            "readable",
            F.array_join("absent_columns", ",").alias("absent_columns"),
            F.zeroifnull("clean_rows").alias("clean_rows"),
        )
    )


def ingest_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the workbook files into the typed snapshot table, quarantining invalid ones, and return the table."""
    store = Store.scratch(spark, "ingest")
    ingest.ingest_workbooks(_load_workbook_files(spark, data_dir), store)
    return store.read(ingest.WORKBOOK_ROWS)


def compare_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the two latest workbooks in each folder and return the change ledger."""
    lookup = Tables(spark, data_dir).lookup()
    store = Store.scratch(spark, "compare")
    ledger = ingest.compare_workbooks(
        _load_workbook_files(spark, data_dir), lookup, store
    )
    return cast_entries(ledger.read()).select(
        "folder",
        "program_id",
        "previous_date",
        "run_date",
        "change_type",
        "program_name",
        "credits",
        "division",
        "change_summary",
    )


def _run_import(
    spark: SparkSession,
    data_dir: str,
    job: Callable[[DataFrame, Tables, dict[str, str]], None],
) -> Tables:
    imported = Tables(spark, new_work_dir(spark, "import"))
    job(
        _load_workbook_files(spark, data_dir, "ledger_workbooks"),
        imported,
        Tables(spark, data_dir).header_names(),
    )
    return imported


def import_workbook_ledgers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each folder's three ledger workbooks into the ledger tables and return all rows."""
    entries = onboarding.read_imported_entries(
        _run_import(spark, data_dir, onboarding.import_ledgers)
    )
    data_columns = [field.name for field in onboarding.LEDGER_FORMAT.cells(MODIFIED)]
    return entries.select(
        "workbook_id",
        "row_pos",
        "folder",
        "change_type",
        "program_id",
        "run_date",
        *data_columns
    )


def import_legacy_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each folder's legacy workbooks into the legacy ledger table and return all rows."""
    legacy_rows = _run_import(
        spark, data_dir, onboarding.import_legacy_ledger
    ).of_all_offices("legacy_ledger")
    key_columns = [
        "workbook_id",
        "row_pos",
        "folder",
        "change_type",
        "version_key",
        "program_id",
        "run_date",
    ]
    return to_ledger_entries(legacy_rows, ORIGIN_LEDGER).select(
        *dict.fromkeys([*key_columns, *schemas.LEGACY_LEDGER.names])
    )


def incomplete_ledger_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the ledger workbooks and return each office's pages, omitting content that depends on missing columns."""
    imported = _run_import(spark, data_dir, onboarding.import_ledgers)
    return build_office_pages(
        onboarding.read_imported_entries(imported),
        onboarding.read_imported_files(imported),
    )


def take_over_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import each office's ledgers, backfill the downloads they do not cover yet, and return the stored entries."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "take-over")
    downloads, ledgers = (
        _load_workbook_files(spark, data_dir, name)
        for name in ("registry_workbooks", "ledger_workbooks")
    )
    return (
        take_over(downloads, ledgers, tables.lookup(), store, tables.header_names())
        .read()
        .select(*OFFICE_ENTRY)
    )
