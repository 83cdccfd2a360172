"""Import an installation's workbooks into the input tables.

Cell values stay as raw as the table schemas allow, so audits still see the data as downloaded. Each folder of workbooks
belongs to one office, identified in the tables by the ``folder`` column.

Imports are incremental: only new or replaced workbooks are parsed, and their rows overwrite the previous ones in a
single commit. The result matches a full import, except that rows from deleted workbooks are retained.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from snapledger.functions.changes import rename_fields
from snapledger.functions.dates import date_from_filename, parse_date_multi
from snapledger.functions.numbers import lenient_integer
from snapledger.model import (
    ADDED,
    CHANGE_TYPES,
    MODIFIED,
    NOTICE_ROWS,
    REMOVED,
    SHEET_COLUMNS,
)
from snapledger.operators.columns import union_by_name
from snapledger.operators.joins import broadcast_if_small
from snapledger.plans.ingest import (
    PROGRAM_SHEET,
    validate_downloads,
    extract_lookup_rows,
)
from snapledger.session import run_concurrently, pin
from snapledger.sources import schemas
from snapledger.sources.fingerprints import (
    filter_unprocessed_workbooks,
    with_fingerprint,
)
from snapledger.sources.ledger import ORIGIN_LEDGER, to_ledger_entries
from snapledger.sources.sheets import SheetScan, missing_headers, scan_sheets
from snapledger.sources.tables import IMPORTED_TABLES, Tables

# Ledger import outcomes for a workbook. One that fails to load is logged with its fault instead.
IMPORTED = "imported"
NOT_A_LEDGER = "not_a_ledger"
SUPERSEDED = "superseded"

# File name prefixes of the three ledgers.
_LEDGER_FILE_STEMS = {ADDED: "Nuevos", REMOVED: "Inactivos", MODIFIED: "Modificados"}


@dataclass(frozen=True)
class LedgerFormat:
    """A job's ledger workbook format, with the target table for each change type and the import log table."""

    name_ending: str
    sheet: str | None
    layouts: Mapping[str, StructType]
    tables: Mapping[str, str]
    log_table: str

    def change_type(self) -> Column:
        """Derive the change type from ``file_name``; null for non-ledger workbooks."""
        file_names = {
            kind: stem + self.name_ending for kind, stem in _LEDGER_FILE_STEMS.items()
        }
        return F.coalesce(
            *[
                F.when(F.col("file_name") == name, kind)
                for kind, name in file_names.items()
            ]
        )

    def cells(self, change_type: str) -> list[StructField]:
        """Return the fields expected in the sheet for this change type."""
        return [
            field
            for field in self.layouts[change_type]
            if field.name not in ("row_pos", "change_type")
        ]


_LEGACY_ENTRY_SCHEMA = StructType(
    [field for field in schemas.LEGACY_LEDGER if not field.name.startswith("credits_")]
)
LEDGER_FORMAT = LedgerFormat(
    "_posgrado.xlsx",
    None,
    schemas.LEDGER_FILES,
    {kind: f"ledger_{kind}" for kind in CHANGE_TYPES},
    "ledger_imports",
)
LEGACY_FORMAT = LedgerFormat(
    " posgrado.xlsx",
    "Sheet1",
    {
        ADDED: _LEGACY_ENTRY_SCHEMA,
        REMOVED: _LEGACY_ENTRY_SCHEMA,
        MODIFIED: schemas.LEGACY_LEDGER,
    },
    dict.fromkeys(CHANGE_TYPES, "legacy_ledger"),
    "legacy_imports",
)
_LISTING = IMPORTED_TABLES["archive_files"]
_ARCHIVED_ROWS = IMPORTED_TABLES["archive_rows"]


def _parse_cell(field: StructField) -> Column:
    text = F.col(field.name)
    return (
        text
        if field.dataType == StringType()
        else lenient_integer(text).try_cast(field.dataType).alias(field.name)
    )


def workbooks_to_archive(
    workbooks: DataFrame, header_names: Mapping[str, str] | None = None
) -> tuple[DataFrame, DataFrame]:
    """Convert downloaded workbooks with a ``fingerprint`` into a file listing and raw rows with ``folder`` and date.

    A workbook is unreadable if it cannot be opened, lacks the sheet or a required column, or has non-numeric credits.
    """
    dated = workbooks.withColumn("snapshot_date", date_from_filename("file_name"))
    scan = scan_sheets(dated, PROGRAM_SHEET, header_names, SHEET_COLUMNS, NOTICE_ROWS)
    files = pin(
        validate_downloads(scan)
        .withColumnRenamed("workbook_id", "file_id")
        .withColumns(
            {
                "readable": F.isnull("fault"),
                "absent_columns": F.when(F.isnull("fault"), F.col("absent_columns")),
                "footer_start": F.expr(
                    f"if(last_row > 1, greatest(2, last_row - {NOTICE_ROWS - 1}), NULL)"
                ),
            }
        )
    )
    # The archive requires two footer rows even if they are blank in the sheet. Their text is not needed.
    footer_positions = F.explode(F.sequence("footer_start", "last_row")).alias(
        "row_pos"
    )
    footer_rows = files.select("folder", "snapshot_date", "file_id", footer_positions)
    parsed_columns = [_parse_cell(schemas.ARCHIVE_ROWS[name]) for name in SHEET_COLUMNS]
    rows = scan.rows.select(
        "folder",
        "snapshot_date",
        F.col("workbook_id").alias("file_id"),
        "row_pos",
        *parsed_columns,
    )
    return files.select(*_LISTING.schema.names), union_by_name(rows, footer_rows)


def workbook_to_download(
    workbook: DataFrame, header_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Return the raw rows of a single downloaded workbook, with only the programme columns it contains."""
    files, rows = workbooks_to_archive(
        with_fingerprint(workbook.withColumn("folder", F.lit("")), header_names),
        header_names,
    )
    file = files.first()
    if not (file and file.readable):
        raise ValueError(
            f"The download is not a workbook with a usable sheet {PROGRAM_SHEET}."
        )
    return rows.drop("folder", "snapshot_date", "file_id", *file.absent_columns)


def import_archive(
    workbooks: DataFrame, tables: Tables, header_names: Mapping[str, str] | None = None
) -> None:
    """Incrementally load folders of downloaded workbooks into ``archive_files`` and ``archive_rows``.

    Rows are partitioned by file date, so replacing a download rewrites only that date's partition.
    """
    store = tables.imports
    files, rows = workbooks_to_archive(
        filter_unprocessed_workbooks(workbooks, header_names, store, _LISTING),
        header_names,
    )
    if store.has(_LISTING) and files.isEmpty():
        return
    tables.admit_import(
        [_LISTING.name, _ARCHIVED_ROWS.name], files.unionByName(store.read(_LISTING))
    )
    replaced_files = pin(store.read(_LISTING).join(files, "file_id", "left_semi"))
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: store.replace_rows(_ARCHIVED_ROWS, rows, replaced_files, "file_id"),
            lambda: store.replace_rows(_LISTING, files, replaced_files, "file_id"),
        )


def import_lookup(
    workbook: DataFrame, tables: Tables, header_names: Mapping[str, str] | None = None
) -> None:
    """Create ``field_divisions`` from the lookup sheet of one workbook."""
    lookup_rows = pin(extract_lookup_rows(workbook, header_names))
    if lookup_rows.isEmpty():
        raise ValueError(
            "The workbook has no lookup sheet with a field column and a division column."
        )
    tables.create("field_divisions", lookup_rows.to(schemas.FIELD_DIVISIONS))


def _scan_ledger_sheets(
    workbooks: DataFrame,
    ledger_format: LedgerFormat,
    header_names: Mapping[str, str] | None,
) -> SheetScan:
    """Parse workbooks with a ``change_type`` into typed rows. Modification-only columns are null for other types."""
    fields = ledger_format.cells(MODIFIED)
    common_fields = ledger_format.cells(ADDED)
    scan = scan_sheets(
        workbooks, ledger_format.sheet, header_names, [field.name for field in fields]
    )
    rows = scan.rows
    is_modified = F.col("change_type") == MODIFIED
    if header_names and "change_summary" in rows.columns:
        rows = rows.withColumn(
            "change_summary", rename_fields("change_summary", header_names)
        )
    parsed_columns = {
        field.name: (
            _parse_cell(field)
            if field in common_fields
            else F.when(is_modified, _parse_cell(field))
        )
        for field in fields
    }
    return SheetScan(scan.files, rows.withColumns(parsed_columns))


def _with_change_type(workbooks: DataFrame, ledger_format: LedgerFormat) -> DataFrame:
    """Add ``change_type`` from the file name. Clear the bytes of non-ledger workbooks, as they are only logged."""
    change_type = ledger_format.change_type()
    content = F.when(change_type.isNotNull(), F.col("file_bytes")).otherwise(F.lit(b""))
    return workbooks.drop("arrived_at").withColumns(
        {"change_type": change_type, "file_bytes": content}
    )


def _build_import_log(scan: SheetScan, ledger_format: LedgerFormat) -> DataFrame:
    """Build import log rows for the scanned workbooks, without resolving duplicate file names."""
    last_runs = scan.rows.groupBy("workbook_id").agg(
        F.max(parse_date_multi("obtained_on")).alias("last_run_date")
    )
    absent_columns = F.coalesce(
        *[
            F.when(
                F.col("change_type") == kind,
                missing_headers([field.name for field in ledger_format.cells(kind)]),
            )
            for kind in CHANGE_TYPES
        ]
    )
    is_ledger = F.isnotnull("change_type")
    return (
        scan.files.join(last_runs, "workbook_id", "left")
        .withColumns(
            {
                "outcome": F.when(
                    is_ledger, F.coalesce("fault", F.lit(IMPORTED))
                ).otherwise(NOT_A_LEDGER),
                "detail": F.when(is_ledger, F.col("detail")),
                "headers": F.array_distinct(F.array_compact("header")),
                "absent_columns": absent_columns,
            }
        )
        .select(*schemas.IMPORT_LOG.names)
    )


def _mark_superseded_duplicates(import_log: DataFrame) -> DataFrame:
    """Mark all but the highest-id ledger per folder and file name as superseded, even if that one is unreadable."""
    max_ids = import_log.groupBy("folder", "file_name").agg(
        F.max("workbook_id").alias("winner")
    )
    is_superseded = F.isnotnull("change_type") & (
        F.col("workbook_id") != F.col("winner")
    )
    return (
        import_log.join(max_ids, ["folder", "file_name"])
        .withColumn(
            "outcome", F.when(is_superseded, SUPERSEDED).otherwise(F.col("outcome"))
        )
        .withColumn(
            "absent_columns",
            F.when(F.col("outcome") == IMPORTED, F.col("absent_columns")),
        )
        .select(*schemas.IMPORT_LOG.names)
    )


def _import_ledger_workbooks(
    workbooks: DataFrame,
    ledger_format: LedgerFormat,
    tables: Tables,
    header_names: Mapping[str, str] | None,
) -> None:
    store = tables.imports
    log_table = IMPORTED_TABLES[ledger_format.log_table]
    unprocessed = filter_unprocessed_workbooks(
        workbooks, header_names, store, log_table
    )
    scan = _scan_ledger_sheets(
        _with_change_type(unprocessed, ledger_format), ledger_format, header_names
    )
    if store.has(log_table) and scan.files.isEmpty():
        return
    unchanged = store.read(log_table).join(scan.files, "workbook_id", "left_anti")
    import_log = pin(
        _mark_superseded_duplicates(
            unchanged.unionByName(_build_import_log(scan, ledger_format))
        )
    )
    table_names = sorted(set(ledger_format.tables.values()))
    imported_files = import_log.filter(F.col("outcome") == IMPORTED)
    tables.admit_import([*table_names, ledger_format.log_table], imported_files)

    stale_files = pin(
        read_imported_files(tables, ledger_format).join(
            imported_files, "fingerprint", "left_anti"
        )
    )
    superseded_ids = broadcast_if_small(
        import_log.filter(F.col("outcome") == SUPERSEDED).select("workbook_id")
    )
    rows = scan.rows.join(superseded_ids, "workbook_id", "left_anti")

    def write_table(name: str) -> None:
        belongs_to_table = F.col("change_type").isin(
            [kind for kind, table in ledger_format.tables.items() if table == name]
        )
        dataset = IMPORTED_TABLES[name]
        store.replace_rows(
            dataset,
            rows.filter(belongs_to_table).to(dataset.schema),
            stale_files.filter(belongs_to_table),
            "workbook_id",
        )

    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: store.replace(log_table, import_log),
            *[partial(write_table, name) for name in table_names],
        )


def import_ledgers(
    workbooks: DataFrame, tables: Tables, header_names: Mapping[str, str] | None = None
) -> None:
    """Incrementally load each folder's three workbooks into the ledger tables, also renaming fields in summaries.

    ``ledger_imports`` records each file's missing columns, or the reason it was not imported.
    """
    _import_ledger_workbooks(workbooks, LEDGER_FORMAT, tables, header_names)


def import_legacy_ledger(
    workbooks: DataFrame, tables: Tables, header_names: Mapping[str, str] | None = None
) -> None:
    """Incrementally load the legacy job's workbooks into ``legacy_ledger``, logging each in ``legacy_imports``."""
    _import_ledger_workbooks(workbooks, LEGACY_FORMAT, tables, header_names)


def import_ledger(
    workbook: DataFrame,
    change_type: str,
    tables: Tables,
    header_names: Mapping[str, str] | None = None,
) -> None:
    """Create the ledger for one change type from the first sheet of a single workbook, regardless of file name."""
    labelled = workbook.select(
        "workbook_id", F.lit(change_type).alias("change_type"), "file_bytes"
    )
    scan = _scan_ledger_sheets(labelled, LEDGER_FORMAT, header_names)
    file = scan.files.filter(F.isnull("fault")).first()
    if not file:
        raise ValueError(f"The {change_type} ledger is not a workbook that opens.")
    present_columns = [
        field.name
        for field in LEDGER_FORMAT.cells(change_type)
        if field.name in file.header
    ]
    tables.create(
        f"ledger_{change_type}", scan.rows.select("row_pos", *present_columns)
    )


def read_imported_files(
    tables: Tables, ledger_format: LedgerFormat = LEDGER_FORMAT
) -> DataFrame:
    """Read the import log rows for successfully imported ledger workbooks."""
    return tables.of_all_offices(ledger_format.log_table).filter(
        F.col("outcome") == IMPORTED
    )


def read_imported_entries(tables: Tables) -> DataFrame:
    """Read the imported ledger entries for all offices, with ``folder`` and ``workbook_id``."""
    ledgers = [
        tables.of_all_offices(f"ledger_{kind}").withColumn("change_type", F.lit(kind))
        for kind in CHANGE_TYPES
    ]
    return to_ledger_entries(union_by_name(*ledgers), ORIGIN_LEDGER)
