"""Ingest downloaded workbooks as typed snapshots and compare each folder's latest two snapshots offline."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from snapledger.functions.dates import (
    date_from_filename,
    parse_date_multi,
    suffix_from_filename,
)
from snapledger.functions.numbers import int_or_zero, lenient_integer, money
from snapledger.model import (
    NOTICE_ROWS,
    PROGRAM_TYPES,
    REQUIRED_SHEET_COLUMNS,
    SHEET_COLUMNS,
)
from snapledger.operators.alignment import align_sides, filter_candidate_rows
from snapledger.operators.columns import resolve_column
from snapledger.operators.diff import (
    PROGRAMS,
    flatten_changes,
    filter_changed_rows,
    resolve_duplicates,
)
from snapledger.operators.joins import broadcast_if_small
from snapledger.operators.ranking import keep_last, top_n_per_group
from snapledger.plans.digest import DIGEST, preview_rows
from snapledger.plans.divisions import write_division_report
from snapledger.session import run_concurrently, pin
from snapledger.sources.fingerprints import (
    filter_unprocessed_workbooks,
    with_fingerprint,
)
from snapledger.sources.ledger import Ledger, run_entries
from snapledger.sources.lookup import DivisionLookup
from snapledger.sources.schemas import DATE, LONG, TEXT, TIMESTAMP, build_schema
from snapledger.sources.sheets import (
    SheetScan,
    cell_at,
    has_missing_headers,
    missing_headers,
    scan_sheets,
    scan_sheet_metadata,
)
from snapledger.sources.store import Dataset, Store

PROGRAM_SHEET = "Programas"
LOOKUP_SHEET = "Hoja3"
LOADED = "loaded"
OFFLINE_PREVIEW_ROWS = 5

WORKBOOK_ROWS = Dataset(
    "workbook_rows",
    build_schema(
        {"workbook_id": LONG, "row_pos": LONG, "folder": TEXT, "snapshot_date": DATE},
        PROGRAM_TYPES,
    ),
    ("snapshot_date",),
)
LOAD_LOG = Dataset(
    "load_log",
    build_schema(
        workbook_id=LONG,
        folder=TEXT,
        file_name=TEXT,
        snapshot_date=DATE,
        outcome=TEXT,
        detail=TEXT,
        absent_columns=ArrayType(TEXT),
        arrived_at=TIMESTAMP,
        n_bytes=LONG,
        fingerprint=LONG,
    ),
)


def check_headers(
    workbooks: DataFrame, header_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Validate each workbook's header. Monitoring accepts ``partial``; the legacy job requires ``complete``."""
    sheets = scan_sheet_metadata(
        workbooks.select("workbook_id", "file_bytes"), PROGRAM_SHEET, header_names
    )
    is_readable = F.isnull("fault")
    header_status = (
        F.when(~is_readable, F.col("fault"))
        .when(has_missing_headers(REQUIRED_SHEET_COLUMNS), "missing_required")
        .when(has_missing_headers(SHEET_COLUMNS), "partial")
        .otherwise("complete")
    )
    return sheets.select(
        "workbook_id",
        header_status.alias("verdict"),
        F.when(is_readable, F.array_join(missing_headers(SHEET_COLUMNS), ",")).alias(
            "missing_columns"
        ),
        F.when(
            is_readable,
            F.size(F.filter("header", lambda name: ~name.isin(*SHEET_COLUMNS))),
        ).alias("n_extra"),
    )


def division_column() -> Column:
    """Return the position of a lookup sheet's division column, matched by keyword because headers vary by team."""
    return resolve_column(F.col("header"), "DIVIS")


def extract_lookup_rows(
    workbooks: DataFrame, header_names: Mapping[str, str] | None = None
) -> DataFrame:
    """Extract ``(workbook_id, row_pos, field_detailed, division)`` from each lookup sheet with both lookup columns."""
    field_pos = F.array_position("header", "field_detailed")
    division_pos = division_column()
    rows = scan_sheets(
        workbooks.select("workbook_id", "file_bytes"), LOOKUP_SHEET, header_names
    ).rows
    lookup_rows = rows.filter((field_pos > 0) & (division_pos > 0)).select(
        "workbook_id",
        "row_pos",
        cell_at(field_pos).alias("field_detailed"),
        cell_at(division_pos).alias("division"),
    )
    return lookup_rows.dropna(how="all", subset=["field_detailed", "division"])


class WorkbookLoad:
    """A batch of workbooks, parsed once. The input must have a ``fingerprint`` column.

    ``log`` has one row per workbook, with ``outcome`` set to ``loaded`` or the rejection reason.
    ``rows`` has the typed programme rows from the loaded workbooks.
    """

    def __init__(
        self, workbooks: DataFrame, header_names: Mapping[str, str] | None = None
    ):
        file_metadata = {
            "snapshot_date": date_from_filename("file_name"),
            "n_bytes": F.length("file_bytes").cast("bigint"),
        }
        scan = scan_sheets(
            workbooks.withColumns(file_metadata),
            PROGRAM_SHEET,
            header_names,
            SHEET_COLUMNS,
            NOTICE_ROWS,
        )
        outcome = F.when(F.isnull("snapshot_date"), "undated").otherwise(
            F.coalesce("fault", F.lit(LOADED))
        )
        validated = pin(validate_downloads(scan).withColumn("outcome", outcome))
        self.log = validated.select(*LOAD_LOG.schema.names)

        rejected_ids = broadcast_if_small(
            validated.filter(f"outcome <> '{LOADED}' AND n_rows > 0").select(
                "workbook_id"
            )
        )
        typed_rows = scan.rows.join(
            rejected_ids, "workbook_id", "left_anti"
        ).withColumns(
            {
                "program_id": lenient_integer("program_code"),
                "institution_id": lenient_integer("institution_id"),
                "credits": int_or_zero("credits"),
                "duration_periods": lenient_integer("duration_periods").try_cast("int"),
                "tuition": money("tuition"),
                "registered_on": parse_date_multi("registered_on"),
            }
        )
        self.rows = typed_rows.filter(F.isnotnull("program_id")).to(
            WORKBOOK_ROWS.schema
        )


def validate_downloads(scan: SheetScan) -> DataFrame:
    """Validate scanned programme sheets and return each file with its ``absent_columns`` and ``clean_rows`` count.

    Validation may also set ``fault`` to ``missing_required``, or ``bad_credits`` if a programme has non-numeric credits.
    """
    programs = scan.rows.filter(F.isnotnull(lenient_integer("program_code")))
    workbook_stats = programs.groupBy("workbook_id").agg(
        F.count("*").alias("clean_rows"),
        F.bool_or(F.isnull(int_or_zero("credits"))).alias("has_bad_credits"),
    )
    error_code = (
        F.when(F.isnotnull("fault"), F.col("fault"))
        .when(has_missing_headers(REQUIRED_SHEET_COLUMNS), "missing_required")
        .when(F.col("has_bad_credits"), "bad_credits")
    )
    return scan.files.join(workbook_stats, "workbook_id", "left").withColumns(
        {
            "fault": error_code,
            "absent_columns": missing_headers(SHEET_COLUMNS),
            "clean_rows": F.zeroifnull("clean_rows"),
        }
    )


def ingest_workbooks(
    workbooks: DataFrame, store: Store, header_names: Mapping[str, str] | None = None
) -> None:
    """Incrementally load workbooks into the typed snapshot table and record each outcome in the load log.

    Only new and replaced workbooks are parsed. A replaced workbook's rows are deleted even if its replacement is rejected.
    """
    load = WorkbookLoad(
        filter_unprocessed_workbooks(workbooks, header_names, store, LOAD_LOG),
        header_names,
    )
    if store.has(LOAD_LOG) and load.log.isEmpty():
        return
    replaced = pin(store.read(LOAD_LOG).join(load.log, "workbook_id", "left_semi"))
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: store.replace_rows(
                WORKBOOK_ROWS, load.rows, replaced, "workbook_id"
            ),
            lambda: store.replace_rows(LOAD_LOG, load.log, replaced, "workbook_id"),
        )


def _latest_pairs(load_log: DataFrame) -> DataFrame:
    """Return one workbook for each of a folder's latest two dates, plus the columns missing from either.

    Folders with fewer than two dates are excluded.
    """
    loaded = load_log.filter(F.col("outcome") == LOADED)
    deduplicated = keep_last(
        loaded,
        ["folder", "snapshot_date"],
        [suffix_from_filename("file_name"), "workbook_id"],
    )
    return (
        top_n_per_group(deduplicated, ["folder"], [F.desc("snapshot_date")], 2)
        .groupBy("folder")
        .agg(
            F.max("snapshot_date").alias("run_date"),
            F.min("snapshot_date").alias("previous_date"),
            F.collect_list("workbook_id").alias("workbook_ids"),
            F.sort_array(F.flatten(F.collect_list("absent_columns"))).alias(
                "absent_columns"
            ),
        )
        .filter("previous_date < run_date")
    )


def compute_latest_changes(load: WorkbookLoad) -> DataFrame:
    """Return one typed row per folder and programme that changed between the folder's latest two dates."""
    paired_workbooks = (
        _latest_pairs(load.log)
        .withColumn("workbook_id", F.explode("workbook_ids"))
        .drop("workbook_ids", "folder")
    )
    return compute_changes_per_folder(load.rows.join(paired_workbooks, "workbook_id"))


def compute_changes_per_folder(rows: DataFrame) -> DataFrame:
    """Compute changes for multiple runs and folders at once.

    The input must contain each clean row once per run it belongs to, with its own ``folder`` and ``snapshot_date`` and
    the run's ``run_date``, ``previous_date`` and ``absent_columns``.
    """
    # The last two columns are determined by the run; they are in the key only to pass them through.
    key = ["program_id", "folder", "run_date", "previous_date", "absent_columns"]
    is_current = F.col("snapshot_date") == F.col("run_date")
    aligned = align_sides(
        filter_candidate_rows(rows, is_current, key, PROGRAMS.watched),
        is_current,
        key,
        PROGRAMS.columns,
    )
    return flatten_changes(
        resolve_duplicates(filter_changed_rows(aligned, PROGRAMS.watched), last=True),
        PROGRAMS.watched,
    )


def compare_workbooks(
    workbooks: DataFrame,
    lookup: DivisionLookup,
    store: Store,
    header_names: Mapping[str, str] | None = None,
) -> Ledger:
    """Diff every folder's latest two snapshots, upsert the changes into a folder-scoped ledger and write reports.

    Each comparison is a new batch, so its entries overwrite earlier entries for the same change.
    """
    batch_seq = store.progress("compare_workbooks") + 1
    load = WorkbookLoad(with_fingerprint(workbooks, header_names), header_names)
    changes = lookup.with_last_division(compute_latest_changes(load))
    entries = pin(
        run_entries(changes).withColumn("batch_seq", F.lit(batch_seq).cast("bigint"))
    )
    ledger = Ledger(store, scope=["folder"])
    digest = preview_rows(entries, ["folder", "row_pos"], OFFLINE_PREVIEW_ROWS)
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: ledger.upsert(entries),
            lambda: store.replace(DIGEST, digest),
        )
        write_division_report(ledger.read(), store)
        store.record_progress("compare_workbooks", batch_seq)
    return ledger
