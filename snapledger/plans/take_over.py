"""Migrate the monitoring of many offices from their workbooks, processing all folders in one plan.

Each office's ledgers are imported, and downloads dated after their last run are compared as in a backfill of that
office's archive. To scale to many offices, run schedules are a DataFrame; a window holds one office's row per date.

Every entry has a *source*: a ledger workbook or a run. The store keeps a fingerprint of each source's inputs.
Each load deletes the entries of changed sources and computes the missing ones, so its cost is proportional to what
has changed. Retained entries keep their previously assigned divisions.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.dates import suffix_from_filename
from snapledger.operators.columns import union_by_name
from snapledger.operators.diff import change_type_counts
from snapledger.operators.joins import broadcast_if_small, local_frame
from snapledger.operators.ranking import keep_last
from snapledger.plans import onboarding
from snapledger.plans.ingest import compute_changes_per_folder
from snapledger.session import run_concurrently, pin
from snapledger.sources.archive import (
    BASELINE,
    ERROR,
    MAX_GROWTH_RATIO,
    OK,
    OVERSIZED,
    UNREADABLE_PREVIOUS,
)
from snapledger.sources.cleaning import clean_programs
from snapledger.sources.ledger import ORIGIN_LEDGER, ORIGIN_RUN, Ledger, run_entries
from snapledger.sources.lookup import DivisionLookup
from snapledger.sources.schemas import DATE, LONG, TEXT, build_schema
from snapledger.sources.store import Dataset, Store
from snapledger.sources.tables import IMPORTED_TABLES, Tables

_COUNT_COLUMN_TYPES = dict.fromkeys(["n_added", "n_removed", "n_modified"], LONG)
OFFICE_RUNS = Dataset(
    "office_runs",
    build_schema(
        {
            "folder": TEXT,
            "run_date": DATE,
            "previous_date": DATE,
            "outcome": TEXT,
            "n_rows": LONG,
        },
        _COUNT_COLUMN_TYPES,
    ),
)
_ENTRY_SOURCES = Dataset("entry_sources", build_schema(source=TEXT, inputs=LONG))


@dataclass(frozen=True)
class RowLimits:
    """Maximum number of clean rows per download. A larger download is treated as unfiltered and blocks its runs."""

    common: int | None = None
    """Limit for offices not in ``by_office``. If None, each office's limit derives from its first readable download."""
    by_office: Mapping[str, int] = field(default_factory=dict)


DEFAULT_ROW_LIMITS = RowLimits()


def office_tables(store: Store, office: str | None = None) -> Tables:
    """Return the tables that :func:`take_over` has imported into a store."""
    return Tables(store.spark, store.folder.path("tables"), office)


def take_over(
    downloads: DataFrame,
    ledger_workbooks: DataFrame,
    lookup: DivisionLookup,
    store: Store,
    header_names: Mapping[str, str] | None = None,
    limits: RowLimits = DEFAULT_ROW_LIMITS,
) -> Ledger:
    """Sync the store with both sets of workbooks and return its ledger, scoped by ``folder``.

    Handles initial and incremental loads, detecting new and replaced files automatically. The imported tables are
    available from :func:`office_tables`, and each pending run's outcome and counts are written to ``office_runs``.
    An office with an unreadable ledger gets no runs, because the last date that ledger covers is unknown. An
    interrupted load is completed by the next one, and a load that finds no changes writes nothing.
    """
    tables = office_tables(store)
    ledger = Ledger(store, scope=["folder"])
    with tables.imports.transaction():
        run_concurrently(
            store.spark,
            lambda: onboarding.import_archive(downloads, tables, header_names),
            lambda: onboarding.import_ledgers(ledger_workbooks, tables, header_names),
            lambda: onboarding.import_legacy_ledger(
                ledger_workbooks, tables, header_names
            ),
        )
    import_log = tables.of_all_offices(onboarding.LEDGER_FORMAT.log_table)
    runs = pin(
        _pending(
            _build_run_schedules(tables.of_all_offices("archive_files"), limits),
            import_log,
        )
    )
    current_sources = _source_fingerprints(runs, onboarding.read_imported_files(tables))
    stored_sources = store.read(_ENTRY_SOURCES)
    source_diff = current_sources.subtract(stored_sources).union(
        stored_sources.subtract(current_sources)
    )
    changed = broadcast_if_small(
        source_diff.select(F.col("source").alias("changed")).distinct()
    )
    if store.has(_ENTRY_SOURCES) and changed.isEmpty():
        return ledger

    is_changed_run, is_changed_entry = (
        source == F.col("changed") for source in (_run_source(), _entry_source())
    )
    changed_runs = runs.join(changed, is_changed_run, "left_semi")
    unchanged_runs = store.read(OFFICE_RUNS).join(changed, is_changed_run, "left_anti")
    entries = pin(
        run_entries(
            lookup.with_last_division(
                compute_changes_per_folder(_read_comparison_rows(changed_runs, tables))
            )
        )
    )
    imported = (
        onboarding.read_imported_entries(tables)
        .drop("workbook_id")
        .join(changed, is_changed_entry, "left_semi")
    )
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: ledger.exchange(
                changed, is_changed_entry, union_by_name(imported, entries)
            ),
            lambda: store.replace(
                OFFICE_RUNS,
                unchanged_runs.unionByName(_with_change_counts(changed_runs, entries)),
            ),
            lambda: store.replace(_ENTRY_SOURCES, current_sources),
        )
    return ledger


def _build_run_schedules(files: DataFrame, limits: RowLimits) -> DataFrame:
    """Build one run per folder and date, with its ``outcome`` and its ``current`` and ``previous`` file."""
    office_limits = local_frame(
        files.sparkSession,
        limits.by_office.items(),
        "folder string, stated_limit bigint",
    )
    dated_files = files.filter(F.isnotnull("snapshot_date"))
    latest_files = keep_last(
        dated_files,
        ["folder", "snapshot_date"],
        [suffix_from_filename("file_name"), "file_id"],
    )
    with_counts = latest_files.join(office_limits, "folder", "left").withColumn(
        "n_rows", F.when(F.col("readable"), F.col("clean_rows"))
    )
    window = Window.partitionBy("folder").orderBy("snapshot_date")
    file_info = F.struct(
        "file_id",
        "fingerprint",
        "snapshot_date",
        "readable",
        "absent_columns",
        "n_rows",
        "footer_start",
    )
    paired = with_counts.withColumns(
        {
            "current": file_info,
            "previous": F.lag(file_info).over(window),
            "yardstick": F.first("n_rows", ignorenulls=True).over(window),
        }
    )
    derived_limit = F.expr(
        f"yardstick * {MAX_GROWTH_RATIO.numerator} div {MAX_GROWTH_RATIO.denominator}"
    )
    limit = F.coalesce("stated_limit", F.lit(limits.common), derived_limit)
    outcome = (
        F.when(~F.col("readable"), ERROR)
        .when(F.isnull("previous"), BASELINE)
        .when(~F.col("previous.readable"), UNREADABLE_PREVIOUS)
        .when(F.greatest("n_rows", "previous.n_rows") > limit, OVERSIZED)
        .otherwise(OK)
    )
    return paired.select(
        "folder",
        F.col("snapshot_date").alias("run_date"),
        F.col("previous.snapshot_date").alias("previous_date"),
        outcome.alias("outcome"),
        "n_rows",
        "current",
        "previous",
    )


def _pending(runs: DataFrame, import_log: DataFrame) -> DataFrame:
    """Return the runs after the last date in each office's ledgers, excluding offices with an unreadable ledger."""
    ledgers = import_log.filter(
        ~F.col("outcome").isin(onboarding.NOT_A_LEDGER, onboarding.SUPERSEDED)
    )
    coverage = ledgers.groupBy("folder").agg(
        F.max("last_run_date").alias("covered_until"),
        F.bool_or(F.col("outcome") != onboarding.IMPORTED).alias("is_unknown"),
    )
    is_pending = (
        "is_unknown IS NOT TRUE AND (covered_until IS NULL OR run_date > covered_until)"
    )
    return (
        runs.join(coverage, "folder", "left").filter(is_pending).select(*runs.columns)
    )


def _source_fingerprints(runs: DataFrame, ledger_files: DataFrame) -> DataFrame:
    input_hash = F.xxhash64("current.fingerprint", "previous.fingerprint", "outcome")
    run_fingerprints = runs.select(
        _run_source().alias("source"), input_hash.alias("inputs")
    )
    return run_fingerprints.union(ledger_files.select(_ledger_source(), "fingerprint"))


def _run_source() -> Column:
    return F.concat_ws(" ", F.lit(ORIGIN_RUN), "run_date", "folder")


def _ledger_source() -> Column:
    return F.concat_ws(" ", F.lit(ORIGIN_LEDGER), "change_type", "folder")


def _entry_source() -> Column:
    """Return an entry's source key. Other origins, such as merged corrections, get null and are never deleted."""
    origin = F.col("origin")
    return F.when(origin == ORIGIN_RUN, _run_source()).when(
        origin == ORIGIN_LEDGER, _ledger_source()
    )


def _read_comparison_rows(runs: DataFrame, tables: Tables) -> DataFrame:
    """Read the clean rows of each OK run's current and previous file, scanning only the required dates."""
    run_files = runs.filter(F.col("outcome") == OK).selectExpr(
        "run_date",
        "previous_date",
        "array_union(current.absent_columns, previous.absent_columns) AS absent_columns",
        "explode(array(current, previous)) AS file",
    )
    dates = [
        date for (date,) in run_files.select("file.snapshot_date").distinct().collect()
    ]
    rows = tables.imports.read(IMPORTED_TABLES["archive_rows"], dates)
    files = broadcast_if_small(
        run_files.select("*", "file.file_id", "file.footer_start").drop("file")
    )
    return clean_programs(rows.join(files, "file_id").filter("row_pos < footer_start"))


def _with_change_counts(runs: DataFrame, entries: DataFrame) -> DataFrame:
    counts = entries.groupBy("folder", "run_date").agg(
        *change_type_counts(F.col("copies"))
    )
    return (
        runs.join(counts, ["folder", "run_date"], "left")
        .fillna(0, list(_COUNT_COLUMN_TYPES))
        .to(OFFICE_RUNS.schema)
    )
