"""Individual steps from raw rows to detected changes, for debugging why a programme was or was not reported.

Comparison steps use the two latest snapshots.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.functions import changes
from snapledger.model import MODIFIED, PROGRAM_COLUMNS, SHEET_COLUMNS, TRACKED_COLUMNS
from snapledger.operators import alignment, columns, diff, footers, ranking
from snapledger.operators.membership import SnapshotMembership
from snapledger.plans import pages
from snapledger.sources import archive as archives
from snapledger.sources import cleaning
from snapledger.sources.tables import Tables

_KEY = diff.PROGRAMS.key
_WATCHED_DIFF_SPEC = diff.DiffSpec(_KEY, TRACKED_COLUMNS)


def _sides(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    archive = Tables(spark, data_dir).archive()
    return archive.sides(archive.latest_pair())


def _get_latest_membership(spark: SparkSession, data_dir: str) -> SnapshotMembership:
    archive = Tables(spark, data_dir).archive()
    return SnapshotMembership(archive.both_sides(archive.latest_pair()), _KEY)


def _get_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    archive = Tables(spark, data_dir).archive()
    run = archive.latest_pair()
    return diff.filter_changed_rows(
        archive.aligned([run] if run else [], alignment.first_row(TRACKED_COLUMNS)),
        TRACKED_COLUMNS,
    )


def _get_latest_modifications(spark: SparkSession, data_dir: str) -> DataFrame:
    return _get_latest_changes(spark, data_dir).filter(F.col("change_type") == MODIFIED)


def drop_footer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the two footer rows from each archived file."""
    return footers.drop_footer(Tables(spark, data_dir).archive_rows()).select(
        "file_id", "row_pos", "program_code"
    )


def select_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the programme columns from the latest download. All of them are required."""
    return columns.select_required(
        Tables(spark, data_dir).download(), ["row_pos", *SHEET_COLUMNS]
    )


def clean_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return archived rows that have a numeric programme code, with the key parsed from it."""
    rows = cleaning.clean_key(Tables(spark, data_dir).archive_rows())
    return rows.select("file_id", "row_pos", "program_code", "program_id")


def keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate each snapshot, keeping the first row per programme."""
    archive = Tables(spark, data_dir).archive()
    rows = ranking.keep_first(
        archive.clean_rows(archive.snapshots()),
        ["program_id", "snapshot_date"],
        ["row_pos"],
    )
    return rows.select("snapshot_date", "program_id", "row_pos", *TRACKED_COLUMNS)


def version_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the legacy version key for every snapshot row."""
    archive = Tables(spark, data_dir).archive()
    key_expr = changes.version_key("program_id", "credits").alias("version_key")
    return archive.clean_rows(archive.snapshots()).select(
        "snapshot_date", "row_pos", key_expr
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct (field, division) pairs of the programmes in all snapshots."""
    tables = Tables(spark, data_dir)
    archive = tables.archive()
    fields = archive.clean_rows(archive.snapshots()).select("field_detailed").distinct()
    return (
        tables.lookup()
        .with_every_division(fields)
        .select("field_detailed", "division")
        .distinct()
    )


def latest_snapshot_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date and raw row count of the latest readable file."""
    return pages.latest_snapshot_size(Tables(spark, data_dir).archive())


def key_except(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys present in only one snapshot, flagging those in the current one."""
    return _get_latest_membership(spark, data_dir).key_except()


def key_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return keys present in both snapshots."""
    return _get_latest_membership(spark, data_dir).key_intersect()


def added_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all current rows whose key is not in the previous snapshot."""
    return (
        _get_latest_membership(spark, data_dir)
        .added_rows()
        .select("row_pos", *PROGRAM_COLUMNS)
    )


def removed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all previous rows whose key is not in the current snapshot, with their last known values."""
    return (
        _get_latest_membership(spark, data_dir)
        .removed_rows()
        .select("row_pos", *PROGRAM_COLUMNS)
    )


def surviving_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all rows from either snapshot whose key is present in both."""
    rows = _get_latest_membership(spark, data_dir).surviving_rows()
    return rows.selectExpr(
        "if(is_current, 'current', 'previous') AS side",
        "row_pos",
        *_KEY,
        *TRACKED_COLUMNS,
    )


def align_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compared row positions and per-snapshot row counts for each programme in both snapshots."""
    aligned = alignment.align_snapshots(*_sides(spark, data_dir), _KEY, columns=())
    return aligned.filter(diff.on_both_sides()).selectExpr(
        *_KEY,
        "current.row_pos",
        "current.copies",
        "previous.row_pos AS row_pos_prev",
        "previous.copies AS copies_prev",
    )


def changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return modified programmes with the names of the tracked columns that changed."""
    modified = _get_latest_modifications(spark, data_dir)
    return modified.select(
        *_KEY,
        changes.RowComparison(modified)
        .changed_names(TRACKED_COLUMNS)
        .alias("changed_columns"),
    )


def describe_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change summary for each modified programme."""
    modified = _get_latest_modifications(spark, data_dir)
    return modified.select(
        *_KEY,
        changes.RowComparison(modified)
        .describe_changes(TRACKED_COLUMNS)
        .alias("change_summary"),
    )


def before_after_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current and previous values of the tracked columns for each modified programme."""
    flattened = diff.flatten_changes(
        _get_latest_modifications(spark, data_dir), TRACKED_COLUMNS
    )
    return flattened.select(
        *_KEY, *TRACKED_COLUMNS, *[f"{name}_prev" for name in TRACKED_COLUMNS]
    )


def status_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the programme's status after each change."""
    return _get_latest_changes(spark, data_dir).select(
        *_KEY, "change_type", changes.status_flag("change_type").alias("status")
    )


def stamp_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each change with its run date and previous snapshot date."""
    archive = Tables(spark, data_dir).archive()
    run = archive.latest_pair()
    dated_changes = archives.add_run_dates(
        archive.diff(run, _WATCHED_DIFF_SPEC).changes, run
    )
    return dated_changes.select(*_KEY, "change_type", "run_date", "previous_date")
