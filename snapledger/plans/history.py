"""Programme history across the archive: field changes, versions, absences and net changes.

Each snapshot is deduplicated to the first row per programme. Window partitions by programme contain at most one row
per snapshot and reuse the partitioning from snapshot alignment.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.changes import RowComparison
from snapledger.functions.text import folded
from snapledger.model import (
    ATTRIBUTE_COLUMNS,
    CHANGE_TYPES,
    MODIFIED,
    REMOVED,
    TRACKED_COLUMNS,
)
from snapledger.operators.alignment import first_row
from snapledger.operators.diff import filter_changed_rows, classify_changes, edits
from snapledger.operators.joins import local_frame
from snapledger.sources.archive import BASELINE, Archive
from snapledger.sources.store import Dataset

PROGRAM_VERSIONS = Dataset("program_versions")
OFFER_WATCHED_COLUMNS = ("program_id", "modality", "duration_periods", "tuition")


def offer_key() -> dict[str, Column]:
    """Return an offer's natural key (institution, name and municipality), independent of its programme code."""
    return {
        "institution_id": F.col("institution_id"),
        "name_key": folded("program_name"),
        "town_key": folded("municipality"),
    }


def diff_by_key(
    archive: Archive, key: dict[str, Column], tracked_columns: Sequence[str]
) -> DataFrame:
    """Diff each snapshot pair on ``key``, returning ``changed_columns`` and the old and new tracked values."""
    aligned = archive.aligned(
        archive.pairs(), first_row(tracked_columns), key, together=list(key)
    )
    changed_columns = F.when(
        F.col("change_type") == MODIFIED,
        RowComparison(aligned).changed_names(tracked_columns),
    )
    return filter_changed_rows(aligned, tracked_columns).select(
        "run_date",
        *key,
        "change_type",
        changed_columns.alias("changed_columns"),
        "current.*",
        *[F.col("previous")[name].alias(f"{name}_prev") for name in tracked_columns],
    )


def field_change_log(archive: Archive) -> DataFrame:
    """Return field-level changes for programmes present in both snapshots of a pair, flagging tracked columns."""
    field_changes = edits(
        archive.aligned_pairs(ATTRIBUTE_COLUMNS, edited_only=True), ATTRIBUTE_COLUMNS
    )
    is_tracked = F.col("column_name").isin(*TRACKED_COLUMNS).alias("is_watched")
    return field_changes.select(
        "run_date", "program_id", "column_name", "old_value", "new_value", is_tracked
    )


def reverted_changes(archive: Archive) -> DataFrame:
    """Return changes that revert a tracked column to its value before the previous change."""
    field_window = Window.partitionBy("program_id", "column_name").orderBy("run_date")
    field_changes = edits(archive.aligned_pairs(TRACKED_COLUMNS), TRACKED_COLUMNS)
    lagged = field_changes.withColumn(
        "earlier",
        F.lag(F.struct("run_date", "old_value", "new_value")).over(field_window),
    )
    return lagged.filter(
        "earlier IS NOT NULL AND new_value <=> earlier.old_value"
    ).selectExpr(
        "program_id",
        "column_name",
        "run_date AS reverted_on",
        "earlier.run_date AS changed_on",
        "earlier.old_value AS original_value",
        "earlier.new_value AS interim_value",
    )


def _events(archive: Archive) -> DataFrame:
    """Assign a ``change_type`` to each programme in each snapshot, using ``baseline`` for the earliest snapshot."""
    classified = classify_changes(
        archive.aligned(archive.runs(archive.snapshots()), first_row(TRACKED_COLUMNS)),
        TRACKED_COLUMNS,
    )
    change_type = F.when(F.isnull("previous_date"), BASELINE).otherwise(
        F.col("change_type")
    )
    return classified.withColumn("change_type", change_type)


def program_versions(archive: Archive) -> DataFrame:
    """Build an SCD Type 2 table with one row per interval in which a programme's tracked columns were unchanged."""
    program_window = Window.partitionBy("program_id").orderBy("run_date")
    starts_version = F.col("change_type") != REMOVED
    events = _events(archive).filter(F.isnotnull("change_type"))
    versions = events.select(
        "program_id",
        F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(program_window).alias("valid_to"),
        F.count_if(starts_version).over(program_window).cast("int").alias("version_no"),
        F.col("change_type").alias("opened_by"),
        F.lead("change_type").over(program_window).alias("closed_by"),
        "current.*",
    )
    return versions.filter(F.col("opened_by") != REMOVED)


def net_changes(archive: Archive) -> DataFrame:
    """Return each programme's net change from the earliest to the latest snapshot, with change counts by type."""
    snapshots = archive.snapshots()
    boundary_snapshots = snapshots[:1] + snapshots[-1:]
    comparable_columns = [
        name
        for name in TRACKED_COLUMNS
        if all(name not in file.absent_columns for file in boundary_snapshots)
    ]

    def first_row_where(condition: Column) -> Column:
        return F.first(F.when(condition, F.col("current")), ignorenulls=True)

    programs = (
        _events(archive)
        .groupBy("program_id")
        .agg(
            first_row_where(
                F.col("run_date").isin([file.date for file in snapshots[-1:]])
            ).alias("current"),
            first_row_where(F.isnull("previous_date")).alias("previous"),
            *[
                F.count_if(F.col("change_type") == name).alias(f"n_{name}")
                for name in CHANGE_TYPES
            ],
        )
    )
    comparison = RowComparison(programs)
    transient = F.when(F.isnull("current") & F.isnull("previous"), "transient")
    net_type = F.coalesce(
        transient, comparison.change_type(comparable_columns), F.lit("unchanged")
    )
    summary = F.when(
        F.col("net_type") == MODIFIED, comparison.describe_changes(comparable_columns)
    )
    return programs.withColumn("net_type", net_type).select(
        "program_id",
        "net_type",
        summary.alias("change_summary"),
        *[f"n_{name}" for name in CHANGE_TYPES],
    )


def returning_programs(archive: Archive) -> DataFrame:
    """Return each reappearance of a removed programme, with the gap length and any changes to tracked columns."""
    snapshots = archive.snapshots()
    next_dates = [file.date for file in snapshots[1:]] + [None]
    snapshot_metadata = local_frame(
        archive.spark,
        [
            (step, file.date, next_dates[step], file.absent_columns)
            for step, file in enumerate(snapshots)
        ],
        "step int, date date, next_date date, absent array<string>",
    )
    program_window = Window.partitionBy("program_id").orderBy("step")
    deduplicated = (
        archive.clean_rows(snapshots)
        .groupBy("program_id", "step")
        .agg(first_row(TRACKED_COLUMNS).alias("current"))
    )
    reappearances = (
        deduplicated.withColumns(
            {
                "previous": F.lag("current").over(program_window),
                "last_step": F.lag("step").over(program_window),
            }
        )
        .filter("step > last_step + 1")
        .join(
            F.broadcast(snapshot_metadata.selectExpr("step", "struct(*) AS back")),
            "step",
        )
        .join(
            F.broadcast(
                snapshot_metadata.selectExpr("step AS last_step", "struct(*) AS seen")
            ),
            "last_step",
        )
        .withColumn("absent_columns", F.concat("seen.absent", "back.absent"))
    )
    comparison = RowComparison(reappearances)
    return reappearances.select(
        "program_id",
        F.col("back.date").alias("returned_on"),
        F.col("seen.date").alias("last_seen"),
        F.col("seen.next_date").alias("removed_on"),
        F.expr("step - last_step - 1 AS n_missed"),
        F.datediff("back.date", "seen.next_date").alias("days_absent"),
        F.when(
            comparison.any_differs(TRACKED_COLUMNS),
            comparison.describe_changes(TRACKED_COLUMNS),
        ).alias("change_summary"),
    )
