"""Aggregate changes between consecutive snapshots by division, institution, attribute value and tuition."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.changes import RowComparison
from snapledger.functions.text import fill_null, folded
from snapledger.model import ADDED, MODIFIED, NOT_AVAILABLE, REMOVED, TRACKED_COLUMNS
from snapledger.operators.alignment import first_row
from snapledger.operators.counting import with_share
from snapledger.operators.diff import (
    filter_changed_rows,
    classify_changes,
    edits,
    on_both_sides,
    change_type_counts,
)
from snapledger.operators.joins import null_safe_join, broadcast_if_small
from snapledger.operators.ranking import exact_median
from snapledger.session import pin
from snapledger.sources.archive import Archive
from snapledger.sources.lookup import DivisionLookup

TRANSITION_COLUMNS = ("modality", "municipality", "study_level")


def division_flows(archive: Archive, lookup: DivisionLookup) -> DataFrame:
    """Count rows added, removed and modified per run and division; a field with several divisions counts in each.

    Every duplicate of an added or removed program counts under its own field of study. The alignment already provides
    each program's first row, so only the few remaining duplicates are fetched from the snapshots.
    """
    state = first_row(["row_pos", "field_detailed", *TRACKED_COLUMNS]).withField(
        "copies", F.count("*")
    )
    changes_df = filter_changed_rows(
        archive.aligned(archive.pairs(), state, together="program_id"), TRACKED_COLUMNS
    )
    first_rows_df = pin(
        changes_df.withColumn("side", F.coalesce("current", "previous")).selectExpr(
            "run_date",
            "change_type",
            "program_id",
            "if(current IS NULL, previous_date, run_date) AS snapshot_date",
            "side.row_pos AS first_pos",
            "side.copies",
            "side.field_detailed",
        )
    )
    duplicate_keys_df = first_rows_df.filter(
        (F.col("change_type") != MODIFIED) & (F.col("copies") > 1)
    ).drop("field_detailed")
    snapshot_rows_df = archive.clean_rows(archive.snapshots())
    duplicates_df = null_safe_join(
        snapshot_rows_df,
        broadcast_if_small(duplicate_keys_df),
        ["program_id", "snapshot_date"],
    )
    columns = ["run_date", "change_type", "field_detailed"]
    changed_rows_df = first_rows_df.select(*columns).union(
        duplicates_df.filter("row_pos > first_pos").select(*columns)
    )
    return (
        lookup.with_every_division(changed_rows_df)
        .groupBy("run_date", "division")
        .agg(*change_type_counts(F.lit(1)))
    )


def institution_churn(archive: Archive) -> DataFrame:
    """Return opening and closing program counts, changes, transfers and churn rate per run and institution."""
    programs_df = classify_changes(
        archive.aligned_pairs(["institution_id", *TRACKED_COLUMNS]), TRACKED_COLUMNS
    )
    institution_changed = on_both_sides() & ~F.equal_null(
        "current.institution_id", "previous.institution_id"
    )
    unpivoted_df = programs_df.withColumn("moved", institution_changed).selectExpr(
        "run_date",
        "change_type",
        "moved",
        """stack(2, false, previous IS NOT NULL, previous.institution_id,
                    true, current IS NOT NULL, current.institution_id) AS (is_later, is_listed, institution_id)""",
    )
    is_current = F.col("is_later")
    change_type = F.col("change_type")
    metric_conditions: dict[str, Column] = {
        "opening": ~is_current,
        "n_added": change_type == ADDED,
        "n_removed": change_type == REMOVED,
        "n_modified": is_current & (change_type == MODIFIED),
        "moved_in": is_current & F.col("moved"),
        "moved_out": ~is_current & F.col("moved"),
        "closing": is_current,
    }
    agg_exprs = [
        F.count_if(condition).alias(name)
        for name, condition in metric_conditions.items()
    ]
    counts_df = (
        unpivoted_df.filter("is_listed")
        .groupBy("run_date", "institution_id")
        .agg(*agg_exprs)
    )
    return counts_df.withColumn(
        "churn", F.expr("try_divide(n_added + n_removed, opening)")
    )


def value_transitions(archive: Archive) -> DataFrame:
    """Count transitions between modality, municipality or study level values, ignoring spelling-only changes."""
    edits_df = edits(archive.aligned_pairs(TRANSITION_COLUMNS), TRANSITION_COLUMNS)
    normalized_df = edits_df.withColumns(
        {
            name: fill_null(folded(name), NOT_AVAILABLE)
            for name in ("old_value", "new_value")
        }
    )
    counts_df = (
        normalized_df.filter("old_value <> new_value")
        .groupBy("column_name", "old_value", "new_value")
        .agg(
            F.count("*").alias("n"), F.count_distinct("program_id").alias("n_programs")
        )
    )
    return with_share(counts_df, ["column_name", "old_value"])


def tuition_change_stats(archive: Archive) -> DataFrame:
    """Summarize changes between positive tuitions per run, sector and study level, with the exact median ratio."""
    group_columns = ["run_date", "sector", "study_level"]
    aligned_df = archive.aligned_pairs(["tuition", "sector", "study_level"])
    both_positive = F.expr("previous.tuition > 0 AND current.tuition > 0")
    repriced_df = aligned_df.filter(
        both_positive & RowComparison(aligned_df).differs("tuition")
    )
    tuition_changes_df = pin(
        repriced_df.select(
            "program_id",
            "run_date",
            *[
                fill_null(f"current.{name}", NOT_AVAILABLE).alias(name)
                for name in group_columns[1:]
            ],
            F.expr("current.tuition - previous.tuition AS change"),
            F.expr("double(current.tuition) / double(previous.tuition) AS ratio"),
        )
    )
    totals_df = tuition_changes_df.groupBy(*group_columns).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("change") > 0).alias("n_up"),
        F.sum("change").cast("decimal(28,2)").alias("total_change"),
        F.avg("ratio").alias("mean_ratio"),
        F.max("ratio").alias("max_ratio"),
    )
    medians_df = exact_median(
        tuition_changes_df, group_columns, "ratio", unique="program_id"
    ).withColumnRenamed("median", "median_ratio")
    return totals_df.join(medians_df, group_columns).select(
        *group_columns,
        "n",
        "n_up",
        "total_change",
        "mean_ratio",
        "median_ratio",
        "max_ratio",
    )
