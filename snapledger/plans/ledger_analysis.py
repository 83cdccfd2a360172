"""Ledger analyses beyond the dashboard: subtotals, changed field counts, consistency checks and volume anomalies."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.changes import changed_fields
from snapledger.functions.text import fill_null
from snapledger.model import CHANGE_TYPES, MODIFIED, NOT_AVAILABLE, UNCLASSIFIED
from snapledger.operators.columns import melt
from snapledger.operators.ranking import with_row_number


def run_year() -> Column:
    """Return the year of ``run_date`` as a string, or ``NOT_AVAILABLE`` if it is null."""
    return fill_null(F.year("run_date").cast("string"), NOT_AVAILABLE)


def _count_per_type() -> list[Column]:
    return [
        F.count_if(F.col("change_type") == name).alias(f"n_{name}")
        for name in CHANGE_TYPES
    ]


def change_rollup(entries: DataFrame) -> DataFrame:
    """Cube change counts by year, division and study level. A null dimension always denotes a subtotal."""
    dimensions = {
        "run_year": run_year(),
        "division": fill_null("division", UNCLASSIFIED),
        "study_level": fill_null("study_level", NOT_AVAILABLE),
    }
    # Pre-aggregate because the cube expands each input row into eight grouping sets.
    program_counts = (
        entries.withColumns(dimensions)
        .groupBy(*dimensions, "program_id")
        .agg(*_count_per_type())
    )
    return program_counts.cube(*dimensions).agg(
        *[F.sum(f"n_{name}").alias(f"n_{name}") for name in CHANGE_TYPES],
        (F.sum("n_added") - F.sum("n_removed")).alias("net"),
        F.count_distinct("program_id").alias("n_programs"),
    )


def changed_field_counts(entries: DataFrame) -> DataFrame:
    """Rank fields by the number of change summaries that list them in any position, not just the first."""
    exploded_fields = entries.filter(F.col("change_type") == MODIFIED).select(
        "change_type",
        "program_id",
        F.posexplode(changed_fields("change_summary")).alias("place", "field"),
    )
    counts = exploded_fields.groupBy("change_type", "field").agg(
        F.count("*").alias("n_any"),
        F.count_if(F.col("place") == 0).alias("n_first"),
        F.count_distinct("program_id").alias("n_programs"),
    )
    return with_row_number(counts, ["change_type"], [F.desc("n_any"), "field"]).drop(
        "change_type"
    )


def ledger_sequence_audit(entries: DataFrame) -> DataFrame:
    """Find dates on which a programme's entries conflict with each other or with its history.

    These indicate missing or duplicate runs.
    """
    group_keys = ["program_id", "run_date"]
    program_window = Window.partitionBy("program_id").orderBy("run_date")
    daily_counts = (
        entries.dropna(subset=group_keys)
        .groupBy(*group_keys)
        .agg(*_count_per_type())
        .withColumns(
            {
                "previous_date": F.lag("run_date").over(program_window),
                "was_inactive": F.lag("n_removed").over(program_window) > 0,
            }
        )
    )
    issue_conditions = {
        "stored_twice": "greatest(n_added, n_removed, n_modified) > 1",
        "conflict": "greatest(n_added, n_removed, n_modified) < n_added + n_removed + n_modified",
        "added_while_active": "n_added > 0 AND NOT was_inactive",
        "changed_while_inactive": "n_removed + n_modified > 0 AND was_inactive",
    }
    checks = melt(
        {issue: F.expr(condition) for issue, condition in issue_conditions.items()},
        "issue",
        "applies",
    )
    return (
        daily_counts.select(*group_keys, checks, "previous_date")
        .filter("applies")
        .drop("applies")
    )


def run_volume_anomalies(
    entries: DataFrame, lookback: int = 8, min_runs: int = 4, factor: float = 3
) -> DataFrame:
    """Count changes per run and type with running totals, flagging spikes above ``factor`` times the trailing median."""
    run_counts = (
        entries.groupBy("run_date")
        .agg(*_count_per_type())
        .filter(F.isnotnull("run_date"))
    )
    volumes = run_counts.select(
        "run_date",
        melt({name: F.col(f"n_{name}") for name in CHANGE_TYPES}, "change_type", "n"),
    )
    type_window = Window.partitionBy("change_type").orderBy("run_date")
    lookback_window = type_window.rowsBetween(-lookback, -1)
    trailing_median = F.when(
        F.count("n").over(lookback_window) >= min_runs,
        F.percentile("n", 0.5).over(lookback_window),
    )
    return volumes.select(
        "change_type",
        "run_date",
        "n",
        F.sum("n").over(type_window).alias("cumulative"),
        trailing_median.alias("typical"),
    ).withColumn(
        "is_spike", F.coalesce(F.col("n") > factor * F.col("typical"), F.lit(False))
    )
