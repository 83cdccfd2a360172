"""Cohort retention analysis: track the program codes first seen in each snapshot through all later snapshots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.operators.joins import local_frame
from snapledger.sources.archive import Archive


def surviving_keys(df: DataFrame, key: Sequence[str], n_steps: int) -> DataFrame:
    """Count the keys retained per ``cohort`` (the ``step`` where a key first appears) at that and every later step.

    Steps run from 0 to ``n_steps - 1``. Of a cohort's ``n_cohort`` keys, ``n_listed`` are present at the step, and
    ``n_unbroken`` have been present continuously. Duplicate rows count once. One shuffle of the distinct keys covers
    all pairs of steps, and no group holds more than one value per step.
    """
    key_steps_df = df.groupBy(*key).agg(
        F.sort_array(F.collect_set("step")).alias("steps")
    )
    occurrences_df = key_steps_df.selectExpr(
        "steps[0] AS cohort", "posexplode(steps) AS (n_earlier, step)"
    )
    counts_df = occurrences_df.groupBy("cohort", "step").agg(
        F.count("*").alias("n_listed"),
        F.expr("count_if(step = cohort + n_earlier)").alias("n_unbroken"),
    )
    counts_by_step = F.map_from_entries(
        F.collect_list(F.struct("step", F.struct("n_listed", "n_unbroken")))
    )
    cohorts_df = counts_df.groupBy("cohort").agg(counts_by_step.alias("by_step"))
    return cohorts_df.withColumn(
        "step", F.explode(F.sequence("cohort", F.lit(n_steps - 1)))
    ).selectExpr(
        "cohort",
        "step",
        "by_step[cohort].n_listed AS n_cohort",
        "zeroifnull(by_step[step].n_listed) AS n_listed",
        "zeroifnull(by_step[step].n_unbroken) AS n_unbroken",
    )


def cohort_survival(archive: Archive) -> DataFrame:
    """Compute :func:`surviving_keys` for the archive's programs, by ``first_listed`` and ``snapshot_date``.

    Unreadable and oversized files are skipped, so they do not count as gaps in a program's history.
    """
    snapshots = archive.snapshots()
    step_dates_df = local_frame(
        archive.spark,
        enumerate(file.date for file in snapshots),
        "step int, snapshot_date date",
    )
    return (
        surviving_keys(archive.clean_rows(snapshots), ["program_id"], len(snapshots))
        .join(F.broadcast(step_dates_df), "step")
        .join(F.broadcast(step_dates_df.toDF("cohort", "first_listed")), "cohort")
        .selectExpr(
            "first_listed",
            "snapshot_date",
            "n_cohort",
            "n_listed",
            "n_unbroken",
            "n_listed / n_cohort AS share_listed",
        )
    )
