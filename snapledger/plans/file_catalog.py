"""Derive revisions, late arrivals and predecessors from the names and arrival times of archived files.

These functions take a listing of ``(file_id, file_name, arrived_at)`` in which ``folder_columns`` identify
independent archives. A window partitioned by folder holds one row per date, regardless of the number of files.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapledger.operators.columns import union_by_name
from snapledger.operators.joins import null_safe_join
from snapledger.operators.ranking import with_row_number, with_running_max
from snapledger.sources.archive import get_dated_files


def _summarize_files_by_date(
    files_df: DataFrame, folder_columns: Sequence[str]
) -> DataFrame:
    """Return the earliest arrival time and the chosen file for each folder and date."""
    chosen_id = F.max_by("file_id", F.struct("suffix", "file_id")).alias("chosen_id")
    return files_df.groupBy(*folder_columns, "snapshot_date").agg(
        F.min("arrived_at").alias("first_arrival"), chosen_id
    )


def snapshot_catalog(listing_df: DataFrame, folder_columns: Sequence[str]) -> DataFrame:
    """Return the dated files with ``revision``, ``is_chosen`` and ``is_late`` (a later-dated file arrived first)."""
    date_keys = [*folder_columns, "snapshot_date"]
    files_df = with_row_number(
        get_dated_files(listing_df), date_keys, ["suffix", "file_id"], "revision"
    )
    later_dates_window = (
        Window.partitionBy(*folder_columns)
        .orderBy(F.desc("snapshot_date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    dates_df = _summarize_files_by_date(files_df, folder_columns).select(
        *date_keys,
        "chosen_id",
        F.min("first_arrival").over(later_dates_window).alias("overtaken_at"),
    )
    catalog_df = null_safe_join(files_df, dates_df, date_keys).withColumns(
        {
            "revision": F.col("revision").cast("int"),
            "is_chosen": F.col("file_id") == F.col("chosen_id"),
            "is_late": F.coalesce(
                F.col("overtaken_at") < F.col("arrived_at"), F.lit(False)
            ),
        }
    )
    return catalog_df.drop("chosen_id", "overtaken_at")


def get_on_time_files(listing_df: DataFrame) -> DataFrame:
    """Return the dated files of a single archive, excluding late arrivals."""
    catalog_df = snapshot_catalog(
        listing_df.withColumn("folder", F.lit("")), ["folder"]
    )
    return catalog_df.filter("NOT is_late").select(*listing_df.columns)


def previous_snapshot(
    listing_df: DataFrame, folder_columns: Sequence[str]
) -> DataFrame:
    """Return each dated file with its predecessor, the chosen file of the nearest earlier date.

    ``known_file_id`` is the predecessor as of the file's arrival time: the one a live run compared against.
    """
    files_df = get_dated_files(listing_df)
    date_keys = [*folder_columns, "snapshot_date"]
    folder_window = Window.partitionBy(*folder_columns)
    previous = F.lag(F.struct("snapshot_date", "first_arrival", "chosen_id")).over(
        folder_window.orderBy("snapshot_date")
    )
    # Only a date that arrived before its predecessor needs to search all of the folder's dates.
    all_dates = F.collect_list(F.struct("snapshot_date", "first_arrival")).over(
        folder_window
    )
    candidate_dates = F.when(
        F.expr("previous.first_arrival > first_arrival"), all_dates
    )
    dates_df = (
        _summarize_files_by_date(files_df, folder_columns)
        .withColumn("previous", previous)
        .select(*date_keys, "previous", candidate_dates.alias("days"))
    )
    known_date = F.expr("""
        CASE WHEN previous.first_arrival <= arrived_at THEN previous.snapshot_date
             ELSE array_max(filter(days, day -> day.snapshot_date < snapshot_date
                                            AND day.first_arrival <= arrived_at).snapshot_date) END
    """)
    lookups_df = null_safe_join(files_df, dates_df, date_keys).select(
        *date_keys,
        "file_id",
        "arrived_at",
        F.col("previous.chosen_id").alias("previous_file_id"),
        F.col("previous.snapshot_date").alias("previous_date"),
        F.datediff("snapshot_date", "previous.snapshot_date").alias("gap_days"),
        known_date.alias("known_date"),
    )
    return _join_file_as_of_arrival(lookups_df, files_df, folder_columns)


def _join_file_as_of_arrival(
    lookups_df: DataFrame, files_df: DataFrame, folder_columns: Sequence[str]
) -> DataFrame:
    """As-of join each lookup to the highest revision of its ``known_date``, using a running max in arrival order."""
    candidate = F.struct("suffix", "file_id").alias("offer")
    arrivals_df = files_df.select(
        *folder_columns,
        "file_id",
        "arrived_at",
        F.col("snapshot_date").alias("known_date"),
        candidate,
    )
    order_by = ["arrived_at", F.isnull("offer"), "file_id"]
    merged_df = with_running_max(
        union_by_name(lookups_df, arrivals_df),
        [*folder_columns, "known_date"],
        order_by,
        "offer",
        "best",
    )
    resolved_df = merged_df.filter(F.isnull("offer")).withColumn(
        "known_file_id", F.col("best.file_id")
    )
    return resolved_df.drop("offer", "known_date", "best")
