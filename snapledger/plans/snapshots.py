"""Tables derived directly from the snapshots: the typed archive, the current catalogue and month-end statistics."""

import calendar
import datetime as dt
from bisect import bisect
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.changes import status_label
from snapledger.model import ATTRIBUTE_COLUMNS, PROGRAM_TYPES
from snapledger.operators.joins import local_frame, fetch_rows_by_key
from snapledger.sources.archive import Archive, ArchivedFile
from snapledger.sources.lookup import DivisionLookup
from snapledger.sources.schemas import DATE, LONG, TEXT, build_schema
from snapledger.sources.store import Dataset, Store

SNAPSHOTS = Dataset(
    "snapshots",
    build_schema({"snapshot_date": DATE, "row_pos": LONG}, PROGRAM_TYPES),
    ("snapshot_date",),
    from_scan=True,
)
CATALOG = Dataset(
    "catalog",
    build_schema(
        PROGRAM_TYPES,
        first_seen=DATE,
        last_seen=DATE,
        n_snapshots=LONG,
        status=TEXT,
        inactive_since=DATE,
    ),
)
_MERGED_FILES = Dataset(
    "catalog_files", build_schema(snapshot_date=DATE, file_id=LONG, fingerprint=LONG)
)


def normalize_archive(archive: Archive, store: Store) -> None:
    """Write the clean rows of every readable chosen file to a typed, date-partitioned table, without a shuffle."""
    rows = archive.clean_rows([file for file in archive.chosen if file.readable])
    store.replace(SNAPSHOTS, rows.to(SNAPSHOTS.schema))


def _pack_attributes(df: DataFrame, struct_name: str) -> DataFrame:
    return df.withColumn(struct_name, F.struct(*ATTRIBUTE_COLUMNS)).drop(
        *ATTRIBUTE_COLUMNS
    )


def merge_into_catalog(
    archive: Archive, snapshots: Sequence[ArchivedFile], store: Store
) -> None:
    """Upsert snapshots into the table of all programmes ever seen, and mark those no longer listed as inactive.

    Accepts any number of snapshots in any order. Already merged snapshots are skipped, and newer ones are merged
    incrementally. A late-arriving snapshot, or a corrected file for a merged date, triggers a full rebuild.
    """
    merged_versions = sorted(
        map(tuple, store.read(_MERGED_FILES).to(_MERGED_FILES.schema).collect())
    )
    dates = {file.date for file in snapshots} | {date for date, *_ in merged_versions}
    files = archive.snapshots_among(
        [file for file in archive.chosen if file.date in dates]
    )
    target_versions = [(file.date, *file.version) for file in files]
    if target_versions == merged_versions:
        return
    n_reused = (
        len(merged_versions)
        if target_versions[: len(merged_versions)] == merged_versions
        else 0
    )
    catalog = (
        store.read(CATALOG)
        if n_reused
        else local_frame(store.spark, [], CATALOG.schema)
    )
    with store.transaction():
        store.replace(
            CATALOG,
            (
                _merge_new_snapshots(catalog, archive, files[n_reused:])
                if files
                else catalog
            ),
        )
        store.replace(
            _MERGED_FILES,
            local_frame(store.spark, target_versions, _MERGED_FILES.schema).coalesce(1),
        )


def _merge_new_snapshots(
    catalog: DataFrame, archive: Archive, new_snapshots: Sequence[ArchivedFile]
) -> DataFrame:
    rows = archive.clean_rows(new_snapshots)
    occurrences = rows.groupBy("program_id", "step", "snapshot_date").agg(
        F.min("row_pos").alias("row_pos")
    )
    stats = occurrences.groupBy("program_id").agg(
        F.min("snapshot_date").alias("sighted_from"),
        F.count("*").alias("n_sightings"),
        F.max("step").alias("step"),
        F.max_by("row_pos", "step").alias("row_pos"),
    )
    updates = _pack_attributes(
        fetch_rows_by_key(
            rows, stats, ["step", "row_pos", "program_id"], together=["program_id"]
        ),
        "new",
    )
    dates = F.lit([file.date for file in new_snapshots])
    next_date = F.get(dates, F.col("step") + 1)
    inactive_since = F.when(F.isnotnull("new"), next_date).otherwise(
        F.coalesce("inactive_since", dates[0])
    )
    merged = (
        _pack_attributes(catalog, "old")
        .join(updates, "program_id", "full")
        .select(
            "program_id",
            F.coalesce("new", "old").alias("row"),
            F.coalesce("first_seen", "sighted_from").alias("first_seen"),
            F.coalesce("snapshot_date", "last_seen").alias("last_seen"),
            (F.zeroifnull("n_snapshots") + F.zeroifnull("n_sightings")).alias(
                "n_snapshots"
            ),
            status_label(inactive_since.isNull()).alias("status"),
            inactive_since.alias("inactive_since"),
        )
    )
    return merged.select("*", "row.*").to(CATALOG.schema)


def _month_ends(first: dt.date, last: dt.date) -> list[dt.date]:
    months = (
        divmod(index, 12)
        for index in range(
            first.year * 12 + first.month - 1, last.year * 12 + last.month
        )
    )
    return [
        dt.date(year, month + 1, calendar.monthrange(year, month + 1)[1])
        for year, month in months
    ]


def catalog_as_of_month_ends(archive: Archive, lookup: DivisionLookup) -> DataFrame:
    """Compute per-division statistics from the latest snapshot as of each month end. Other snapshots are not read."""
    snapshots = archive.snapshots()
    dates = [file.date for file in snapshots]
    date_by_month_end = (
        {end: dates[bisect(dates, end) - 1] for end in _month_ends(dates[0], dates[-1])}
        if dates
        else {}
    )
    files = [file for file in snapshots if file.date in date_by_month_end.values()]
    programs = lookup.with_last_division(
        archive.first_rows(files, ["field_detailed", "institution_id", "tuition"])
    )
    positive_tuition = F.when(F.col("tuition") > 0, F.col("tuition"))
    stats = programs.groupBy("snapshot_date", "division").agg(
        F.count("*").alias("n_programs"),
        F.count_distinct("institution_id").alias("n_institutions"),
        F.try_divide(
            F.sum(positive_tuition).cast("double"), F.count(positive_tuition)
        ).alias("mean_tuition"),
    )
    month_ends, source_dates = (
        F.lit(list(days)).cast("array<date>")
        for days in (date_by_month_end, date_by_month_end.values())
    )
    matching_month_ends = F.filter(
        month_ends, lambda _, index: source_dates[index] == F.col("snapshot_date")
    )
    return stats.withColumn("month_end", F.explode(matching_month_ends)).select(
        "month_end",
        "division",
        "snapshot_date",
        "n_programs",
        "n_institutions",
        "mean_tuition",
    )
