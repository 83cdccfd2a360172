"""Pre-aggregated counts for the front page and charts, so that a new run does not require a full ledger scan.

A *tally* is the entry count per run date, change type and value of a ranked column. All values are kept, since a rare
one may later rank highly, so tallies sum exactly over any set of runs. Store folders are immutable, so the run dates
to recount are those whose ledger folders differ from the ones last counted, regardless of which job wrote them.
"""

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.changes import first_changed_field
from snapledger.model import CHANGE_TYPES, NOT_AVAILABLE, OTHER_FIELD, UNKNOWN_FIELD
from snapledger.operators.columns import melt
from snapledger.operators.joins import null_safe_join, broadcast_if_small, local_frame
from snapledger.operators.ranking import top_n_per_group
from snapledger.plans import pages
from snapledger.plans.dashboard import CHARTS
from snapledger.session import run_concurrently, pin
from snapledger.sources.archive import Archive, get_dated_files
from snapledger.sources.ledger import Ledger
from snapledger.sources.schemas import DATE, LONG, TEXT, build_schema
from snapledger.sources.store import Dataset, Store

TIMELINE = "timeline"
FRONT_PAGE = "front_page"

TALLIES = Dataset(
    "tallies",
    build_schema(run_date=DATE, change_type=TEXT, section=TEXT, label=TEXT, n=LONG),
    partition_by=("run_date",),
)
TALLIED_FOLDERS = Dataset("tallied_folders", build_schema(folder=TEXT))
FILE_TALLIES = Dataset(
    "file_tallies",
    build_schema(
        file_id=LONG, fingerprint=LONG, snapshot_date=DATE, suffix=TEXT, n=LONG
    ),
)
OVERVIEW = Dataset(
    "overview",
    build_schema(subject=TEXT, section=TEXT, position=LONG, label=TEXT, n=LONG),
    (),
    "json",
    FRONT_PAGE,
)
FRONT_CHARTS = Dataset(
    "page_charts", CHARTS.schema, CHARTS.partition_by, "json", FRONT_PAGE
)

# Maps a ledger column to its section, where the two names differ.
_SECTION_OF = {"obtained_on": TIMELINE, "change_summary": "first_field"}
# Up to this many new file IDs are pushed down as a filter, so the scan skips the rest of the archive.
_MAX_NAMED_FILES = 1000


def compute_tallies(entries: DataFrame) -> DataFrame:
    """Compute ``(run_date, change_type, section, label, n)`` for all timelines and rankings in one scan and aggregation.

    The label is null when the source value is null. Non-null timeline labels are empty strings.
    """
    section_labels = {
        column: F.col(column)
        for columns in pages.PAGE_RANKINGS.values()
        for column in columns
    } | {
        "first_field": F.when(
            F.isnotnull("change_summary"), first_changed_field("change_summary")
        ),
        TIMELINE: F.when(F.isnotnull("obtained_on"), ""),
    }
    valid_entries = entries.filter(F.col("change_type").isin(*CHANGE_TYPES))
    melted = valid_entries.select(
        "run_date", "change_type", melt(section_labels, "section", "label")
    )
    selected = melted.filter(
        (F.col("section") == TIMELINE)
        | F.isnotnull(pages.ranking_limit(pages.PAGE_RANKINGS))
    )
    return selected.groupBy(*selected.columns).agg(F.count("*").alias("n"))


def timeline_from_tallies(tallies: DataFrame) -> DataFrame:
    """Return the entry count ``n`` per change type and run date."""
    return (
        tallies.filter(F.col("section") == TIMELINE)
        .groupBy("change_type", "run_date")
        .agg(F.sum("n").alias("n"))
    )


def select_ranking_tallies(
    tallies: DataFrame, rankings: pages.Rankings, absent: pages.AbsentColumns = ()
) -> DataFrame:
    """Select the tallies for these rankings and replace null labels with their display placeholders."""
    no_summary_label = F.when(
        pages.is_absent("change_summary", absent), UNKNOWN_FIELD
    ).otherwise(OTHER_FIELD)
    default_label = F.when(
        F.col("section") == "first_field", no_summary_label
    ).otherwise(NOT_AVAILABLE)
    selected = tallies.filter(
        F.isnotnull(pages.ranking_limit(rankings))
        & ~pages.is_absent(F.col("section"), absent)
    )
    return selected.withColumn("label", F.coalesce("label", default_label))


def rank_top_labels(
    counts: DataFrame, rankings: pages.Rankings, *scope: str
) -> DataFrame:
    """Return each ranking's top labels by ``n``, with their ``position``. Ties are broken by ascending label."""
    top = top_n_per_group(
        counts,
        [*scope, "change_type", "section"],
        [F.desc("n"), "label"],
        pages.max_ranking_limit(rankings),
    )
    return top.filter(F.col("position") <= pages.ranking_limit(rankings))


def rankings_from_tallies(
    tallies: DataFrame, rankings: pages.Rankings, absent: pages.AbsentColumns = ()
) -> DataFrame:
    """Compute these rankings across all runs and return them as series rows."""
    grouped = select_ranking_tallies(tallies, rankings, absent).groupBy(
        "change_type", "section", "label"
    )
    return pages.to_series_rows(
        rank_top_labels(grouped.agg(F.sum("n").alias("n")), rankings)
    )


def absent_columns_from_tallies(
    tallies: DataFrame, absent: pages.AbsentColumns
) -> pages.AbsentColumns:
    """Return the columns missing from imported ledgers that no entry has populated since."""
    if not absent:
        return absent
    populated = set(
        map(
            tuple,
            tallies.filter(F.isnotnull("label"))
            .select("change_type", "section")
            .distinct()
            .collect(),
        )
    )
    return [
        (change_type, column)
        for change_type, column in absent
        if (change_type, _SECTION_OF.get(column, column)) not in populated
    ]


class StoredTallies:
    """Incrementally maintained tallies of a store's ledger and row counts of the archived files."""

    def __init__(self, store: Store):
        self._store = store
        self._ledger = Ledger(store)

    def read(self) -> DataFrame:
        """Read the stored :func:`compute_tallies` output, which reflects the ledger as of the last refresh."""
        return self._store.read(TALLIES)

    def sizes(self) -> DataFrame:
        """Return ``position``, ``snapshot_date`` and the stored raw row count ``n`` of each readable, dated file."""
        return pages.with_file_position(self._store.read(FILE_TALLIES)).select(
            "position", "snapshot_date", "n"
        )

    def count_runs(self) -> list[dt.date | None]:
        """Recount the partitions written, overwritten or emptied since the last refresh, and return their run dates."""
        store = self._store
        folders = self._store.folders(self._ledger.dataset)
        counted_folders = {
            folder for (folder,) in store.read(TALLIED_FOLDERS).collect()
        }
        changed = {
            self._ledger.dataset.partition_of(folder)
            for folder in counted_folders.symmetric_difference(folders)
        }
        run_dates = [
            value and dt.date.fromisoformat(value)
            for value in sorted(changed, key=lambda value: value or "")
        ]
        if run_dates:
            with store.transaction():
                tallies = compute_tallies(self._ledger.read(run_dates)).hint(
                    "rebalance", "run_date"
                )
                store.replace_partitions(TALLIES, tallies, run_dates)
                store.replace(
                    TALLIED_FOLDERS,
                    local_frame(store.spark, zip(folders), "folder string").coalesce(1),
                )
        return run_dates

    def count_files(self, archive: Archive) -> bool:
        """Refresh the row counts and return whether the archive's listing changed. Only new or replaced files are read."""
        file_schema = FILE_TALLIES.schema[:-1]
        current_files = pin(
            get_dated_files(archive.files).filter("readable").to(file_schema)
        )
        stored = self._store.read(FILE_TALLIES)
        if (
            current_files.union(stored.drop("n"))
            .groupBy(*file_schema.names)
            .count()
            .filter("count = 1")
            .isEmpty()
        ):
            return False
        join_keys = ["file_id", "fingerprint"]
        existing_tallies = null_safe_join(
            current_files, stored.select(*join_keys, "n"), join_keys
        )
        new_files = null_safe_join(
            current_files, stored.select(*join_keys), join_keys, "left_anti"
        )
        counts = (
            _filter_rows_by_files(archive.rows, new_files)
            .groupBy("file_id")
            .agg(F.count("*").alias("n"))
        )
        new_tallies = new_files.join(counts, "file_id", "left").fillna({"n": 0})
        self._store.replace(
            FILE_TALLIES, existing_tallies.unionByName(new_tallies).hint("rebalance")
        )
        return True


def _filter_rows_by_files(rows: DataFrame, files: DataFrame) -> DataFrame:
    file_ids = [
        file_id for (file_id,) in files.select("file_id").take(_MAX_NAMED_FILES + 1)
    ]
    if len(file_ids) <= _MAX_NAMED_FILES:
        return rows.filter(F.col("file_id").isin(file_ids))
    return rows.join(
        broadcast_if_small(files.select("file_id")), "file_id", "left_semi"
    )


def publish_front_page(
    archive: Archive, store: Store, absent: pages.AbsentColumns = ()
) -> list[dt.date | None]:
    """Incrementally refresh the ledger and archive counts, then publish the front page and every page's charts.

    The counts and published output are committed atomically. Returns the run dates that were recounted.
    """
    stored = StoredTallies(store)
    with store.transaction():
        run_dates, _ = run_concurrently(
            store.spark, stored.count_runs, lambda: stored.count_files(archive)
        )
        tallies = stored.read()
        absent, timeline = absent_columns_from_tallies(
            tallies, absent
        ), timeline_from_tallies(tallies)
        overview = pages.front_page(
            stored.sizes(),
            timeline,
            rankings_from_tallies(tallies, pages.OVERVIEW_RANKINGS, absent),
            absent,
        )
        charts = pages.pack_series(
            timeline,
            rankings_from_tallies(tallies, pages.PAGE_RANKINGS, absent),
            absent,
        )
        run_concurrently(
            store.spark,
            lambda: store.replace(OVERVIEW, overview.hint("rebalance")),
            lambda: store.replace(
                FRONT_CHARTS, charts.withColumnRenamed("change_type", "page")
            ),
        )
    return run_dates
