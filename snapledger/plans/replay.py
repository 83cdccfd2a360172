"""Validate ledger completeness by rebuilding the catalogue from its first snapshot and the ledger.

Additions and modifications upsert a programme's row, and removals delete it. A mismatch with a later snapshot means
that changes went unrecorded: a bad download blocked their runs, an entry was lost or edited, or a duplicate code was
recorded from a different row than the one used for comparison. Later snapshots never correct the replayed state.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.changes import RowComparison
from snapledger.model import (
    ADDED,
    CHANGE_TYPES,
    MODIFIED,
    PROGRAM_COLUMNS,
    PROGRAM_TYPES,
    REMOVED,
    TRACKED_COLUMNS,
)
from snapledger.operators.alignment import apply_with_single_shuffle
from snapledger.operators.columns import union_by_name
from snapledger.operators.diff import filter_changed_rows
from snapledger.operators.ranking import keep_first, keep_last
from snapledger.session import run_concurrently
from snapledger.sources.archive import Archive, ArchivedFile
from snapledger.sources.ledger import Ledger, cast_entries
from snapledger.sources.schemas import DATE, LONG, TEXT, build_schema
from snapledger.sources.store import Dataset, Store

# Issue type for each change that would turn the rebuilt catalogue into the snapshot.
ISSUE_BY_CHANGE_TYPE = {ADDED: "missing", REMOVED: "surplus", MODIFIED: "stale"}

REPLAY_ISSUES = Dataset(
    "replay_issues",
    build_schema(
        snapshot_date=DATE,
        program_id=LONG,
        issue=TEXT,
        stale_columns=TEXT,
        last_entry_date=DATE,
    ),
)
REBUILT_CATALOG = Dataset(
    "rebuilt_catalog", build_schema(PROGRAM_TYPES, last_entry_date=DATE)
)

# The order in which a programme's entries are applied.
_REPLAY_ORDER = ("run_date", "batch_seq", "row_pos", "change_type")


class LedgerReplay:
    """Replays ledger entries on top of an archive's earliest snapshot.

    Entries are ignored if they have no programme ID or date, have an unknown change type, or are dated on or before
    that snapshot. Entries for the same programme and date are applied in batch order, then row order.
    """

    def __init__(self, archive: Archive, entries: DataFrame):
        self._archive = archive
        self._snapshots = archive.snapshots()
        self._start, self._end = (
            self._snapshots[index].date if self._snapshots else None
            for index in (0, -1)
        )
        is_valid = F.isnotnull("program_id") & F.col("change_type").isin(*CHANGE_TYPES)
        self._entries = cast_entries(
            entries.filter(is_valid & (F.col("run_date") > self._start))
        )

    def catalog(self, as_of: dt.date | None = None) -> DataFrame:
        """Rebuild the catalogue as of a date (default: the last snapshot's), with each row's ``last_entry_date``."""
        applied = self._entries.filter(F.col("run_date") <= (as_of or self._end))
        last_entries = keep_last(
            applied, ["program_id"], _REPLAY_ORDER
        ).withColumnRenamed("run_date", "last_entry_date")
        baseline = keep_first(
            self._archive.clean_rows(self._snapshots[:1]), ["program_id"], ["row_pos"]
        )
        unchanged = baseline.join(
            applied.select("program_id").distinct(), "program_id", "left_anti"
        )
        upserted = last_entries.filter(F.col("change_type") != REMOVED)
        return union_by_name(
            upserted.select(*REBUILT_CATALOG.schema.names),
            unchanged.select(*PROGRAM_COLUMNS),
        )

    def issues(self) -> DataFrame:
        """Return one row per snapshot and programme that does not match the catalogue rebuilt as of that date.

        All dates are checked in one plan, on the tracked columns only. ``stale_columns`` lists those that differ.
        """
        aligned = apply_with_single_shuffle(
            self._events(), "program_id", self._side_by_side
        )
        mismatches = filter_changed_rows(
            aligned.filter("current IS NOT NULL OR previous IS NOT NULL"),
            TRACKED_COLUMNS,
        )
        change_type = F.col("change_type")
        return mismatches.withColumns(
            {
                "issue": F.coalesce(
                    *[
                        F.when(change_type == change, issue)
                        for change, issue in ISSUE_BY_CHANGE_TYPE.items()
                    ]
                ),
                "stale_columns": F.when(
                    change_type == MODIFIED,
                    RowComparison(mismatches).changed_names(TRACKED_COLUMNS),
                ),
            }
        ).select(*REPLAY_ISSUES.schema.names)

    @property
    def _dates(self) -> Column:
        return F.lit([file.date for file in self._snapshots]).cast("array<date>")

    def _events(self) -> DataFrame:
        """Union snapshot rows and ledger changes (``move``), with the index (``step``) of the snapshot they apply to."""
        rows = self._archive.clean_rows(self._snapshots)
        tracked_values = F.struct(*TRACKED_COLUMNS)
        snapshot_events = rows.select(
            "program_id", "step", "row_pos", tracked_values.alias("row")
        )
        row_after = F.when(F.col("change_type") != REMOVED, tracked_values).alias("row")
        change_events = self._entries.filter(F.col("run_date") <= self._end).select(
            "program_id",
            F.array_size(
                F.filter(self._dates, lambda date: date < F.col("run_date"))
            ).alias("step"),
            F.struct(*_REPLAY_ORDER).alias("turn"),
            F.struct("run_date", row_after).alias("move"),
        )
        return union_by_name(snapshot_events, change_events)

    @staticmethod
    def _steps(events: DataFrame) -> DataFrame:
        """Return each programme's row per snapshot (``listed``) and last change since the previous one (``move``)."""
        grouped = events.groupBy("program_id", "step")
        initial_state = F.struct(
            F.lit(None).cast("date").alias("run_date"), F.col("listed").alias("row")
        )
        return grouped.agg(
            F.min_by("row", "row_pos").alias("listed"),
            F.max_by("move", "turn").alias("move"),
        ).withColumn(
            "move", F.when(F.col("step") == 0, initial_state).otherwise(F.col("move"))
        )

    def _side_by_side(self, events: DataFrame) -> DataFrame:
        """Align snapshot rows (``current``) with rebuilt rows (``previous``). Each window holds one row per date."""
        window = Window.partitionBy("program_id").orderBy("step")
        replayed = self._steps(events).withColumns(
            {
                "state": F.last("move", ignorenulls=True).over(window),
                "next_step": F.lead("step", default=len(self._snapshots)).over(window),
            }
        )
        # Forward-fill rebuilt programmes so they are also checked at later snapshots with no row or change for them.
        filled = replayed.selectExpr(
            "*",
            "explode(sequence(step, if(state.row IS NULL, step, next_step - 1))) AS at",
        )
        date = F.get(self._dates, F.col("at"))
        row_date = F.coalesce("state.run_date", F.lit(self._start))
        return filled.select(
            "program_id",
            date.alias("snapshot_date"),
            F.col("state.run_date").alias("last_entry_date"),
            F.expr("if(at = step, listed, NULL)").alias("current"),
            F.col("state.row").alias("previous"),
            F.concat(
                *[
                    _absent_columns_on(day, self._archive.chosen)
                    for day in (date, row_date)
                ]
            ).alias("absent_columns"),
        )


def verify_ledger(archive: Archive, ledger: Ledger, store: Store) -> None:
    """Replay a stored ledger and write ``replay_issues`` and ``rebuilt_catalog``. The ledger is not modified."""
    replay = LedgerReplay(archive, ledger.read())
    with store.transaction():
        run_concurrently(
            store.spark,
            lambda: store.replace(REPLAY_ISSUES, replay.issues()),
            lambda: store.replace(REBUILT_CATALOG, replay.catalog()),
        )


def _absent_columns_on(date: Column, files: Sequence[ArchivedFile]) -> Column:
    """Return an array of the tracked columns missing from the file for the given date."""
    missing_dates = {
        name: [file.date for file in files if name in file.absent_columns]
        for name in TRACKED_COLUMNS
    }
    return F.array_compact(
        F.array(
            *[F.when(date.isin(dates), name) for name, dates in missing_dates.items()]
        )
    )
