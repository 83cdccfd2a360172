"""Sync the ledger with the full archive: initial backfill, late-arriving files and invalid files.

The archive defines one run per date. Runs that are missing from the run log, or logged with different files, are
processed together in one pass over the affected files. The same job therefore builds, extends and repairs a ledger.
"""

import datetime as dt
from bisect import bisect
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.model import ATTRIBUTE_COLUMNS, TRACKED_COLUMNS
from snapledger.operators.alignment import first_row
from snapledger.operators.columns import union_by_name
from snapledger.operators.diff import (
    DiffCounts,
    flatten_changes,
    filter_changed_rows,
    change_type_counts,
)
from snapledger.operators.joins import local_frame
from snapledger.sources.archive import OK, Archive, Run
from snapledger.sources.ledger import Ledger, run_entries
from snapledger.sources.lookup import DivisionLookup
from snapledger.sources.run_log import RunLog, is_logged, logged_sizes
from snapledger.sources.store import Store

_CHANGE_COLUMNS = ("program_id", "run_date", "change_type", "copies")


def _change_row_positions(archive: Archive, runs: Sequence[Run]) -> DataFrame:
    """Return each change's row positions: the first row on each side if modified, otherwise the last duplicate."""
    state = (
        first_row(["row_pos", *TRACKED_COLUMNS])
        .withField("copies", F.count("*"))
        .withField("last_pos", F.max("row_pos"))
    )
    changes_df = filter_changed_rows(
        archive.aligned(runs, state, together="program_id"), TRACKED_COLUMNS
    )
    row_positions = F.expr("""
        stack(2, run_date, if(previous IS NULL, current.last_pos, current.row_pos),
                 previous_date, if(current IS NULL, previous.last_pos, previous.row_pos)) AS (snapshot_date, row_pos)
    """)
    with_copies_df = changes_df.withColumn(
        "copies", F.coalesce("current.copies", "previous.copies")
    )
    return with_copies_df.select(*_CHANGE_COLUMNS, row_positions).filter(
        F.isnotnull("row_pos")
    )


def compute_historical_changes(
    archive: Archive, runs: Sequence[Run], lookup: DivisionLookup
) -> DataFrame:
    """Return one typed row per run and changed program, with its division.

    Snapshots are compared on the tracked columns only; full rows are then fetched just for the changes.
    """
    runs = [run for run in runs if run.outcome == OK]
    changes_df = archive.aligned_at(
        runs, _change_row_positions(archive, runs), ["row_pos", *ATTRIBUTE_COLUMNS]
    )
    return lookup.with_last_division(flatten_changes(changes_df, TRACKED_COLUMNS))


def backfill(archive: Archive, lookup: DivisionLookup, store: Store) -> list[dt.date]:
    """Process missing runs, reprocess those whose files changed, and return the affected dates.

    Runs for dates that are not in this archive are left unchanged.
    """
    run_log, ledger = RunLog(store), Ledger(store)
    logged_runs = run_log.by_date()
    archive.sizes |= logged_sizes(logged_runs, archive.chosen)
    runs = archive.runs(run_log.without_withdrawn(archive.chosen))

    pending_runs = [run for run in runs if not is_logged(run, logged_runs)]
    withdrawn_dates = {file.date for file in archive.chosen} - {
        run.date for run in runs
    }
    obsolete_dates = sorted(withdrawn_dates & logged_runs.keys())
    affected_dates = sorted([run.date for run in pending_runs] + obsolete_dates)
    if affected_dates:
        with store.transaction():
            ledger.replace_runs(
                run_entries(compute_historical_changes(archive, pending_runs, lookup)),
                affected_dates,
            )
            counts_by_date = ledger.run_counts(affected_dates)
            run_log.record(
                {
                    run: counts_by_date.get(run.date, DiffCounts())
                    for run in pending_runs
                },
                cleared=obsolete_dates,
            )
    return affected_dates


def preview_run_outcomes(archive: Archive) -> DataFrame:
    """Dry-run a backfill: return what it would log without writing anything. Only the tracked columns are read."""
    runs = archive.runs()
    state = first_row(TRACKED_COLUMNS).withField("copies", F.count("*"))
    changes_df = filter_changed_rows(
        archive.aligned([run for run in runs if run.outcome == OK], state),
        TRACKED_COLUMNS,
    )
    planned_runs_df = local_frame(
        archive.spark,
        [
            (run.date, run.previous_date, run.outcome, run.size and run.size.clean_rows)
            for run in runs
        ],
        "run_date date, previous_date date, outcome string, n_rows bigint",
    )
    return (
        union_by_name(changes_df, planned_runs_df)
        .groupBy("run_date", "previous_date")
        .agg(
            F.max("outcome").alias("outcome"),
            F.max("n_rows").alias("n_rows"),
            *change_type_counts(F.coalesce("current.copies", "previous.copies")),
        )
    )


def replay_late_files(
    archive: Archive, lookup: DivisionLookup, store: Store
) -> DataFrame:
    """Backfill late-arriving files into an existing ledger and return the entries that changed.

    ``action`` is ``inserted``, ``deleted``, or ``updated`` if the entry's division or summary changed.
    """
    ledger = Ledger(store)
    old_entries_df = ledger.read()
    affected_dates = backfill(archive, lookup, store)
    join_keys = ["run_date", "change_type", "program_id"]

    def select_for_diff(entries: DataFrame, alias: str) -> DataFrame:
        return ledger.of_runs(entries).select(
            *join_keys, F.struct("division", "change_summary").alias(alias)
        )

    joined_df = select_for_diff(
        old_entries_df.filter(F.col("run_date").isin(affected_dates)), "old"
    ).join(select_for_diff(ledger.read(affected_dates), "new"), join_keys, "full")
    return joined_df.filter("NOT old <=> new").selectExpr(
        *join_keys,
        "CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'deleted' ELSE 'updated' END AS action",
        "old.division AS division_before",
        "new.division AS division_after",
        "old.change_summary AS summary_before",
        "new.change_summary AS summary_after",
    )


def exclude_invalid_files(
    archive: Archive, lookup: DivisionLookup, store: Store
) -> DataFrame:
    """Exclude unreadable and oversized files from the run sequence and return the entries this recovers.

    The files stay in the archive and are only marked as withdrawn, so later backfills skip them too. Each entry
    includes ``n_withdrawn``, the number of dates that its run skips.
    """
    valid_files = set(archive.snapshots())
    invalid_files = [file for file in archive.chosen if file not in valid_files]
    with store.transaction():
        RunLog(store).withdraw(invalid_files)
        backfill(archive, lookup, store)

    invalid_dates = [file.date for file in invalid_files]
    skipped_counts = {
        run.date: bisect(invalid_dates, run.date)
        - bisect(invalid_dates, run.previous_date)
        for run in archive.pairs()
    }
    recovered_runs = {date: count for date, count in skipped_counts.items() if count}
    withdrawn_counts_df = local_frame(
        store.spark, recovered_runs.items(), "run_date date, n_withdrawn int"
    )
    return Ledger.of_runs(Ledger(store).read(list(recovered_runs))).join(
        F.broadcast(withdrawn_counts_df), "run_date"
    )
