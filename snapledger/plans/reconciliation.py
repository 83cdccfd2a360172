"""Reconcile the catalogue row by row between any two dates, independently of the ledger.

The ledger has one entry per change and run. This module instead reports exactly which rows, including duplicates, were
added, removed or retained over a whole period, and whether their counts add up to the sizes of the two snapshots.
"""

import datetime as dt
from functools import partial

from pyspark.sql import functions as F

from snapledger.model import PROGRAM_COLUMNS
from snapledger.operators.diff import PROGRAMS
from snapledger.operators.membership import SnapshotMembership
from snapledger.session import run_concurrently
from snapledger.sources.archive import Archive, ArchivedFile, Run, add_run_dates
from snapledger.sources.store import Dataset, Store

RECONCILIATION = "reconciliation"
ADDED_ROWS, REMOVED_ROWS, SURVIVING_ROWS, ONE_SIDED_KEYS, SHARED_KEYS, BALANCE = (
    Dataset(name, publication=RECONCILIATION)
    for name in (
        "added_rows",
        "removed_rows",
        "surviving_rows",
        "one_sided_keys",
        "shared_keys",
        "balance",
    )
)


def period(
    archive: Archive, since: dt.date | None = None, until: dt.date | None = None
) -> Run:
    """Return the run comparing the snapshots as of ``since`` and ``until``. Defaults to the two latest snapshots."""
    end_file = _get_file_as_of(archive, until or dt.date.max)
    start_file = _get_file_as_of(archive, since or end_file.date - dt.timedelta(days=1))
    if start_file.date >= end_file.date:
        raise ValueError(
            f"No snapshot of the period is later than that of {start_file.date}."
        )
    return archive.runs([start_file, end_file])[1]


def reconcile(archive: Archive, run: Run, store: Store) -> None:
    """Atomically publish the added, removed and surviving rows of a :func:`period`, with their keys and balance."""
    membership = SnapshotMembership(
        archive.both_sides(run).select("is_current", "row_pos", *PROGRAM_COLUMNS),
        PROGRAMS.key,
    )
    snapshot_date = F.when(F.col("is_current"), run.date).otherwise(run.previous_date)
    outputs = {
        ADDED_ROWS: membership.added_rows(),
        REMOVED_ROWS: membership.removed_rows(),
        SURVIVING_ROWS: membership.surviving_rows()
        .withColumn("snapshot_date", snapshot_date)
        .drop("is_current"),
        ONE_SIDED_KEYS: membership.key_except(),
        SHARED_KEYS: membership.key_intersect(),
        BALANCE: add_run_dates(membership.balance(), run),
    }
    with store.transaction():
        run_concurrently(
            store.spark,
            *[partial(store.replace, *output) for output in outputs.items()],
        )


def _get_file_as_of(archive: Archive, date: dt.date) -> ArchivedFile:
    snapshots = archive.latest_snapshots(until=date)
    if not snapshots:
        raise ValueError("The archive has no snapshot early enough for this period.")
    return snapshots[0]
