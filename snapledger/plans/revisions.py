"""Change log of ledger updates, for consumers that have already processed an earlier state.

A late or corrected file retracts entries that may have been mailed or copied downstream. A numbered *revision* lists
the run entries ``inserted``, ``updated`` or ``deleted`` since the previous one. The log is append-only and supports
both reading the ledger as of any revision and computing the net changes between revisions.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapledger.operators.ranking import keep_last
from snapledger.sources import schemas
from snapledger.sources.ledger import Ledger
from snapledger.sources.store import Dataset, Store

INSERTED = "inserted"
UPDATED = "updated"
DELETED = "deleted"

REVISIONS = Dataset(
    "ledger_revisions",
    StructType(
        [
            *schemas.build_schema(revision=schemas.LONG, action=schemas.TEXT),
            *schemas.STORED_LEDGER,
        ]
    ),
    ("run_date",),
)

_KEY_COLUMNS = ["program_id", "run_date", "change_type"]
_VALUE_COLUMNS = [
    name for name in schemas.STORED_LEDGER.names if name not in _KEY_COLUMNS
]


def diff_ledger_states(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the entries that differ between two states, with their ``action``. Deleted ones keep their last values."""
    old, new = (
        entries.select(*_KEY_COLUMNS, F.struct(*_VALUE_COLUMNS).alias(side))
        for entries, side in ((before, "old"), (after, "new"))
    )
    action = (
        F.when(F.isnull("old"), INSERTED)
        .when(F.isnull("new"), DELETED)
        .otherwise(UPDATED)
    )
    changed = old.join(new, _KEY_COLUMNS, "full").filter("NOT old <=> new")
    return changed.select(
        action.alias("action"), *_KEY_COLUMNS, F.coalesce("new", "old").alias("entry")
    ).select("action", *_KEY_COLUMNS, "entry.*")


class RevisionLog:
    """Revision history of a store's ledger, numbered from 1. Revision 0 is the empty ledger."""

    def __init__(self, store: Store):
        self._store = store

    @property
    def latest(self) -> int:
        """The latest revision number."""
        return max(self._store.progress(REVISIONS.name), 0)

    def read(self, run_dates: Sequence[dt.date] | None = None) -> DataFrame:
        """Read the logged entries with their ``revision`` and ``action``, optionally filtered by run date."""
        return self._store.read(REVISIONS, run_dates)

    def record(self, run_dates: Sequence[dt.date] | None = None) -> int:
        """Log the ledger's changes since the latest revision and return the new revision number.

        Pass the affected ``run_dates`` to avoid reading other partitions; the first revision always covers all dates.
        When called inside the writing job's transaction, the ledger and its revision are committed atomically.
        """
        with self._store.transaction():
            revision = self.latest + 1
            dates = run_dates if revision > 1 else None
            if dates is None or dates:
                current_entries = Ledger.of_runs(Ledger(self._store).read(dates))
                changes = diff_ledger_states(
                    self.as_of(revision - 1, dates), current_entries
                )
                revision_rows = changes.withColumn(
                    "revision", F.lit(revision).cast("bigint")
                )
                self._store.append(
                    REVISIONS, revision_rows.hint("rebalance", "run_date")
                )
            self._store.record_progress(REVISIONS.name, revision)
        return revision

    def as_of(
        self, revision: int, run_dates: Sequence[dt.date] | None = None
    ) -> DataFrame:
        """Return the run entries as of a revision, optionally filtered by run date."""
        self._require(revision)
        last_entries = keep_last(
            self.read(run_dates).filter(F.col("revision") <= revision),
            _KEY_COLUMNS,
            ["revision"],
        )
        return last_entries.filter(F.col("action") != DELETED).select(
            *schemas.STORED_LEDGER.names
        )

    def since(self, revision: int) -> DataFrame:
        """Return the net changes from a revision to the latest one. Changes that were later reverted are excluded."""
        self._require(revision)
        changed_dates = (
            self.read()
            .filter(F.col("revision") > revision)
            .select("run_date")
            .distinct()
        )
        dates = [row.run_date for row in changed_dates.collect()]
        return diff_ledger_states(
            self.as_of(revision, dates), self.as_of(self.latest, dates)
        )

    def _require(self, revision: int) -> None:
        if not 0 <= revision <= self.latest:
            raise ValueError(
                f"There is no revision {revision}; the latest is {self.latest}."
            )
