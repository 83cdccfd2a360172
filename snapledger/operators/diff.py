"""Key-based snapshot diff: detect added, removed and modified keys, and their column-level changes."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.changes import RowComparison
from snapledger.model import (
    ADDED,
    ATTRIBUTE_COLUMNS,
    MODIFIED,
    REMOVED,
    TRACKED_COLUMNS,
)
from snapledger.operators.alignment import align_sides, filter_candidate_rows
from snapledger.operators.columns import union_by_name
from snapledger.operators.joins import null_safe_join, broadcast_if_small
from snapledger.session import pin

_SIDES = ("current", "previous")
_SIDE_COLUMNS = (*_SIDES, "absent_columns")


@dataclass(frozen=True)
class DiffSpec:
    """A diff's ``key`` columns, change-tracked (``watched``) columns and pass-through (``carried``) columns."""

    key: tuple[str, ...]
    watched: tuple[str, ...]
    carried: tuple[str, ...] = ()

    @property
    def columns(self) -> tuple[str, ...]:
        """All non-key columns that the diff reads."""
        return tuple(
            name
            for name in dict.fromkeys(self.carried + self.watched)
            if name not in self.key
        )


PROGRAMS = DiffSpec(
    key=("program_id",), watched=TRACKED_COLUMNS, carried=ATTRIBUTE_COLUMNS
)


@dataclass(frozen=True)
class DiffCounts:
    """Row counts per change type (including duplicates), and per side for duplicated keys present in both snapshots."""

    n_added: int = 0
    n_removed: int = 0
    n_modified: int = 0
    repeated_current: int = 0
    repeated_previous: int = 0


def on_both_sides() -> Column:
    """Return a predicate that is true when an aligned row's key exists in both snapshots."""
    return F.isnotnull("current") & F.isnotnull("previous")


def classify_changes(aligned: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
    """Add ``change_type`` to an aligned DataFrame. It is null for unchanged keys."""
    return aligned.withColumn(
        "change_type", RowComparison(aligned).change_type(tracked_columns)
    )


def filter_changed_rows(
    aligned: DataFrame, tracked_columns: Sequence[str]
) -> DataFrame:
    """Return the aligned rows that changed, with their ``change_type``."""
    return classify_changes(aligned, tracked_columns).filter(F.isnotnull("change_type"))


def edits(aligned: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name``, ``old_value`` and ``new_value`` as strings per changed cell of keys in both snapshots."""
    changed = aligned.filter(on_both_sides() & ~F.equal_null("current", "previous"))
    return changed.select("*", F.inline(RowComparison(aligned).edits(columns))).drop(
        *_SIDE_COLUMNS
    )


def resolve_duplicates(changes: DataFrame, last: bool) -> DataFrame:
    """Deduplicate each side of the changes from :func:`align_sides` to a single row, and add the ``copies`` count.

    The first row is kept. If ``last`` is set, additions and removals keep the last row instead, matching the ledger.
    """

    def select_row(side: Column) -> Column:
        first = side.dropFields("copies", "last")
        return (
            F.coalesce(F.when(F.col("change_type") != MODIFIED, side["last"]), first)
            if last
            else first
        )

    row_count = F.coalesce("current.copies", "previous.copies")
    return changes.withColumns(
        {"copies": row_count} | {side: select_row(F.col(side)) for side in _SIDES}
    )


def flatten_changes(changes: DataFrame, tracked_columns: Sequence[str]) -> DataFrame:
    """Flatten changes to the current row (previous for removals), with ``*_prev`` and a summary for modifications."""
    field_names = [
        name for name in changes.schema["current"].dataType.names if name != "row_pos"
    ]
    passthrough_columns = [
        f"`{name}`" for name in changes.columns if name not in _SIDE_COLUMNS
    ]
    is_modified = F.col("change_type") == MODIFIED
    with_summary = changes.withColumns(
        {
            "change_summary": F.when(
                is_modified, RowComparison(changes).describe_changes(tracked_columns)
            ),
            "carried": F.coalesce("current", "previous"),
            "earlier": F.when(is_modified, F.col("previous")),
        }
    )
    prev_columns = [f"earlier.`{name}` AS `{name}_prev`" for name in field_names]
    return with_summary.selectExpr(
        *passthrough_columns, "carried.*", *prev_columns, "change_summary"
    )


def change_type_counts(weight: Column) -> list[Column]:
    """Build ``n_added``, ``n_removed`` and ``n_modified`` aggregates. An addition or removal counts as ``weight`` rows."""
    change_type = F.col("change_type")
    sums = [
        F.zeroifnull(F.sum(F.when(change_type == name, weight))).alias(f"n_{name}")
        for name in (ADDED, REMOVED)
    ]
    return [*sums, F.count_if(change_type == MODIFIED).alias("n_modified")]


class SnapshotDiff:
    """Diff of two snapshots. All outputs share two input scans: one for hashes and one for full rows.

    ``snapshots`` holds the rows of both, distinguished by ``is_current``. Rows with a duplicate key are ordered by
    ``row_pos``. ``absent_columns`` lists the columns missing from either snapshot.
    """

    def __init__(
        self,
        snapshots: DataFrame,
        spec: DiffSpec = PROGRAMS,
        absent_columns: Sequence[str] = (),
    ):
        self._sides = snapshots
        self._spec = spec
        self._watched = [name for name in spec.watched if name not in absent_columns]

    @cached_property
    def _unsettled(self) -> DataFrame:
        """Rows of changed or duplicated keys. All outputs derive from this small subset of the snapshots."""
        rows = self._sides.select(
            *self._spec.key, "row_pos", *self._spec.columns, "is_current"
        )
        return pin(
            filter_candidate_rows(
                rows, F.col("is_current"), self._spec.key, self._watched
            )
        )

    @cached_property
    def _notable(self) -> DataFrame:
        """One aligned row per changed or duplicated key."""
        aligned = align_sides(
            self._unsettled, F.col("is_current"), self._spec.key, self._spec.columns
        )
        has_duplicates = F.greatest("current.copies", "previous.copies") > 1
        return pin(
            classify_changes(aligned, self._watched).filter(
                F.isnotnull("change_type") | has_duplicates
            )
        )

    @property
    def changes(self) -> DataFrame:
        """One aligned row per changed key, with its ``change_type``."""
        return self._notable.filter(F.isnotnull("change_type"))

    @cached_property
    def counts(self) -> DiffCounts:
        """Change counts, plus row counts for duplicated keys that were compared using only their first row."""
        duplicates = [
            F.zeroifnull(F.sum(F.when(on_both_sides() & (row_count > 1), row_count)))
            for row_count in (F.col("current.copies"), F.col("previous.copies"))
        ]
        totals = self._notable.agg(
            *change_type_counts(F.coalesce("current.copies", "previous.copies")),
            *duplicates,
        )
        return DiffCounts(*totals.first())

    def entries(self) -> DataFrame:
        """Return one flattened row per changed key, as recorded in the ledger."""
        return flatten_changes(
            resolve_duplicates(self.changes, last=True), self._watched
        )

    def first_rows(self) -> DataFrame:
        """Return one flattened row per changed key, keeping the first of any duplicates."""
        return flatten_changes(
            resolve_duplicates(self.changes, last=False).drop("copies"), self._watched
        )

    def rows(self) -> DataFrame:
        """Return all rows of added and removed keys, including duplicates, and one row per modified key."""
        key = self._spec.key
        side = F.coalesce("current", "previous")
        duplicated = self.changes.filter(
            (F.col("change_type") != MODIFIED) & (side["copies"] > 1)
        )
        first_positions = broadcast_if_small(
            duplicated.select(*key, "change_type", side["row_pos"].alias("first_pos"))
        )
        duplicate_rows = null_safe_join(self._unsettled, first_positions, key).filter(
            "row_pos > first_pos"
        )
        return union_by_name(
            self.first_rows(), duplicate_rows.drop("first_pos", "is_current")
        )
