"""Set operations on the keys of two snapshots, and selection of the matching rows.

Only keys are shuffled, each at most once per task. Keys present in just one snapshot are usually few, and are
broadcast when small enough to avoid shuffling full rows. Key comparison is null-safe.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.operators.joins import (
    MAX_BROADCAST_POSITIONS,
    null_safe_join,
    broadcast_if_small,
)


def key_presence(snapshots: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count each key's rows per snapshot, split by ``is_current`` into ``n_current`` and ``n_previous``."""
    counts = map(
        F.expr,
        ["count_if(is_current) AS n_current", "count_if(NOT is_current) AS n_previous"],
    )
    return snapshots.groupBy(*key).agg(*counts)


class SnapshotMembership:
    """Compare the key sets of two snapshots, distinguished by ``is_current``. Rows are never deduplicated."""

    def __init__(
        self,
        snapshots: DataFrame,
        key: Sequence[str],
        max_broadcast_keys: int = MAX_BROADCAST_POSITIONS,
    ):
        self._sides = snapshots
        self._key = key
        self._max_broadcast_keys = max_broadcast_keys

    def key_except(self) -> DataFrame:
        """Return the distinct keys present in only one snapshot, with ``in_current`` indicating which."""
        unmatched = key_presence(self._sides, self._key).filter(
            "n_current = 0 OR n_previous = 0"
        )
        return unmatched.select(
            *self._key, (F.col("n_current") > 0).alias("in_current")
        )

    def key_intersect(self) -> DataFrame:
        """Return the distinct keys present in both snapshots."""
        return (
            key_presence(self._sides, self._key)
            .filter("n_current > 0 AND n_previous > 0")
            .select(*self._key)
        )

    def added_rows(self) -> DataFrame:
        """Return all current rows whose key is not in the previous snapshot."""
        return self._of_one_sided_keys(self._sides.filter("is_current"))

    def removed_rows(self) -> DataFrame:
        """Return all previous rows whose key is not in the current snapshot, i.e. its last known state."""
        return self._of_one_sided_keys(self._sides.filter("NOT is_current"))

    def surviving_rows(self) -> DataFrame:
        """Return all rows whose key is in both snapshots, keeping the ``is_current`` flag."""
        return null_safe_join(self._sides, self._one_sided, self._key, "left_anti")

    def balance(self) -> DataFrame:
        """Return a one-row reconciliation that counts every key and row as added, removed or surviving."""
        return key_presence(self._sides, self._key).selectExpr(
            "count_if(n_previous = 0) AS added_keys",
            "count_if(n_current = 0) AS removed_keys",
            "count_if(n_current > 0 AND n_previous > 0) AS surviving_keys",
            "zeroifnull(sum(if(n_previous = 0, n_current, 0))) AS added_rows",
            "zeroifnull(sum(if(n_current = 0, n_previous, 0))) AS removed_rows",
            "zeroifnull(sum(if(n_previous > 0, n_current, 0))) AS surviving_rows_current",
            "zeroifnull(sum(if(n_current > 0, n_previous, 0))) AS surviving_rows_previous",
        )

    @cached_property
    def _one_sided(self) -> DataFrame:
        return broadcast_if_small(
            self.key_except().select(*self._key), self._max_broadcast_keys
        )

    def _of_one_sided_keys(self, df: DataFrame) -> DataFrame:
        return null_safe_join(
            df.drop("is_current"), self._one_sided, self._key, "left_semi"
        )
