"""Legacy snapshot diff that identifies a row by its key plus a *version* column.

A key is modified only if it has both a removed and an added version. Changes to other columns are not detected.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.model import ADDED, MODIFIED, REMOVED
from snapledger.operators.columns import union_by_name
from snapledger.operators.diff import DiffSpec, SnapshotDiff
from snapledger.operators.joins import null_safe_join, broadcast_if_small, salted_join
from snapledger.session import pin, estimate_parallelism

_COPIES_PER_CHUNK = 100_000
# Maps each side's column suffix to its is_current value.
_SIDES = {"new": True, "prev": False}


class VersionDiff:
    """Version-based diff over the same input as :class:`SnapshotDiff`. Modified rows keep their *previous* values."""

    def __init__(
        self, snapshots: DataFrame, key: str, version: str, carried: Sequence[str]
    ):
        spec = DiffSpec(key=(key, version), watched=(), carried=tuple(carried))
        self._sides = snapshots
        self._diff = SnapshotDiff(snapshots, spec)
        self._key = key
        self._version = version
        self._columns = ["change_type", "row_pos", *spec.key, *spec.columns]

    def version_anti_join(self) -> DataFrame:
        """Return rows whose key and version are not in the other snapshot: ``added`` if current, else ``removed``."""
        return self._diff.rows().select(*self._columns)

    def version_modified(self, unmatched: DataFrame) -> DataFrame:
        """Return the removed rows in ``unmatched`` whose key has a new version, marked as modified."""
        removed = unmatched.filter(F.col("change_type") == REMOVED)
        return null_safe_join(
            removed, self._modified_keys, [self._key], "left_semi"
        ).withColumn("change_type", F.lit(MODIFIED))

    def exclude_modified(self, unmatched: DataFrame) -> DataFrame:
        """Return the rows in ``unmatched`` whose key has only added or only removed versions."""
        return null_safe_join(unmatched, self._modified_keys, [self._key], "left_anti")

    def attach_versions(self, modified: DataFrame) -> DataFrame:
        """Join each modified row to its key's current and previous rows, adding ``*_new`` and ``*_prev`` versions.

        Duplicate keys fan out by design. To limit skew, the joins are salted and run on distinct versions with their
        row counts. The duplicates are expanded last, in repartitioned chunks.
        """
        new_col = f"{self._version}_new"
        prev_col = f"{self._version}_prev"
        versions = [self._versions_on(side).drop("row_pos") for side in _SIDES]
        return (
            salted_join(modified, versions, [self._key], "row_pos")
            .withColumn(
                "made",
                F.expr(
                    f"explode(sequence(0, n_new * n_prev - 1, {_COPIES_PER_CHUNK}))"
                ),
            )
            .repartition(
                estimate_parallelism(modified.sparkSession),
                "row_pos",
                new_col,
                prev_col,
                "made",
            )
            .withColumn(
                "copy",
                F.expr(
                    f"explode(sequence(1, least(n_new * n_prev - made, {_COPIES_PER_CHUNK})))"
                ),
            )
            .drop("n_new", "n_prev", "made", "copy")
        )

    def rows(self) -> DataFrame:
        """Return all added, removed and modified rows, including duplicates."""
        unmatched = pin(self.version_anti_join())
        return union_by_name(
            self.exclude_modified(unmatched),
            self.attach_versions(self.version_modified(unmatched)),
        )

    def first_rows(self) -> DataFrame:
        """Return the first of :meth:`rows` per key, version and change type, without fanning out duplicate keys."""
        unmatched = self._diff.first_rows().select(*self._columns)
        modified = self.version_modified(unmatched)
        for side in _SIDES:
            version = f"{self._version}_{side}"
            first_versions = (
                self._versions_on(side)
                .groupBy(self._key)
                .agg(F.min_by(version, "row_pos").alias(version))
            )
            modified = null_safe_join(modified, first_versions, [self._key])
        return union_by_name(self.exclude_modified(unmatched), modified)

    def _versions_on(self, side: str) -> DataFrame:
        renamed = self._versions.withColumnsRenamed(
            {self._version: f"{self._version}_{side}", "n": f"n_{side}"}
        )
        return renamed.filter(F.col("is_current") == _SIDES[side]).drop("is_current")

    @cached_property
    def _versions(self) -> DataFrame:
        """Distinct versions of each modified key per snapshot, with their row count ``n`` and first ``row_pos``."""
        versions = self._sides.join(self._modified_keys, self._key).groupBy(
            self._key, self._version, "is_current"
        )
        return pin(
            versions.agg(F.count("*").alias("n"), F.min("row_pos").alias("row_pos"))
        )

    @cached_property
    def _modified_keys(self) -> DataFrame:
        has_added, has_removed = (
            F.bool_or(F.col("change_type") == change_type)
            for change_type in (ADDED, REMOVED)
        )
        keys = self._diff.changes.groupBy(self._key).agg(
            (has_added & has_removed).alias("both")
        )
        return broadcast_if_small(keys.filter("both").drop("both"))
