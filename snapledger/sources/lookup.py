"""Manually maintained lookup from a programme's detailed field of study to a university division."""

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapledger.functions.text import fill_null
from snapledger.model import UNCLASSIFIED
from snapledger.operators.joins import null_safe_join, broadcast_if_small


class DivisionLookup:
    """Lookup table of ``(row_pos, field_detailed, division)``, which may contain duplicate or conflicting mappings.

    Joins are exact and null-safe on ``field_detailed``. Each method adds a ``division`` column and keeps all input rows.
    """

    def __init__(self, listings: DataFrame):
        self.listings = listings

    @cached_property
    def divisions(self) -> DataFrame:
        """Distinct divisions per field, ranked by first occurrence (``division_pos``) and counted (``n_divisions``)."""
        distinct_df = self.listings.groupBy("field_detailed", "division").agg(
            F.min("row_pos").alias("listed_at")
        )
        field_window = Window.partitionBy("field_detailed")
        ranked_df = distinct_df.select(
            "field_detailed",
            "division",
            F.row_number()
            .over(field_window.orderBy("listed_at"))
            .alias("division_pos"),
            F.count("*").over(field_window).alias("n_divisions"),
        )
        return broadcast_if_small(ranked_df)

    def with_every_division(self, df: DataFrame) -> DataFrame:
        """Return each row once per division mapped to its field, with ``division_pos``."""
        return self._join(df, self.divisions.drop("n_divisions")).withColumns(
            {
                "division": fill_null("division", UNCLASSIFIED),
                "division_pos": F.coalesce("division_pos", F.lit(1)),
            }
        )

    def with_last_division(self, df: DataFrame) -> DataFrame:
        """Add the last division mapped to each row's field. This is the division recorded in the ledger."""
        return self._with_one(df, "division_pos = n_divisions").fillna(
            {"division": UNCLASSIFIED}
        )

    def with_first_division(self, df: DataFrame) -> DataFrame:
        """Add the first division mapped to each row's field, or null if unmatched, as the legacy job does."""
        return self._with_one(df, "division_pos = 1")

    def with_certain_division(self, df: DataFrame) -> DataFrame:
        """Add the division where the mapping is unambiguous, and null otherwise."""
        return self._with_one(
            df,
            f"n_divisions = 1 AND field_detailed IS NOT NULL AND division <> '{UNCLASSIFIED}'",
        )

    def _with_one(self, df: DataFrame, condition: str) -> DataFrame:
        return self._join(
            df, self.divisions.filter(condition).select("field_detailed", "division")
        )

    @staticmethod
    def _join(df: DataFrame, divisions_df: DataFrame) -> DataFrame:
        return null_safe_join(
            df.drop("division"), divisions_df, ["field_detailed"], "left"
        )
