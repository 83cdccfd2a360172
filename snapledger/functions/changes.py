"""Column expressions for comparing row versions and for building and parsing change summaries."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DecimalType, StringType

from snapledger.functions.numbers import format_decimal
from snapledger.functions.text import (
    WHITE_SPACE,
    Cell,
    as_column,
    empty_to_null,
    fill_null,
    trim_whitespace,
)
from snapledger.model import (
    ACTIVE,
    ADDED,
    INACTIVE,
    MODIFIED,
    OTHER_CHANGE,
    OTHER_FIELD,
    REMOVED,
)

SUMMARY_SEPARATOR = " | "

_EDITS_SCHEMA = (
    "array<struct<column_name: string, old_value: string, new_value: string>>"
)


def format_value(value: Cell, data_type: DataType) -> Column:
    """Format a typed value as a string, using plain decimals and ISO dates. Empty strings become null."""
    if isinstance(data_type, StringType):
        return empty_to_null(value)
    if isinstance(data_type, DecimalType) and data_type.scale > 0:
        return format_decimal(as_column(value))
    return as_column(value).cast("string")


def format_edit(name: Column, old: Column, new: Column) -> Column:
    """Build one summary segment, ``name: old → new``, from two formatted values."""
    return F.concat(
        name, F.lit(": "), fill_null(old, "null"), F.lit(" → "), fill_null(new, "null")
    )


class RowComparison:
    """Builds change detection expressions for a DataFrame with ``current`` and ``previous`` row structs.

    Comparisons are type-aware and null-safe, and empty strings equal null. Columns listed in the optional
    ``absent_columns`` array are ignored, because a column missing from one download does not count as a change.
    """

    def __init__(self, aligned_df: DataFrame):
        schema = aligned_df.schema
        self._types = {
            field.name: field.dataType for field in schema["current"].dataType
        }
        self._knows_absent = "absent_columns" in schema.names

    def values(self, name: str) -> tuple[Column, Column]:
        """Return the previous and current values of a column."""
        return F.col(f"previous.`{name}`"), F.col(f"current.`{name}`")

    def differs(self, name: str) -> Column:
        """Return whether the column changed."""
        return self.any_differs([name])

    def any_differs(self, names: Sequence[str]) -> Column:
        """Return whether any of the columns changed."""
        return F.expr(" OR ".join(map(self._difference, names)) or "false")

    def _difference(self, name: str) -> str:
        old = f"previous.`{name}`"
        new = f"current.`{name}`"
        is_string = isinstance(self._types[name], StringType)
        predicate = (
            f"ifnull({old}, '') <> ifnull({new}, '')"
            if is_string
            else f"NOT {old} <=> {new}"
        )
        return (
            f"({predicate} AND NOT array_contains(absent_columns, '{name}'))"
            if self._knows_absent
            else predicate
        )

    def change_type(self, tracked_columns: Sequence[str]) -> Column:
        """Return ``added``, ``removed`` or ``modified``; null if both versions exist and no tracked column changed."""
        return (
            F.when(F.isnull("previous"), ADDED)
            .when(F.isnull("current"), REMOVED)
            .when(self.any_differs(tracked_columns), MODIFIED)
        )

    def changed_names(self, names: Sequence[str]) -> Column:
        """Return the changed column names as a comma-separated string."""
        return F.concat_ws(",", *[F.when(self.differs(name), name) for name in names])

    def edits(self, names: Sequence[str]) -> Column:
        """Return an array of ``(column_name, old_value, new_value)`` for changed columns, with formatted values."""

        def build_edit(name: str) -> Column:
            old, new = (
                format_value(value, self._types[name]) for value in self.values(name)
            )
            return F.struct(
                F.lit(name).alias("column_name"),
                old.alias("old_value"),
                new.alias("new_value"),
            )

        return F.array_compact(
            F.array(
                *[F.when(self.differs(name), build_edit(name)) for name in names]
            ).cast(_EDITS_SCHEMA)
        )

    def describe_changes(self, tracked_columns: Sequence[str]) -> Column:
        """Build a modified row's change summary, omitting invisible edits to leading or trailing whitespace."""

        def format_segment(edit: Column) -> Column:
            old, new = (
                fill_null(empty_to_null(trim_whitespace(edit[side])), "null")
                for side in ("old_value", "new_value")
            )
            return F.when(old != new, format_edit(edit["column_name"], old, new))

        # Inlining this expression for each column would generate a method too large for the JVM to compile.
        segments = F.transform(self.edits(tracked_columns), format_segment)
        return F.regexp_replace(
            F.array_join(segments, SUMMARY_SEPARATOR), r"^\z", OTHER_CHANGE
        )


def _extract_field_name(piece: Column) -> Column:
    return trim_whitespace(F.substring_index(piece, ":", 1))


def first_changed_field(summary: Cell) -> Column:
    """Extract the first field name from a stored change summary."""
    return _extract_field_name(fill_null(empty_to_null(summary), OTHER_FIELD))


def changed_fields(summary: Cell) -> Column:
    """Extract the distinct field names from a stored change summary, preserving order."""
    segments = F.split(
        fill_null(empty_to_null(summary), OTHER_FIELD), rf"\Q{SUMMARY_SEPARATOR}\E"
    )
    return F.array_distinct(F.transform(segments, _extract_field_name))


def rename_fields(summary: Cell, field_mapping: Mapping[str, str]) -> Column:
    """Rename the fields in a stored change summary, preserving all other text, including whitespace."""
    rename_map = F.map_from_arrays(
        F.lit(list(field_mapping)), F.lit(list(field_mapping.values()))
    )

    def rename_field(piece: Column) -> Column:
        start = F.length(piece) - F.length(F.ltrim(piece, F.lit(WHITE_SPACE))) + 1
        new_name = F.when(
            piece.contains(":"),
            F.try_element_at(rename_map, _extract_field_name(piece)),
        )
        return F.coalesce(
            F.overlay(piece, new_name, start, F.length(_extract_field_name(piece))),
            piece,
        )

    return F.array_join(
        F.transform(F.split(summary, rf"\Q{SUMMARY_SEPARATOR}\E"), rename_field),
        SUMMARY_SEPARATOR,
    )


def status_label(is_active: Column) -> Column:
    """Return the display label for a programme's status."""
    return F.when(is_active, ACTIVE).otherwise(INACTIVE)


def status_flag(change_type: Cell) -> Column:
    """Return a programme's status immediately after a change of the given type."""
    return status_label(as_column(change_type) != REMOVED)


def version_key(program_id: Cell, credits: Cell) -> Column:
    """Build the legacy composite key from programme ID and credits, e.g. ``123-40``."""
    return F.concat_ws(
        "-", as_column(program_id).cast("string"), as_column(credits).cast("string")
    )
