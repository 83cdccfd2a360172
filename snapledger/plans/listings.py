"""Dashboard listings of ledger entries: display formatting, plus filtering, search and sorting for saved views."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.functions.changes import SUMMARY_SEPARATOR
from snapledger.functions.dates import format_date, parse_date_multi
from snapledger.functions.numbers import display_string, format_grouped_number, money
from snapledger.functions.text import empty_to_null, fill_null
from snapledger.model import ADDED, CHANGE_TYPES, DASH, MODIFIED, REMOVED
from snapledger.operators.columns import melt
from snapledger.operators.joins import broadcast_if_small
from snapledger.operators.ranking import with_row_number
from snapledger.plans.pages import AbsentColumns, change_counts, with_first_field

# Columns shown in each listing, in display order.
_DEFAULT_DISPLAY_COLUMNS = (
    "obtained_on",
    "program_code",
    "program_name",
    "institution_name",
    "study_level",
    "sector",
    "modality",
    "department",
    "municipality",
    "credits",
    "tuition",
    "periodicity",
    "registered_on",
    "field_broad",
    "division",
)
_MODIFIED_DISPLAY_COLUMNS = (
    "obtained_on",
    "change_summary",
    "program_code",
    "program_name",
    "institution_name",
    "study_level",
    "sector",
    "modality",
    "modality_prev",
    "department",
    "credits",
    "credits_prev",
    "tuition",
    "tuition_prev",
    "registered_on",
    "division",
)
DISPLAY_COLUMNS = {
    ADDED: _DEFAULT_DISPLAY_COLUMNS,
    REMOVED: _DEFAULT_DISPLAY_COLUMNS,
    MODIFIED: _MODIFIED_DISPLAY_COLUMNS,
}
RECORD_COLUMNS = (
    "obtained_on",
    "change_summary",
    "program_code",
    "program_name",
    "institution_name",
    "study_level",
    "sector",
    "modality",
    "modality_prev",
    "department",
    "municipality",
    "credits",
    "credits_prev",
    "tuition",
    "tuition_prev",
    "periodicity",
    "registered_on",
    "field_broad",
    "division",
)
_NUMERIC_COLUMNS = (
    "program_code",
    "credits",
    "credits_prev",
    "tuition",
    "tuition_prev",
)

# Filters shared by all listings. Modality applies only to additions and removals, changed field only to modifications.
_COMMON_FACETS = ("study_level", "sector", "division", "department")
_TEXT_SETTINGS = (*_COMMON_FACETS, "modality", "changed_field")


def _is_modified() -> Column:
    return F.col("change_type") == MODIFIED


def display_value(name: str) -> Column:
    """Return a column's display string, which is never null."""
    if name == "obtained_on":
        return format_date("run_date")
    return display_string(name) if name in _NUMERIC_COLUMNS else fill_null(name, "")


def rank_newest_first(entries: DataFrame, listing: str = "change_type") -> DataFrame:
    """Add each entry's ``position`` in its listing, ordered by run date descending with nulls last."""
    return with_row_number(
        entries, [listing], [F.desc_nulls_last("run_date"), "row_pos"]
    )


def to_display_records(
    entries: DataFrame, absent_columns: AbsentColumns = ()
) -> DataFrame:
    """Convert entries to records of display strings, each with its listing position.

    Missing values become empty strings. Columns not shown in the listing or absent from its ledger are null.
    """

    def build_display_column(name: str) -> Column:
        change_types = [
            kind
            for kind, names in DISPLAY_COLUMNS.items()
            if name in names and (kind, name) not in absent_columns
        ]
        value = display_value(name)
        return (
            value
            if len(change_types) == len(CHANGE_TYPES)
            else F.when(F.col("change_type").isin(change_types), value)
        )

    values = [build_display_column(name).alias(name) for name in RECORD_COLUMNS]
    records = entries.select("change_type", "row_pos", "run_date", *values)
    return rank_newest_first(records).select(
        "change_type", "row_pos", "position", *RECORD_COLUMNS
    )


def sort_by_column(
    entries: DataFrame,
    column: str,
    descending: bool = False,
    as_text: bool = False,
    name: str = "position",
) -> DataFrame:
    """Rank all entries in each listing by ``column``, breaking ties by latest run date.

    ``as_text`` sorts display strings lexicographically, so 9 follows 10. Otherwise numbers and dates sort by value,
    with nulls last in either direction.
    """
    return _with_sort_position(
        entries, "change_type", column, descending, as_text, ["row_pos"], name
    )


def _with_sort_position(
    entries: DataFrame,
    listing: str,
    column: str,
    descending: bool,
    as_text: bool,
    tiebreakers: Sequence[str],
    name: str,
) -> DataFrame:
    if not as_text and column in _NUMERIC_COLUMNS:
        sort_key = money(column)
    elif not as_text and column in ("obtained_on", "registered_on"):
        sort_key = parse_date_multi(column)
    else:
        sort_key = display_value(column)
    direction = F.desc_nulls_last if descending else F.asc_nulls_last
    order_by = [direction("sort_key"), F.desc_nulls_last("run_date"), *tiebreakers]
    return with_row_number(
        entries.withColumn("sort_key", sort_key), [listing], order_by, name
    ).drop("sort_key")


def facet_values(entries: DataFrame) -> DataFrame:
    """Return the distinct values per listing and facet, ranked descending for run dates and ascending otherwise."""
    facets = {name: F.col(name) for name in _COMMON_FACETS} | {
        "run_date": format_date("run_date"),
        "modality": F.when(~_is_modified(), F.col("modality")),
        "first_field": F.when(_is_modified(), F.col("first_field")),
    }
    unpivoted = with_first_field(entries).select(
        "change_type", melt(facets, "facet", "value")
    )
    order_by = [F.when(F.col("facet") == "run_date", F.col("value")).desc(), "value"]
    return with_row_number(
        unpivoted.filter(F.isnotnull("value")).distinct(),
        ["change_type", "facet"],
        order_by,
    )


def _optional_filter(setting: str, condition: Column) -> Column:
    return F.isnull(f"view.{setting}") | condition


def _equals_setting(name: str) -> Column:
    return _optional_filter(name, F.col(name) == F.col(f"view.{name}"))


def _matches_facets() -> Column:
    matches_common = reduce(and_, map(_equals_setting, (*_COMMON_FACETS, "run_date")))
    return matches_common & (_is_modified() | _equals_setting("modality"))


def _matches_first_changed_field() -> Column:
    return F.startswith("change_summary", "view.changed_field")


def _search_text() -> Column:
    def concat_values(columns: Sequence[str]) -> Column:
        return F.concat_ws(" ", *map(display_value, columns))

    return F.lower(
        F.when(_is_modified(), concat_values(_MODIFIED_DISPLAY_COLUMNS)).otherwise(
            concat_values(_DEFAULT_DISPLAY_COLUMNS)
        )
    )


class SavedViews:
    """Saved filter settings, all applied in one pass over the entries.

    Each method returns matching entries once per view, with ``view_id``. Filters use exact, literal matching.
    """

    def __init__(self, views: DataFrame):
        settings = F.struct(
            *[empty_to_null(name).alias(name) for name in _TEXT_SETTINGS],
            F.lower(empty_to_null("search_text")).alias("search_text"),
            "run_date",
        )
        self._views = views
        valid_views = views.filter(F.col("change_type").isin(*CHANGE_TYPES))
        self._settings = broadcast_if_small(
            valid_views.select("view_id", "change_type", settings.alias("view"))
        )

    def facet_filter(self, entries: DataFrame) -> DataFrame:
        """Return entries that match every facet set in a view."""
        return entries.join(self._settings, "change_type").filter(_matches_facets())

    def text_search(self, entries: DataFrame) -> DataFrame:
        """Return entries whose space-joined display values contain a view's search text.

        The search is case-insensitive, and ``match_at`` is the position of the match.
        """
        candidates = self._with_lines(entries).withColumn(
            "match_at", F.position("view.search_text", "search_line")
        )
        return candidates.filter(F.contains("search_line", "view.search_text"))

    def changed_field_filter(self, entries: DataFrame) -> DataFrame:
        """Return modifications whose summary lists a view's changed field in any position.

        ``is_first`` flags those that list it first, which are the ones the dashboard shows.
        """
        matches_later_field = F.contains(
            "change_summary", F.concat(F.lit(SUMMARY_SEPARATOR), "view.changed_field")
        )
        modified = entries.filter(_is_modified()).join(self._settings, "change_type")
        return modified.filter(
            _matches_first_changed_field() | matches_later_field
        ).withColumn("is_first", _matches_first_changed_field())

    def shown(self, entries: DataFrame) -> DataFrame:
        """Return entries matching all of a view's facet, changed field and search filters. Supports streaming input."""
        return self._with_lines(entries).filter(
            _matches_facets()
            & (
                ~_is_modified()
                | _optional_filter("changed_field", _matches_first_changed_field())
            )
            & _optional_filter(
                "search_text", F.contains("search_line", "view.search_text")
            )
        )

    def match_count(self, entries: DataFrame) -> DataFrame:
        """Return each view's matching entry count and the total count for its listing."""
        match_counts = self.shown(entries).groupBy("view_id").count()
        return (
            self._views.join(match_counts, "view_id", "left")
            .join(change_counts(entries), "change_type", "left")
            .select(
                "view_id",
                F.zeroifnull("count").alias("n_shown"),
                F.zeroifnull("n").alias("n_total"),
            )
        )

    def formatted_listing(
        self, entries: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Format each view's rows for display: newest first, with thousands separators and dashes for missing values."""

        def format_column(name: str) -> Column:
            plain_text = fill_null(empty_to_null(display_value(name)), DASH)
            if name.startswith("tuition"):
                return format_grouped_number(display_value(name))
            if name.startswith("credits"):
                return F.when(
                    _is_modified(), format_grouped_number(display_value(name))
                ).otherwise(plain_text)
            return plain_text

        matched = self.shown(entries).select(
            "view_id", "change_type", "run_date", "row_pos", *columns
        )
        ranked = rank_newest_first(matched, listing="view_id")
        return ranked.select(
            "view_id",
            "row_pos",
            "position",
            *[format_column(name).alias(name) for name in columns],
        )

    def sorted_listing(
        self,
        stored_entries: DataFrame,
        columns: Sequence[str],
        sort_by: str,
        descending: bool = False,
        as_text: bool = True,
    ) -> DataFrame:
        """Return each view's stored ledger entries as display values, with ``position`` as in :func:`sort_by_column`.

        For ties on the same date, seed entries sort before run entries. ``n_total`` is the listing's total row count.
        """
        entry_key = ["origin", "row_pos"]
        required_columns = dict.fromkeys(
            ["view_id", "change_type", "run_date", *entry_key, *columns, sort_by]
        )
        matched = self.shown(stored_entries).select(*required_columns)
        ranked = _with_sort_position(
            matched, "view_id", sort_by, descending, as_text, entry_key, "position"
        )
        totals = change_counts(
            stored_entries.filter(F.col("change_type").isin(*CHANGE_TYPES))
        )
        display_columns = [display_value(name).alias(name) for name in columns]
        return ranked.join(F.broadcast(totals), "change_type").select(
            "view_id",
            *entry_key,
            "position",
            F.col("n").alias("n_total"),
            *display_columns,
        )

    def _with_lines(self, entries: DataFrame) -> DataFrame:
        return entries.withColumn("search_line", _search_text()).join(
            self._settings, "change_type"
        )
