"""Compute the dashboard's page metrics: totals, timelines, rankings and the before-and-after chart.

Entries are counted as stored, including duplicates and invalid dates. A page is a table of *series rows*:
``(change_type, section, position, label, n)``.

Columns missing from a ledger are omitted from rankings and charts rather than shown as a single bar of nulls.
Without run dates there is no timeline or last run, and without summaries every first field is unknown.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapledger.functions.changes import first_changed_field
from snapledger.functions.dates import format_date
from snapledger.functions.numbers import parse_grouped_number
from snapledger.functions.text import truncate_label
from snapledger.model import ADDED, CHANGE_TYPES, MODIFIED, REMOVED, UNKNOWN_FIELD
from snapledger.operators.columns import union_by_name, melt
from snapledger.operators.counting import top_values, with_share
from snapledger.operators.joins import local_frame
from snapledger.operators.ranking import with_row_number
from snapledger.sources.archive import Archive, get_dated_files
from snapledger.sources.schemas import LONG, TEXT, build_schema

type Rankings = Mapping[str, Mapping[str, int]]
# (change type, column name) pairs identifying the columns missing from each ledger.
type AbsentColumns = Collection[tuple[str, str]]

# The columns ranked on each page, with the top-N limit for each.
_DETAIL_RANKING_LIMITS = {
    "study_level": 10,
    "sector": 10,
    "institution_name": 12,
    "division": 10,
    "department": 15,
    "modality": 10,
}
PAGE_RANKINGS: Rankings = {
    ADDED: _DETAIL_RANKING_LIMITS,
    REMOVED: _DETAIL_RANKING_LIMITS,
    MODIFIED: {
        "first_field": 15,
        "institution_name": 12,
        "study_level": 10,
        "division": 10,
        "department": 12,
    },
}
OVERVIEW_RANKINGS: Rankings = {
    ADDED: {"study_level": 10, "sector": 10, "division": 12},
    REMOVED: {"study_level": 10, "department": 12},
}
MAX_PIE_SLICES = 10
_FILE_ORDER = ("snapshot_date", "suffix", "file_id")

SERIES_ROW_SCHEMA = build_schema(
    change_type=TEXT, section=TEXT, position=LONG, label=TEXT, n=LONG
)


def with_first_field(entries: DataFrame) -> DataFrame:
    """Add ``first_field``, the first field listed in each entry's change summary."""
    has_summary = "change_summary" in entries.columns
    return entries.withColumn(
        "first_field",
        first_changed_field("change_summary") if has_summary else F.lit(UNKNOWN_FIELD),
    )


def is_absent(column: Column | str, absent: AbsentColumns) -> Column:
    """Return whether the named column is missing from the ledger for a row's ``change_type``."""
    return F.concat_ws("/", "change_type", F.lit(column)).isin(
        list(map("/".join, absent))
    )


def _change_types_df(entries: DataFrame, change_types: Sequence[str]) -> DataFrame:
    return local_frame(entries.sparkSession, zip(change_types), "change_type string")


def _append_zero_counts(counts: DataFrame, ledger_keys: DataFrame) -> DataFrame:
    return union_by_name(counts, ledger_keys.withColumn("n", F.lit(0).cast("bigint")))


def to_series_rows(df: DataFrame, scope_columns: Sequence[str] = ()) -> DataFrame:
    """Conform to the series row schema, preceded by the string ``scope_columns`` that identify each catalogue."""
    return df.to(
        StructType(
            [*build_schema(dict.fromkeys(scope_columns, TEXT)), *SERIES_ROW_SCHEMA]
        )
    )


def change_counts(
    entries: DataFrame, change_types: Sequence[str] = CHANGE_TYPES
) -> DataFrame:
    """Count rows per change type as ``n``, with 0 for types that have no rows."""
    unit_counts = entries.select("change_type", F.lit(1).cast("bigint").alias("n"))
    return (
        _append_zero_counts(unit_counts, _change_types_df(entries, change_types))
        .groupBy("change_type")
        .agg(F.sum("n").alias("n"))
    )


def run_timeline(entries: DataFrame, scope_columns: Sequence[str] = ()) -> DataFrame:
    """Count entries per change type and run date as ``n``. Null dates form a single group."""
    return entries.groupBy(*scope_columns, "change_type", "run_date").agg(
        F.count("*").alias("n")
    )


def latest_run_count(
    timeline: DataFrame, change_types: Sequence[str] = CHANGE_TYPES
) -> DataFrame:
    """Return each change type's ``total``, latest ``run_date`` and that run's ``n`` (all entries if none is dated)."""
    return _latest_runs(timeline, _change_types_df(timeline, change_types))


def _latest_runs(timeline: DataFrame, ledger_keys: DataFrame) -> DataFrame:
    latest = F.max(F.struct("run_date", "n")).alias("latest")
    totals = (
        _append_zero_counts(timeline, ledger_keys)
        .groupBy(*ledger_keys.columns)
        .agg(F.sum("n").alias("total"), latest)
    )
    return totals.select(*ledger_keys.columns, "total", "latest.*")


def ranking_limit(rankings: Rankings) -> Column:
    """Return the top-N limit for a row's ``change_type`` and ``section``, or null if no such ranking exists."""
    limits = {
        f"{kind}/{column}": limit
        for kind, column_limits in rankings.items()
        for column, limit in column_limits.items()
    }
    return F.map_from_arrays(F.lit(list(limits)), F.lit(list(limits.values())))[
        F.concat_ws("/", "change_type", "section")
    ]


def max_ranking_limit(rankings: Rankings) -> int:
    """Return the largest top-N limit across all rankings."""
    return max(
        limit for column_limits in rankings.values() for limit in column_limits.values()
    )


def facet_profile(
    entries: DataFrame, rankings: Rankings, scope_columns: Sequence[str] = ()
) -> DataFrame:
    """Return the most frequent values of each ranked column as series rows, using a single scan and count."""
    columns = {
        column: F.col(column)
        for column_limits in rankings.values()
        for column in column_limits
    }
    ranked_entries = with_first_field(
        entries.filter(F.col("change_type").isin(*rankings))
    )
    unpivoted = ranked_entries.select(
        *scope_columns, "change_type", melt(columns, "section", "label")
    )
    top_counts = top_values(
        unpivoted,
        "label",
        max_ranking_limit(rankings),
        [*scope_columns, "change_type", "section"],
    )
    return to_series_rows(
        top_counts.filter(F.col("position") <= ranking_limit(rankings)), scope_columns
    )


def headline_rows(timeline: DataFrame, ledger_keys: DataFrame) -> DataFrame:
    """Build the total and last-run rows for each row of ``ledger_keys`` (any scope columns plus ``change_type``)."""
    metrics_expr = "stack(2, 'total', string(NULL), total, 'last_run', string(run_date), n) AS (section, label, n)"
    rows = _latest_runs(timeline, ledger_keys).selectExpr(
        *ledger_keys.columns, "1 AS position", metrics_expr
    )
    return to_series_rows(rows, ledger_keys.drop("change_type").columns)


def timeline_rows(timeline: DataFrame, scope_columns: Sequence[str] = ()) -> DataFrame:
    """Convert a :func:`run_timeline` to series rows, ordered by date with nulls first."""
    sorted_runs = F.sort_array(F.collect_list(F.struct("run_date", "n")))
    runs_by_ledger = timeline.groupBy(*scope_columns, "change_type").agg(
        sorted_runs.alias("runs")
    )
    return runs_by_ledger.selectExpr("*", "posexplode(runs) AS (index, run)").select(
        *scope_columns,
        "change_type",
        F.lit("timeline").alias("section"),
        (F.col("index") + 1).cast("bigint").alias("position"),
        format_date("run.run_date").alias("label"),
        "run.n",
    )


def _rankings(
    entries: DataFrame, rankings: Rankings, absent: AbsentColumns
) -> DataFrame:
    entries_to_rank = (
        entries.drop("change_summary")
        if (MODIFIED, "change_summary") in absent
        else entries
    )
    return facet_profile(entries_to_rank, rankings).filter(
        ~is_absent(F.col("section"), absent)
    )


def _headlines(
    timeline: DataFrame, change_types: Sequence[str], absent: AbsentColumns
) -> DataFrame:
    has_no_runs = is_absent("obtained_on", absent) & (F.col("section") == "last_run")
    rows = headline_rows(timeline, _change_types_df(timeline, change_types))
    return rows.withColumn("n", F.when(has_no_runs, 0).otherwise(F.col("n")))


def _timelines(timeline: DataFrame, absent: AbsentColumns) -> DataFrame:
    return timeline_rows(timeline).filter(~is_absent("obtained_on", absent))


def build_ledger_pages(
    entries: DataFrame,
    change_types: Sequence[str] = CHANGE_TYPES,
    absent: AbsentColumns = (),
) -> DataFrame:
    """Build the series rows for each change type's page: total, last run, timeline and rankings."""
    timeline = run_timeline(entries.filter(F.col("change_type").isin(*change_types)))
    rankings = _rankings(
        entries, {name: PAGE_RANKINGS[name] for name in change_types}, absent
    )
    return (
        _headlines(timeline, change_types, absent)
        .union(_timelines(timeline, absent))
        .union(rankings)
    )


def with_file_position(files: DataFrame) -> DataFrame:
    """Add the 1-based chronological ``position`` of each dated file."""
    return with_row_number(
        files.withColumn("listing", F.lit(0)), ["listing"], _FILE_ORDER
    ).drop("listing")


def catalog_sizes(archive: Archive) -> DataFrame:
    """Return each readable, dated file's chronological ``position``, ``snapshot_date`` and raw row count ``n``."""
    window = Window.partitionBy("readable").orderBy(*_FILE_ORDER)
    files = get_dated_files(archive.files).withColumn(
        "position", F.row_number().over(window).cast("bigint")
    )
    sizes = files.filter("readable").join(
        archive.rows.groupBy("file_id").count(), "file_id", "left"
    )
    return sizes.select("position", "snapshot_date", F.zeroifnull("count").alias("n"))


def latest_snapshot_size(archive: Archive) -> DataFrame:
    """Return one row with the date and size of the last file in :func:`catalog_sizes`; null and 0 if there is none.

    The file is looked up in the file listing, so no other file's rows are read.
    """
    descending_order = map(F.desc, _FILE_ORDER)
    latest_file = (
        get_dated_files(archive.files)
        .filter("readable")
        .orderBy(*descending_order)
        .first()
    )
    rows = archive.rows.filter(
        F.col("file_id") == (latest_file and latest_file.file_id)
    )
    return rows.agg(
        F.lit(latest_file and latest_file.snapshot_date)
        .cast("date")
        .alias("snapshot_date"),
        F.count("*").alias("n"),
    )


def build_overview_page(
    archive: Archive, entries: DataFrame, absent: AbsentColumns = ()
) -> DataFrame:
    """Build the overview page's series rows. The first column, ``subject``, is a change type or ``catalog``."""
    rankings = _rankings(entries, OVERVIEW_RANKINGS, absent)
    return front_page(catalog_sizes(archive), run_timeline(entries), rankings, absent)


def front_page(
    sizes: DataFrame,
    timeline: DataFrame,
    rankings: DataFrame,
    absent: AbsentColumns = (),
) -> DataFrame:
    """Assemble :func:`build_overview_page` output from :func:`catalog_sizes`, :func:`run_timeline` and ranking rows."""
    latest = sizes.selectExpr(
        "max(snapshot_date) AS snapshot_date", "zeroifnull(max_by(n, position)) AS n"
    )
    catalog = union_by_name(
        sizes.withColumn("section", F.lit("size")),
        latest.withColumns({"section": F.lit("latest"), "position": F.lit(1)}),
    ).withColumns(
        {
            "change_type": F.lit("catalog"),
            "label": F.col("snapshot_date").cast("string"),
        }
    )
    return (
        catalog.to(SERIES_ROW_SCHEMA)
        .union(_headlines(timeline, CHANGE_TYPES, absent))
        .union(rankings)
        .withColumnRenamed("change_type", "subject")
    )


def build_chart_series(entries: DataFrame, absent: AbsentColumns = ()) -> DataFrame:
    """Return each timeline and ranking as parallel ``labels`` and ``counts`` arrays.

    There is at most one element per date or ranked value. A series with no data is returned with two empty arrays.
    """
    return pack_series(
        run_timeline(entries), _rankings(entries, PAGE_RANKINGS, absent), absent
    )


def pack_series(
    timeline: DataFrame, rankings: DataFrame, absent: AbsentColumns = ()
) -> DataFrame:
    """Assemble :func:`build_chart_series` output from a :func:`run_timeline` and ranking rows."""
    points = _timelines(timeline, absent).union(rankings)
    series_keys = [
        (kind, series)
        for kind, column_limits in PAGE_RANKINGS.items()
        for series in ("timeline", *column_limits)
    ]
    all_series = local_frame(
        timeline.sparkSession, series_keys, "change_type string, section string"
    )
    point = F.when(F.isnotnull("position"), F.struct("position", "label", "n"))
    return (
        union_by_name(points, all_series)
        .groupBy("change_type", "section")
        .agg(F.sort_array(F.collect_list(point)).alias("points"))
        .selectExpr(
            "change_type",
            "section AS series",
            "points.label AS labels",
            "points.n AS counts",
        )
    )


def category_share(
    entries: DataFrame, column: str = "sector", max_slices: int = MAX_PIE_SLICES
) -> DataFrame:
    """Compute pie chart slices per change type. Shares are relative to the slices shown; there is no "other" slice."""
    top_counts = top_values(entries, column, max_slices, ["change_type"])
    return with_share(top_counts, ["change_type"]).select(
        "change_type", column, "n", "share"
    )


def credit_pairs(entries: DataFrame) -> DataFrame:
    """Return the credits before and after each modification where both are positive, with a truncated label."""
    pairs = entries.filter(F.col("change_type") == MODIFIED).select(
        "row_pos",
        parse_grouped_number("credits_prev").alias("credits_before"),
        parse_grouped_number("credits").alias("credits_after"),
        truncate_label("program_name").alias("label"),
    )
    return pairs.filter("credits_before > 0 AND credits_after > 0")


def credit_pairs_axis_max(pairs: DataFrame) -> DataFrame:
    """Return one row with ``axis_max``, the maximum value on either axis of :func:`credit_pairs`."""
    return pairs.agg(
        F.max(F.greatest("credits_before", "credits_after")).alias("axis_max")
    )


def before_after_pairs(entries: DataFrame) -> DataFrame:
    """Return the scatter chart's points, each with the shared ``axis_max`` that keeps the chart square."""
    pairs = credit_pairs(entries)
    return pairs.withColumn("axis_max", credit_pairs_axis_max(pairs).scalar())
