"""Archive audits that distinguish real changes from bad downloads, duplicate program codes and format drift."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from snapledger.functions.changes import RowComparison
from snapledger.functions.dates import parse_date_multi
from snapledger.functions.numbers import lenient_integer, money
from snapledger.functions.text import empty_to_null, fill_null, folded, trim_whitespace
from snapledger.model import (
    ADDED,
    MODIFIED,
    PROGRAM_TYPES,
    REMOVED,
    SHEET_COLUMNS,
    TRACKED_COLUMNS,
)
from snapledger.operators.columns import union_by_name, melt
from snapledger.operators.diff import classify_changes, on_both_sides
from snapledger.operators.footers import drop_footer, mark_footer
from snapledger.operators.joins import broadcast_if_small, local_frame
from snapledger.sources.archive import Archive, Run, get_dated_files, compute_file_sizes
from snapledger.sources.lookup import DivisionLookup
from snapledger.sources.store import Dataset, Store

# Row limit sized for the national catalog of about 10,000 postgraduate programs.
NATIONAL_ROW_LIMIT = 12_000

QUARANTINE = Dataset("quarantine")

_TRACKED_STRING_COLUMNS = [
    name for name in TRACKED_COLUMNS if PROGRAM_TYPES[name] == StringType()
]
_TRACKED_NUMERIC_COLUMNS = [
    name for name in TRACKED_COLUMNS if name not in _TRACKED_STRING_COLUMNS
]


def _aggregate_per_pair(
    aligned_df: DataFrame, pairs: Sequence[Run], metrics: dict[str, Column]
) -> DataFrame:
    """Aggregate ``metrics`` per snapshot pair. A placeholder row ensures that a pair of empty files reports zeros."""
    pair_dates = [(run.date, run.previous_date) for run in pairs]
    all_pairs_df = local_frame(
        aligned_df.sparkSession, pair_dates, "run_date date, previous_date date"
    )
    agg_exprs = [F.zeroifnull(metric).alias(name) for name, metric in metrics.items()]
    return (
        union_by_name(aligned_df, all_pairs_df)
        .groupBy("run_date", "previous_date")
        .agg(*agg_exprs)
    )


def size_guard(archive: Archive) -> DataFrame:
    """Check each readable chosen file against the row limit. Its run is blocked if it or its predecessor is over."""
    chosen_files = archive.chosen
    file_checks = [
        (file.date, checked_file.file_id, checked_file is file)
        for index, file in enumerate(chosen_files)
        for checked_file in chosen_files[max(index - 1, 0) : index + 1]
        if file.readable and checked_file.readable
    ]
    sizes_df = compute_file_sizes(
        archive.raw_rows([file for file in chosen_files if file.readable])
    )
    checks_df = local_frame(
        archive.spark, file_checks, "snapshot_date date, file_id bigint, is_own boolean"
    )
    row_limit = F.lit(archive.row_limit).cast("bigint")
    own_row_count = F.zeroifnull(F.max(F.when(F.col("is_own"), F.col("clean_rows"))))
    return (
        checks_df.join(sizes_df, "file_id", "left")
        .groupBy("snapshot_date")
        .agg(
            own_row_count.alias("clean_rows"),
            row_limit.alias("max_rows"),
            (own_row_count <= row_limit).alias("ok"),
            (own_row_count <= NATIONAL_ROW_LIMIT).alias("ok_fixed"),
            (F.zeroifnull(F.max("clean_rows")) > row_limit).alias("blocked"),
        )
    )


def snapshot_timeline(archive: Archive) -> DataFrame:
    """Return raw and clean row counts for each readable, dated file, and the program growth between snapshots."""
    files_df = get_dated_files(archive.files.filter("readable")).select(
        "file_id", "snapshot_date"
    )
    program_id = F.when(~F.col("is_footer"), lenient_integer("program_code")).alias(
        "program_id"
    )
    sizes_df = (
        mark_footer(archive.rows)
        .select("file_id", program_id)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count("program_id").alias("clean_rows"),
            F.count_distinct("program_id").alias("n_programs"),
        )
    )
    is_chosen = F.col("file_id").isin([file.file_id for file in archive.chosen])
    is_snapshot = is_chosen & (F.col("clean_rows") <= F.lit(archive.row_limit))
    growth = F.col("n_programs") - F.lag("n_programs").over(
        Window.partitionBy("is_snapshot").orderBy("snapshot_date")
    )
    return (
        files_df.join(sizes_df, "file_id", "left")
        .fillna(0)
        .withColumn("is_snapshot", is_snapshot)
        .withColumns(
            {
                "is_latest": F.expr(
                    "is_snapshot AND snapshot_date = max(snapshot_date) OVER (PARTITION BY is_snapshot)"
                ),
                "growth": F.when(F.col("is_snapshot"), growth),
            }
        )
    )


def key_reconciliation(archive: Archive) -> DataFrame:
    """Count total, unmatched and matched program codes per snapshot pair, and the rows of the matched codes."""
    pairs = archive.pairs()
    return _aggregate_per_pair(
        archive.aligned(pairs, F.count("*")),
        pairs,
        {
            "n_previous": F.count("previous"),
            "n_current": F.count("current"),
            "n_only_previous": F.count_if(
                F.isnotnull("previous") & F.isnull("current")
            ),
            "n_only_current": F.count_if(F.isnull("previous") & F.isnotnull("current")),
            "n_both": F.count_if(on_both_sides()),
            "surviving_rows_previous": F.sum(
                F.when(on_both_sides(), F.col("previous"))
            ),
            "surviving_rows_current": F.sum(F.when(on_both_sides(), F.col("current"))),
        },
    )


def duplicate_audit(archive: Archive) -> DataFrame:
    """Count duplicate codes and conflicting duplicates per snapshot pair and side, for programs in both snapshots."""
    tracked_values = F.struct(
        *[fill_null(name, "") for name in _TRACKED_STRING_COLUMNS],
        *_TRACKED_NUMERIC_COLUMNS,
    )
    state = F.struct(
        F.count("*").alias("copies"),
        (F.min(tracked_values) != F.max(tracked_values)).alias("conflicting"),
    )
    pairs = archive.pairs()
    duplicates_df = (
        archive.aligned(pairs, state)
        .filter(on_both_sides())
        .select(
            "run_date",
            melt(
                {side: F.col(side) for side in ("current", "previous")}, "side", "state"
            ),
        )
        .filter("state.copies > 1")
    )
    sides = [(run.date, side) for run in pairs for side in ("current", "previous")]
    all_sides_df = local_frame(archive.spark, sides, "run_date date, side string")
    return (
        union_by_name(duplicates_df, all_sides_df)
        .groupBy("run_date", "side")
        .agg(
            F.count("state").alias("n_codes"),
            F.zeroifnull(F.sum("state.copies")).alias("n_rows"),
            F.zeroifnull(F.max("state.copies")).alias("max_copies"),
            F.count_if("state.conflicting").alias("n_conflicting"),
        )
    )


def format_noise_audit(archive: Archive) -> DataFrame:
    """Count spelling-only modifications per snapshot pair, and those that comparing tuition as text would add."""
    matched_df = archive.aligned_pairs(
        [*TRACKED_COLUMNS, "tuition_text"], together="program_id"
    ).filter(on_both_sides())
    comparison = RowComparison(matched_df)
    normalized_strings_match = reduce(
        and_,
        [
            ~comparison.differs(name)
            | F.equal_null(*map(folded, comparison.values(name)))
            for name in _TRACKED_STRING_COLUMNS
        ],
    )
    tuition_text_changed = comparison.differs("tuition_text") & ~F.array_contains(
        "absent_columns", "tuition"
    )
    is_modified = F.col("is_modified")
    return _aggregate_per_pair(
        matched_df.withColumn("is_modified", comparison.any_differs(TRACKED_COLUMNS)),
        archive.pairs(),
        {
            "n_common": F.count("is_modified"),
            "n_modified": F.count_if(is_modified),
            "n_spelling_only": F.count_if(
                is_modified
                & ~comparison.any_differs(_TRACKED_NUMERIC_COLUMNS)
                & normalized_strings_match
            ),
            "n_format_only": F.count_if(~is_modified & tuition_text_changed),
        },
    ).drop("previous_date")


def diff_rule_comparison(archive: Archive) -> DataFrame:
    """Count programs per snapshot pair by their change types under the current and legacy diff rules."""
    current_diff_df = classify_changes(
        archive.aligned_pairs(TRACKED_COLUMNS), TRACKED_COLUMNS
    ).select("run_date", "program_id", "change_type")
    legacy_key = {name: F.col(name) for name in ("program_id", "credits")}
    legacy_diff_df = (
        archive.aligned(archive.pairs(), F.count("*"), legacy_key)
        .filter(~on_both_sides())
        .select("run_date", "program_id", F.isnull("previous").alias("is_new"))
    )
    has_added_key = F.bool_or("is_new")
    has_removed_key = F.bool_or(~F.col("is_new"))
    programs_df = (
        union_by_name(current_diff_df, legacy_diff_df)
        .groupBy("run_date", "program_id")
        .agg(
            fill_null(F.max("change_type"), "none").alias("current_type"),
            F.when(has_added_key & has_removed_key, MODIFIED)
            .when(has_added_key, ADDED)
            .when(has_removed_key, REMOVED)
            .otherwise("none")
            .alias("legacy_type"),
        )
    )
    return programs_df.groupBy("run_date", "current_type", "legacy_type").agg(
        F.count("*").alias("n_programs")
    )


def _with_drop_reason(archive: Archive) -> DataFrame:
    """Return all raw rows with the first ``reason`` that cleaning rejects them for, or null for valid rows."""
    readable_files_df = broadcast_if_small(
        archive.files.filter("readable").select("file_id", "readable")
    )
    reason = (
        F.when(F.isnull("readable"), "no_file")
        .when(F.col("is_footer"), "notice")
        .when(F.isnull(lenient_integer("program_code")), "bad_code")
    )
    flagged_df = mark_footer(archive.rows).join(readable_files_df, "file_id", "left")
    return flagged_df.select(*archive.rows.columns, reason.alias("reason"))


def _find_invalid_cells(retained_df: DataFrame) -> DataFrame:
    """Return one row per cell that cleaning sets to null or fills with a default."""

    def unparsable_value(name: str, parsed: Column) -> Column:
        return F.when(parsed.isNull() & (trim_whitespace(name) != ""), F.col(name))

    cell_checks = {
        "bad_tuition": unparsable_value("tuition", money("tuition")),
        "bad_date": unparsable_value(
            "registered_on", parse_date_multi("registered_on")
        ),
        "no_credits": F.when(F.isnull("credits"), ""),
    }
    invalid_cells_df = retained_df.select(
        "file_id", "row_pos", melt(cell_checks, "reason", "cell")
    ).filter(F.isnotnull("cell"))
    return invalid_cells_df.withColumn("cell", empty_to_null("cell"))


def quarantine_rejected_rows(archive: Archive, store: Store) -> DataFrame:
    """Quarantine the raw rows that cleaning rejects, and report them along with every cell it nulls or fills."""
    rows_df = _with_drop_reason(archive)
    store.replace(QUARANTINE, rows_df.filter(F.isnotnull("reason")))
    report_columns = ["file_id", "row_pos", "reason"]
    rejected_df = store.read(QUARANTINE).selectExpr(
        *report_columns, "true AS dropped", "program_code AS cell"
    )
    return rejected_df.union(
        _find_invalid_cells(rows_df.filter(F.isnull("reason"))).selectExpr(
            *report_columns, "false", "cell"
        )
    )


def column_profile(archive: Archive) -> DataFrame:
    """Profile each raw column of each readable file: null, blank and distinct counts, and maximum length."""
    string_columns = {name: F.col(name).cast("string") for name in SHEET_COLUMNS}
    cells_df = drop_footer(archive.rows).select(
        "file_id", melt(string_columns, "column_name", "text")
    )
    # Pre-aggregate so that each distinct value is inspected once, weighted by its frequency.
    value_counts_df = cells_df.groupBy("file_id", "column_name", "text").agg(
        F.count("*").alias("n")
    )
    metrics = {
        "n_rows": F.sum("n"),
        "n_null": F.sum(F.when(F.isnull("text"), F.col("n"))),
        "n_blank": F.sum(F.when(trim_whitespace("text") == "", F.col("n"))),
        "n_distinct": F.count("text"),
    }
    profiles_df = value_counts_df.groupBy("file_id", "column_name").agg(
        *[metric.alias(name) for name, metric in metrics.items()],
        F.max(F.length("text")).alias("max_length"),
    )
    column_names = F.explode(F.lit(list(SHEET_COLUMNS))).alias("column_name")
    expected_df = archive.files.filter("readable").select("file_id", column_names)
    return expected_df.join(profiles_df, ["file_id", "column_name"], "left").fillna(
        0, subset=list(metrics)
    )


def lookup_coverage(archive: Archive, lookup: DivisionLookup) -> DataFrame:
    """Classify each field of study in the snapshots or the lookup as unlisted, unused, blank, ambiguous or ok."""
    program_fields_df = (
        archive.clean_rows(archive.snapshots())
        .select("field_detailed", "program_id")
        .distinct()
    )
    mappings_df = lookup.listings.groupBy("field_detailed", "division").agg(
        F.count("*").alias("listings")
    )
    field_counts_df = (
        union_by_name(program_fields_df, mappings_df)
        .groupBy("field_detailed")
        .agg(
            F.count("program_id").alias("n_programs"),
            F.zeroifnull(F.sum("listings")).alias("n_listings"),
            F.count("division").alias("n_divisions"),
        )
    )
    state = (
        F.when(F.col("n_listings") == 0, "unlisted")
        .when(F.col("n_programs") == 0, "unused")
        .when(F.col("n_divisions") == 0, "blank")
        .when(F.col("n_divisions") > 1, "ambiguous")
        .otherwise("ok")
    )
    return field_counts_df.withColumn("state", state)
