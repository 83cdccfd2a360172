"""Individual aggregation and ranking steps used to build the reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.model import ADDED, UNCLASSIFIED
from snapledger.operators import columns, counting, ranking
from snapledger.plans import digest, divisions, listings, pages
from snapledger.sources.ledger import ORIGIN_BATCH, to_ledger_entries
from snapledger.sources.tables import Tables

_TOP_INSTITUTIONS = 10


def select_available(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the digest preview columns that exist in the ledger of added programmes."""
    return columns.select_available(
        Tables(spark, data_dir).ledger_file(ADDED), ["row_pos", *digest.PREVIEW_COLUMNS]
    )


def append_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the ledgers and pending batches by column name, without deduplicating."""
    tables = Tables(spark, data_dir)
    combined = columns.union_by_name(
        tables.ledgers(), to_ledger_entries(tables.batches(), ORIGIN_BATCH)
    )
    key_columns = ("origin", "batch_seq", "change_type", "row_pos")
    return combined.select(
        *key_columns, "program_code", "credits_prev", "change_summary"
    )


def keep_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate pending entries, keeping the last row of the latest batch for each change."""
    key_columns = ["change_type", "program_id", "run_date"]
    entries = to_ledger_entries(Tables(spark, data_dir).batches(), ORIGIN_BATCH).dropna(
        subset=key_columns
    )
    return ranking.keep_last(entries, key_columns, ["batch_seq", "row_pos"]).select(
        *key_columns, "batch_seq", "row_pos", "division"
    )


def change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each ledger."""
    return pages.change_counts(Tables(spark, data_dir).ledgers())


def run_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per ledger and run date."""
    return pages.run_timeline(Tables(spark, data_dir).ledgers())


def latest_run_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger's total row count, latest run date and row count for that run."""
    return pages.latest_run_count(run_timeline(spark, data_dir))


def count_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per ledger and division."""
    return counting.count_by_category(
        Tables(spark, data_dir).ledgers(), "division", within=["change_type"]
    )


def sort_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each ledger's divisions by ascending row count."""
    return counting.sort_series(
        count_by_category(spark, data_dir), ["change_type"], ["n", "division"]
    )


def distinct_keys_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct programmes per division across all ledgers."""
    return counting.count_distinct_keys_by_category(
        Tables(spark, data_dir).ledgers(), "division", "program_id", UNCLASSIFIED
    )


def top_modified_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten divisions with the most modified programmes."""
    return divisions.top_modified_categories(Tables(spark, data_dir).ledgers())


def added_vs_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count additions and removals per division."""
    return divisions.added_vs_removed(Tables(spark, data_dir).ledgers())


def grand_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all additions and removals with a non-null division."""
    return divisions.grand_total(added_vs_removed(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten institutions by row count in each ledger."""
    entries = Tables(spark, data_dir).ledgers()
    return counting.top_values(
        entries, "institution_name", _TOP_INSTITUTIONS, ["change_type"]
    )


def facet_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all facet rankings for the three ledger pages."""
    return pages.facet_profile(Tables(spark, data_dir).ledgers(), pages.PAGE_RANKINGS)


def pair_extent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum credits value before or after any modification."""
    return pages.credit_pairs_axis_max(
        pages.credit_pairs(Tables(spark, data_dir).ledgers())
    )


def newest_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each ledger's rows by descending run date."""
    return listings.rank_newest_first(
        Tables(spark, data_dir).ledgers().select("change_type", "row_pos", "run_date")
    )


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest rows of each ledger, with a count of the remaining rows."""
    return digest.preview_rows(
        Tables(spark, data_dir).ledgers(), [F.desc_nulls_last("run_date"), "row_pos"]
    )
