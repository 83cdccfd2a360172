"""Data quality checks for the archive and the lookup table."""

from pyspark.sql import DataFrame, SparkSession

from snapledger.plans import archive_audits
from snapledger.sources.store import Store
from snapledger.sources.tables import Tables


def size_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag downloads whose row count indicates an unfiltered export, and the runs they block."""
    return archive_audits.size_guard(Tables(spark, data_dir).archive())


def snapshot_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and cleaned row counts per archived file, with the growth between consecutive snapshots."""
    return archive_audits.snapshot_timeline(Tables(spark, data_dir).archive())


def duplicate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate programme codes on each side of every comparison, and those with conflicting values."""
    return archive_audits.duplicate_audit(Tables(spark, data_dir).archive())


def key_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the programme codes found only in the previous snapshot, only in the current one, and in both."""
    return archive_audits.key_reconciliation(Tables(spark, data_dir).archive())


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the raw rows that cleaning drops, and list them along with every cell it nulls or defaults."""
    store = Store.scratch(spark, "quarantine")
    return archive_audits.quarantine_rejected_rows(
        Tables(spark, data_dir).archive(), store
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every column of every file, to catch format changes before they are reported as modifications."""
    return archive_audits.column_profile(Tables(spark, data_dir).archive())


def format_noise_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish real modifications from differences only in number format, case or whitespace."""
    return archive_audits.format_noise_audit(Tables(spark, data_dir).archive())


def diff_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare how the current and legacy diff rules classify the same programmes."""
    return archive_audits.diff_rule_comparison(Tables(spark, data_dir).archive())


def lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag fields of study whose lookup mapping is missing, blank, ambiguous or unused."""
    tables = Tables(spark, data_dir)
    return archive_audits.lookup_coverage(tables.archive(), tables.lookup())
