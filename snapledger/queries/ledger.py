"""Queries that read, write, merge and analyse the ledger."""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from snapledger.functions.dates import format_date
from snapledger.plans import ledger_analysis, upkeep
from snapledger.sources.compaction import compact_store
from snapledger.sources.ledger import (
    ORIGIN_BATCH,
    Ledger,
    to_ledger_entries,
    read_ledger_export,
    cast_entries,
    write_ledger_export,
)
from snapledger.sources.store import Store
from snapledger.sources.tables import Tables
from snapledger.streaming.inbox import split_into_batches

MERGED_COLUMNS = (
    "origin",
    "change_type",
    "batch_seq",
    "row_pos",
    "program_id",
    "run_date",
    "division",
    "tuition",
    "change_summary",
)


def ledger_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the three source ledgers, whose schemas differ, into one typed DataFrame."""
    entries = cast_entries(Tables(spark, data_dir).ledgers(), credits_type="bigint")
    return entries.withColumn(
        "run_label", format_date("run_date", day_first=True)
    ).select(
        "change_type",
        "row_pos",
        "program_id",
        "run_date",
        "run_label",
        "registered_on",
        "credits",
        "credits_prev",
        "tuition",
        "tuition_prev",
        "status",
        "division",
        "program_name",
        "change_summary",
    )


def ledger_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the source ledgers to one table, export it to files, and read the export back."""
    ledger = Ledger(Store.scratch(spark, "ledger"))
    ledger.replace(Tables(spark, data_dir).ledgers())
    write_ledger_export(ledger.read(), ledger.store)
    return read_ledger_export(ledger.store).select(
        "change_type",
        "row_pos",
        "run_date",
        "obtained_on",
        "program_code",
        "program_name",
        "institution_id",
        "institution_name",
        "department",
        "municipality",
        "credits",
        "tuition",
        "division",
        "change_summary",
    )


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending batches and return the ledger, keeping the last row per change type, programme and run."""
    tables = Tables(spark, data_dir)
    ledger = Ledger(Store.scratch(spark, "ledger"))
    ledger.inherit(tables.ledgers())
    ledger.upsert(to_ledger_entries(tables.batches(), ORIGIN_BATCH))
    return ledger.read().select(*MERGED_COLUMNS)


def compact_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append pending batches without deduplicating, compact the ledger periodically, and count each row's copies."""
    tables = Tables(spark, data_dir)
    ledger = Ledger(Store.scratch(spark, "compaction"))
    ledger.replace(tables.ledgers())
    for batch_group in batched(
        split_into_batches(tables.batches(), "sent_at", count=4), 2
    ):
        for batch in batch_group:
            ledger.append(to_ledger_entries(batch, ORIGIN_BATCH))
        compact_store(ledger.store, [ledger.dataset.name])
    key_columns = ["origin", "change_type", "batch_seq", "row_pos"]
    value_columns = [
        "program_id",
        "run_date",
        "program_name",
        "tuition",
        "division",
        "change_summary",
    ]
    return (
        ledger.read()
        .groupBy(*key_columns, *value_columns)
        .count()
        .selectExpr(*key_columns, "count AS n_copies", *value_columns)
    )


def refresh_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger with statuses refreshed from the latest snapshot, and return the old and new statuses."""
    tables = Tables(spark, data_dir)
    ledger = Ledger(Store.scratch(spark, "ledger"))
    refreshed = upkeep.refresh_status(tables.ledgers(), tables.archive(), ledger)
    return refreshed.select(
        "change_type",
        "row_pos",
        "program_id",
        "run_date",
        "stored_status",
        "status",
        "changed",
    )


def reclassify_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ledger with divisions from the current lookup, and return the entries whose division changed."""
    tables = Tables(spark, data_dir)
    ledger = Ledger(Store.scratch(spark, "ledger"))
    reclassified = upkeep.reclassify(tables.ledgers(), tables.lookup(), ledger)
    return reclassified.select(
        "change_type",
        "row_pos",
        "program_id",
        "field_detailed",
        "division_before",
        "division_after",
    )


def change_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes by year, division and study level, with all subtotals and the grand total."""
    return ledger_analysis.change_rollup(Tables(spark, data_dir).ledgers())


def changed_field_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank fields by change frequency, counting every field listed in a change summary."""
    return ledger_analysis.changed_field_counts(Tables(spark, data_dir).ledgers())


def ledger_sequence_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger entries that are inconsistent with their programme's history."""
    return ledger_analysis.ledger_sequence_audit(Tables(spark, data_dir).ledgers())


def run_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes per run with running totals, and flag spikes relative to the rolling median."""
    return ledger_analysis.run_volume_anomalies(Tables(spark, data_dir).ledgers())
