"""The legacy job, which treats only credit changes as modifications, and its migration to the current ledger."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.functions.changes import format_edit, version_key
from snapledger.functions.numbers import lenient_integer, printed_number
from snapledger.functions.text import fill_null
from snapledger.model import ATTRIBUTE_COLUMNS, MODIFIED, UNCLASSIFIED
from snapledger.operators.columns import union_by_name
from snapledger.operators.joins import null_safe_join
from snapledger.operators.ranking import keep_first
from snapledger.operators.version_diff import VersionDiff
from snapledger.plans.pages import change_counts
from snapledger.plans.upkeep import with_current_status
from snapledger.session import run_concurrently, pin
from snapledger.sources import schemas
from snapledger.sources.archive import Archive, Run, add_run_dates
from snapledger.sources.ledger import (
    ORIGIN_BATCH,
    ORIGIN_LEGACY,
    Ledger,
    to_ledger_entries,
    run_entries,
)
from snapledger.sources.lookup import DivisionLookup
from snapledger.sources.store import Dataset, Store

log = logging.getLogger(__name__)

VERSION_LEDGER = Dataset("version_ledger", schemas.STORED_LEGACY_LEDGER)
INVALID_LEGACY_ROWS = Dataset("invalid_legacy_rows")


def credit_diff(
    archive: Archive, run: Run | None, carried: Sequence[str] = ATTRIBUTE_COLUMNS
) -> VersionDiff:
    """Diff a run's two snapshots, identifying each version by programme ID and credits."""
    return VersionDiff(
        archive.both_sides(run), key="program_id", version="credits", carried=carried
    )


def to_versions(rows: DataFrame, run: Run | None) -> DataFrame:
    """Add the run's dates and each row's ``version_key``."""
    return add_run_dates(rows, run).withColumn(
        "version_key", version_key("program_id", "credits")
    )


def batches_to_versions(batches: DataFrame) -> DataFrame:
    """Convert pending change rows to legacy ledger entries, keying modifications by their previous credits."""
    credits = F.when(F.col("change_type") == MODIFIED, F.col("credits_prev")).otherwise(
        F.col("credits")
    )
    entries = to_ledger_entries(batches, ORIGIN_BATCH).filter(F.isnotnull("program_id"))
    return entries.withColumn(
        "version_key", version_key("program_id", F.zeroifnull(lenient_integer(credits)))
    )


def merge_new_versions(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Deduplicate by version and change type across dates, keeping the first existing entry, else the first incoming."""
    combined = union_by_name(
        existing.withColumn("is_new", F.lit(False)),
        incoming.withColumn("is_new", F.lit(True)),
    )
    return keep_first(
        combined, ["version_key", "change_type"], ["is_new", "batch_seq", "row_pos"]
    ).drop("is_new")


def read_version_ledger(store: Store, seed_entries: DataFrame) -> DataFrame:
    """Read the stored legacy ledger, falling back to ``seed_entries`` if it has not been written yet."""
    return store.read(VERSION_LEDGER) if store.has(VERSION_LEDGER) else seed_entries


def insert_new_versions(
    batches: DataFrame, seed_entries: DataFrame, store: Store
) -> None:
    """Insert pending rows whose version is not already in the legacy ledger."""
    store.replace(
        VERSION_LEDGER,
        merge_new_versions(
            read_version_ledger(store, seed_entries), batches_to_versions(batches)
        ),
    )


def run_legacy_job(
    archive: Archive, lookup: DivisionLookup, seed_entries: DataFrame, store: Store
) -> None:
    """Diff the latest two snapshots by version, insert new versions and refresh every entry's status."""
    run = archive.latest_pair()
    if run and run.absent_columns:
        log.warning(
            "The older job needs every column; the run of %s lacks %s.",
            run.date,
            run.absent_columns,
        )
        run = None
    versions = to_versions(credit_diff(archive, run).first_rows(), run).drop(
        "previous_date"
    )
    incoming = pin(run_entries(lookup.with_first_division(versions)))
    if run:
        row_counts = [archive.size(file).clean_rows for file in run.files]
        log.info(
            "Compared %d earlier with %d later rows; versions: %s",
            *row_counts,
            dict(change_counts(incoming).collect())
        )
    merged = merge_new_versions(read_version_ledger(store, seed_entries), incoming)
    store.replace(
        VERSION_LEDGER, with_current_status(merged, archive).drop("stored_status")
    )


def build_migration_plan(legacy: DataFrame, entries: DataFrame) -> DataFrame:
    """Convert legacy entries to the current ledger format and assign each a migration ``action``."""
    event_key = ["program_id", "run_date", "change_type"]
    combined = union_by_name(
        legacy.select(*event_key, "row_pos"),
        entries.select(*event_key, F.lit(True).alias("present")),
    )
    events = combined.groupBy(*event_key).agg(
        F.min("row_pos").alias("first_pos"), F.bool_or("present").alias("present")
    )
    action = (
        F.when(F.isnull("program_id") | F.isnull("run_date"), "invalid")
        .when(F.col("present"), "present")
        .when(F.col("row_pos") > F.col("first_pos"), "repeat")
        .otherwise("inserted")
    )
    is_modified = F.col("change_type") == MODIFIED
    old_credits, new_credits = (
        printed_number(name) for name in ("credits_prev", "credits_new")
    )
    summary = format_edit(F.lit("credits"), old_credits, new_credits)
    plan = (
        null_safe_join(legacy, events, event_key)
        .withColumn("action", action)
        .drop("present", "first_pos")
    )
    return plan.withColumns(
        {
            "division": fill_null("division", UNCLASSIFIED),
            "change_summary": F.when(
                is_modified & (F.col("action") == "inserted"), summary
            ),
        }
    )


def migrate_legacy_ledger(legacy: DataFrame, ledger: Ledger) -> DataFrame:
    """Append legacy events missing from the ledger and return the migration plan.

    Legacy entries with a null programme ID or run date are quarantined in ``invalid_legacy_rows``.
    """
    plan = pin(build_migration_plan(legacy, ledger.read()))
    # Legacy modifications store the old value in ``credits``; the current ledger expects the new value.
    credits = F.when(F.col("change_type") == MODIFIED, F.col("credits_new")).otherwise(
        F.col("credits")
    )
    inserts = plan.filter("action = 'inserted'").withColumns(
        {"origin": F.lit(ORIGIN_LEGACY), "credits": credits}
    )
    with ledger.store.transaction():
        run_concurrently(
            ledger.store.spark,
            lambda: ledger.append(inserts.drop("action")),
            lambda: ledger.store.replace(
                INVALID_LEGACY_ROWS,
                legacy.filter("program_id IS NULL OR run_date IS NULL"),
            ),
        )
    return plan
