"""Queries for the legacy credits-based diff, its individual steps and its ledger."""

from pyspark.sql import DataFrame, SparkSession

from snapledger.model import PROGRAM_COLUMNS
from snapledger.operators.version_diff import VersionDiff
from snapledger.plans import legacy
from snapledger.sources.ledger import Ledger
from snapledger.sources.store import Store
from snapledger.sources.tables import Tables

_VERSION_COLUMNS = ("change_type", "row_pos", "program_id", "credits", "program_name")


def _get_latest_diff(spark: SparkSession, data_dir: str) -> VersionDiff:
    archive = Tables(spark, data_dir).archive()
    return legacy.credit_diff(archive, archive.latest_pair(), carried=["program_name"])


def diff_by_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the latest two snapshots using the legacy rule, where only a change in credits is a modification."""
    archive = Tables(spark, data_dir).archive()
    snapshot_pair = archive.latest_pair()
    return legacy.to_versions(
        legacy.credit_diff(archive, snapshot_pair).rows(), snapshot_pair
    ).select(
        "change_type",
        "run_date",
        "row_pos",
        "version_key",
        *PROGRAM_COLUMNS,
        "credits_new",
        "credits_prev"
    )


def legacy_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the legacy job on the latest two snapshots and return the ledger it writes."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "legacy")
    legacy.run_legacy_job(
        tables.archive(), tables.lookup(), tables.legacy_ledger(), store
    )
    return store.read(legacy.VERSION_LEDGER).select(
        "origin",
        "change_type",
        "row_pos",
        "version_key",
        "program_id",
        "run_date",
        "program_name",
        "division",
        "status",
    )


def ledger_insert_new(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new versions from the pending batches into the legacy ledger and return it."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "legacy")
    legacy.insert_new_versions(tables.batches(), tables.legacy_ledger(), store)
    return store.read(legacy.VERSION_LEDGER).select(
        "origin",
        "batch_seq",
        "row_pos",
        "change_type",
        "version_key",
        "program_id",
        "run_date",
        "division",
    )


def migrate_legacy_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the legacy ledger into the current one and return the action taken for each legacy row."""
    tables = Tables(spark, data_dir)
    ledger = Ledger(Store.scratch(spark, "migration"))
    ledger.replace(tables.ledgers())
    plan = legacy.migrate_legacy_ledger(tables.legacy_ledger(), ledger)
    return plan.select(
        "row_pos",
        "change_type",
        "program_id",
        "run_date",
        "action",
        "division",
        "change_summary",
    )


def version_anti_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Anti-join the latest two snapshots in both directions on programme code and credits."""
    return (
        _get_latest_diff(spark, data_dir).version_anti_join().select(*_VERSION_COLUMNS)
    )


def version_modified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unmatched rows from the previous snapshot whose programme has a new credits value."""
    diff = _get_latest_diff(spark, data_dir)
    return diff.version_modified(diff.version_anti_join()).select(*_VERSION_COLUMNS)


def attach_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join rows modified under the legacy rule to each new and previous credits value of their programme."""
    diff = _get_latest_diff(spark, data_dir)
    modified = diff.version_modified(diff.version_anti_join())
    return diff.attach_versions(modified).select(
        *_VERSION_COLUMNS, "credits_new", "credits_prev"
    )


def exclude_modified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return additions and removals under the legacy rule: unmatched rows, excluding modified programmes."""
    diff = _get_latest_diff(spark, data_dir)
    return diff.exclude_modified(diff.version_anti_join()).select(*_VERSION_COLUMNS)
