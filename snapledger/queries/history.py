"""Queries on programme and institution history across all snapshots."""

from pyspark.sql import DataFrame, SparkSession

from snapledger.plans import cohorts, flows, history, identity
from snapledger.sources.store import Store
from snapledger.sources.tables import Tables


def diff_by_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each snapshot pair, keyed on institution, name and municipality instead of programme code."""
    key_columns = history.offer_key()
    changes = history.diff_by_key(
        Tables(spark, data_dir).archive(), key_columns, history.OFFER_WATCHED_COLUMNS
    )
    return changes.select(
        "run_date",
        *key_columns,
        "change_type",
        "changed_columns",
        "program_id",
        "program_id_prev"
    )


def field_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return field-level changes, including unwatched columns, for programmes in both snapshots of a pair."""
    return history.field_change_log(Tables(spark, data_dir).archive())


def program_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 table of programme versions and their validity periods."""
    store = Store.scratch(spark, "versions")
    store.replace(
        history.PROGRAM_VERSIONS,
        history.program_versions(Tables(spark, data_dir).archive()),
    )
    return store.read(history.PROGRAM_VERSIONS)


def returning_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find programmes that were removed and reappeared in a later snapshot."""
    return history.returning_programs(Tables(spark, data_dir).archive())


def reverted_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that were later reverted, which suggest data entry errors at the source."""
    return history.reverted_changes(Tables(spark, data_dir).archive())


def net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each programme's net change from the earliest to the latest snapshot, with intermediate change counts."""
    return history.net_changes(Tables(spark, data_dir).archive())


def division_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count added, removed and modified programmes per division between consecutive snapshots."""
    tables = Tables(spark, data_dir)
    return flows.division_flows(tables.archive(), tables.lookup())


def institution_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return opening and closing programme counts, additions, removals and transfers per institution and run."""
    return flows.institution_churn(Tables(spark, data_dir).archive())


def value_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions from old to new values of modality, municipality and study level."""
    return flows.value_transitions(Tables(spark, data_dir).archive())


def tuition_change_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute tuition change statistics by run, sector and study level."""
    return flows.tuition_change_stats(Tables(spark, data_dir).archive())


def recoded_programs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match removals to additions that represent the same programme under a new code."""
    return identity.recoded_programs(Tables(spark, data_dir).archive())


def renamed_program_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely renames by fuzzy matching added and removed programme names within each institution."""
    return identity.renamed_program_matches(Tables(spark, data_dir).archive())


def program_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each programme code to a lineage ID that is stable across code changes."""
    lineages = identity.program_lineage(Tables(spark, data_dir).archive())
    return lineages.select(
        "program_id", "lineage_id", "n_codes", "latest_program_id", "first_seen"
    )


def institution_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group institution codes that are linked by shared names or transferred programmes."""
    groups = identity.institution_groups(Tables(spark, data_dir).archive())
    return groups.select("institution_id", "group_id", "n_institutions", "n_programs")


def cohort_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listed and continuously listed programmes per first-seen cohort and snapshot."""
    return cohorts.cohort_survival(Tables(spark, data_dir).archive())
