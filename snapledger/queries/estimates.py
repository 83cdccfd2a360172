"""Approximate queries based on sketches and machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from snapledger.model import MODIFIED
from snapledger.plans import models, sketches
from snapledger.sources.store import Store
from snapledger.sources.tables import Tables


def approx_distinct_modified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write mergeable sketches of modified programmes per division and year, and return distinct count estimates."""
    store = Store.scratch(spark, "sketches")
    sketches.extend_modified_sketches(
        Tables(spark, data_dir).ledgers([MODIFIED]), store, batch="inherited"
    )
    return sketches.distinct_modified(store)


def approx_tuition_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tuition quantiles per snapshot and study level."""
    return sketches.tuition_quantiles(Tables(spark, data_dir).archive())


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate counts for the most frequent institutions, municipalities and programme names in each ledger."""
    return sketches.frequent_values(Tables(spark, data_dir).ledgers())


def approx_snapshot_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate code overlap for each pair of archived files to detect truncated, stale or unfiltered downloads."""
    return sketches.snapshot_overlap(Tables(spark, data_dir).archive())


def suggest_division(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a division from the name of each programme in the latest snapshot, including unclassified ones."""
    tables = Tables(spark, data_dir)
    return models.suggest_division(tables.archive(), tables.lookup())


def removal_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each programme's predicted removal risk as of six snapshots ago, with the actual outcome."""
    return models.removal_risk(Tables(spark, data_dir).archive())


def impute_tuition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict tuition from the latest snapshot's other columns, to impute missing values and check reported ones."""
    return models.impute_tuition(Tables(spark, data_dir).archive())
