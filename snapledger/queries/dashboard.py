"""Queries for the dashboard pages and the division charts."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from snapledger.model import ADDED, MODIFIED, REMOVED
from snapledger.plans import dashboard, divisions, pages, record_chunks, tallies, trends
from snapledger.queries.monitoring import DOWNLOAD_DATE
from snapledger.session import pin
from snapledger.sources.store import Store
from snapledger.sources.tables import Tables


def division_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the data for both division charts: additions versus removals, and most modified programmes."""
    store = Store.scratch(spark, "divisions")
    divisions.write_division_report(Tables(spark, data_dir).ledgers(), store)
    return store.read(divisions.DIVISION_REPORT)


def overview_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the overview page: catalogue size over time, counts per change type and five rankings."""
    tables = Tables(spark, data_dir)
    return pages.build_overview_page(
        tables.archive(), tables.ledgers(), tables.absent_ledger_columns()
    )


def overview_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the overview page's metrics and rankings as of each date, with the previous date's values."""
    tables = Tables(spark, data_dir)
    counts = pin(tallies.compute_tallies(tables.ledgers()))
    sizes = pin(pages.catalog_sizes(tables.archive()))
    return trends.overview_history(counts, sizes, tables.absent_ledger_columns())


def _ledger_pages(tables: Tables, change_types: list[str]) -> DataFrame:
    return pages.build_ledger_pages(
        tables.ledgers(change_types),
        change_types,
        tables.absent_ledger_columns(change_types),
    )


def detail_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the pages for added and removed programmes: totals, changes per run and six rankings."""
    return _ledger_pages(Tables(spark, data_dir), [ADDED, REMOVED])


def modified_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the page for modified programmes: totals, changes per run, most changed fields and four more rankings."""
    return _ledger_pages(Tables(spark, data_dir), [MODIFIED]).drop("change_type")


def category_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sector's share of added programmes and of removed programmes."""
    return pages.category_share(Tables(spark, data_dir).ledgers([ADDED, REMOVED]))


def before_after_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return credits before and after each modification, with the scatter chart's axis range."""
    return pages.before_after_pairs(Tables(spark, data_dir).ledgers([MODIFIED]))


def records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every ledger row as a JSON record of strings, newest first, and read the records back."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "records")
    dashboard.export_records(tables.ledgers(), store, tables.absent_ledger_columns())
    return store.read(dashboard.RECORDS).withColumnRenamed("page", "change_type")


def chunked_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the listings as JSON files of 1,000 records each, and return the index of their positions and dates."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "chunks")
    record_chunks.publish_chunks(
        tables.ledgers(), store, absent=tables.absent_ledger_columns()
    )
    return (
        store.read(record_chunks.CHUNK_INDEX)
        .withColumnRenamed("page", "change_type")
        .drop("file")
    )


def series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each ranking and timeline as JSON with parallel label and count arrays, and read them back."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "charts")
    dashboard.export_charts(tables.ledgers(), store, tables.absent_ledger_columns())
    return store.read(dashboard.CHARTS).withColumnRenamed("page", "change_type")


def trend_series_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each ranking to JSON as stacked monthly count series that sum to its ledger total, and read them back."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "trends")
    trends.publish_trends(
        pin(tallies.compute_tallies(tables.ledgers())),
        store,
        absent=tables.absent_ledger_columns(),
    )
    return store.read(trends.TRENDS).withColumnRenamed("page", "change_type")


def dashboard_publish(
    spark: SparkSession, data_dir: str, published_on: dt.date = DOWNLOAD_DATE
) -> DataFrame:
    """Publish the data for all four pages, and return the row count of each dataset."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "dashboard")
    entries = tables.ledgers(required=True)
    absent_columns = tables.absent_ledger_columns()
    dashboard.publish_dashboard(
        tables.archive(), entries, store, published_on, absent_columns
    )
    return dashboard.count_published_rows(store)
