"""Queries that filter, search and sort the dashboard listings."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from snapledger.plans import listings
from snapledger.plans.monitor import MonitoringRun
from snapledger.queries.monitoring import DOWNLOAD_DATE
from snapledger.sources.ledger import Ledger
from snapledger.sources.store import Store
from snapledger.sources.tables import Tables

_LISTING_COLUMNS = (
    "obtained_on",
    "program_code",
    "program_name",
    "institution_name",
    "credits",
    "tuition",
    "division",
)


def _load_views_and_entries(
    spark: SparkSession, data_dir: str
) -> tuple[listings.SavedViews, DataFrame]:
    tables = Tables(spark, data_dir)
    return listings.SavedViews(tables.views()), tables.ledgers()


def facet_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter ledger rows by each saved view's level, sector, division, modality, department and run date."""
    views, entries = _load_views_and_entries(spark, data_dir)
    return views.facet_filter(entries).select(
        "view_id", "row_pos", "program_id", "run_date"
    )


def text_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ledger rows whose display values contain each saved view's search text, with the match position."""
    views, entries = _load_views_and_entries(spark, data_dir)
    return views.text_search(entries).select(
        "view_id", "row_pos", "program_id", "match_at"
    )


def changed_field_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return modifications to each saved view's field, wherever it appears in the change summary."""
    views, entries = _load_views_and_entries(spark, data_dir)
    return views.changed_field_filter(entries).select(
        "view_id", "row_pos", "program_id", "change_summary", "is_first"
    )


def match_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the filtered and total ledger row counts for each saved view."""
    views, entries = _load_views_and_entries(spark, data_dir)
    return views.match_count(entries)


def formatted_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each saved view's listing, formatted for display."""
    views, entries = _load_views_and_entries(spark, data_dir)
    return views.formatted_listing(entries, _LISTING_COLUMNS)


def live_ledger_listing(
    spark: SparkSession, data_dir: str, run_date: dt.date = DOWNLOAD_DATE
) -> DataFrame:
    """Run the monitoring job, then apply each saved view to the stored ledger, sorted by institution descending."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "monitor")
    MonitoringRun(tables, store, run_date).record()
    columns = [*_LISTING_COLUMNS[:-1], "registered_on", "division"]
    views = listings.SavedViews(tables.views())
    return views.sorted_listing(
        Ledger(store).read(), columns, sort_by="institution_name", descending=True
    )


def facet_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct values of each facet in each listing."""
    return listings.facet_values(Tables(spark, data_dir).ledgers())


def sort_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank ledger rows by tuition, both descending as text and ascending by numeric value."""
    entries = (
        Tables(spark, data_dir)
        .ledgers()
        .select("change_type", "row_pos", "run_date", "tuition")
    )
    text_ranked = listings.sort_by_column(
        entries, "tuition", descending=True, as_text=True, name="text_position"
    )
    ranked = listings.sort_by_column(text_ranked, "tuition", name="value_position")
    tuition_text = listings.display_value("tuition").alias("tuition_text")
    return ranked.select(
        "change_type", "row_pos", tuition_text, "text_position", "value_position"
    )
