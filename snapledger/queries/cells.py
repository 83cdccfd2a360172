"""Apply each cell function to a full column and return it next to the raw text, to check how dirty data is parsed."""

from pyspark.sql import Column, DataFrame, SparkSession

from snapledger.functions import changes, dates, numbers, text
from snapledger.model import MODIFIED, UNCLASSIFIED
from snapledger.sources.tables import Tables


def _select_from_archive(
    spark: SparkSession, data_dir: str, column: str, value: Column
) -> DataFrame:
    return (
        Tables(spark, data_dir)
        .archive_rows()
        .select("file_id", "row_pos", column, value.alias("value"))
    )


def _select_from_ledgers(
    spark: SparkSession, data_dir: str, column: str, value: Column
) -> DataFrame:
    return (
        Tables(spark, data_dir)
        .ledgers()
        .select("change_type", "row_pos", column, value.alias("value"))
    )


def lenient_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived tuition and format it as a plain decimal string; null if it is not numeric."""
    return _select_from_archive(
        spark, data_dir, "tuition", numbers.printed_number("tuition")
    )


def lenient_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each archived registration date; null if it is invalid."""
    return _select_from_archive(
        spark, data_dir, "registered_on", dates.lenient_date("registered_on")
    )


def int_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ledger row's credits as an integer: 0 if missing, null if not numeric."""
    return _select_from_ledgers(
        spark, data_dir, "credits", numbers.int_or_zero("credits")
    )


def parse_grouped_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ledger row's credits as a number, allowing commas as thousands separators."""
    return _select_from_ledgers(
        spark, data_dir, "credits", numbers.parse_grouped_number("credits")
    )


def parse_date_multi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each ledger row's run date from any of the four supported formats."""
    return _select_from_ledgers(
        spark, data_dir, "obtained_on", dates.parse_date_multi("obtained_on")
    )


def format_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ledger row's run date as dd/mm/yyyy; empty if it is missing or invalid."""
    return _select_from_ledgers(
        spark, data_dir, "obtained_on", dates.format_date("run_date", day_first=True)
    )


def display_string(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ledger row's tuition as the string used in exported records."""
    return _select_from_ledgers(
        spark, data_dir, "tuition", numbers.display_string("tuition")
    )


def format_grouped_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each ledger row's tuition with thousands separators, as displayed in listings."""
    return _select_from_ledgers(
        spark, data_dir, "tuition", numbers.format_grouped_number("tuition")
    )


def fill_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each ledger row's division, filling nulls with the unclassified label."""
    return _select_from_ledgers(
        spark, data_dir, "division", text.fill_null("division", UNCLASSIFIED)
    )


def truncate_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate each ledger row's programme name for use as a chart label."""
    return _select_from_ledgers(
        spark, data_dir, "program_name", text.truncate_label("program_name")
    )


def first_changed_field(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the first field name from each modification's change summary."""
    value = changes.first_changed_field("change_summary").alias("value")
    return (
        Tables(spark, data_dir)
        .ledger_file(MODIFIED)
        .select("row_pos", "change_summary", value)
    )


def date_from_filename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the date from each workbook's file name; null if it does not match the archive naming pattern."""
    value = dates.date_from_filename("file_name").alias("value")
    return Tables(spark, data_dir).workbooks().select("workbook_id", "file_name", value)
