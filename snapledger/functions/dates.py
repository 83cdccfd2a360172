"""Date parsing and formatting for cell values and archive file names."""

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapledger.functions.text import Cell, as_column, fill_null, trim_whitespace

_YEAR = "((?!0000)[0-9]{4})"
_TWO_DIGITS = "([0-9]{2})"
_ONE_OR_TWO_DIGITS = "([0-9]{1,2})"
_TIME = "(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]"

_ISO_DATE_PATTERN = (
    rf"^{_YEAR}-{_ONE_OR_TWO_DIGITS}-{_ONE_OR_TWO_DIGITS}(?: {_TIME})?\z"
)

# Supported date patterns, each mapped to the replacement that normalizes it to year-month-day.
_CELL_DATE_FORMATS = {
    _ISO_DATE_PATTERN: "$1-$2-$3",
    rf"^{_ONE_OR_TWO_DIGITS}/{_ONE_OR_TWO_DIGITS}/{_YEAR}\z": "$3-$2-$1",
    rf"^{_ONE_OR_TWO_DIGITS}/{_ONE_OR_TWO_DIGITS}/{_TWO_DIGITS}\z": "20$3-$2-$1",
}

# Archived downloads are named "Programas postgrado DD-MM-YY.xlsx"; later same-day downloads add a "__HHMMSS" suffix.
_FILE_PREFIX = "Programas postgrado "
_FILE_SUFFIX_PATTERN = r"(?:__[0-9]{6})?\.xlsx\z"
_FILENAME_DATE_FORMATS = {
    f"^{_FILE_PREFIX}{_TWO_DIGITS}-{_TWO_DIGITS}-{_YEAR}{_FILE_SUFFIX_PATTERN}": "$3-$2-$1",
    f"^{_FILE_PREFIX}{_TWO_DIGITS}-{_TWO_DIGITS}-{_TWO_DIGITS}{_FILE_SUFFIX_PATTERN}": "20$3-$2-$1",
}


def _parse_with_formats(text: Column, formats: Mapping[str, str]) -> Column:
    # Regex matching is much cheaper than trying several date parsers that each throw on failure.
    normalized = text
    for pattern, replacement in formats.items():
        normalized = F.regexp_replace(normalized, pattern, replacement)
    return F.when(text.rlike("|".join(formats)), normalized.try_cast("date"))


def parse_date_multi(cell: Cell) -> Column:
    """Parse a ``yyyy-m-d``, ``yyyy-m-d h:m:s``, ``d/m/yyyy`` or ``d/m/yy`` string as a date; otherwise return null."""
    text = as_column(cell)
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date")).otherwise(
        _parse_with_formats(trim_whitespace(text), _CELL_DATE_FORMATS)
    )


def lenient_date(cell: Cell) -> Column:
    """Convert a date, timestamp or string column to a date, since the input type varies by source."""
    text = as_column(cell).cast("string")
    is_temporal = F.typeof(cell).isin("date", "timestamp", "timestamp_ntz")
    return F.when(is_temporal, text.try_cast("date")).otherwise(parse_date_multi(text))


def format_date(date: Cell, day_first: bool = False) -> Column:
    """Format a date as ``yyyy-mm-dd`` or ``dd/mm/yyyy``, independent of time zone. Null becomes an empty string."""
    iso = fill_null(as_column(date).cast("string"), "")
    return F.regexp_replace(iso, "(....)-(..)-(..)", "$3/$2/$1") if day_first else iso


def date_from_filename(file_name: Cell) -> Column:
    """Parse the date from an archive file name. Return null for copies, lock files and invalid dates."""
    return _parse_with_formats(as_column(file_name), _FILENAME_DATE_FORMATS)


def suffix_from_filename(file_name: Cell) -> Column:
    """Extract the six-digit suffix that distinguishes same-day downloads, or an empty string, which sorts first."""
    return F.regexp_extract(file_name, r"__([0-9]{6})\.xlsx\z", 1)


def build_filename(date: dt.date) -> str:
    """Build the archive file name for a download made on ``date``."""
    return f"{_FILE_PREFIX}{date:%d-%m-%Y}.xlsx"
