"""Parsing and formatting of manually entered numbers. These expressions never raise on malformed input."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapledger.functions.text import (
    Cell,
    as_column,
    empty_to_null,
    fill_null,
    trim_whitespace,
)
from snapledger.model import DASH, MONEY

# Values of 10^15 or more overflow the integer digits and are treated as non-numeric.
_WHOLE_DIGITS, _PLACES = 15, 23
_SPACE = r"\p{IsWhite_Space}"
_NUMBER_PATTERN = (
    rf"^{_SPACE}*+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?{_SPACE}*+\z"
)
# Maximum number of characters in a spreadsheet cell.
_MAX_CELL_LENGTH = 32_767

# Fast path: nearly all cells match these patterns and can be cast without an intermediate 38-digit decimal.
_PLAIN_INTEGER = r"^[0-9]{1,15}\z"
_PLAIN_DECIMAL = r"^[0-9]{1,15}(?:\.[0-9]{0,99})?\z"


def _split_number(text: Cell) -> tuple[Column, Column, Column]:
    """Split a numeric string into its minus sign, digits without leading zeros, and decimal point offset in them."""
    sign = F.regexp_extract(text, r"^[^0-9-]*+(-?)", 1)
    digits = F.regexp_replace(text, r"^[^1-9eE]++|[eE].*|[^0-9]", "")
    exponent = F.regexp_extract(text, r"[eE]([+-]?[0-9]++)", 1).try_cast("double")
    scale = F.length(F.regexp_extract(text, r"\.([0-9]*+)", 1))
    return sign, digits, F.length(digits) - scale + F.coalesce(exponent, F.lit(0.0))


def try_parse_decimal(cell: Cell) -> Column:
    """Parse the trimmed cell as a decimal. Return null unless it is an ASCII number with magnitude below 10^15.

    After applying the exponent, the value is truncated (never rounded) to scale 23. Further truncation or rounding
    therefore gives the same result as on the exact value. :func:`printed_number` preserves full precision.
    """
    sign, digits, point_offset = _split_number(cell)
    precision = _WHOLE_DIGITS + _PLACES
    n_digits = F.least(
        F.greatest(point_offset + _PLACES, F.lit(0)), F.lit(precision + 1)
    ).cast("int")
    scaled = F.concat(
        sign, F.lit("0"), F.rpad(digits, n_digits, "0"), F.lit(f"e-{_PLACES}")
    )
    return F.when(
        as_column(cell).rlike(_NUMBER_PATTERN),
        scaled.try_cast(f"decimal({precision},{_PLACES})"),
    )


def printed_number(cell: Cell) -> Column:
    """Format a number at full precision, without exponent or trailing zeros. Return null for non-numeric input.

    A number so small that its leading zeros would exceed the spreadsheet cell limit keeps its original notation.
    """
    sign, digits, point_offset = _split_number(cell)
    n_integer_digits = point_offset.cast("int")
    below_one = F.concat(F.lit("0."), F.repeat(F.lit("0"), -n_integer_digits), digits)
    at_least_one = F.concat(
        F.rpad(digits, n_integer_digits, "0"),
        F.lit("."),
        F.substr(digits, n_integer_digits + 1),
    )
    return (
        F.when(F.isnull(try_parse_decimal(cell)), None)
        .when(digits == "", "0")
        .when(point_offset < -_MAX_CELL_LENGTH, trim_whitespace(cell))
        .otherwise(
            F.concat(
                sign,
                _strip_trailing_zeros(
                    F.when(point_offset > 0, at_least_one).otherwise(below_one)
                ),
            )
        )
    )


def lenient_integer(cell: Cell) -> Column:
    """Parse the cell as a bigint, truncating toward zero: ``123``, ``123.7`` and ``1.23E2`` all return 123."""
    text = as_column(cell)
    return F.when(text.rlike(_PLAIN_INTEGER), text.try_cast("bigint")).otherwise(
        try_parse_decimal(text).cast("bigint")
    )


def int_or_zero(cell: Cell) -> Column:
    """Parse the cell as an int. Return 0 for null input and null for invalid input."""
    return lenient_integer(fill_null(cell, "0")).try_cast("int")


def money(cell: Cell) -> Column:
    """Parse the cell as a monetary amount, rounded half up to two decimal places."""
    text = as_column(cell)
    sql_type = MONEY.simpleString()
    return F.when(text.rlike(_PLAIN_DECIMAL), text.try_cast(sql_type)).otherwise(
        try_parse_decimal(text).cast(sql_type)
    )


def parse_grouped_number(cell: Cell) -> Column:
    """Parse the cell as a double, ignoring commas: ``1,040`` becomes 1040."""
    text = F.replace(cell, F.lit(","))
    # Adding zero normalizes -0.0 to 0.0.
    return F.when(
        F.isnotnull(try_parse_decimal(text)),
        trim_whitespace(text).try_cast("double") + 0.0,
    )


def _strip_trailing_zeros(text_with_point: Column) -> Column:
    return F.regexp_replace(text_with_point, r"\.?0*\z", "")


def format_decimal(value: Column) -> Column:
    """Format a decimal without exponent or trailing zeros. Its scale must be greater than zero."""
    # Unlike cast, try_cast avoids scientific notation regardless of ANSI mode.
    return _strip_trailing_zeros(value.try_cast("string"))


def display_string(cell: Cell) -> Column:
    """Format a numeric cell for listings: ``1200.0`` becomes ``1200`` and null becomes an empty string."""
    return F.regexp_replace(fill_null(cell, ""), r"^([0-9]++)\.0++\z", "$1")


def format_grouped_number(cell: Cell) -> Column:
    """Format a number in the Colombian locale (``1.234,5``) with at most three decimal places.

    Non-numeric text passes through unchanged. Null and empty values become a dash.
    """
    formatted = _strip_trailing_zeros(
        F.format_number(F.round(try_parse_decimal(cell), 3), 3)
    )
    return F.coalesce(
        F.translate(formatted, ",.", ".,"), empty_to_null(cell), F.lit(DASH)
    )
