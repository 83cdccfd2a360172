"""Trimming, normalization and label formatting for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

type Cell = Column | str

# Every character with the Unicode property White_Space.
_WHITE_SPACE_CODES = (
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
WHITE_SPACE = "".join(map(chr, _WHITE_SPACE_CODES))


def as_column(cell: Cell) -> Column:
    """Return a Column, given either a Column or a column name."""
    return F.col(cell) if isinstance(cell, str) else cell


def trim_whitespace(cell: Cell) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's ``trim`` removes only plain spaces."""
    return F.btrim(cell, F.lit(WHITE_SPACE))


def empty_to_null(cell: Cell) -> Column:
    """Convert empty strings to null."""
    return F.nullif(cell, F.lit(""))


def folded(cell: Cell) -> Column:
    """Normalize a name for matching by trimming and lowercasing it. Blank strings become null."""
    return F.lower(empty_to_null(trim_whitespace(cell)))


def fill_null(cell: Cell, default: str) -> Column:
    """Replace null with ``default``."""
    return F.coalesce(cell, F.lit(default))


def truncate_label(cell: Cell, length: int = 40) -> Column:
    """Truncate a chart label to at most ``length`` code points. Null becomes an empty string."""
    return F.substring(fill_null(cell, ""), 1, length)


def trigrams(cell: Cell) -> Column:
    """Return the distinct character trigrams (three consecutive code points) of the full string."""
    return F.array_distinct(F.regexp_extract_all(cell, F.lit("(?s)(?=(...))."), 1))
