"""Decoding one sheet of an ``.xlsx`` file into cell texts, with the standard library alone. It runs inside tasks.

A sheet is inflated and parsed a chunk at a time, and a row is forgotten once it has been handed on.
"""

import datetime as dt
import io
import json
import math
import posixpath
import re
import sys
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from functools import cache, lru_cache
from itertools import batched, starmap
from xml.etree.ElementTree import Element, TreeBuilder, XMLParser, fromstring

SheetRow = tuple[int, list[str | None]]

# The kinds of cell. The last two hold no value.
TEXT = "text"
NUMBER = "number"
DATE = "date"
BOOLEAN = "boolean"
ERROR = "error"
UNCOMPUTED = "uncomputed"

# Built-in number formats of ECMA-376 that show a date or a time.
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_LITERALS_IN_FORMAT = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(00[01][0-9A-Fa-f]|005[Ff])_")
_TRUE = ("1", "true")
_MAX_COLUMNS = 16_384
_MAX_ROW_NUMBER = 2**32 - 1
_CHUNK_BYTES = 32 << 10


class SheetNotFoundError(Exception):
    """The workbook opens but has no sheet of the wanted name."""


def read_sheet(
    content: bytes, sheet: str | None, tagged: bool = False
) -> Iterator[SheetRow]:
    """The number and the cell texts of every row that holds a value, in order; a cell without one is ``None``.

    Without a name, the first sheet is read. Damage raises where it is met, which may be after the last row.
    If ``tagged``, each text begins with its cell's kind and a colon, and errors and uncomputed formulas are given too.
    """
    for name, rows in read_sheets(content, tagged):
        if sheet in (None, name):
            yield from rows
            return
    raise SheetNotFoundError(sheet)


def untagged(cell: str | None) -> str | None:
    """The text that a tagged cell has when it is read plainly."""
    kind, _, text = (cell or "").partition(":")
    return text if text and kind not in (ERROR, UNCOMPUTED) else None


def read_sheets(
    content: bytes, tagged: bool = False
) -> Iterator[tuple[str, Iterator[SheetRow]]]:
    """Each sheet's name and rows, in order. A sheet is not opened until its rows are asked for."""
    with zipfile.ZipFile(io.BytesIO(content)) as package:
        workbook = _read_relationships(package, "")["officeDocument"]
        parts = _read_relationships(package, workbook)
        listing = fromstring(package.read(workbook))
        from_1904 = any(
            options.get("date1904") in _TRUE
            for options in listing.iterfind("{*}workbookPr")
        )
        reader = cache(
            lambda: (_TypedCellReader if tagged else _CellReader)(
                package, parts, from_1904
            )
        )

        def rows(entry: Element) -> Iterator[SheetRow]:
            part = next(
                parts[value] for name, value in entry.items() if name.endswith("}id")
            )
            yield from _rows(package, part, reader())

        for entry in listing.iterfind("{*}sheets/{*}sheet"):
            yield entry.get("name"), rows(entry)


def _read_relationships(package: zipfile.ZipFile, source: str) -> dict[str, str]:
    """The parts that ``source`` refers to, by relationship id and by kind."""
    folder, name = posixpath.split(source)
    parts = {}
    for link in fromstring(
        package.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, link.get("Target"))).lstrip(
            "/"
        )
        parts[link.get("Id")] = parts[posixpath.basename(link.get("Type"))] = path
    return parts


def _iter_children(
    package: zipfile.ZipFile, part: str, parent_path: str, tag: str
) -> Iterator[tuple[Element, str]]:
    """Each child of that tag of one element, with its namespace. Children leave the tree as they are completed."""
    builder = TreeBuilder()
    # The document grows below this element, where it can be seen while it is parsed.
    top = builder.start("top", {})
    parser = XMLParser(target=builder)

    def take(end: int | None) -> Iterator[tuple[Element, str]]:
        for parent in top.findall(parent_path):
            complete, parent[:end] = parent[:end], []
            yield from (
                (child, child.tag[: -len(tag)])
                for child in complete
                if child.tag.endswith(f"}}{tag}")
            )

    with package.open(part) as stream:
        while chunk := stream.read(_CHUNK_BYTES):
            parser.feed(chunk)
            yield from take(-1)
    parser.close()
    yield from take(None)


def _parse_rich_text(item: Element, namespace: str) -> str:
    text = item.findtext(f"{namespace}t", "")
    for piece in item.findall(f"{namespace}r"):
        text += piece.findtext(f"{namespace}t", "")
    return (
        _ESCAPED_CHARACTER.sub(lambda code: chr(int(code[1], 16)), text)
        if "_x" in text
        else text
    )


class _SharedStrings:
    """A workbook's table of texts, which grows with its rows. All but its beginning is therefore held compressed."""

    _PLAIN_BYTES = 4 << 20
    _PAGE_LENGTH = 32
    _OPEN_PAGES = 512

    def __init__(self, texts: Iterator[str]):
        self._plain: list[str] = []
        n_bytes = 0
        while n_bytes < self._PLAIN_BYTES and (text := next(texts, None)) is not None:
            self._plain.append(text)
            n_bytes += sys.getsizeof(text)
        pages = [
            zlib.compress(json.dumps(page).encode(), 1)
            for page in batched(texts, self._PAGE_LENGTH)
        ]
        self._page = lru_cache(self._OPEN_PAGES)(
            lambda number: json.loads(zlib.decompress(pages[number]))
        )

    def __getitem__(self, index: int) -> str:
        if index < len(self._plain):
            return self._plain[index]
        number, place = divmod(index - len(self._plain), self._PAGE_LENGTH)
        return self._page(number)[place]


class _CellReader:
    """Turns cell elements into text, using the workbook's shared strings, styles and date system."""

    def __init__(
        self, package: zipfile.ZipFile, parts: dict[str, str], from_1904: bool
    ):
        self._from_1904 = from_1904
        self._strings = _SharedStrings(iter(()))
        self._date_styles: set[int] = set()
        if parts.get("sharedStrings") in package.namelist():
            self._strings = _SharedStrings(
                starmap(
                    _parse_rich_text,
                    _iter_children(package, parts["sharedStrings"], "*", "si"),
                )
            )
        if parts.get("styles") in package.namelist():
            self._date_styles = _date_styles(fromstring(package.read(parts["styles"])))

    def text(self, cell: Element, namespace: str) -> str | None:
        kind = cell.get("t", "n")
        if kind == "inlineStr":
            item = cell.find(f"{namespace}is")
            return None if item is None else _parse_rich_text(item, namespace)
        stored = cell.findtext(f"{namespace}v")
        if not stored or kind == "e":
            return None
        if kind == "s":
            return self._strings[int(stored)]
        if kind == "b":
            return "TRUE" if stored.strip() in _TRUE else "FALSE"
        if kind == "d":
            return _format_iso_datetime(stored)
        if kind == "n":
            is_date = int(cell.get("s", 0)) in self._date_styles
            return (
                is_date and _format_serial_date(float(stored), self._from_1904)
            ) or _format_number(stored)
        return stored


class _TypedCellReader(_CellReader):
    """Puts each cell's kind before its text. An error gives its code, and an uncomputed formula its source."""

    def text(self, cell: Element, namespace: str) -> str | None:
        stored_as = cell.get("t", "n")
        if text := super().text(cell, namespace):
            # A number that is formatted as a date has been given a time of day.
            kinds = {"b": BOOLEAN, "d": DATE, "n": DATE if ":" in text else NUMBER}
            return f"{kinds.get(stored_as, TEXT)}:{text}"
        stored = cell.findtext(f"{namespace}v")
        formula = cell.findtext(f"{namespace}f")
        if stored and stored_as in ("e", "n"):
            return f"{ERROR}:{stored}"
        has_result = stored is not None and stored_as in ("s", "str")
        return None if formula is None or has_result else f"{UNCOMPUTED}:={formula}"


def _date_styles(styles: Element) -> set[int]:
    shows_date = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom in styles.iterfind("{*}numFmts/{*}numFmt"):
        code = _LITERALS_IN_FORMAT.sub("", custom.get("formatCode", ""))
        shows_date[int(custom.get("numFmtId"))] = any(
            letter in code.lower() for letter in "dmyhs"
        )
    formats = (
        int(style.get("numFmtId", 0)) for style in styles.iterfind("{*}cellXfs/{*}xf")
    )
    return {
        index
        for index, number_format in enumerate(formats)
        if shows_date.get(number_format)
    }


def _format_number(stored: str) -> str | None:
    if stored.isdecimal():
        return str(int(stored))
    value = float(stored)
    return (
        format(Decimal(repr(value or 0)).normalize(), "f")
        if math.isfinite(value)
        else None
    )


def _format_serial_date(serial: float, from_1904: bool) -> str | None:
    # The 1900 date system counts a 29 February 1900 that never was.
    epoch = (
        dt.datetime(1904, 1, 1)
        if from_1904
        else dt.datetime(1899, 12, 31 if 0 <= serial < 60 else 30)
    )
    try:
        return (epoch + dt.timedelta(seconds=round(serial * 86_400))).isoformat(" ")
    except (OverflowError, ValueError):
        return None


def _format_iso_datetime(stored: str) -> str:
    try:
        return (
            dt.datetime.fromisoformat(stored)
            .replace(tzinfo=None)
            .isoformat(" ", "seconds")
        )
    except ValueError:
        return stored


def _parse_column_number(letters: str) -> int:
    number = sum(
        (ord(letter) - ord("A") + 1) * 26**place
        for place, letter in enumerate(reversed(letters.upper()))
    )
    if not 1 <= number <= _MAX_COLUMNS:
        raise ValueError(f"No such column: {letters}")
    return number


def _rows(
    package: zipfile.ZipFile, part: str, reader: _CellReader
) -> Iterator[SheetRow]:
    number = 0
    column_number = cache(_parse_column_number)
    for row, namespace in _iter_children(package, part, "*/{*}sheetData", "row"):
        previous = number
        number = int(row.get("r", number + 1))
        if not previous < number <= _MAX_ROW_NUMBER:
            raise ValueError(f"Row {number} cannot follow row {previous}")
        values, column = {}, 0
        for cell in row.findall(f"{namespace}c"):
            address = cell.get("r")
            column = (
                column_number(address.rstrip("0123456789")) if address else column + 1
            )
            if text := reader.text(cell, namespace):
                values[column] = text
        if values:
            yield number, list(map(values.get, range(1, max(values) + 1)))
