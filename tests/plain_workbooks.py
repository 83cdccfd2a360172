"""Brute-force Python reference implementation of the workbook jobs, sharing no logic with the library."""

import datetime as dt
import io
import re
import zipfile
from contextlib import suppress
from dataclasses import dataclass, field
from decimal import ROUND_HALF_UP, Decimal
from functools import cached_property
from xml.dom.minidom import Element, parseString

from snapledger.model import SHEET_COLUMNS, TRACKED_COLUMNS


def number(text: str | None) -> Decimal | None:
    text = (text or "").strip()
    is_numeric = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
    return Decimal(text) if is_numeric and abs(Decimal(text)) < 10**15 else None


def whole(text: str | None, bits: int = 63) -> int | None:
    value = number(text)
    return (
        int(value) if value is not None and -(2**bits) <= int(value) < 2**bits else None
    )


def date(text: str | None) -> dt.date | None:
    text = re.sub(r"/(\d\d)$", r"/20\1", (text or "").strip())
    for date_format in ("%Y-%m-%d", "%d/%m/%Y", "%Y-%m-%d %H:%M:%S"):
        with suppress(ValueError):
            return dt.datetime.strptime(text, date_format).date()
    return None


def format_cell_value(value: object) -> str:
    return (
        format(value.normalize(), "f")
        if isinstance(value, Decimal)
        else "" if value is None else str(value)
    )


def _text(element: Element, tag: str) -> str:
    return "".join(
        node.data
        for part in element.getElementsByTagName(tag)
        for node in part.childNodes
    )


def _parse_cell_reference(cell: Element) -> tuple[int, int]:
    first_letter, last_letter, row = re.fullmatch(
        r"([A-Z]?)([A-Z])(\d+)", cell.getAttribute("r")
    ).groups()
    return int(row), 26 * (ord(first_letter or "@") - ord("@")) + ord(
        last_letter
    ) - ord("@")


def read_cells(
    content: bytes, sheet: str | None, kinds: bool = False
) -> dict[tuple[int, int], str] | str:
    """Return cell text (or cell types if ``kinds`` is set) keyed by (row, column), or an error code.

    Reads the first sheet if ``sheet`` is None.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return "unreadable"
    package = zipfile.ZipFile(io.BytesIO(content))
    parts = {name: parseString(package.read(name)) for name in package.namelist()}

    def find_elements(tag: str) -> list[Element]:
        return [
            element
            for part in parts.values()
            for element in part.getElementsByTagName(tag)
        ]

    rel_ids = [
        item.getAttribute("r:id")
        for item in find_elements("sheet")
        if sheet in (None, item.getAttribute("name"))
    ]
    if not rel_ids:
        return "no_sheet"
    target = next(
        rel.getAttribute("Target").lstrip("/")
        for rel in find_elements("Relationship")
        if rel.getAttribute("Id") == rel_ids[0]
        and rel.getAttribute("Type").endswith("worksheet")
    )
    shared_strings = [_text(item, "t") for item in find_elements("si")]
    styles = [
        style.getAttribute("numFmtId")
        for style in find_elements("cellXfs")[0].getElementsByTagName("xf")
    ]

    def get_value(cell: Element) -> str:
        raw = _text(cell, "v")
        if not raw:
            return _text(cell, "t")
        if cell.getAttribute("t") == "s":
            return shared_strings[int(raw)]
        if styles[int(cell.getAttribute("s") or 0)] in ("14", "164"):
            return f"{dt.datetime(1899, 12, 30) + dt.timedelta(days=float(raw), milliseconds=500):%Y-%m-%d %H:%M:%S}"
        return format_cell_value(Decimal(raw))

    def get_type(cell: Element) -> str:
        if cell.getAttribute("t") not in ("", "n"):
            return "text"
        return (
            "date"
            if styles[int(cell.getAttribute("s") or 0)] in ("14", "164")
            else "number"
        )

    cells = next(
        part for name, part in parts.items() if name.endswith(target)
    ).getElementsByTagName("c")
    return {
        _parse_cell_reference(cell): get_type(cell) if kinds else get_value(cell)
        for cell in cells
        if get_value(cell)
    }


@dataclass
class WorkbookRecord:
    """One row of the workbooks table."""

    workbook_id: int
    folder: str
    file_name: str
    arrived_at: dt.datetime
    file_bytes: bytes
    names: dict[str, str] = field(default_factory=dict)

    def __post_init__(self):
        sheet = read_cells(self.file_bytes, "Programas")
        self.fault, self.cells = (
            (sheet, {}) if isinstance(sheet, str) else (None, sheet)
        )
        self.header = {
            column: self.names.get(text, text)
            for (row, column), text in self.cells.items()
            if row == 1
        }
        self.missing = [
            name for name in SHEET_COLUMNS if name not in self.header.values()
        ]
        if not self.fault and {"program_code", "credits", "registered_on"} & set(
            self.missing
        ):
            self.fault = "missing_required"
        name_match = re.fullmatch(
            r"Programas postgrado (\d\d-\d\d-(?:\d\d){1,2})(?:__(\d{6}))?\.xlsx",
            self.file_name,
        )
        self.date = date(name_match[1].replace("-", "/")) if name_match else None
        self.suffix = int(name_match[2] or -1) if name_match else None

    @cached_property
    def rows(self) -> list[dict]:
        """The typed program rows, in sheet order."""
        columns = {
            text: column for column, text in sorted(self.header.items(), reverse=True)
        }
        rows = []
        for position in range(2, max([row for row, _ in self.cells], default=0) - 1):
            row = {
                name: self.cells.get((position, columns.get(name)))
                for name in SHEET_COLUMNS
            }
            tuition = number(row["tuition"])
            rows.append(
                row
                | {
                    "row_pos": position,
                    "program_id": whole(row["program_code"]),
                    "institution_id": whole(row["institution_id"]),
                    "credits": whole(row["credits"] or "0", 31),
                    "duration_periods": whole(row["duration_periods"], 31),
                    "tuition": (
                        None
                        if tuition is None
                        else tuition.quantize(Decimal("0.01"), ROUND_HALF_UP)
                    ),
                    "registered_on": date(row["registered_on"]),
                }
            )
        return [row for row in rows if row["program_id"] is not None]

    @property
    def content_fault(self) -> str | None:
        return self.fault or (
            "bad_credits" if any(row["credits"] is None for row in self.rows) else None
        )

    @property
    def outcome(self) -> str:
        return (self.content_fault or "loaded") if self.date else "undated"

    @cached_property
    def lookup_cells(self) -> dict[tuple[int, int], str]:
        sheet = read_cells(self.file_bytes, "Hoja3")
        return {} if isinstance(sheet, str) else sheet

    def lookup_column(self, predicate) -> int | None:
        matches = [
            column
            for (row, column), text in self.lookup_cells.items()
            if row == 1 and predicate(text)
        ]
        return min(matches, default=None)


def diff_snapshots(
    old: WorkbookRecord, new: WorkbookRecord
) -> list[tuple[str, dict, str | None]]:
    """Return a (change type, row, summary) tuple for each change between two snapshots."""
    old_first, new_first = (
        {row["program_id"]: row for row in reversed(workbook.rows)}
        for workbook in (old, new)
    )
    old_last, new_last = (
        {row["program_id"]: row for row in workbook.rows} for workbook in (old, new)
    )
    changes = [
        ("added", new_last[key], None) for key in new_first.keys() - old_first.keys()
    ]
    changes += [
        ("removed", old_last[key], None) for key in old_first.keys() - new_first.keys()
    ]
    for key in old_first.keys() & new_first.keys():
        pairs = {
            name: (
                format_cell_value(old_first[key][name]),
                format_cell_value(new_first[key][name]),
            )
            for name in TRACKED_COLUMNS
        }
        diffs = {
            name: (a, b)
            for name, (a, b) in pairs.items()
            if a != b and name not in old.missing + new.missing
        }
        display_values = {
            name: [value.strip() or "null" for value in pair]
            for name, pair in diffs.items()
        }
        summary = " | ".join(
            f"{name}: {a} → {b}" for name, (a, b) in display_values.items() if a != b
        )
        if diffs:
            changes.append(
                ("modified", new_first[key], summary or "Cambio en otros campos")
            )
    return changes
