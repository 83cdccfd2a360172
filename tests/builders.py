"""Builders for small input tables and workbooks. All test data is synthetic."""

import datetime as dt
import io
import zipfile
from collections.abc import Mapping, Sequence
from pathlib import Path
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from snapledger.sources import schemas

SCHEMAS = {
    "archive_files": schemas.ARCHIVE_FILES,
    "archive_rows": schemas.ARCHIVE_ROWS,
    "portal_rows": schemas.PORTAL_ROWS,
    "field_divisions": schemas.FIELD_DIVISIONS,
    **{f"ledger_{name}": schema for name, schema in schemas.LEDGER_FILES.items()},
    "ledger_batches": schemas.LEDGER_BATCHES,
    "legacy_ledger": schemas.LEGACY_LEDGER,
    "listing_views": schemas.LISTING_VIEWS,
    "header_names": schemas.HEADER_NAMES,
    **dict.fromkeys(
        ["workbooks", "registry_workbooks", "ledger_workbooks"], schemas.WORKBOOKS
    ),
}
FOOTER_ROWS = [{"institution_name": "Aviso"}, {"institution_name": "Fuente"}]
IN_SCOPE = {
    "institution_status": "Activo",
    "program_status": "Activo",
    "academic_level": "Posgrado",
}


def day(day_number: int) -> dt.date:
    """Return the date for a day number, where day 1 is 2025-01-01."""
    return dt.date(2024, 12, 31) + dt.timedelta(days=day_number)


def make_timestamp(day_number: int) -> dt.datetime:
    return dt.datetime.combine(day(day_number), dt.time(6), dt.UTC)


def write_tables(folder: Path, **rows_by_table: list[dict]) -> str:
    """Write every input table as Parquet. Omitted tables are empty and omitted columns are null."""
    assert rows_by_table.keys() <= SCHEMAS.keys()
    for name, schema in SCHEMAS.items():
        pq.write_table(
            pa.Table.from_pylist(rows_by_table.get(name, []), to_arrow_schema(schema)),
            folder / f"{name}.parquet",
        )
    return str(folder)


def drop_columns(data_dir: str, table: str, *columns: str) -> None:
    """Drop columns in place from a table written by :func:`write_tables`."""
    path = Path(data_dir) / f"{table}.parquet"
    pq.write_table(pq.read_table(path).drop_columns(columns), path)


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the DataFrame's rows as sorted tuples, with nulls first."""
    rows = (df.select(*columns) if columns else df).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def program(code: object, **cells: object) -> dict:
    """Build a raw program row, with ``cells`` overriding the defaults."""
    defaults = {
        "modality": "Presencial",
        "credits": 40,
        "tuition": "1000",
        "institution_id": 1,
        "municipality": "Norte",
    }
    return {
        "program_code": None if code is None else str(code),
        "program_name": f"Programa {code}",
        **defaults,
        **cells,
    }


def with_row_positions(rows: Sequence[dict], **defaults: object) -> list[dict]:
    return [
        {"row_pos": 10 * index, **defaults, **row} for index, row in enumerate(rows, 1)
    ]


def download(rows: Sequence[dict]) -> list[dict]:
    return with_row_positions([*rows, *FOOTER_ROWS], **IN_SCOPE)


def file_name(day_number: int, suffix: str = "") -> str:
    return f"Programas postgrado {day(day_number):%d-%m-%y}{suffix}.xlsx"


def archive(
    files: Mapping[int, Sequence[dict] | None], **listing: Mapping[int, object]
) -> dict[str, list[dict]]:
    """Build both archive tables from rows keyed by file ID. ``None`` in place of rows marks a file unreadable.

    The file ID is also its day number. Each keyword overrides that ``archive_files`` column for the given file IDs.
    """
    archive_files = [
        {
            "file_id": file_id,
            "file_name": file_name(file_id),
            "arrived_at": make_timestamp(file_id),
            "readable": rows is not None,
        }
        | {
            column: overrides[file_id]
            for column, overrides in listing.items()
            if file_id in overrides
        }
        for file_id, rows in files.items()
    ]
    archive_rows = [
        row
        for file_id, rows in files.items()
        if rows is not None
        for row in with_row_positions([*rows, *FOOTER_ROWS], file_id=file_id)
    ]
    return {"archive_files": archive_files, "archive_rows": archive_rows}


def entry(code: object, obtained_on: str | None, **cells: object) -> dict:
    """Build a raw, unparsed ledger row."""
    return {
        "program_code": None if code is None else str(code),
        "obtained_on": obtained_on,
        **cells,
    }


def batch_row(
    batch_seq: int, row_pos: int, code: object, obtained_on: str | None, **cells: object
) -> dict:
    metadata = {
        "batch_seq": batch_seq,
        "row_pos": row_pos,
        "sent_at": make_timestamp(batch_seq),
        "change_type": "added",
    }
    return metadata | entry(code, obtained_on, **cells)


class RawCell(str):
    """Raw XML attributes and content of a cell, for cell types that have no Python equivalent."""


_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
# Styles 1 and 2 are date formats; style 3 is a number format containing a quoted text literal.
_STYLES_XML = f"""<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>
<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts>
<cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>"""


def _column_letters(index: int) -> str:
    return (_column_letters(index // 26 - 1) if index >= 26 else "") + chr(
        ord("A") + index % 26
    )


def _cell_xml(address: str, value: object) -> str:
    if isinstance(value, RawCell):
        return f'<c r="{address}" {value}</c>'
    if isinstance(value, str):
        text = escape(value, {"\r": "&#13;"})
        return f'<c r="{address}" t="inlineStr"><is><t xml:space="preserve">{text}</t></is></c>'
    if isinstance(value, dt.date):
        return (
            f'<c r="{address}" s="1"><v>{(value - dt.date(1899, 12, 30)).days}</v></c>'
        )
    return f'<c r="{address}"><v>{value}</v></c>'


def _sheet_xml(rows: Sequence[Sequence]) -> str:
    row_elements = []
    for row_number, row in enumerate(rows, 1):
        cells = [
            _cell_xml(f"{_column_letters(i)}{row_number}", value)
            for i, value in enumerate(row)
            if value is not None
        ]
        row_elements.append(f'<row r="{row_number}">{"".join(cells)}</row>')
    return f"<worksheet {_MAIN_XMLNS}><sheetData>{''.join(row_elements)}</sheetData></worksheet>"


def _relationships_xml(relationships: Sequence[tuple[str, str]]) -> str:
    elements = [
        f'<Relationship Id="r{index}" Type="{_RELATIONSHIPS_NAMESPACE}/{rel_type}" Target="{target}"/>'
        for index, (rel_type, target) in enumerate(relationships)
    ]
    namespace = "http://schemas.openxmlformats.org/package/2006/relationships"
    return f'<Relationships xmlns="{namespace}">{"".join(elements)}</Relationships>'


def workbook(
    sheets: Mapping[str, Sequence[Sequence] | str], shared_strings: Sequence[str] = ()
) -> bytes:
    """Build an .xlsx file. Pass each sheet as rows or raw XML, and each shared string as the XML inside ``<si>``."""
    sheets_xml = "".join(
        f'<sheet name="{name}" r:id="r{index}"/>' for index, name in enumerate(sheets)
    )
    sheet_rels = [
        ("worksheet", f"/xl/sheets/{index}.xml") for index in range(len(sheets))
    ]
    parts = {
        "_rels/.rels": _relationships_xml([("officeDocument", "xl/book.xml")]),
        "xl/book.xml": f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>{sheets_xml}</sheets></workbook>',
        "xl/_rels/book.xml.rels": _relationships_xml(
            [*sheet_rels, ("styles", "styles.xml"), ("sharedStrings", "strings.xml")]
        ),
        "xl/styles.xml": _STYLES_XML,
        "xl/strings.xml": f"<sst {_MAIN_XMLNS}>{''.join(f'<si>{item}</si>' for item in shared_strings)}</sst>",
    }
    for index, rows in enumerate(sheets.values()):
        parts[f"xl/sheets/{index}.xml"] = (
            rows if isinstance(rows, str) else _sheet_xml(rows)
        )
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as package:
        for name, text in parts.items():
            package.writestr(name, text)
    return buffer.getvalue()
