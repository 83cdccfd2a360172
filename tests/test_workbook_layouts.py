"""Tests for sheet inventories, header drift and date systems. All workbooks, including corrupt ones, are synthetic."""

import io
import zipfile
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from snapledger.cli import main
from snapledger.model import SHEET_COLUMNS
from snapledger.plans.workbook_layouts import header_drift, sheet_inventory
from snapledger.queries import workbooks as queries
from snapledger.sources import xlsx
from tests.builders import RawCell, day, file_name, collect_sorted_rows, workbook
from tests.plain_workbooks import WorkbookRecord


@pytest.fixture(scope="module")
def books(data_dir) -> list[WorkbookRecord]:
    return [
        WorkbookRecord(**row)
        for row in pq.read_table(f"{data_dir}/workbooks.parquet").to_pylist()
    ]


def listed(*files: tuple[str, str, bytes | None]) -> list[dict]:
    return [
        {
            "workbook_id": workbook_id,
            "folder": folder,
            "file_name": name,
            "file_bytes": content,
        }
        for workbook_id, (folder, name, content) in enumerate(files)
    ]


@pytest.mark.parametrize(
    ("flag", "date"), [("1", "2027-03-16"), ("true", "2027-03-16"), ("0", "2023-03-15")]
)
def test_read_sheet_respects_date1904_flag(flag, date):
    source_zip = zipfile.ZipFile(
        io.BytesIO(workbook({"S": [[RawCell('s="1"><v>45000.5</v>'), 45000]]}))
    )
    buffer = io.BytesIO()
    properties_xml = f'<workbookPr date1904="{flag}"/><sheets>'.encode()
    with zipfile.ZipFile(buffer, "w") as target_zip:
        for name in source_zip.namelist():
            target_zip.writestr(
                name, source_zip.read(name).replace(b"<sheets>", properties_xml)
            )
    assert list(xlsx.read_sheet(buffer.getvalue(), "S")) == [
        (1, [f"{date} 12:00:00", "45000"])
    ]


def test_sheet_inventory_classifies_by_header_and_continues_after_corrupt_sheet(
    make_tables,
):
    sheets = {
        "Rota": "<worksheet><sheetData><row",
        "Sheet1": [
            ["CLAVE", "credits", "registered_on"],
            [7, None, None, None, "nota"],
            [],
            [8],
        ],
        "Hoja3": [["field_detailed", "DIVISION"], ["Derecho", "Leyes"]],
        "Notas": [[], ["hola"]],
        "Programas": [],
    }
    files = listed(
        *[
            ("mesa", "x", content)
            for content in (workbook(sheets), b"PK", None, workbook({}))
        ]
    )
    inventory_df = sheet_inventory(
        make_tables(workbooks=files).workbooks(), {"CLAVE": "program_code"}
    )
    assert collect_sorted_rows(inventory_df.drop("folder", "file_name", "detail")) == [
        (0, 1, "Rota", 0, 0, 0, "unreadable", False),
        (0, 2, "Sheet1", 2, 5, 3, "programs", True),
        (0, 3, "Hoja3", 1, 2, 2, "lookup", False),
        (0, 4, "Notas", 1, 1, 1, "other", False),
        (0, 5, "Programas", 0, 0, 0, "empty", False),
        *[
            (workbook_id, 0, None, 0, 0, 0, "unreadable", False)
            for workbook_id in (1, 2, 3)
        ],
    ]


def test_sheet_inventory_matches_reference_cell_counts(spark, data_dir, books):
    expected = []
    for book in books:
        for sheet, cells in (("Hoja3", book.lookup_cells), ("Programas", book.cells)):
            row_numbers = [row_number for row_number, _ in cells if row_number > 1]
            if cells:
                expected.append(
                    (
                        book.workbook_id,
                        sheet,
                        len(set(row_numbers)),
                        max(col_number for _, col_number in cells),
                        len(row_numbers),
                    )
                )
    inventory_rows = queries.sheet_inventory(spark, data_dir).collect()
    assert {row.workbook_id for row in inventory_rows} == {
        book.workbook_id for book in books
    }
    sizes = [
        (row.workbook_id, row.sheet, row.n_rows, row.n_columns, row.n_cells)
        for row in inventory_rows
        if row.n_columns
    ]
    assert sorted(
        size for size in sizes if size[1] in ("Hoja3", "Programas")
    ) == sorted(expected)


def test_header_drift_ignores_shifts_from_added_columns_and_skips_invalid_files(
    make_tables,
):
    def make_workbook(*headers: str | None) -> bytes:
        return workbook({"Programas": [headers]})

    files = listed(
        ("norte", file_name(1), make_workbook("a", "b", "credits")),
        ("norte", file_name(2), make_workbook("superseded")),
        (
            "norte",
            file_name(2, "__000001"),
            make_workbook("n", None, "a", "b", "credits", "a"),
        ),
        ("norte", file_name(2, "__000002"), b""),
        ("norte", file_name(3), b""),
        ("norte", file_name(4), make_workbook("n", "b", "a", None, "n")),
        ("norte", "sin fecha.xlsx", make_workbook("undated")),
        ("sur", file_name(3), make_workbook("alone")),
    )
    assert collect_sorted_rows(
        header_drift(make_tables(workbooks=files).workbooks())
    ) == [
        ("norte", day(2), day(1), "n", "added", 1, None, False),
        ("norte", day(4), day(2), "a", "moved", 3, 3, False),
        ("norte", day(4), day(2), "b", "moved", 2, 4, False),
        ("norte", day(4), day(2), "credits", "dropped", None, 5, True),
    ]


def test_header_drift_matches_reference_implementation(spark, data_dir, books):
    usable_books = [
        book for book in books if book.date and book.fault in (None, "missing_required")
    ]
    latest_books = {
        (book.folder, book.date): book
        for book in sorted(usable_books, key=lambda b: (b.suffix, b.workbook_id))
    }
    expected = []
    for before, after in pairwise(latest_books[key] for key in sorted(latest_books)):
        old_positions, new_positions = (
            {
                name: position
                for position, name in sorted(b.header.items(), reverse=True)
            }
            for b in (before, after)
        )
        old_order, new_order = (
            sorted(old_positions.keys() & new_positions.keys(), key=positions.get)
            for positions in (old_positions, new_positions)
        )
        changes = {
            old_name: "moved"
            for old_name, new_name in zip(old_order, new_order, strict=True)
            if old_name != new_name
        }
        changes |= dict.fromkeys(
            new_positions.keys() - old_positions.keys(), "added"
        ) | dict.fromkeys(old_positions.keys() - new_positions.keys(), "dropped")
        expected += [
            (
                after.folder,
                after.date,
                before.date,
                name,
                change,
                new_positions.get(name),
                old_positions.get(name),
                name in SHEET_COLUMNS,
            )
            for name, change in changes.items()
            if before.folder == after.folder
        ]
    assert collect_sorted_rows(queries.header_drift(spark, data_dir)) == sorted(
        expected
    )


def test_cli_commands_read_workbooks_from_directory(spark, tmp_path):
    (tmp_path / "tree").mkdir()
    for number, rows in {1: [["a"], [1]], 2: [["a", "b"], [None, 2]]}.items():
        (tmp_path / "tree" / file_name(number)).write_bytes(workbook({"Datos": rows}))

    def run_command(command: str, *options: str):
        assert (
            main(
                [
                    command,
                    "--workbooks",
                    f"{tmp_path}/tree",
                    "--output",
                    f"{tmp_path}/{command}",
                    *options,
                ]
            )
            == 0
        )
        return spark.read.parquet(f"{tmp_path}/{command}")

    assert collect_sorted_rows(run_command("sheets"), "file_name", "n_columns") == [
        (file_name(1), 1),
        (file_name(2), 2),
    ]
    assert collect_sorted_rows(
        run_command("cells", "--sheet", "Datos"), "header", "value"
    ) == [("a", "1"), ("b", "2")]
    assert collect_sorted_rows(
        run_command("header-drift", "--sheet", "Datos"), "header", "change"
    ) == [("b", "added")]
