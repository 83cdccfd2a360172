"""Test workbook queries against a brute-force reference implementation on sample, edge-case and empty datasets."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from snapledger.model import PROGRAM_COLUMNS, SHEET_COLUMNS
from snapledger.queries import streams, workbooks
from tests.plain_workbooks import WorkbookRecord, diff_snapshots


@pytest.fixture(scope="module")
def books(data_dir) -> list[WorkbookRecord]:
    return [
        WorkbookRecord(**row)
        for row in pq.read_table(f"{data_dir}/workbooks.parquet").to_pylist()
    ]


@pytest.fixture
def check(spark, data_dir):
    def assert_query_rows(query, expected) -> None:
        assert Counter(map(tuple, query(spark, data_dir).collect())) == Counter(
            expected
        )

    return assert_query_rows


def find_division_column(book: WorkbookRecord) -> int | None:
    return book.lookup_column(lambda header: "DIVIS" in header.upper())


def test_workbook_scan_returns_all_data_cells(books, check):
    expected = [
        (book.workbook_id, row, column, book.header.get(column), text)
        for book in books
        for (row, column), text in book.cells.items()
        if row > 1
    ]
    check(workbooks.workbook_scan, expected)


def test_schema_check_validates_headers(books, check):
    def build_expected_row(book: WorkbookRecord) -> tuple:
        if book.fault in ("unreadable", "no_sheet"):
            return book.workbook_id, book.fault, None, None
        extra_column_count = sum(
            header not in SHEET_COLUMNS for header in book.header.values()
        )
        schema_status = "partial" if book.missing else "complete"
        return (
            book.workbook_id,
            book.fault or schema_status,
            ",".join(book.missing),
            extra_column_count,
        )

    check(workbooks.workbook_schema_check, map(build_expected_row, books))


def test_lookup_scan_and_column_resolution(books, check):
    pair_counts = Counter()
    for book in books:
        cells, field_col, division_col = (
            book.lookup_cells,
            book.lookup_column("field_detailed".__eq__),
            find_division_column(book),
        )
        if field_col and division_col:
            pair_counts.update(
                {
                    (cells.get((row, field_col)), cells.get((row, division_col)))
                    for row, _ in cells
                    if row > 1
                }
            )
    check(
        workbooks.lookup_scan,
        [(*pair, count) for pair, count in pair_counts.items() if any(pair)],
    )
    resolved_columns = [
        (book, column) for book in books if (column := find_division_column(book))
    ]
    expected_headers = [
        (book.workbook_id, column, book.lookup_cells[1, column])
        for book, column in resolved_columns
    ]
    check(workbooks.resolve_column, expected_headers)


def test_ingest_returns_typed_rows(books, check):
    expected = [
        (
            book.workbook_id,
            row["row_pos"],
            book.folder,
            book.date,
            *map(row.get, PROGRAM_COLUMNS),
        )
        for book in books
        if book.outcome == "loaded"
        for row in book.rows
    ]
    check(workbooks.ingest_workbooks, expected)


def test_inbox_stream_logs_load_outcomes(books, check):
    def build_log_row(book: WorkbookRecord) -> tuple:
        program_ids = (
            [row["program_id"] for row in book.rows] if book.outcome == "loaded" else []
        )
        return (
            book.workbook_id,
            book.outcome,
            book.date,
            len(program_ids),
            len(set(program_ids)),
        )

    check(streams.workbook_inbox_stream, map(build_log_row, books))


def test_archive_import_reports_each_workbook(books, check):
    expected = [
        (
            book.folder,
            book.workbook_id,
            book.file_name,
            not book.content_fault,
            missing_columns,
            len(book.rows),
        )
        for book in books
        for missing_columns in [None if book.content_fault else ",".join(book.missing)]
    ]
    check(workbooks.import_workbook_archive, expected)


def test_compares_latest_two_snapshots_per_folder(books, check, data_dir):
    lookup_rows = sorted(
        pq.read_table(f"{data_dir}/field_divisions.parquet").to_pylist(),
        key=lambda row: row["row_pos"],
    )
    division_by_field = dict(
        list(
            dict.fromkeys(
                (row["field_detailed"], row["division"]) for row in lookup_rows
            )
        )
    )
    books_by_folder = defaultdict(dict)
    loaded_books = [book for book in books if book.outcome == "loaded"]
    for book in sorted(
        loaded_books, key=lambda book: (book.date, book.suffix, book.workbook_id)
    ):
        books_by_folder[book.folder][book.date] = book
    snapshot_pairs = [
        list(books_by_date.values())[-2:]
        for books_by_date in books_by_folder.values()
        if len(books_by_date) > 1
    ]
    expected = [
        (
            new.folder,
            row["program_id"],
            old.date,
            new.date,
            change_type,
            row["program_name"],
            row["credits"],
            division,
            description,
        )
        for old, new in snapshot_pairs
        for change_type, row, description in diff_snapshots(old, new)
        for mapped_division in [division_by_field.get(row["field_detailed"])]
        for division in [
            "Sin clasificar" if mapped_division is None else mapped_division
        ]
    ]
    check(workbooks.compare_workbooks, expected)
