"""Test office imports and takeovers against a brute-force reference (samples) and hand-computed results (synthetic data)."""

from collections import Counter, defaultdict
from concurrent.futures import ThreadPoolExecutor
from itertools import pairwise

import pyarrow.parquet as pq
import pytest

from snapledger.plans import onboarding
from snapledger.plans.office_report import build_office_pages
from snapledger.plans.take_over import OFFICE_RUNS, take_over
from snapledger.queries import workbooks
from snapledger.sources.tables import Tables
from tests.builders import day, file_name, make_timestamp, collect_sorted_rows, workbook
from tests.plain_workbooks import (
    WorkbookRecord,
    diff_snapshots,
    date,
    read_cells,
    whole,
)

QUERIES = ("import_workbook_ledgers", "import_legacy_ledger", "take_over_monitoring")
CHANGE_TYPE_BY_STEM = {
    "Nuevos": "added",
    "Inactivos": "removed",
    "Modificados": "modified",
}


def run_queries(spark, data_dir: str, query_names=QUERIES) -> dict[str, list[dict]]:
    with ThreadPoolExecutor(len(query_names)) as pool:
        results = pool.map(
            lambda name: getattr(workbooks, name)(spark, data_dir)
            .toArrow()
            .to_pylist(),
            query_names,
        )
        return dict(zip(query_names, results, strict=True))


@pytest.fixture(scope="module")
def samples(table_folder) -> str:
    return table_folder("sf0.01")


@pytest.fixture(scope="module")
def results(spark, samples) -> dict[str, list[dict]]:
    return run_queries(spark, samples)


def table(data_dir: str, name: str, sort_column: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").sort_by(sort_column).to_pylist()


def header_names(data_dir: str) -> dict[str, str]:
    mapping_rows = reversed(table(data_dir, "header_names", "row_pos"))
    return {
        row["header"]: row["column_name"]
        for row in mapping_rows
        if row["column_name"] is not None
    }


def translate_summary(summary: str, header_map: dict[str, str]) -> str:
    parts = []
    for field, colon, rest in (part.partition(":") for part in summary.split(" | ")):
        header = field.strip()
        parts.append(
            (
                field.replace(header, header_map[header])
                if colon and header in header_map
                else field
            )
            + colon
            + rest
        )
    return " | ".join(parts)


def read_ledger_rows(
    data_dir: str, suffix: str, sheet: str | None
) -> tuple[list[dict], set[str]]:
    """Return the parsed ledger rows and the set of offices with an unreadable ledger file."""
    header_map = header_names(data_dir)
    rows = []
    failed_offices = set()
    files = {
        (file["folder"], file["file_name"]): file
        for file in table(data_dir, "ledger_workbooks", "workbook_id")
    }
    for (office, name), file in files.items():
        if not (
            change_type := {
                stem + suffix: change_type
                for stem, change_type in CHANGE_TYPE_BY_STEM.items()
            }.get(name)
        ):
            continue
        if isinstance(cells := read_cells(file["file_bytes"], sheet), str):
            failed_offices.add(office)
            continue
        column_indices = {
            header_map.get(text, text): index
            for (row, index), text in sorted(cells.items(), reverse=True)
            if row == 1
        }
        for position in {row for row, _ in cells} - {1}:
            row = {
                column: cells.get((position, index))
                for column, index in column_indices.items()
            }
            for column, bits in (("institution_id", 63), ("duration_periods", 31)):
                row |= {
                    field: whole(row.get(field), bits)
                    for field in (column, f"{column}_prev")
                }
            if change_type != "modified":
                row = {
                    column: row[column]
                    for column in row
                    if not column.endswith(("_prev", "_new", "_summary"))
                }
            elif row.get("change_summary"):
                row["change_summary"] = translate_summary(
                    row["change_summary"], header_map
                )
            rows.append(
                row
                | file
                | {
                    "row_pos": position,
                    "change_type": change_type,
                    "origin": "ledger",
                    "program_id": whole(row.get("program_code")),
                    "run_date": date(row.get("obtained_on")),
                }
            )
    return rows, failed_offices


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    assert Counter(tuple(row.values()) for row in actual) == Counter(
        tuple(map(row.get, actual[0])) for row in expected
    )


def test_import_workbook_ledgers_matches_reference(samples, results):
    assert_same_rows(
        results["import_workbook_ledgers"],
        read_ledger_rows(samples, "_posgrado.xlsx", None)[0],
    )


def test_import_legacy_ledger_matches_reference(samples, results):
    assert_same_rows(
        results["import_legacy_ledger"],
        read_ledger_rows(samples, " posgrado.xlsx", "Sheet1")[0],
    )


def get_takeover_entries(samples: str) -> list[dict]:
    """Return the ledger entries that a takeover should store for the tables in the given directory."""
    entries, failed_offices = read_ledger_rows(samples, "_posgrado.xlsx", None)
    lookup_rows = table(samples, "field_divisions", "row_pos")
    division_by_field = dict(
        list(
            dict.fromkeys(
                (row["field_detailed"], row["division"]) for row in lookup_rows
            )
        )
    )
    books = [
        WorkbookRecord(**file, names=header_names(samples))
        for file in table(samples, "registry_workbooks", "workbook_id")
    ]
    snapshots_by_office = defaultdict(dict)
    for book in sorted(
        (book for book in books if book.date), key=lambda book: (book.date, book.suffix)
    ):
        snapshots_by_office[book.folder][book.date] = book
    for office in snapshots_by_office.keys() - failed_offices:
        ledger_dates = [
            row["run_date"]
            for row in entries
            if row["folder"] == office and row["run_date"]
        ]
        readable_books = [
            book
            for book in snapshots_by_office[office].values()
            if not book.content_fault
        ]
        valid_dates = {
            book.date
            for book in readable_books
            if len(book.rows) <= len(readable_books[0].rows) * 14 // 10
        }
        for previous, current in pairwise(snapshots_by_office[office].values()):
            if {previous.date, current.date} <= valid_dates and all(
                run_date < current.date for run_date in ledger_dates
            ):
                entries += [
                    row
                    | {
                        "folder": office,
                        "origin": "run",
                        "change_type": change_type,
                        "run_date": current.date,
                        "status": "Inactivo" if change_type == "removed" else "Activo",
                        "change_summary": summary,
                        "division": "Sin clasificar" if division is None else division,
                    }
                    for change_type, row, summary in diff_snapshots(previous, current)
                    for division in [division_by_field.get(row["field_detailed"])]
                ]
    deduplicated = {}
    for row in sorted(entries, key=lambda row: row["row_pos"]):
        key = row["folder"], row["change_type"], row["program_id"], row["run_date"]
        deduplicated[(*key, row["row_pos"]) if None in key else key] = row
    return list(deduplicated.values())


def test_takeover_matches_reference(samples, results):
    expected = get_takeover_entries(samples)
    assert {row["origin"] for row in expected} == {"ledger", "run"}
    assert_same_rows(results["take_over_monitoring"], expected)


def test_queries_return_no_rows_without_workbooks(spark, table_folder):
    assert not any(
        run_queries(
            spark, table_folder("empty"), (*QUERIES, "incomplete_ledger_report")
        ).values()
    )


def listed(*files: tuple[str, str, bytes]) -> list[dict]:
    return [
        {
            "workbook_id": workbook_id,
            "folder": folder,
            "file_name": name,
            "arrived_at": make_timestamp(1),
            "file_bytes": content,
        }
        for workbook_id, (folder, name, content) in enumerate(files)
    ]


def download(*codes: int) -> bytes:
    rows = [[code, 40] for code in codes]
    return workbook(
        {
            "Programas": [
                ["program_code", "credits", "registered_on"],
                *rows,
                ["Aviso"],
                ["Fuente"],
            ]
        }
    )


def test_takeover_isolates_offices_and_is_idempotent(spark, make_tables, store):
    ledger_bytes = workbook(
        {
            "Hoja": [
                ["program_code", "obtained_on"],
                [4, "02/01/2025"],
                [4, "2025-01-02"],
                ["s/c"],
            ]
        }
    )
    tables = make_tables(
        registry_workbooks=listed(
            ("north", file_name(1), download(1, 2, 3)),
            ("north", file_name(2), download(1, 2, 3, 4)),
            ("north", file_name(4), download(2, 3, 4, 4)),
            ("north", file_name(6), download(1, 2, 3, 4, 5)),
            ("south", file_name(3), download(7)),
            ("south", file_name(5), b""),
            ("south", file_name(7), download(8)),
            ("west", file_name(1), download(1)),
            ("west", file_name(2), download(2)),
        ),
        ledger_workbooks=listed(
            ("north", "Nuevos_posgrado.xlsx", ledger_bytes),
            ("north", "notas.xlsx", ledger_bytes),
            ("west", "Nuevos_posgrado.xlsx", ledger_bytes),
            ("west", "Nuevos_posgrado.xlsx", ledger_bytes[:50]),
        ),
    )
    for _ in range(2):
        stored_ledger = take_over(
            *map(tables.workbooks, ["registry_workbooks", "ledger_workbooks"]),
            tables.lookup(),
            store,
        )
    assert collect_sorted_rows(
        stored_ledger.read(), "folder", "origin", "change_type", "row_pos", "program_id"
    ) == [
        ("north", "ledger", "added", 3, 4),
        ("north", "ledger", "added", 4, None),
        ("north", "run", "removed", 2, 1),
    ]
    assert collect_sorted_rows(store.read(OFFICE_RUNS)) == [
        ("north", day(4), day(2), "ok", 4, 0, 1, 0),
        ("north", day(6), day(4), "oversized", 5, 0, 0, 0),
        ("south", day(3), None, "baseline", 1, 0, 0, 0),
        ("south", day(5), day(3), "error", None, 0, 0, 0),
        ("south", day(7), day(5), "unreadable_previous", 1, 0, 0, 0),
    ]

    imported_tables = Tables(spark, store.folder.path("tables"))
    assert collect_sorted_rows(
        imported_tables.of_all_offices("ledger_imports"), "workbook_id", "outcome"
    ) == [(0, "imported"), (1, "not_a_ledger"), (2, "superseded"), (3, "unreadable")]
    with pytest.raises(ValueError, match="several offices"):
        imported_tables.archive()
    north_tables = Tables(spark, store.folder.path("tables"), office="north")
    assert [run.date for run in north_tables.archive().runs()] == [
        day(1),
        day(2),
        day(4),
        day(6),
    ]
    assert north_tables.ledgers().count() == 3


def test_reports_omit_sections_with_missing_columns(spark, make_tables, tmp_path):
    def make_workbook(*rows: list) -> bytes:
        return workbook({"Sheet1": rows})

    files = listed(
        (
            "a",
            "Modificados_posgrado.xlsx",
            make_workbook(["division", "x"], ["Artes"], ["Artes"], [None, 1]),
        ),
        (
            "b",
            "Nuevos_posgrado.xlsx",
            make_workbook(["p", None, "q", "p", "sector", "r", "s", "t"]),
        ),
        (
            "c",
            "Modificados_posgrado.xlsx",
            make_workbook(
                ["FECHA", "change_summary", "program_code", "division"],
                ["2/1/25", " CR : 1 → 2", 5, "Artes"],
                ["1/1/25", "credits: 2 → 3", 5, "Artes"],
                ["?", None, "s/c", "Otra"],
            ),
        ),
    )
    imported_tables = Tables(spark, str(tmp_path))
    header_map = {"CR": "credits", "FECHA": "obtained_on"}
    onboarding.import_ledgers(
        make_tables(workbooks=files).workbooks(), imported_tables, header_map
    )
    sections = defaultdict(list)
    for folder, _, section, _, label, n in collect_sorted_rows(
        build_office_pages(
            onboarding.read_imported_entries(imported_tables),
            onboarding.read_imported_files(imported_tables),
        )
    ):
        sections[folder, section].append(label if n is None else (label, n))
    assert sections == {
        ("a", "total"): [(None, 3)],
        ("a", "last_run"): [(None, 0)],
        ("a", "first_field"): [("Desconocido", 3)],
        ("a", "division"): [("Artes", 2), ("N/A", 1)],
        ("a", "top_modified"): [("Sin clasificar", 1), ("Artes", 2)],
        ("a", "listing_columns"): ["division"],
        ("a", "preview_columns"): ["division"],
        ("b", "total"): [(None, 0)],
        ("b", "last_run"): [(None, 0)],
        ("b", "listing_columns"): ["sector"],
        ("b", "preview_columns"): ["p", "q", "sector", "r", "s"],
        ("c", "total"): [(None, 3)],
        ("c", "last_run"): [("2025-01-02", 1)],
        ("c", "timeline"): [("", 1), ("2025-01-01", 1), ("2025-01-02", 1)],
        ("c", "first_field"): [("credits", 2), ("Otro", 1)],
        ("c", "division"): [("Artes", 2), ("Otra", 1)],
        ("c", "top_modified"): [("Artes", 1)],
        ("c", "listing_columns"): [
            "obtained_on",
            "change_summary",
            "program_code",
            "division",
        ],
        ("c", "preview_columns"): ["division", "change_summary"],
    }
