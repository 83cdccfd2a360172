"""Tests for the overview page, JSON exports and formatted listing, using hand-computed expected rows."""

import json
from pathlib import Path

import pytest

from snapledger.plans import dashboard, pages
from snapledger.queries import dashboard as queries
from snapledger.queries.listings import formatted_listing
from snapledger.sources.ledger import ORIGIN_BATCH, Ledger, to_ledger_entries
from snapledger.sources.store import Store
from snapledger.sources.tables import Tables
from tests.builders import (
    archive,
    batch_row,
    day,
    drop_columns,
    entry,
    file_name,
    with_row_positions,
    program,
    collect_sorted_rows,
    write_tables,
)

NAME = 'Diseño "3D"\ny más 😀'
ADDED = [
    entry(
        "7.0",
        "2/1/25",
        sector="Privado",
        study_level="Maestría",
        division="Artes",
        tuition="1200.0",
        credits="40",
    ),
    entry(
        "s/c",
        "31/02/2025",
        sector="Oficial",
        study_level="Maestría",
        program_name=NAME,
        tuition="1234.5005",
    ),
    entry(
        8,
        "2025-01-09",
        sector="Privado",
        division="",
        tuition="1,000",
        credits="1040.00",
        registered_on="3/4/20",
    ),
    entry(
        None, "02/01/2025", sector="Oficial", study_level="Doctorado", division="Artes"
    ),
]
MODIFIED = [
    entry(
        5,
        None,
        change_summary="tuition: 1 → 2 | credits: 40 → 1040",
        credits="1040",
        credits_prev="40.0",
    ),
    entry(6, "ayer", change_summary="", modality_prev="Virtual", tuition="1.2E7"),
]
FILES = {
    1: [program(1)],
    2: [program(1)] * 4,
    3: [program("s/c")] * 2,
    4: None,
    5: [program(1)] * 9,
}
FILE_NAMES = {2: file_name(3, "__090000"), 5: "notas.xlsx"}

COMMON_DISPLAY_COLUMNS = """obtained_on program_code program_name institution_name study_level sector modality department
    credits tuition registered_on division""".split()
BLANK_ADDITION = dict.fromkeys(
    [*COMMON_DISPLAY_COLUMNS, "municipality", "periodicity", "field_broad"], ""
)
BLANK_MODIFICATION = dict.fromkeys(
    [
        *COMMON_DISPLAY_COLUMNS,
        "change_summary",
        "modality_prev",
        "credits_prev",
        "tuition_prev",
    ],
    "",
)


@pytest.fixture
def data_dir(tmp_path) -> str:
    """Write input tables with an empty removals ledger and no valid dates in the modifications ledger."""
    views = [
        {"view_id": 1, "change_type": "added"},
        {
            "view_id": 2,
            "change_type": "added",
            "sector": "Privado",
            "search_text": "2025-01-02 7 ",
        },
        {"view_id": 3, "change_type": "modified", "modality": "Presencial"},
        {"view_id": 4, "change_type": "modified", "changed_field": "credits"},
        {"view_id": 5, "change_type": "removed"},
    ]
    ledgers = {
        "ledger_added": with_row_positions(ADDED),
        "ledger_modified": with_row_positions(MODIFIED),
    }
    return write_tables(
        tmp_path, **archive(FILES, file_name=FILE_NAMES), **ledgers, listing_views=views
    )


def read_published_page(
    store: Store, publication: str, dataset: str, page: str
) -> list[dict]:
    """Locate and read a page's JSON Lines files as an external consumer would."""
    root = Path(store.folder.uri.removeprefix("file:"))
    part_files = (
        root / (root / f"{publication}.latest").read_text() / dataset / f"page={page}"
    ).glob("*.json")
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


def records(store: Store, page: str) -> list[dict]:
    return sorted(
        read_published_page(store, "dashboard", "records", page),
        key=lambda record: record["position"],
    )


def charts(store: Store, page: str) -> dict[str, tuple[list, list]]:
    return {
        line["series"]: (line["labels"], line["counts"])
        for line in read_published_page(store, "charts", "charts", page)
    }


def test_overview_report_includes_all_sections(spark, data_dir):
    assert collect_sorted_rows(queries.overview_report(spark, data_dir)) == [
        ("added", "division", 1, "Artes", 2),
        ("added", "division", 2, "", 1),
        ("added", "division", 3, "N/A", 1),
        ("added", "last_run", 1, "2025-01-09", 1),
        ("added", "sector", 1, "Oficial", 2),
        ("added", "sector", 2, "Privado", 2),
        ("added", "study_level", 1, "Maestría", 2),
        ("added", "study_level", 2, "Doctorado", 1),
        ("added", "study_level", 3, "N/A", 1),
        ("added", "total", 1, None, 4),
        ("catalog", "latest", 1, "2025-01-03", 6),
        ("catalog", "size", 1, "2025-01-01", 3),
        ("catalog", "size", 2, "2025-01-03", 4),
        ("catalog", "size", 3, "2025-01-03", 6),
        ("modified", "last_run", 1, None, 2),
        ("modified", "total", 1, None, 2),
        ("removed", "last_run", 1, None, 0),
        ("removed", "total", 1, None, 0),
    ]


def test_removal_rankings_keep_only_top_n_and_need_no_archive(spark, tmp_path):
    removed = with_row_positions(
        [
            entry(1, "1/1/25", department=label, study_level=label)
            for label in "mmlkjihgfedcba"
        ]
    )
    ranked = [
        (1, "m", 2),
        *((position, label, 1) for position, label in enumerate("abcdefghijk", 2)),
    ]
    page = queries.overview_report(
        spark, write_tables(tmp_path, ledger_removed=removed)
    )
    assert [
        row for row in collect_sorted_rows(page) if row[0] in ("catalog", "removed")
    ] == [
        ("catalog", "latest", 1, None, 0),
        *(("removed", "department", *row) for row in ranked),
        ("removed", "last_run", 1, "2025-01-01", 14),
        *(("removed", "study_level", *row) for row in ranked[:10]),
        ("removed", "total", 1, None, 14),
    ]


@pytest.mark.parametrize(
    ("files", "names", "expected"),
    [
        (FILES, FILE_NAMES, (day(3), 6)),
        (
            {1: [program(1)], 2: []},
            {2: "Programas postgrado 01-01-2025.xlsx"},
            (day(1), 2),
        ),
        (
            {1: None, 2: [program(1)]},
            {2: "Programas postgrado 31-02-25.xlsx"},
            (None, 0),
        ),
        ({}, {}, (None, 0)),
    ],
    ids=["suffix decides", "id decides", "no usable file", "no file"],
)
def test_latest_snapshot_size(make_tables, files, names, expected):
    source = make_tables(**archive(files, file_name=names)).archive()
    assert collect_sorted_rows(pages.latest_snapshot_size(source)) == [expected]


def test_latest_snapshot_size_pushes_down_file_id_filter(spark, data_dir, capsys):
    pages.latest_snapshot_size(Tables(spark, data_dir).archive()).explain("formatted")
    assert "EqualTo(file_id,2)" in capsys.readouterr().out


def test_exported_records_are_formatted_as_strings_and_sorted_newest_first(
    spark, data_dir, store
):
    dashboard.export_records(Tables(spark, data_dir).ledgers(), store)
    assert records(store, "added") == [
        BLANK_ADDITION
        | {
            "position": 1,
            "row_pos": 30,
            "obtained_on": "2025-01-09",
            "program_code": "8",
            "sector": "Privado",
            "credits": "1040",
            "tuition": "1,000",
            "registered_on": "3/4/20",
        },
        BLANK_ADDITION
        | {
            "position": 2,
            "row_pos": 10,
            "obtained_on": "2025-01-02",
            "program_code": "7",
            "sector": "Privado",
            "study_level": "Maestría",
            "credits": "40",
            "tuition": "1200",
            "division": "Artes",
        },
        BLANK_ADDITION
        | {
            "position": 3,
            "row_pos": 40,
            "obtained_on": "2025-01-02",
            "sector": "Oficial",
            "study_level": "Doctorado",
            "division": "Artes",
        },
        BLANK_ADDITION
        | {
            "position": 4,
            "row_pos": 20,
            "program_code": "s/c",
            "program_name": NAME,
            "sector": "Oficial",
            "study_level": "Maestría",
            "tuition": "1234.5005",
        },
    ]
    assert records(store, "modified") == [
        BLANK_MODIFICATION
        | {
            "position": 1,
            "row_pos": 10,
            "program_code": "5",
            "credits": "1040",
            "credits_prev": "40",
            "change_summary": "tuition: 1 → 2 | credits: 40 → 1040",
        },
        BLANK_MODIFICATION
        | {
            "position": 2,
            "row_pos": 20,
            "program_code": "6",
            "modality_prev": "Virtual",
            "tuition": "1.2E7",
        },
    ]
    assert records(store, "removed") == []


def test_chart_series_are_parallel_lists_with_ties_broken_by_label(
    spark, data_dir, store
):
    dashboard.export_charts(Tables(spark, data_dir).ledgers(), store)
    assert charts(store, "added") == {
        "timeline": (["", "2025-01-02", "2025-01-09"], [1, 2, 1]),
        "study_level": (["Maestría", "Doctorado", "N/A"], [2, 1, 1]),
        "sector": (["Oficial", "Privado"], [2, 2]),
        "division": (["Artes", "", "N/A"], [2, 1, 1]),
    } | dict.fromkeys(["institution_name", "department", "modality"], (["N/A"], [4]))
    assert charts(store, "removed") == dict.fromkeys(charts(store, "added"), ([], []))
    assert charts(store, "modified") == {
        "timeline": ([""], [2]),
        "first_field": (["Otro", "tuition"], [1, 1]),
    } | dict.fromkeys(
        ["institution_name", "study_level", "division", "department"], (["N/A"], [2])
    )


def test_listing_uses_thousands_separators_and_dashes_for_missing_values(
    spark, data_dir
):
    assert collect_sorted_rows(formatted_listing(spark, data_dir)) == [
        (1, 10, 2, "2025-01-02", "7", "—", "—", "40", "1.200", "Artes"),
        (1, 20, 4, "—", "s/c", NAME, "—", "—", "1.234,501", "—"),
        (1, 30, 1, "2025-01-09", "8", "—", "—", "1040", "1,000", "—"),
        (1, 40, 3, "2025-01-02", "—", "—", "—", "—", "—", "Artes"),
        (2, 10, 1, "2025-01-02", "7", "—", "—", "40", "1.200", "Artes"),
        (3, 10, 1, "—", "5", "—", "—", "1.040", "—", "—"),
        (3, 20, 2, "—", "6", "—", "—", "—", "12.000.000", "—"),
    ]


def test_missing_ledger_columns_are_omitted_until_an_entry_populates_them(
    spark, data_dir, make_tables, store
):
    drop_columns(data_dir, "ledger_added", "sector", "obtained_on")
    drop_columns(data_dir, "ledger_modified", "change_summary", "division")
    tables = Tables(spark, data_dir)
    ledger = Ledger(store)
    dashboard.export_charts(tables.ledgers(), store, tables.absent_ledger_columns())
    assert (
        charts(store, "added")["sector"]
        == charts(store, "added")["timeline"]
        == ([], [])
    )
    assert charts(store, "modified")["first_field"] == (["Desconocido"], [2])

    updates = make_tables(
        ledger_batches=[
            batch_row(1, 1, 9, "5/1/25", change_type="modified", division="Salud")
        ]
    )
    ledger.inherit(tables.ledgers())
    ledger.upsert(to_ledger_entries(updates.batches(), ORIGIN_BATCH))
    dashboard.publish_dashboard(
        tables.archive(), ledger.read(), store, day(9), tables.absent_ledger_columns()
    )
    assert BLANK_ADDITION.keys() - records(store, "added")[0].keys() == {
        "sector",
        "obtained_on",
    }
    assert [record["division"] for record in records(store, "modified")] == [
        "Salud",
        "",
        "",
    ]
    overview_df = store.read(dashboard.SERIES).filter(
        "page = 'index' AND subject = 'added' AND position = 1"
    )
    assert collect_sorted_rows(overview_df, "section", "label", "n") == [
        ("division", "Artes", 2),
        ("last_run", None, 0),
        ("study_level", "Maestría", 2),
        ("total", None, 4),
    ]
