"""End-to-end CLI tests, from importing synthetic workbooks to publishing a dashboard."""

import json
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from snapledger.cli import main
from snapledger.plans.dashboard import RECORDS
from snapledger.sources.ledger import Ledger
from tests.builders import (
    archive,
    day,
    download,
    entry,
    file_name,
    with_row_positions,
    program,
    collect_sorted_rows,
    workbook,
    write_tables,
)

HEADERS = {
    "CLAVE": "program_code",
    "CRÉDITOS": "credits",
    "ALTA": "registered_on",
    "CAMPO": "field_detailed",
    "FECHA": "obtained_on",
}


@pytest.fixture
def run(spark):
    return lambda *args: main(list(map(str, args)))


def test_imports_workbooks_and_publishes_dashboard(run, store, tmp_path, capsys):
    def build_workbook(*rows: list) -> bytes:
        return workbook(
            {
                "Programas": [
                    ["CLAVE", "CRÉDITOS", "CAMPO", "ALTA"],
                    *rows,
                    [],
                    ["Fuente"],
                ]
            }
        )

    files = {
        f"descargas/{file_name(1)}": build_workbook([1, 40, "f"], [2, 40, "g"]),
        f"descargas/{file_name(8)}": build_workbook([1, 44, "f"]),
        "campos.xlsx": workbook(
            {"Hoja3": [["CAMPO", "División académica"], ["f", "Artes"]]}
        ),
        "nuevos.xlsx": workbook({"Sheet1": [["CLAVE", "FECHA"], [9, "02/01/2025"]]}),
        "headers.json": json.dumps(HEADERS).encode(),
    }
    (tmp_path / "descargas").mkdir()
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)
    data_args = ("--data", tmp_path / "data")
    store_args = ("--store", store.folder.uri)
    import_args = (*data_args, "--headers", tmp_path / "headers.json")

    assert (
        run("import-archive", "--workbooks", tmp_path / "descargas", *import_args) == 0
    )
    assert (
        run("import-lookup", "--workbook", tmp_path / "campos.xlsx", *import_args) == 0
    )
    assert (
        run(
            "import-ledger",
            "--workbook",
            tmp_path / "nuevos.xlsx",
            "--type",
            "added",
            *import_args,
        )
        == 0
    )
    with pytest.raises(FileNotFoundError, match="ledger_removed"):
        run("dashboard", *data_args, *store_args, "--date", day(8))
    for command in (["backfill"], ["dashboard", "--date", day(8)], ["report"]):
        assert run(*command, *data_args, *store_args) == 0
    assert collect_sorted_rows(
        Ledger(store).read(), "run_date", "program_id", "division", "change_summary"
    ) == [
        (day(2), 9, None, None),
        (day(8), 1, "Artes", "credits: 40 → 44"),
        (day(8), 2, "Sin clasificar", None),
    ]
    assert collect_sorted_rows(store.read(RECORDS), "program_code") == [
        ("1",),
        ("2",),
        ("9",),
    ]

    capsys.readouterr()
    run("folders", *store_args)
    (folder,) = json.loads(capsys.readouterr().out)["datasets"]["pairs"]
    (part_file,) = Path(folder.removeprefix("file:")).glob("*.json")
    assert json.loads(part_file.read_text())["credits_after"] == 44


def test_failed_stage_returns_nonzero_exit_code(run, tmp_path):
    data_dir = write_tables(
        tmp_path, **archive({1: [program(1)]}), portal_rows=download([program(2)])
    )
    assert (
        run(
            "monitor",
            "--data",
            data_dir,
            "--store",
            tmp_path / "good",
            "--date",
            day(2),
        )
        == 0
    )
    assert (
        run(
            "monitor",
            "--data",
            tmp_path / "nowhere",
            "--store",
            tmp_path / "bad",
            "--date",
            day(2),
        )
        == 1
    )


def test_monitor_processes_downloaded_workbooks_on_fresh_install(run, store, tmp_path):
    def build_workbook(*rows: list) -> bytes:
        return workbook({"Programas": [*rows, ["Aviso"], ["Fuente"]]})

    header = ["program_code", "credits", "registered_on", "tuition"]
    downloads = {
        1: build_workbook(header, [7, 40, None, 1000]),
        2: b"<html>",
        3: build_workbook(header[:3], [7, 44]),
    }
    path_args = ("--data", write_tables(tmp_path), "--store", store.folder.uri)
    exit_codes = []
    for day_number, content in downloads.items():
        (path := tmp_path / f"{day_number}.xlsx").write_bytes(content)
        exit_codes.append(
            run("monitor", *path_args, "--date", day(day_number), "--download", path)
        )
    assert exit_codes == [0, 1, 0]
    assert collect_sorted_rows(
        Ledger(store).read(), "previous_date", "change_summary"
    ) == [(day(1), "credits: 40 → 44")]


def test_row_limit_is_opt_in_and_exits_nonzero_when_exceeded(run, store, tmp_path):
    files = {
        file_id: [program(code) for code in range(size)]
        for file_id, size in ((1, 2), (2, 10))
    }
    data_dir = write_tables(
        tmp_path,
        **archive(files),
        portal_rows=download([program(code) for code in range(11)]),
    )
    limit_args = ("--data", data_dir, "--store", tmp_path / "limited", "--row-limit", 5)
    assert (
        run("backfill", *limit_args)
        == run("monitor", *limit_args, "--date", day(3))
        == 1
    )
    assert run("backfill", "--data", data_dir, "--store", store.folder.uri) == 0
    assert Ledger(store).read().count() == 8


def test_listing_filters_searches_and_sorts_run_entries(run, store, tmp_path):
    today = [
        program(1, credits=44),
        program(2, sector="A", credits=9),
        program(3, sector="A", credits=10),
        program(4),
    ]
    views = [
        {"view_id": 1, "change_type": "added", "sector": "A"},
        {
            "view_id": 2,
            "change_type": "modified",
            "changed_field": "credits",
            "search_text": "40 → 44",
        },
        {"view_id": 3, "change_type": "added", "search_text": "PROGRAMA 4"},
        {"view_id": 4, "change_type": "removed"},
    ]
    inherited = with_row_positions([entry(8, "1/1/24", sector="A", credits="10.0")])
    tables = archive({1: [program(1)]}) | {
        "portal_rows": download(today),
        "listing_views": views,
    }
    path_args = (
        "--data",
        write_tables(tmp_path, **tables, ledger_added=inherited),
        "--store",
        store.folder.uri,
    )
    run("monitor", *path_args, "--date", day(2))
    run(
        "listing",
        *path_args,
        "--sort-by",
        "credits",
        "--descending",
        "--output",
        tmp_path / "listing",
    )
    listing_df = store.spark.read.parquet(str(tmp_path / "listing"))
    assert collect_sorted_rows(
        listing_df,
        "view_id",
        "position",
        "origin",
        "program_code",
        "credits",
        "obtained_on",
        "n_total",
    ) == [
        (1, 1, "run", "2", "9", "2025-01-02", 4),
        (1, 2, "run", "3", "10", "2025-01-02", 4),
        (1, 3, "ledger", "8", "10", "2024-01-01", 4),
        (2, 1, "run", "1", "44", "2025-01-02", 1),
        (3, 1, "run", "4", "40", "2025-01-02", 4),
    ]
