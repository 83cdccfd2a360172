"""Test workbooks that are repaired or overwritten in place. All workbooks, including corrupt ones, are synthetic."""

import json
import os
from pathlib import Path

import pytest

from snapledger.cli import main
from snapledger.plans import ingest, onboarding, snapshots
from snapledger.plans.backfill import backfill, exclude_invalid_files
from snapledger.plans.take_over import OFFICE_RUNS, office_tables, take_over
from snapledger.sources.ledger import Ledger, diff_ledgers
from snapledger.sources.store import Store
from snapledger.sources.tables import Tables
from snapledger.sources.workbook_tree import WorkbookTree
from tests.builders import day, file_name, collect_sorted_rows, workbook, write_tables


def download(*codes: int, credits: int = 40) -> bytes:
    rows = [[code, credits] for code in codes]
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


def build_ledger_workbook(*rows: tuple) -> bytes:
    return workbook({"Sheet1": [["program_code", "obtained_on"], *rows]})


def save(root: Path, files: dict[str, bytes]) -> None:
    """Write files in place with a fixed modification time, so changes are detectable only by content."""
    for name, content in files.items():
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_bytes(content)
        os.utime(root / name, (1e9, 1e9))


def test_take_over_rerun_updates_only_data_affected_by_replaced_files(
    spark, make_tables, tmp_path, monkeypatch
):
    def run_take_over(store: Store) -> Ledger:
        return take_over(
            *(
                WorkbookTree(spark, f"{tmp_path}/{subdir}").read()
                for subdir in ("in", "books")
            ),
            lookup,
            store,
        )

    lookup = make_tables().lookup()
    store = Store(spark, f"{tmp_path}/store")
    save(
        tmp_path,
        {
            f"in/north/{file_name(1)}": download(1, 2, 3),
            f"in/north/{file_name(2)}": download(1, 2, 4)[:200],
            f"in/north/{file_name(3)}": download(1, 2, 4, 5),
            f"in/south/{file_name(11)}": download(7, 8, 9),
            f"in/south/{file_name(12)}": download(7, 8),
            f"in/south/{file_name(13)}": download(7),
            "books/south/Nuevos_posgrado.xlsx": build_ledger_workbook((6, "1/1/24")),
            "books/south/Inactivos_posgrado.xlsx": build_ledger_workbook((5, "1/1/23")),
            "books/south/Nuevos posgrado.xlsx": build_ledger_workbook((1, "1/1/21")),
            "books/south/Inactivos posgrado.xlsx": build_ledger_workbook((2, "1/1/21")),
        },
    )
    initial_ledger_df = run_take_over(store).read()
    initial_archive_files = set(
        office_tables(store).of_all_offices("archive_rows").inputFiles()
    )

    save(
        tmp_path,
        {
            f"in/north/{file_name(2)}": download(1, 2, 4),
            "books/south/Inactivos_posgrado.xlsx": build_ledger_workbook(
                (4, "1/1/23"), (9, "12/1/25")
            ),
            "books/south/Nuevos posgrado.xlsx": build_ledger_workbook((3, "1/1/21")),
        },
    )
    with monkeypatch.context() as patch, pytest.raises(
        AttributeError, match="exchange"
    ):
        # Simulate a failure after the files are imported but before the ledger is updated.
        patch.delattr(Ledger, "exchange")
        run_take_over(store)
    ledger = run_take_over(store)
    diff_df = diff_ledgers(initial_ledger_df, ledger.read())
    assert collect_sorted_rows(
        diff_df, "folder", "origin", "change_type", "program_id", "action"
    ) == [
        ("north", "run", "added", 4, "inserted"),
        ("north", "run", "added", 5, "inserted"),
        ("north", "run", "removed", 3, "inserted"),
        ("south", "ledger", "added", 6, "kept"),
        ("south", "ledger", "removed", 4, "inserted"),
        ("south", "ledger", "removed", 5, "deleted"),
        ("south", "ledger", "removed", 9, "inserted"),
        ("south", "run", "removed", 8, "kept"),
        ("south", "run", "removed", 9, "deleted"),
    ]
    assert collect_sorted_rows(store.read(OFFICE_RUNS)) == [
        ("north", day(1), None, "baseline", 3, 0, 0, 0),
        ("north", day(2), day(1), "ok", 3, 1, 1, 0),
        ("north", day(3), day(2), "ok", 4, 1, 0, 0),
        ("south", day(13), day(12), "ok", 1, 0, 1, 0),
    ]
    legacy_df = office_tables(store, "south").legacy_ledger()
    assert collect_sorted_rows(legacy_df, "change_type", "program_id") == [
        ("added", 3),
        ("removed", 2),
    ]
    assert initial_archive_files < set(
        office_tables(store).of_all_offices("archive_rows").inputFiles()
    )
    assert set(ledger.read([day(13)]).inputFiles()) < set(
        initial_ledger_df.inputFiles()
    )

    paths_before_rerun = sorted((tmp_path / "store").rglob("*"))
    run_take_over(store)
    assert sorted((tmp_path / "store").rglob("*")) == paths_before_rerun


def test_downstream_jobs_detect_replaced_download_in_imported_archive(
    spark, make_tables, store, tmp_path
):
    def import_downloads(files: dict[int, bytes]):
        save(
            tmp_path / "in",
            {file_name(day_number): content for day_number, content in files.items()},
        )
        onboarding.import_archive(WorkbookTree(spark, f"{tmp_path}/in").read(), tables)
        archive = tables.archive(row_limit=10)
        snapshots.merge_into_catalog(archive, archive.snapshots(), store)
        return archive

    tables = Tables(spark, f"{tmp_path}/data")
    lookup = make_tables().lookup()
    exclude_invalid_files(
        import_downloads({1: download(1), 2: download(9), 3: b""}), lookup, store
    )
    assert backfill(
        import_downloads({2: download(1, 2, 3), 3: download(1, 2)}), lookup, store
    ) == [day(2), day(3)]
    assert collect_sorted_rows(
        Ledger(store).read(), "run_date", "change_type", "program_id"
    ) == [(day(2), "added", 2), (day(2), "added", 3), (day(3), "removed", 3)]
    assert collect_sorted_rows(
        store.read(snapshots.CATALOG), "program_id", "n_snapshots"
    ) == [(1, 3), (2, 2), (3, 1)]


def test_reimport_removes_rows_of_unreadable_or_superseded_ledgers(
    spark, make_tables, tmp_path
):
    def import_and_collect(*files: tuple[int, str, bytes]) -> list[tuple]:
        workbook_rows = [
            {
                "workbook_id": workbook_id,
                "folder": folder,
                "file_name": "Nuevos_posgrado.xlsx",
                "file_bytes": content,
            }
            for workbook_id, folder, content in files
        ]
        onboarding.import_ledgers(
            make_tables(workbooks=workbook_rows).workbooks(), tables
        )
        return collect_sorted_rows(
            onboarding.read_imported_entries(tables), "folder", "program_id"
        )

    tables = Tables(spark, str(tmp_path))
    assert (
        len(
            import_and_collect(
                *(
                    (n, folder, build_ledger_workbook((n, None)))
                    for n, folder in enumerate("abc")
                )
            )
        )
        == 3
    )
    assert import_and_collect(
        (0, "a", b"cut"), (5, "b", build_ledger_workbook((7, None)))
    ) == [("b", 7), ("c", 2)]
    assert collect_sorted_rows(
        tables.of_all_offices("ledger_imports"), "workbook_id", "outcome"
    ) == [(0, "unreadable"), (1, "superseded"), (2, "imported"), (5, "imported")]
    assert Tables(spark, str(tmp_path), "b").ledger_file("added").columns == [
        "row_pos",
        "program_code",
        "obtained_on",
    ]


def test_ingest_updates_typed_table_when_files_or_header_mapping_change(
    spark, store, tmp_path
):
    def ingest_and_collect(
        files: dict[str, bytes], header_mapping: dict[str, str]
    ) -> list[tuple]:
        save(
            tmp_path / "in",
            {f"{folder}/{file_name(1)}": content for folder, content in files.items()},
        )
        ingest.ingest_workbooks(
            WorkbookTree(spark, f"{tmp_path}/in").read(), store, header_mapping
        )
        return collect_sorted_rows(
            store.read(ingest.WORKBOOK_ROWS), "folder", "program_id", "credits"
        )

    assert (
        len(
            ingest_and_collect(
                {"a": download(1, 2), "b": download(3), "c": download(4)}, {}
            )
        )
        == 4
    )
    assert ingest_and_collect({"a": download(1, credits=44), "b": b"<html>"}, {}) == [
        ("a", 1, 44),
        ("c", 4, 40),
    ]
    assert ingest_and_collect(
        {}, {"credits": "program_code", "program_code": "credits"}
    ) == [("a", 44, 1), ("c", 40, 4)]
    assert store.read(ingest.LOAD_LOG).count() == 3


def test_take_over_command_applies_per_office_row_limit_unless_overridden(
    spark, store, tmp_path
):
    row_counts = {"small": (2, 3), "large": (10, 14), "merged": (2, 6)}
    save(
        tmp_path,
        {
            **{
                f"in/{office}/{file_name(n + 1)}": download(*range(counts[n]))
                for office, counts in row_counts.items()
                for n in (0, 1)
            },
            "books/notas.txt": b"hola",
            "limits.json": json.dumps({"merged": 6}).encode(),
        },
    )
    input_args = ["--workbooks", f"{tmp_path}/in", "--ledgers", f"{tmp_path}/books"]
    limit_args = ["--row-limit", "own", "--office-limits", f"{tmp_path}/limits.json"]
    assert (
        main(
            [
                "take-over",
                *input_args,
                *limit_args,
                "--data",
                write_tables(tmp_path),
                "--store",
                store.folder.uri,
            ]
        )
        == 1
    )
    assert collect_sorted_rows(
        store.read(OFFICE_RUNS).filter("previous_date IS NOT NULL"),
        "folder",
        "outcome",
        "n_added",
    ) == [("large", "ok", 4), ("merged", "ok", 4), ("small", "oversized", 0)]
