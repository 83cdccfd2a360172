"""Test late-arriving data, redelivered input and unusual file names using synthetic workbooks."""

import pytest

from snapledger.plans import dashboard, ingest, snapshots
from snapledger.sources.ledger import write_ledger_export
from snapledger.sources.workbook_tree import WorkbookTree
from snapledger.streaming.arrivals import load_arriving_workbooks
from snapledger.streaming.inbox import process_available
from tests.builders import (
    archive,
    day,
    entry,
    file_name,
    make_timestamp,
    with_row_positions,
    program,
    collect_sorted_rows,
    workbook,
)

DOWNLOAD = workbook(
    {
        "Programas": [
            ["program_code", "credits", "registered_on"],
            [1, 40],
            ["Aviso"],
            ["Fuente"],
        ]
    }
)


@pytest.mark.parametrize("first", [(1, 3), (1, 2, 3), (3,), (1,)])
def test_catalog_is_independent_of_arrival_order(make_tables, store, first):
    files = {
        1: [program(1)],
        2: [program(1), program(5)],
        3: [program(1)],
        9: [program(1), program(2)],
    }
    for arrived_ids in (first, files):
        tables = make_tables(
            **archive(
                {key: files[key] for key in arrived_ids},
                file_name={9: file_name(2, "__120000")},
            )
        )
        source = tables.archive(row_limit=10)
        snapshots.merge_into_catalog(source, source.snapshots(), store)
    assert collect_sorted_rows(
        store.read(snapshots.CATALOG),
        "program_id",
        "first_seen",
        "n_snapshots",
        "inactive_since",
    ) == [(1, day(1), 3, None), (2, day(2), 1, day(3))]


def test_latest_pointer_resolves_to_most_recent_export(spark, make_tables, store):
    for codes in ([1, 2], [3]):
        entries = make_tables(
            ledger_added=with_row_positions([entry(code, "1/1/25") for code in codes])
        ).ledgers()
        write_ledger_export(entries, store)
        dashboard.export_records(entries, store)
    ledger_dir, dashboard_dir = (
        store.folder.path(store.folder.read_text(f"{name}.latest"))
        for name in ("hand_off", "dashboard")
    )
    assert collect_sorted_rows(
        spark.read.csv(f"{ledger_dir}/hand_off_added", header=True), "program_code"
    ) == [("3",)]
    assert collect_sorted_rows(
        spark.read.json(f"{dashboard_dir}/records"), "page", "program_code"
    ) == [("added", "3")]
    assert (
        len(set(store.unused_folders()) - {ledger_dir, dashboard_dir})
        == len(store.unused_folders())
        == 2
    )


def test_unpack_round_trips_invalid_filesystem_names(spark, make_tables, tmp_path):
    names = [("ñ" * 300, "ñ" * 300 + ".xlsx"), ("../_up", ".a/b\n.xlsx"), ("", "")]
    workbook_rows = [
        {
            "workbook_id": -n,
            "folder": folder,
            "file_name": name,
            "arrived_at": make_timestamp(1),
            "file_bytes": b"x" * n,
        }
        for n, (folder, name) in enumerate(names)
    ]
    tree = WorkbookTree(spark, str(tmp_path / "tree"))
    tree.unpack(make_tables(workbooks=workbook_rows).workbooks())
    assert collect_sorted_rows(tree.read(), "folder", "file_name") == sorted(names)


def test_empty_files_are_logged_without_directory_scan_and_load_after_repair(
    spark, store, tmp_path, monkeypatch, configure
):
    configure({"spark.sql.streaming.fileSource.log.compactInterval": "2"})
    (folder := tmp_path / "tree" / "año 100%+").mkdir(parents=True)
    tree = WorkbookTree(spark, str(tmp_path / "tree"))
    with monkeypatch.context() as patch:
        patch.delattr(WorkbookTree, "_empty_files")
        for day_number, content in ((1, DOWNLOAD), (2, b"")):
            (folder / file_name(day_number)).write_bytes(content)
            process_available(load_arriving_workbooks(tree, store))
    assert collect_sorted_rows(store.read(ingest.LOAD_LOG), "folder", "outcome") == [
        (folder.name, "loaded"),
        (folder.name, "unreadable"),
    ]
    (folder / file_name(2)).write_bytes(DOWNLOAD)
    ingest.ingest_workbooks(tree.read(), store)
    assert collect_sorted_rows(store.read(ingest.LOAD_LOG), "outcome") == [
        ("loaded",),
        ("loaded",),
    ]
    assert collect_sorted_rows(store.read(ingest.WORKBOOK_ROWS), "snapshot_date") == [
        (day(1),),
        (day(2),),
    ]
