"""Test monitoring runs and backfills: safety checks, reruns, interruptions and recovery."""

import logging
from dataclasses import replace

import pytest

from snapledger.plans import backfill, divisions, legacy, snapshots
from snapledger.sources.ledger import Ledger
from snapledger.sources.store import Store
from tests.builders import (
    archive,
    day,
    download,
    entry,
    with_row_positions,
    program,
    collect_sorted_rows,
)

FIRST_SNAPSHOT = [program(1), program(2), program(3)]
SECOND_SNAPSHOT = [
    program(2, credits=44),
    program(2),
    program(3),
    program(4),
    program(5, academic_level="Pregrado"),
]
LEGACY_ENTRIES = with_row_positions([entry(9, "1/1/2024", division="Artes")])
CHANGE_COLUMNS = ("run_date", "program_id", "change_type")
SECOND_CHANGES = [(day(8), 1, "removed"), (day(8), 2, "modified"), (day(8), 4, "added")]


def read_changes(store: Store) -> list[tuple]:
    return collect_sorted_rows(Ledger.of_runs(Ledger(store).read()), *CHANGE_COLUMNS)


def test_late_file_reprocesses_only_adjacent_runs_and_deletes_empty_run(
    make_tables, store
):
    tables = make_tables(
        **archive(
            {
                1: FIRST_SNAPSHOT,
                2: FIRST_SNAPSHOT[1:],
                3: FIRST_SNAPSHOT[1:],
                4: FIRST_SNAPSHOT,
            }
        )
    )
    full_archive = tables.archive()
    backfill.backfill(
        full_archive.with_files(full_archive.files.filter("file_id <> 2")),
        tables.lookup(),
        store,
    )
    unaffected_files = Ledger(store).read([day(4)]).inputFiles()
    repairs_df = backfill.replay_late_files(full_archive, tables.lookup(), store)
    assert collect_sorted_rows(repairs_df, "run_date", "action") == [
        (day(2), "inserted"),
        (day(3), "deleted"),
    ]
    assert read_changes(store) == [(day(2), 1, "removed"), (day(4), 1, "added")]
    assert Ledger(store).read([day(4)]).inputFiles() == unaffected_files


def test_backfill_from_empty_archive_preserves_ledger(make_tables, store):
    tables = make_tables(**archive({1: FIRST_SNAPSHOT, 2: FIRST_SNAPSHOT[1:]}))
    backfill.backfill(tables.archive(), tables.lookup(), store)
    assert backfill.backfill(make_tables().archive(), tables.lookup(), store) == []
    assert read_changes(store) == [(day(2), 1, "removed")]


def test_catalog_merge_is_incremental_and_idempotent(make_tables, store):
    source = make_tables(
        **archive(
            {
                1: FIRST_SNAPSHOT,
                2: FIRST_SNAPSHOT[2:],
                3: [program(1, credits=7)],
                4: [program(1)],
            }
        )
    ).archive()
    for n_snapshots in (1, 2, 2, 4, 3):
        snapshots.merge_into_catalog(source, source.snapshots()[:n_snapshots], store)
    columns = (
        "program_id",
        "credits",
        "first_seen",
        "last_seen",
        "n_snapshots",
        "status",
        "inactive_since",
    )
    assert collect_sorted_rows(store.read(snapshots.CATALOG), *columns) == [
        (1, 40, day(1), day(4), 3, "Activo", None),
        (2, 40, day(1), day(1), 1, "Inactivo", day(2)),
        (3, 40, day(1), day(2), 2, "Inactivo", day(3)),
    ]


@pytest.mark.parametrize(
    ("absent", "found"), [([], [("run", "3-40", "Inactivo")]), (["sector"], [])]
)
def test_legacy_job_requires_all_columns_and_deduplicates_versions(
    make_tables, store, absent, found
):
    existing_entries = with_row_positions(
        [entry(code, "1/1/22", version_key=f"{code}-40") for code in (1, 2)],
        change_type="removed",
    )
    tables = make_tables(
        **archive(
            {1: FIRST_SNAPSHOT, 2: FIRST_SNAPSHOT[:1]}, absent_columns={1: absent}
        ),
        legacy_ledger=existing_entries,
    )
    for _ in range(2):
        legacy.run_legacy_job(
            tables.archive(), tables.lookup(), tables.legacy_ledger(), store
        )
        actual = collect_sorted_rows(
            store.read(legacy.VERSION_LEDGER), "origin", "version_key", "status"
        )
        assert actual == [
            ("ledger", "1-40", "Activo"),
            ("ledger", "2-40", "Inactivo"),
            *found,
        ]
