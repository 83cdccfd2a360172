"""Test ledger replay from the first snapshot against hand-computed results."""

from snapledger.cli import main
from snapledger.model import PROGRAM_COLUMNS
from snapledger.plans.backfill import backfill
from snapledger.plans.replay import (
    REBUILT_CATALOG,
    REPLAY_ISSUES,
    LedgerReplay,
    verify_ledger,
)
from snapledger.sources.ledger import Ledger
from snapledger.sources.tables import Tables
from tests.builders import (
    archive,
    day,
    entry,
    with_row_positions,
    program,
    collect_sorted_rows,
    write_tables,
)


def test_reports_issues_from_suppressed_runs_and_duplicate_codes_until_corrected(
    make_tables, store
):
    rows_after_gap = [
        program(1, credits=44, modality="Virtual"),
        program(3, credits=50),
        program(4),
        program(5),
    ]
    files = {
        1: [program(1), program(2), program(3), program(3, credits=99), program(5)],
        2: None,
        3: rows_after_gap,
        4: [
            rows_after_gap[0],
            program(3, credits=51),
            program(6),
            program(6, tuition="5"),
        ],
        5: [
            program(1, credits=44, modality="Virtual"),
            program(3, credits=51),
            program(6),
            program(5, tuition=None),
        ],
        6: [rows_after_gap[0], program(3, credits=51), program(2), program(5)],
    }
    tables = make_tables(**archive(files, absent_columns={5: ["tuition"]}))
    ledger = Ledger(store)
    backfill(tables.archive(), tables.lookup(), store)
    folders_before = store.folders(ledger.dataset)
    verify_ledger(tables.archive(), ledger, store)
    assert collect_sorted_rows(store.read(REPLAY_ISSUES)) == [
        (day(3), 1, "stale", "modality,credits", None),
        (day(3), 2, "surplus", None, None),
        (day(3), 3, "stale", "credits", None),
        (day(3), 4, "missing", None, None),
        (day(4), 1, "stale", "modality,credits", None),
        (day(4), 2, "surplus", None, None),
        (day(4), 6, "stale", "tuition", day(4)),
        (day(5), 1, "stale", "modality,credits", None),
        (day(5), 2, "surplus", None, None),
        (day(6), 1, "stale", "modality,credits", None),
    ]
    assert collect_sorted_rows(
        store.read(REBUILT_CATALOG),
        "program_id",
        "credits",
        "tuition",
        "last_entry_date",
    ) == [
        (1, 40, 1000, None),
        (2, 40, 1000, day(6)),
        (3, 51, 1000, day(4)),
        (5, 40, None, day(5)),
    ]
    assert store.folders(ledger.dataset) == folders_before


def test_replay_applies_manual_entries_between_snapshots_and_skips_unusable_ones(
    make_tables,
):
    def make_added_entry(code: object, obtained_on: str | None) -> dict:
        return program(code, credits="40.0", obtained_on=obtained_on)

    tables = make_tables(
        **archive({2: [program(1)], 9: [program(1), program(2)]}),
        ledger_added=with_row_positions(
            [
                make_added_entry(2, "4/1/25"),
                make_added_entry(3, "4/1/25"),
                make_added_entry(7, "2/1/25"),
                make_added_entry(8, "10/1/25"),
                make_added_entry(9, None),
                make_added_entry("s/c", "4/1/25"),
            ]
        ),
        ledger_removed=with_row_positions(
            [entry(3, "6/1/25"), entry(1, "7/1/25"), entry(5, "7/1/25")]
        ),
    )
    replay = LedgerReplay(tables.archive(row_limit=9), tables.ledgers())
    assert collect_sorted_rows(replay.issues()) == [
        (day(9), 1, "missing", None, day(7))
    ]
    assert collect_sorted_rows(replay.catalog(day(5)), "program_id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_verify_command_succeeds_once_ledger_is_complete(spark, store, tmp_path):
    latest_rows = [
        program(1, tuition="12.50", registered_on="29/2/2020", sector=""),
        program(3, duration_periods=4),
    ]
    data_dir = write_tables(
        tmp_path, **archive({1: [program(1), program(2)], 2: latest_rows})
    )
    path_args = ["--data", data_dir, "--store", store.folder.uri]
    assert main(["verify", *path_args]) == 1
    assert not Ledger(store).exists()
    assert main(["backfill", *path_args]) == main(["verify", *path_args]) == 0
    source_archive = Tables(spark, data_dir).archive()
    snapshot_df = source_archive.clean_rows(source_archive.latest_snapshots())
    assert collect_sorted_rows(
        store.read(REBUILT_CATALOG), *PROGRAM_COLUMNS
    ) == collect_sorted_rows(snapshot_df, *PROGRAM_COLUMNS)
