"""Test that snapshot comparison jobs shuffle each row once and deduplicate hot keys before the shuffle."""

import re
from collections.abc import Callable
from functools import partial

import pytest
from pyspark.sql import functions as F

from snapledger.operators import alignment, joins
from snapledger.plans import archive_audits, backfill, flows, history, replay
from snapledger.sources.ledger import Ledger
from snapledger.sources.store import Store
from tests.builders import (
    archive,
    day,
    entry,
    with_row_positions,
    program,
    collect_sorted_rows,
)

N_PROGRAMS, TOWN_LENGTH = 100, 20_000
FILE_BYTES = N_PROGRAMS * TOWN_LENGTH
UNITS = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20}


def listing(first_credits: int) -> list[dict]:
    """Build synthetic programs whose size is dominated by the watched municipality column. Only the first varies."""
    rows = [
        program(code, municipality=str(code).ljust(TOWN_LENGTH, "x"))
        for code in range(1, N_PROGRAMS + 1)
    ]
    return [rows[0] | {"credits": first_credits}, *rows[1:]]


@pytest.fixture
def shuffled_bytes(monkeypatch, capsys):
    """Return a function that runs a job and sums the uncompressed shuffle bytes of the DataFrames it pins or writes."""
    captured_dfs = []
    original_add = Store._add
    original_pin = joins.pin

    def spy_add(store, dataset, df, *args):
        captured_dfs.append(df)
        return original_add(store, dataset, df, *args)

    monkeypatch.setattr(Store, "_add", spy_add)
    monkeypatch.setattr(
        joins, "pin", lambda df: captured_dfs.append(df.select("*")) or original_pin(df)
    )

    def measure(job: Callable[[], object]) -> float:
        captured_dfs.clear()
        job()
        for df in captured_dfs:
            df.collect()
            df.explain("formatted")
        sizes = re.findall(
            r"ShuffleQueryStage .*sizeInBytes=([0-9.]+) (\w+)", capsys.readouterr().out
        )
        assert sizes
        return sum(float(size) * UNITS[unit] for size, unit in sizes)

    return measure


def test_late_file_replay_shuffles_watched_columns_once(
    make_tables, store, shuffled_bytes
):
    tables = make_tables(**archive({number: listing(number) for number in (1, 2, 3)}))
    full_archive = tables.archive()
    lookup = tables.lookup()
    backfill.backfill(
        full_archive.with_files(full_archive.files.filter("file_id <> 2")),
        lookup,
        store,
    )
    assert (
        shuffled_bytes(lambda: backfill.replay_late_files(full_archive, lookup, store))
        < 3.5 * FILE_BYTES
    )
    assert collect_sorted_rows(Ledger(store).read(), "run_date", "change_summary") == [
        (day(2), "credits: 1 → 2"),
        (day(3), "credits: 2 → 3"),
    ]


def test_replace_runs_merges_only_with_entries_from_other_origins(
    make_tables, store, shuffled_bytes
):
    imported_rows = with_row_positions([entry(1, "2/1/25"), entry(500, "2/1/25")])
    tables = make_tables(**archive({1: [], 2: listing(1)}), ledger_added=imported_rows)
    ledger = Ledger(store)
    backfill.backfill(tables.archive(row_limit=N_PROGRAMS), tables.lookup(), store)
    entries_df = ledger.read()
    expected_run_rows = {(code, "run") for code in range(1, N_PROGRAMS + 1)}
    assert (
        shuffled_bytes(lambda: ledger.replace_runs(entries_df, [day(2)]))
        < 1.25 * FILE_BYTES
    )
    assert sorted(collect_sorted_rows(ledger.read(), "program_id", "origin")) == sorted(
        expected_run_rows
    )
    ledger.append(tables.ledgers())
    ledger.replace_runs(entries_df, [day(2)])
    assert sorted(collect_sorted_rows(ledger.read(), "program_id", "origin")) == sorted(
        expected_run_rows | {(500, "ledger")}
    )


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_hot_key_is_aggregated_before_shuffle(
    spark, monkeypatch, shuffled_bytes, hot_key
):
    monkeypatch.setattr(alignment, "MAX_ROWS_PER_KEY", 100)
    skewed_df = spark.range(1000, numPartitions=2).selectExpr(
        f"if(id < 30, nullif(id % 10, 0), {hot_key}) AS code",
        "int(id % 3) AS step",
        "id AS row_pos",
        f"rpad(string(id), {TOWN_LENGTH}, 'x') AS town",
    )
    align = partial(
        alignment.align_series,
        key=["code"],
        state=alignment.first_row(["row_pos", "town"]),
    )
    aligned_df = alignment.apply_with_single_shuffle(skewed_df, "code", align)
    assert collect_sorted_rows(aligned_df) == collect_sorted_rows(align(skewed_df))
    assert shuffled_bytes(lambda: joins.pin(aligned_df)) < 50 * TOWN_LENGTH


def test_verify_ledger_shuffles_watched_columns_once_plus_one_catalog(
    make_tables, store, shuffled_bytes
):
    tables = make_tables(
        **archive({1: listing(1), 2: listing(2), 3: None, 4: listing(4)})
    )
    source = tables.archive()
    backfill.backfill(source, tables.lookup(), store)
    assert (
        shuffled_bytes(lambda: replay.verify_ledger(source, Ledger(store), store))
        < 4.5 * FILE_BYTES
    )
    assert collect_sorted_rows(store.read(replay.REPLAY_ISSUES)) == [
        (day(4), 1, "stale", "credits", day(2))
    ]


def test_backfill_and_verification_handle_hot_keys(make_tables, store, monkeypatch):
    monkeypatch.setattr(alignment, "MAX_ROWS_PER_KEY", 5)
    duplicates = [program(7, credits=credits) for credits in range(10)]
    files = {
        1: [program(1)],
        2: [program(1, credits=41), *duplicates],
        3: None,
        4: duplicates[::-1],
    }
    tables = make_tables(**archive(files))
    ledger = Ledger(store)
    source = tables.archive(row_limit=20)
    backfill.backfill(source, tables.lookup(), store)
    assert collect_sorted_rows(
        ledger.read(), "program_id", "change_type", "credits", "copies"
    ) == [(1, "modified", "41", 1), (7, "added", "9", 10)]
    assert collect_sorted_rows(replay.LedgerReplay(source, ledger.read()).issues()) == [
        (day(2), 7, "stale", "credits", day(2)),
        (day(4), 1, "surplus", None, day(2)),
    ]


@pytest.mark.parametrize(
    "max_rows",
    [alignment.MAX_ROWS_PER_KEY, 10],
    ids=["small institution", "large institution"],
)
def test_offers_are_shuffled_once(make_tables, monkeypatch, shuffled_bytes, max_rows):
    monkeypatch.setattr(alignment, "MAX_ROWS_PER_KEY", max_rows)
    source = make_tables(
        **archive({number: listing(number) for number in (1, 2, 3)})
    ).archive()
    changes_df = history.diff_by_key(source, history.offer_key(), ["credits"])
    assert collect_sorted_rows(changes_df, "run_date", "name_key", "credits") == [
        (day(2), "programa 1", 2),
        (day(3), "programa 1", 3),
    ]
    assert shuffled_bytes(lambda: joins.pin(changes_df)) < 3.5 * FILE_BYTES


def test_hot_offer_key_is_normalized_and_aggregated_before_shuffle(
    make_tables, monkeypatch, shuffled_bytes
):
    monkeypatch.setattr(alignment, "MAX_ROWS_PER_KEY", 10)
    duplicates = [
        program(n, program_name="Arte" + " " * n, municipality="x" * TOWN_LENGTH)
        for n in range(N_PROGRAMS)
    ]
    source = make_tables(
        **archive({1: [*listing(1), *duplicates], 2: [*listing(1), *duplicates[::-1]]})
    ).archive()
    changes_df = history.diff_by_key(
        source, history.offer_key(), history.OFFER_WATCHED_COLUMNS
    )
    assert collect_sorted_rows(
        changes_df, "name_key", "program_id", "program_id_prev"
    ) == [("arte", N_PROGRAMS - 1, 0)]
    assert shuffled_bytes(lambda: joins.pin(changes_df)) < 2.5 * FILE_BYTES


@pytest.mark.parametrize(
    "max_rows", [alignment.MAX_ROWS_PER_KEY, 2], ids=["no hot key", "hot keys"]
)
def test_offer_diff_handles_null_keys_duplicates_and_empty_file(
    make_tables, monkeypatch, max_rows
):
    monkeypatch.setattr(alignment, "MAX_ROWS_PER_KEY", max_rows)
    null_key_row = partial(
        program, institution_id=None, program_name=None, municipality=None
    )
    files = {
        1: [
            null_key_row(1),
            null_key_row(2, program_name=" "),
            null_key_row(3, program_name="Sur"),
            null_key_row(3, program_name="SUR"),
        ],
        2: [
            null_key_row(2, municipality=""),
            null_key_row(1),
            null_key_row(3, municipality="Sur"),
            null_key_row(None),
            null_key_row("x"),
        ],
        3: [],
    }
    changes_df = history.diff_by_key(
        make_tables(**archive(files)).archive(),
        history.offer_key(),
        history.OFFER_WATCHED_COLUMNS,
    )
    assert collect_sorted_rows(
        changes_df,
        "run_date",
        "name_key",
        "town_key",
        "change_type",
        "program_id",
        "program_id_prev",
    ) == [
        (day(2), None, None, "modified", 2, 1),
        (day(2), None, "sur", "added", 3, None),
        (day(2), "sur", None, "removed", None, 3),
        (day(3), None, None, "removed", None, 2),
        (day(3), None, "sur", "removed", None, 3),
    ]


@pytest.mark.parametrize(
    "town", ["struct(lower(municipality))", "municipality COLLATE UTF8_LCASE"]
)
def test_diff_by_key_supports_struct_and_collated_hot_keys(
    make_tables, monkeypatch, town
):
    monkeypatch.setattr(alignment, "MAX_ROWS_PER_KEY", 1)
    source = make_tables(
        **archive({1: [program(1), program(3)], 2: [program(2, municipality="NORTE")]})
    ).archive()
    changes_df = history.diff_by_key(source, {"town": F.expr(town)}, ["program_id"])
    assert collect_sorted_rows(
        changes_df, "change_type", "program_id", "program_id_prev"
    ) == [("modified", 2, 1)]


@pytest.mark.parametrize("n_copies", [0, N_PROGRAMS], ids=["no hot code", "hot code"])
def test_division_flows_shuffle_each_program_once_per_file(
    make_tables, monkeypatch, shuffled_bytes, n_copies
):
    monkeypatch.setattr(alignment, "MAX_ROWS_PER_KEY", 10)
    monkeypatch.setattr(flows, "pin", joins.pin)
    tables = make_tables(
        **archive(
            {
                number: listing(number) + listing(0)[:1] * n_copies
                for number in (1, 2, 3)
            }
        )
    )
    n_bytes = shuffled_bytes(
        lambda: flows.division_flows(tables.archive(), tables.lookup())
    )
    assert FILE_BYTES < n_bytes < 3.5 * FILE_BYTES


@pytest.mark.parametrize(
    "max_rows", [alignment.MAX_ROWS_PER_KEY, 2], ids=["no hot code", "hot codes"]
)
def test_division_flows_handle_nulls_duplicates_and_empty_file(
    make_tables, monkeypatch, max_rows
):
    monkeypatch.setattr(alignment, "MAX_ROWS_PER_KEY", max_rows)
    art_program, law_program = (
        partial(program, field_detailed=field) for field in ("Arte", "Derecho")
    )
    files = {
        1: [art_program(1), program(2), art_program(None), art_program("x")],
        2: [
            art_program(1, municipality=None),
            law_program(1),
            art_program(7),
            program(7),
            law_program("7.0"),
        ],
        3: [],
    }
    mappings = [("Arte", "Artes"), ("Arte", "Letras"), ("Derecho", "Leyes")]
    divisions = with_row_positions(
        [
            {"field_detailed": field, "division": division}
            for field, division in mappings
        ]
    )
    tables = make_tables(**archive(files), field_divisions=divisions)
    assert collect_sorted_rows(
        flows.division_flows(tables.archive(row_limit=10), tables.lookup())
    ) == [
        (day(2), "Artes", 1, 0, 1),
        (day(2), "Letras", 1, 0, 1),
        (day(2), "Leyes", 1, 0, 0),
        (day(2), "Sin clasificar", 1, 1, 0),
        (day(3), "Artes", 0, 2, 0),
        (day(3), "Letras", 0, 2, 0),
        (day(3), "Leyes", 0, 2, 0),
        (day(3), "Sin clasificar", 0, 1, 0),
    ]


@pytest.mark.parametrize("n_copies", [0, N_PROGRAMS], ids=["no hot code", "hot code"])
def test_noise_audit_shuffles_each_program_once_per_file(
    make_tables, monkeypatch, shuffled_bytes, n_copies
):
    monkeypatch.setattr(alignment, "MAX_ROWS_PER_KEY", 10)
    tables = make_tables(
        **archive(
            {
                number: listing(number) + listing(0)[:1] * n_copies
                for number in (1, 2, 3)
            }
        )
    )
    assert (
        shuffled_bytes(
            lambda: joins.pin(archive_audits.format_noise_audit(tables.archive()))
        )
        < 3.5 * FILE_BYTES
    )


@pytest.mark.parametrize(
    "max_rows", [alignment.MAX_ROWS_PER_KEY, 2], ids=["no hot code", "hot code"]
)
def test_noise_audit_handles_nulls_duplicates_and_empty_file(
    make_tables, monkeypatch, max_rows
):
    monkeypatch.setattr(alignment, "MAX_ROWS_PER_KEY", max_rows)
    blank_rows = [program(3, modality=text, tuition=text) for text in (None, "")]
    files = {
        1: [program(1), program(2), blank_rows[0], program(4), program(None)],
        2: [
            program(1, tuition="1000.0"),
            program(1, credits=9),
            program(2, municipality=" NORTE"),
            blank_rows[1],
        ],
        3: [
            program(1, tuition=None),
            program(2, municipality=None, tuition=None),
            program(4),
            program(None),
        ],
        4: [],
    }
    source = make_tables(**archive(files, absent_columns={3: ["tuition"]})).archive()
    assert collect_sorted_rows(archive_audits.format_noise_audit(source)) == [
        (day(2), 3, 1, 1, 1),
        (day(3), 2, 1, 0, 0),
        (day(4), 0, 0, 0, 0),
    ]
