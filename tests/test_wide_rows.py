"""Test that full rows are shuffled only when needed, even when there are too many row positions to broadcast."""

import re
import time

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.operators import joins
from snapledger.plans import backfill, history, replay, snapshots
from snapledger.sources.ledger import Ledger
from snapledger.sources.store import Store
from tests.builders import archive, day, program, collect_sorted_rows

N_PROGRAMS, NAME_LENGTH = 100, 20_000
FILE_BYTES = N_PROGRAMS * NAME_LENGTH
UNITS = {"B": 1, "KiB": 1 << 10, "MiB": 1 << 20}


def listing(first_credits: int) -> list[dict]:
    """Build synthetic programs whose size is dominated by program_name. Only the first row's credits vary by file."""
    rows = [
        program(code, program_name=str(code).ljust(NAME_LENGTH, "x"))
        for code in range(1, N_PROGRAMS + 1)
    ]
    return [rows[0] | {"credits": first_credits}, *rows[1:]]


@pytest.fixture(autouse=True)
def nothing_is_small(configure, monkeypatch):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)


@pytest.fixture
def largest_shuffle(capsys):
    """Return a function that executes DataFrames and reports their largest shuffle in uncompressed bytes."""

    def measure(*dfs: DataFrame) -> float:
        for df in dfs:
            df.collect()
            df.explain("formatted")
        sizes = re.findall(
            r"ShuffleQueryStage .*sizeInBytes=([0-9.]+) (\w+)", capsys.readouterr().out
        )
        return max(float(size) * UNITS[unit] for size, unit in sizes)

    return measure


@pytest.fixture
def written(monkeypatch) -> list[DataFrame]:
    """Capture the DataFrames written to any store."""
    captured_dfs, original_add = [], Store._add

    def spy_add(store, dataset, df, *args):
        captured_dfs.append(df)
        return original_add(store, dataset, df, *args)

    monkeypatch.setattr(Store, "_add", spy_add)
    return captured_dfs


@pytest.mark.parametrize(("capacity", "most_others"), [(5000, 450), (500, 45_000)])
def test_bloom_filter_has_no_false_negatives_even_over_capacity(
    spark, monkeypatch, capacity, most_others
):
    monkeypatch.setattr(joins, "MAX_SIEVE_KEYS", capacity)
    keys_df = spark.range(0, 50_000, 10).select(F.col("id").cast("int"))
    candidate_keys = [
        row.id
        for row in joins.bloom_filter_rows(
            spark.range(50_000), keys_df, ["id"], 5000
        ).collect()
    ]
    assert sorted(key for key in candidate_keys if key % 10 == 0) == list(
        range(0, 50_000, 10)
    )
    assert len(candidate_keys) < 5000 + most_others


@pytest.mark.parametrize("together", [(), ("code",)])
def test_fetch_rows_by_key_matches_inner_join_with_duplicate_and_null_keys(
    spark, together
):
    source_df = spark.range(300).selectExpr(
        "id AS cell", "nullif(id % 7, 0) AS code", "nullif(id % 10, 1) AS place"
    )
    positions_df = source_df.filter("cell % 70 < 20").withColumnRenamed("cell", "fact")
    fetched_df = joins.fetch_rows_by_key(
        source_df, positions_df, ["place", "code"], together=together
    )
    assert collect_sorted_rows(fetched_df) == collect_sorted_rows(
        source_df.join(positions_df, ["place", "code"])
    )


def test_excluding_invalid_file_shuffles_only_changed_rows(
    make_tables, store, written, largest_shuffle
):
    tables = make_tables(**archive({1: listing(1), 2: None, 3: listing(3)}))
    recovered_df = backfill.exclude_invalid_files(
        tables.archive(), tables.lookup(), store
    )
    assert collect_sorted_rows(
        recovered_df, "run_date", "program_id", "change_summary"
    ) == [(day(3), 1, "credits: 1 → 3")]
    assert largest_shuffle(*written) < FILE_BYTES / 4


def test_late_file_replay_shuffles_only_changed_rows(
    make_tables, store, written, largest_shuffle
):
    tables = make_tables(**archive({number: listing(number) for number in (1, 2, 3)}))
    full_archive = tables.archive()
    backfill.backfill(
        full_archive.with_files(full_archive.files.filter("file_id <> 2")),
        tables.lookup(),
        store,
    )
    repairs_df = backfill.replay_late_files(full_archive, tables.lookup(), store)
    assert collect_sorted_rows(
        repairs_df, "run_date", "action", "summary_before", "summary_after"
    ) == [
        (day(2), "inserted", None, "credits: 1 → 2"),
        (day(3), "updated", "credits: 1 → 3", "credits: 2 → 3"),
    ]
    assert largest_shuffle(repairs_df, *written) < FILE_BYTES / 4


def test_field_change_log_shuffles_only_changed_rows_despite_absent_column(
    make_tables, largest_shuffle
):
    files = {
        1: listing(1),
        2: [row | {"tuition": None} for row in listing(2)],
        3: listing(2),
    }
    change_log_df = history.field_change_log(
        make_tables(**archive(files, absent_columns={2: ["tuition"]})).archive()
    )
    assert collect_sorted_rows(change_log_df) == [
        (day(2), 1, "credits", "1", "2", True)
    ]
    assert largest_shuffle(change_log_df) < FILE_BYTES / 4


def test_field_change_log_compares_each_field_of_first_row_per_key(make_tables):
    files = {
        1: [
            program(1, sector="Sur"),
            program(2, sector=""),
            program(3),
            program(3, credits=1),
            program(4),
        ],
        2: [
            program(1, department="Sur"),
            program(2),
            program(3, tuition="7"),
            program(3),
            program(5),
        ],
        3: [program(1, department="Sur", tuition=None), program(4, credits=2)],
    }
    change_log_df = history.field_change_log(
        make_tables(**archive(files, absent_columns={3: ["tuition"]})).archive()
    )
    assert collect_sorted_rows(change_log_df) == [
        (day(2), 1, "department", None, "Sur", False),
        (day(2), 1, "sector", "Sur", None, False),
        (day(2), 3, "tuition", "1000", "7", True),
    ]


def test_backfill_and_verification_limit_each_shuffle_to_one_catalog(
    make_tables, store, written, largest_shuffle
):
    tables = make_tables(
        **archive({1: listing(1), 2: listing(2), 3: listing(3), 4: None, 5: listing(5)})
    )
    source = tables.archive()
    backfill.backfill(source, tables.lookup(), store)
    replay.verify_ledger(source, Ledger(store), store)
    assert collect_sorted_rows(store.read(replay.REPLAY_ISSUES)) == [
        (day(5), 1, "stale", "credits", day(3))
    ]
    assert largest_shuffle(*written) < 1.25 * FILE_BYTES


def test_merging_snapshots_shuffles_one_row_per_program(
    make_tables, store, written, largest_shuffle
):
    source = make_tables(
        **archive({1: listing(1), 2: listing(2), 3: listing(3), 4: listing(4)[1:]})
    ).archive()
    for n_snapshots in (3, 4):
        snapshots.merge_into_catalog(source, source.snapshots()[:n_snapshots], store)
    merged_rows = collect_sorted_rows(
        store.read(snapshots.CATALOG),
        "program_id",
        "credits",
        "n_snapshots",
        "inactive_since",
    )
    assert merged_rows == [
        (1, 3, 3, day(4)),
        *[(code, 40, 4, None) for code in range(2, N_PROGRAMS + 1)],
    ]
    assert largest_shuffle(*written) < 1.25 * FILE_BYTES
