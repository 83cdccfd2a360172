"""Test added, removed and surviving rows and keys against hand-computed results and Python set operations."""

import random
from collections import Counter
from decimal import Decimal

import pytest

from snapledger.cli import main
from snapledger.operators.joins import local_frame
from snapledger.operators.membership import SnapshotMembership
from snapledger.plans import reconciliation
from snapledger.sources.tables import Tables
from tests.builders import archive, day, program, collect_sorted_rows, write_tables
from tests.plain_workbooks import whole
from tests.worked import collect_query_results

EARLIER_SNAPSHOT = [
    program(1),
    program("1.0", credits=41),
    program(2, tuition="1.5E3", credits=None),
    program(" 2 ", tuition="n/d"),
    program("s/c"),
    program(None),
    program(3),
    program("-4.9"),
    program("1,000"),
]
LATER_SNAPSHOT = [
    program("001", credits=42),
    program(5),
    program("5.7", modality="Virtual"),
    program(5),
    program(1),
    program("1e0"),
    program("s/c"),
    program(""),
    program("+3"),
    program(1000),
]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    files = {
        1: [program(code) for code in range(2, 10)],
        4: EARLIER_SNAPSHOT,
        6: None,
        8: LATER_SNAPSHOT,
    }
    return write_tables(tmp_path_factory.mktemp("tables"), **archive(files))


@pytest.fixture(scope="module")
def results(spark, data_dir) -> dict[str, list[tuple]]:
    return collect_query_results(
        spark,
        data_dir,
        ["added_rows", "removed_rows", "surviving_rows", "key_except", "key_intersect"],
        added_rows=["row_pos", "program_id", "modality"],
        removed_rows=["row_pos", "program_id", "program_name", "credits", "tuition"],
        surviving_rows=["side", "row_pos", "program_id", "credits"],
    )


def test_added_rows_preserve_duplicate_keys(results):
    assert results["added_rows"] == [
        (20, 5, "Presencial"),
        (30, 5, "Virtual"),
        (40, 5, "Presencial"),
        (100, 1000, "Presencial"),
    ]


def test_removed_rows_preserve_duplicate_keys_and_last_known_values(results):
    assert results["removed_rows"] == [
        (30, 2, "Programa 2", 0, Decimal(1500)),
        (40, 2, "Programa  2 ", 40, None),
        (80, -4, "Programa -4.9", 40, Decimal(1000)),
    ]


def test_surviving_rows_do_not_fan_out_on_duplicate_keys(results):
    assert results["surviving_rows"] == [
        ("current", 10, 1, 42),
        ("current", 50, 1, 40),
        ("current", 60, 1, 40),
        ("current", 90, 3, 40),
        ("previous", 10, 1, 40),
        ("previous", 20, 1, 41),
        ("previous", 70, 3, 40),
    ]


def test_except_and_intersect_match_python_sets_on_dirty_keys(results):
    earlier, later = (
        {whole(row["program_code"]) for row in rows} - {None}
        for rows in (EARLIER_SNAPSHOT, LATER_SNAPSHOT)
    )
    assert results["key_except"] == sorted(
        (code, code in later) for code in earlier ^ later
    )
    assert results["key_intersect"] == sorted(zip(earlier & later)) == [(1,), (3,)]
    assert sorted(
        row[0] for row in results["key_except"] + results["key_intersect"]
    ) == sorted(earlier | later)


@pytest.mark.parametrize("max_broadcast_keys", [0, 1000])
def test_composite_key_membership_matches_python_sets_with_nulls_and_skew(
    spark, configure, capsys, max_broadcast_keys
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rng = random.Random(3)
    rows = [
        (rng.choice([None, *range(40)]), rng.choice([None, "", "a"]), n, n % 2 == 0)
        for n in range(200)
    ]
    rows += [(99, None, 0, True)] * 100
    combined_df = local_frame(
        spark, rows, "code int, town string, value int, is_current boolean"
    ).repartition(3, "value")
    membership = SnapshotMembership(combined_df, ["code", "town"], max_broadcast_keys)
    current, previous = (
        {row[:2] for row in rows if row[3] == is_current}
        for is_current in (True, False)
    )

    def row_counts(get_df) -> Counter:
        return Counter(map(tuple, get_df().collect()))

    added, removed = (
        [row[:3] for row in rows if row[:2] not in other_keys]
        for other_keys in (previous, current)
    )
    assert (row_counts(membership.added_rows), row_counts(membership.removed_rows)) == (
        Counter(added),
        Counter(removed),
    )
    assert row_counts(membership.surviving_rows) == Counter(
        row for row in rows if row[:2] in current & previous
    )
    assert row_counts(membership.key_except) == Counter(
        (*key, key in current) for key in current ^ previous
    )
    assert row_counts(membership.key_intersect) == Counter(current & previous)
    sizes = map(
        len,
        (current - previous, previous - current, current & previous, added, removed),
    )
    assert list(row_counts(membership.balance)) == [
        (*sizes, 200 - len(added), 100 - len(removed))
    ]

    membership.surviving_rows().explain()
    assert ("BroadcastHashJoin" in capsys.readouterr().out) == (max_broadcast_keys > 0)


def test_period_uses_snapshots_as_of_start_and_end_dates(spark, data_dir):
    source = Tables(spark, data_dir).archive()
    periods = [
        reconciliation.period(source, *dates)
        for dates in [(), (None, day(7)), (day(3),), (day(6), day(30))]
    ]
    assert [(run.previous_date.day, run.date.day) for run in periods] == [
        (4, 8),
        (1, 4),
        (1, 8),
        (4, 8),
    ]
    with pytest.raises(ValueError, match="No snapshot of the period"):
        reconciliation.period(source, day(4), day(7))
    with pytest.raises(ValueError, match="early enough"):
        reconciliation.period(source, day(0))


def test_reconcile_command_accounts_for_all_rows_in_nonconsecutive_snapshots(
    data_dir, store
):
    assert (
        main(
            [
                "reconcile",
                "--data",
                data_dir,
                "--store",
                store.folder.uri,
                "--since",
                str(day(2)),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(store.read(reconciliation.BALANCE)) == [
        (2, 6, 2, 4, 6, 4, 2, day(8), day(1))
    ]
    assert collect_sorted_rows(store.read(reconciliation.ADDED_ROWS), "program_id") == [
        (1,),
        (1,),
        (1,),
        (1000,),
    ]
    assert collect_sorted_rows(
        store.read(reconciliation.SURVIVING_ROWS), "snapshot_date", "program_id"
    ) == [(day(1), 3), (day(1), 5), (day(8), 3), (day(8), 5), (day(8), 5), (day(8), 5)]
