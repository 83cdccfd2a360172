"""Example-based and property-based tests for the snapshot diff and the legacy credit diff."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from snapledger.operators.alignment import align_series, both_sides, first_row
from snapledger.operators.diff import (
    DiffCounts,
    DiffSpec,
    SnapshotDiff,
    filter_changed_rows,
)
from snapledger.operators.joins import local_frame
from snapledger.plans.legacy import credit_diff
from tests.builders import archive, program, collect_sorted_rows

PREVIOUS = [
    *map(program, (1, 2, 4, 5, 6, 10, 12, 13)),
    program(7, modality="Virtual"),
    program(8, credits=None),
    program(9, tuition=None),
    program(14, study_level=""),
]
CURRENT = [
    *map(program, (1, 3, 10, 11, "13.0", "abc", None, 14)),
    program(4, credits=44),
    program(5, modality="Virtual", tuition="1200"),
    program(6, program_name="Otro nombre"),
    program(7, modality="Virtual "),
    program(8, credits=0),
    program(9, tuition="500"),
    program(10, credits=99),
    program(11, program_name="Segunda copia"),
    program(12, tuition="1000.0"),
]

SPEC = DiffSpec(key=("key",), watched=("value",))
SNAPSHOT_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from([None, 1, 2, 3, 4]), st.sampled_from([None, "", "a", "b"])
    ),
    max_size=9,
)


@pytest.fixture
def pair(make_tables):
    source = make_tables(**archive({1: PREVIOUS, 2: CURRENT})).archive()
    return source, source.latest_pair()


def test_diff_reports_change_types_and_summaries(pair):
    source, snapshot_pair = pair
    assert collect_sorted_rows(
        source.diff(snapshot_pair).rows(), "program_id", "change_type", "change_summary"
    ) == [
        (2, "removed", None),
        (3, "added", None),
        (4, "modified", "credits: 40 → 44"),
        (5, "modified", "modality: Presencial → Virtual | tuition: 1000 → 1200"),
        (7, "modified", "Cambio en otros campos"),
        (9, "modified", "tuition: null → 500"),
        (11, "added", None),
        (11, "added", None),
    ]


def test_counts_include_duplicates_and_ledger_entries_keep_last_duplicate(pair):
    source, snapshot_pair = pair
    diff = source.diff(snapshot_pair)
    assert diff.counts == DiffCounts(
        n_added=3, n_removed=1, n_modified=4, repeated_current=2, repeated_previous=0
    )
    assert collect_sorted_rows(
        diff.entries().filter("program_id = 11"), "program_name", "copies"
    ) == [("Segunda copia", 2)]


def test_legacy_diff_compares_only_credits_and_keeps_previous_values(pair):
    diff = credit_diff(*pair)
    columns = ("program_id", "change_type", "credits", "credits_new", "credits_prev")
    expected = [
        (2, "removed", 40, None, None),
        (3, "added", 40, None, None),
        (4, "modified", 40, 44, 40),
        (10, "added", 99, None, None),
        (11, "added", 40, None, None),
    ]
    assert collect_sorted_rows(diff.first_rows(), *columns) == expected
    assert collect_sorted_rows(diff.rows(), *columns) == expected + expected[-1:]


def test_diff_ignores_column_missing_from_one_file(make_tables):
    files = {
        1: [program(1), program(2)],
        2: [program(1, tuition=None), program(2, tuition=None, credits=1)],
    }
    source = make_tables(**archive(files, absent_columns={2: ["tuition"]})).archive()
    assert collect_sorted_rows(
        source.diff(source.latest_pair()).rows(), "program_id", "change_summary"
    ) == [(2, "credits: 40 → 1")]


def brute_force_diff(current: list[tuple], previous: list[tuple]) -> set[tuple]:
    new = dict(reversed(current))
    old = dict(reversed(previous))
    return (
        {(key, "added") for key in new.keys() - old.keys()}
        | {(key, "removed") for key in old.keys() - new.keys()}
        | {
            (key, "modified")
            for key in new.keys() & old.keys()
            if (new[key] or "") != (old[key] or "")
        }
    )


def snapshots_to_df(spark, *snapshots: list[tuple]):
    rows = [
        (step, position, *row)
        for step, rows in enumerate(snapshots)
        for position, row in enumerate(rows)
    ]
    return local_frame(
        spark, reversed(rows), "step int, row_pos bigint, key int, value string"
    ).repartition(3)


@settings(max_examples=12, deadline=None)
@given(SNAPSHOT_STRATEGY, SNAPSHOT_STRATEGY)
def test_diff_matches_brute_force_on_arbitrary_keyed_tables(spark, current, previous):
    sides = both_sides(
        snapshots_to_df(spark, current),
        snapshots_to_df(spark, previous),
        SPEC.key,
        SPEC.columns,
    )
    entries = SnapshotDiff(sides, SPEC).entries()
    actual = collect_sorted_rows(entries, "key", "change_type")
    assert len(actual) == len(set(actual))
    assert set(actual) == brute_force_diff(current, previous)


@settings(max_examples=12, deadline=None)
@given(st.lists(SNAPSHOT_STRATEGY, min_size=2, max_size=5))
def test_series_diff_matches_pairwise_diffs(spark, snapshots):
    aligned = align_series(
        snapshots_to_df(spark, *snapshots), ["key"], first_row(["value"])
    )
    actual = collect_sorted_rows(
        filter_changed_rows(aligned, ["value"]), "step", "key", "change_type"
    )
    for step in range(1, len(snapshots)):
        assert {row[1:] for row in actual if row[0] == step} == brute_force_diff(
            snapshots[step], snapshots[step - 1]
        )
