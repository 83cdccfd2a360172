"""Test history and audit queries on a small archive against manually calculated results.

Program 1 alternates between 40 and 44 credits. Program 2 is absent from two snapshots and reappears in another
municipality. Program 3 is recoded as 4 and then moves to another institution. Program 5 appears in only one snapshot,
where it is duplicated.
"""

import pytest

from snapledger.queries.directory import all_queries
from tests.builders import (
    archive,
    day,
    entry,
    make_timestamp,
    with_row_positions,
    program,
    write_tables,
)
from tests.worked import collect_query_results

FILES = {
    1: [program(1), program(2), program(3, program_name="Derecho")],
    3: [
        program(1, credits=44),
        program(4, program_name=" DERECHO", credits=50),
        *[program(5, field_detailed="f")] * 2,
    ],
    6: [program(1), program(4, credits=50, institution_id=2)],
    10: [
        program(1, credits=44),
        program(2, municipality="Sur"),
        program(4, credits=50, institution_id=2),
    ],
}
UNCLASSIFIED = "Sin clasificar"
EXPECTED = {
    "reverted_changes": [
        (1, "credits", day(6), day(3), "40", "44"),
        (1, "credits", day(10), day(6), "44", "40"),
    ],
    "returning_programs": [
        (2, day(10), day(1), day(3), 2, 7, "municipality: Norte → Sur")
    ],
    "recoded_programs": [(day(3), 3, 4, 1, 40, 50)],
    "net_changes": [
        (1, "modified", "credits: 40 → 44", 0, 0, 3),
        (2, "modified", "municipality: Norte → Sur", 1, 1, 0),
        (3, "removed", None, 0, 1, 0),
        (4, "added", None, 1, 0, 0),
        (5, "transient", None, 1, 1, 0),
    ],
    "institution_churn": [
        (day(3), 1, 3, 2, 2, 1, 0, 0, 3, 4 / 3),
        (day(6), 1, 3, 0, 1, 1, 0, 1, 1, 1 / 3),
        (day(6), 2, 0, 0, 0, 0, 1, 0, 1, None),
        (day(10), 1, 1, 1, 0, 1, 0, 0, 2, 1.0),
        (day(10), 2, 1, 0, 0, 0, 0, 0, 1, 0.0),
    ],
    "program_versions": [
        (
            1,
            day(1),
            day(3),
            1,
            "baseline",
            "modified",
            "Presencial",
            40,
            1000,
            "Norte",
            None,
        ),
        (
            1,
            day(3),
            day(6),
            2,
            "modified",
            "modified",
            "Presencial",
            44,
            1000,
            "Norte",
            None,
        ),
        (
            1,
            day(6),
            day(10),
            3,
            "modified",
            "modified",
            "Presencial",
            40,
            1000,
            "Norte",
            None,
        ),
        (1, day(10), None, 4, "modified", None, "Presencial", 44, 1000, "Norte", None),
        (
            2,
            day(1),
            day(3),
            1,
            "baseline",
            "removed",
            "Presencial",
            40,
            1000,
            "Norte",
            None,
        ),
        (2, day(10), None, 2, "added", None, "Presencial", 40, 1000, "Sur", None),
        (
            3,
            day(1),
            day(3),
            1,
            "baseline",
            "removed",
            "Presencial",
            40,
            1000,
            "Norte",
            None,
        ),
        (4, day(3), None, 1, "added", None, "Presencial", 50, 1000, "Norte", None),
        (
            5,
            day(3),
            day(6),
            1,
            "added",
            "removed",
            "Presencial",
            40,
            1000,
            "Norte",
            None,
        ),
    ],
    "key_reconciliation": [
        (day(3), day(1), 3, 3, 2, 2, 1, 1, 1),
        (day(6), day(3), 3, 2, 1, 0, 2, 2, 2),
        (day(10), day(6), 2, 3, 0, 1, 2, 2, 2),
    ],
    "division_flows": [
        (day(3), "Artes", 2, 0, 0),
        (day(3), "Ciencias", 2, 0, 0),
        (day(3), UNCLASSIFIED, 1, 2, 1),
        (day(6), "Artes", 0, 2, 0),
        (day(6), "Ciencias", 0, 2, 0),
        (day(6), UNCLASSIFIED, 0, 0, 1),
        (day(10), UNCLASSIFIED, 1, 0, 1),
    ],
    # The day 3 file arrives last, so only the day 1 snapshot was available when the day 6 file arrived.
    "previous_snapshot": [
        ("archive", 1, day(1), None, None, None, None),
        ("archive", 3, day(3), 1, day(1), 2, 1),
        ("archive", 6, day(6), 3, day(3), 3, 1),
        ("archive", 10, day(10), 6, day(6), 4, 6),
    ],
    "snapshot_catalog": [
        ("archive", number, day(number), 1, True, number == 3)
        for number in (1, 3, 6, 10)
    ],
    "field_change_log": [
        (day(3), 1, "credits", "40", "44", True),
        (day(6), 1, "credits", "44", "40", True),
        (day(6), 4, "institution_id", "1", "2", False),
        (day(6), 4, "program_name", " DERECHO", "Programa 4", False),
        (day(10), 1, "credits", "40", "44", True),
    ],
    "program_lineage": [
        (1, 1, 1, 1, day(1)),
        (2, 2, 1, 2, day(1)),
        (3, 3, 2, 4, day(1)),
        (4, 3, 2, 4, day(1)),
        (5, 5, 1, 5, day(3)),
    ],
    "institution_groups": [(1, 1, 2, 5), (2, 1, 2, 5)],
    "catalog_as_of": [(day(31), UNCLASSIFIED, day(10), 3, 2, 1000.0)],
    "lookup_coverage": [(None, 4, 0, 0, "unlisted"), ("f", 1, 2, 2, "ambiguous")],
    "ledger_sequence_audit": [
        (7, day(1), "stored_twice", None),
        (7, day(2), "added_while_active", day(1)),
        (7, day(2), "conflict", day(1)),
        (7, day(3), "changed_while_inactive", day(2)),
    ],
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory) -> dict[str, list[tuple]]:
    data_dir = write_tables(
        tmp_path_factory.mktemp("worked"),
        **archive(FILES, arrived_at={3: make_timestamp(11)}),
        field_divisions=with_row_positions(
            [
                {"field_detailed": "f", "division": name}
                for name in ("Artes", "Ciencias")
            ]
        ),
        ledger_added=with_row_positions(
            [
                entry(7, "1/1/25"),
                entry("7.0", "2025-01-01"),
                entry(7, "2/1/25"),
                entry(7, None),
            ]
        ),
        ledger_removed=with_row_positions([entry(7, "2/1/25")]),
        ledger_modified=with_row_positions([entry(7, "3/1/25")]),
    )
    return collect_query_results(spark, data_dir, EXPECTED)


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert results[name] == EXPECTED[name]


def test_institution_churn_counts_reconcile(spark, table_folder):
    churn_df = all_queries()["institution_churn"](spark, table_folder("sf0.001"))
    assert churn_df.selectExpr(
        "bool_and(closing = opening + n_added + moved_in - n_removed - moved_out)"
    ).first()[0]
