"""Test that columns missing from a stored table are detected and not treated as all-null columns."""

import pytest
from snapledger.queries import dashboard, ledger_steps, snapshot_steps
from tests.builders import (
    archive,
    day,
    download,
    drop_columns,
    entry,
    with_row_positions,
    program,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture
def data_dir(tmp_path) -> str:
    entries = with_row_positions(
        [entry(9, "1/1/24", sector="Oficial", change_summary="credits: 1 → 2")]
    )
    return write_tables(
        tmp_path,
        **archive({1: [program(1), program(2)]}),
        portal_rows=download([program(1), program(2, credits=44)]),
        **dict.fromkeys(["ledger_added", "ledger_removed", "ledger_modified"], entries),
    )


def test_missing_columns_raise_if_required_and_are_skipped_if_optional(spark, data_dir):
    drop_columns(data_dir, "portal_rows", "program_code")
    drop_columns(data_dir, "ledger_added", "municipality", "division")
    with pytest.raises(ValueError, match="program_code"):
        snapshot_steps.select_required(spark, data_dir)
    available_df = ledger_steps.select_available(spark, data_dir)
    assert available_df.columns == [
        "row_pos",
        "program_name",
        "institution_name",
        "study_level",
    ]


def test_reports_rank_only_columns_present_in_ledger(spark, data_dir):
    drop_columns(data_dir, "ledger_added", "sector")
    drop_columns(data_dir, "ledger_modified", "change_summary")
    sectors_df = dashboard.detail_report(spark, data_dir).filter("section = 'sector'")
    assert collect_sorted_rows(sectors_df, "change_type", "label") == [
        ("removed", "Oficial")
    ]
    fields_df = dashboard.modified_report(spark, data_dir).filter(
        "section = 'first_field'"
    )
    assert collect_sorted_rows(fields_df, "label", "n") == [("Desconocido", 1)]
