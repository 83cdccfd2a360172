"""Test the front page history and stacked chart series against hand-calculated results."""

import pyarrow.parquet as pq
import pytest

from snapledger.cli import main
from snapledger.plans import pages
from snapledger.plans.tallies import compute_tallies
from snapledger.plans.trends import TRENDS, overview_history, trend_series
from snapledger.sources.tables import Tables
from tests.builders import (
    archive,
    day,
    entry,
    file_name,
    with_row_positions,
    program,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    date_sector_pairs = [
        ("nunca", "b"),
        ("2/1/25", "a"),
        ("2/1/25", "a"),
        ("1/4/25", "b"),
        ("1/4/25", "b"),
        ("1/4/25", None),
    ]
    removed_rows = [
        entry(code, "1/4/25", sector=f"s{min(code, 11):02}") for code in range(13)
    ]
    archive_tables = archive(
        {3: [program(1)], 4: [program(1), program(2)], 5: None},
        file_name={4: file_name(3, "__120000")},
    )
    added_rows = [
        entry(code, date, sector=sector)
        for code, (date, sector) in enumerate(date_sector_pairs)
    ]
    folder = tmp_path_factory.mktemp("tables")
    return write_tables(
        folder,
        ledger_added=with_row_positions(added_rows),
        ledger_removed=with_row_positions(removed_rows),
        **archive_tables,
    )


def test_history_tracks_totals_sizes_and_rank_changes(spark, data_dir, store, tmp_path):
    path_args = [
        "--data",
        data_dir,
        "--store",
        store.folder.uri,
        "--output",
        f"{tmp_path}/o",
    ]
    assert main(["front-page-history", *path_args]) == 0
    rows = sorted(
        pq.read_table(tmp_path / "o").to_pylist(),
        key=lambda row: (row["as_of"], row["position"]),
    )

    def select_history(subject: str, section: str, *columns: str) -> list[tuple]:
        matching_rows = (
            row
            for row in rows
            if (row["subject"], row["section"]) == (subject, section)
        )
        return [
            tuple(row[name] for name in ("as_of", *columns)) for row in matching_rows
        ]

    assert select_history("added", "total", "n", "n_prev") == [
        (day(2), 3, None),
        (day(3), 3, 3),
        (day(91), 6, 3),
    ]
    assert select_history("removed", "last_run", "label", "n")[1:] == [
        (day(3), None, 0),
        (day(91), "2025-04-01", 13),
    ]
    assert select_history("catalog", "latest", "n", "n_prev") == [
        (day(2), 0, None),
        (day(3), 4, 0),
        (day(91), 4, 4),
    ]
    assert select_history("added", "sector", "label", "n", "position_prev")[2:] == [
        (day(3), "a", 2, 1),
        (day(3), "b", 1, 2),
        (day(91), "b", 3, 2),
        (day(91), "a", 2, 1),
        (day(91), "N/A", 1, None),
    ]


def test_latest_history_matches_current_page_with_absent_columns(spark, data_dir):
    tables = Tables(spark, data_dir)
    absent_columns = [("added", "division"), ("removed", "obtained_on")]
    history_df = overview_history(
        compute_tallies(tables.ledgers()),
        pages.catalog_sizes(tables.archive()),
        absent_columns,
    )
    page_df = pages.build_overview_page(
        tables.archive(), tables.ledgers(), absent_columns
    ).filter("section <> 'size'")
    assert collect_sorted_rows(
        history_df.filter(history_df["as_of"] == day(91)), *page_df.columns
    ) == collect_sorted_rows(page_df)


def test_trend_series_have_no_gaps_and_sum_to_ledger_total(spark, data_dir):
    series_rows = collect_sorted_rows(
        trend_series(compute_tallies(Tables(spark, data_dir).ledgers()))
        .filter("series = 'sector'")
        .drop("series")
    )
    months = ["2025-01", "2025-02", "2025-03", "2025-04"]
    assert series_rows[:4] == [
        ("added", 1, "b", months, [0, 0, 0, 2], 1),
        ("added", 2, "a", months, [2, 0, 0, 0], 0),
        ("added", 3, "N/A", months, [0, 0, 0, 1], 0),
        ("removed", 1, "s11", months, [0, 0, 0, 2], 0),
    ]
    assert series_rows[-1] == ("removed", 11, None, months, [0, 0, 0, 2], 0)
    assert (
        sum(sum(counts) + n_undated for *_, counts, n_undated in series_rows) == 6 + 13
    )


def test_trend_series_have_no_periods_when_all_run_dates_are_null(spark, data_dir):
    series_df = trend_series(
        compute_tallies(Tables(spark, data_dir).ledgers().filter("run_date IS NULL"))
    )
    assert collect_sorted_rows(series_df.filter("series = 'sector'")) == [
        ("added", "sector", 1, "b", [], [], 1)
    ]


def test_front_page_reuses_counts_stored_by_export_trends(
    spark, data_dir, store, capsys
):
    path_args = ["--data", data_dir, "--store", store.folder.uri]
    assert main(["export-trends", *path_args, "--period", "quarter"]) == 0
    assert collect_sorted_rows(
        store.read(TRENDS).filter("label = 'a'"), "periods", "counts"
    ) == [(["2025-01", "2025-04"], [2, 0])]
    assert main(["front-page", *path_args]) == 0
    assert "Run dates counted: 0" in capsys.readouterr().out
