"""Test that the front page built from stored counts updates incrementally and matches a full recomputation."""

import json

import pytest
from pyspark.sql import functions as F

from snapledger.cli import main
from snapledger.plans import pages, tallies
from snapledger.plans.tallies import (
    FRONT_CHARTS,
    OVERVIEW,
    StoredTallies,
    publish_front_page,
)
from snapledger.sources import schemas
from snapledger.sources.archive import Archive
from snapledger.sources.ledger import Ledger
from snapledger.sources.tables import Tables
from snapledger.streaming import arrivals
from snapledger.streaming.inbox import Inbox, process_available
from tests.builders import (
    archive,
    day,
    entry,
    with_row_positions,
    program,
    collect_sorted_rows,
    write_tables,
)
from tests.test_streaming import crash_at_commit


def assert_page_matches_ledger(store, source: Archive, absent_columns=()) -> None:
    entries_df = Ledger(store).read()
    assert collect_sorted_rows(store.read(OVERVIEW)) == collect_sorted_rows(
        pages.build_overview_page(source, entries_df, absent_columns)
    )
    assert collect_sorted_rows(store.read(FRONT_CHARTS)) == collect_sorted_rows(
        pages.build_chart_series(entries_df, absent_columns)
    )


def test_only_changed_run_dates_are_recounted_and_unranked_values_can_enter_top_n(
    make_tables, store
):
    initial_rows = [entry(code, "1/1/25", sector=f"s{code:02}") for code in range(12)]
    later_rows = [
        entry(1, "2/1/25", sector="s11"),
        entry(2, "nunca"),
        entry(3, "3/1/25", sector="N/A"),
    ]
    tables = make_tables(ledger_added=with_row_positions(initial_rows + later_rows))
    ledger = Ledger(store)
    source = tables.archive()
    is_first_run = F.col("run_date").eqNullSafe(day(1))
    ledger.append(tables.ledgers().filter(is_first_run))
    assert StoredTallies(store).count_runs() == [day(1)]
    assert StoredTallies(store).count_runs() == []

    ledger.append(tables.ledgers().filter(~is_first_run))
    assert publish_front_page(source, store) == [None, day(2), day(3)]
    sectors = collect_sorted_rows(
        store.read(OVERVIEW).filter("section = 'sector'"), "position", "label", "n"
    )
    assert (sectors[:3], len(sectors)) == (
        [(1, "N/A", 2), (2, "s11", 2), (3, "s00", 1)],
        10,
    )

    store.replace_partitions(ledger.dataset, ledger.read().limit(0), [day(3)])
    assert publish_front_page(source, store) == [day(3)]
    assert_page_matches_ledger(store, source)


def test_absent_ledger_column_is_shown_once_populated(make_tables, store):
    tables = make_tables(
        ledger_added=with_row_positions([entry(1, None, sector="s")]),
        ledger_modified=with_row_positions([entry(2, "x")]),
    )
    absent_columns = [
        ("added", "obtained_on"),
        ("added", "division"),
        ("modified", "change_summary"),
    ]
    Ledger(store).replace(tables.ledgers())
    publish_front_page(
        tables.archive(),
        store,
        [*absent_columns, ("added", "sector"), ("modified", "obtained_on")],
    )
    assert_page_matches_ledger(store, tables.archive(), absent_columns)


@pytest.mark.parametrize("max_named_files", [0, 1000])
def test_file_is_recounted_only_when_fingerprint_changes(
    make_tables, store, monkeypatch, max_named_files
):
    monkeypatch.setattr(tallies, "_MAX_NAMED_FILES", max_named_files)
    source = make_tables(
        **archive({1: [program(1)], 2: [], 3: None, 4: [program(1), program(2)]})
    ).archive()
    stored_tallies = StoredTallies(store)
    duplicated_df = source.rows.union(source.rows)
    assert stored_tallies.count_files(
        Archive(source.files, source.rows.filter("file_id <> 2"))
    )
    assert not stored_tallies.count_files(Archive(source.files, duplicated_df))
    assert collect_sorted_rows(stored_tallies.sizes()) == [
        (1, day(1), 3),
        (2, day(2), 0),
        (3, day(4), 4),
    ]

    updated_files_df = source.files.filter("file_id <> 2").withColumn(
        "fingerprint", F.expr("if(file_id = 4, 9L, NULL)")
    )
    assert stored_tallies.count_files(Archive(updated_files_df, duplicated_df))
    assert collect_sorted_rows(stored_tallies.sizes()) == [
        (1, day(1), 3),
        (2, day(4), 8),
    ]


def test_stream_commits_page_atomically_with_ledger_and_updates_it_for_late_file(
    spark, store, tmp_path
):
    data_dir = write_tables(
        tmp_path,
        **archive({1: [program(1)], 2: [program(2)], 3: [program(2), program(3)]}),
    )
    tables = Tables(spark, data_dir)
    inbox = Inbox(spark, f"{tmp_path}/in", schemas.ARCHIVE_FILES)

    def read_published_section(section: str) -> dict[str, tuple]:
        latest_dir = (
            tmp_path / "store" / (tmp_path / "store/front_page.latest").read_text()
        )
        records = [
            json.loads(line)
            for path in latest_dir.glob("overview/*.json")
            for line in path.read_text().splitlines()
        ]
        return {
            record["subject"]: (record.get("label"), record["n"])
            for record in records
            if record["section"] == section
        }

    job = arrivals.monitor_announcements(
        inbox.watch(), tables, store, row_limit=5, front_page=True
    )
    inbox.deliver(tables.archive().files.filter("file_id <> 2"))
    with crash_at_commit(after=False):
        process_available(job)
    assert not store.has(OVERVIEW) and not store.has(tallies.TALLIES)
    process_available(job)
    assert read_published_section("last_run") == {
        "added": ("2025-01-03", 2),
        "removed": ("2025-01-03", 1),
        "modified": (None, 0),
    }

    inbox.deliver(tables.archive().files.filter("file_id = 2"))
    path_args = [
        "--inbox",
        f"{tmp_path}/in",
        "--data",
        data_dir,
        "--store",
        store.folder.uri,
    ]
    assert main(["stream-monitor", *path_args, "--front-page"]) == 0
    assert read_published_section("last_run") == {
        "added": ("2025-01-03", 1),
        "removed": ("2025-01-02", 1),
        "modified": (None, 0),
    }
    assert read_published_section("latest") == {"catalog": ("2025-01-03", 4)}
