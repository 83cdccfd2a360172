"""Test the ledger revision log and the handling of repeated file notifications."""

import pytest

from snapledger.cli import main
from snapledger.plans.revisions import RevisionLog
from snapledger.sources import schemas
from snapledger.sources.ledger import Ledger
from snapledger.streaming import arrivals
from snapledger.streaming.inbox import Inbox, process_available
from tests.builders import (
    archive,
    day,
    make_timestamp,
    program,
    collect_sorted_rows,
    write_tables,
)
from tests.test_streaming import crash_at_commit

ACTION_COLUMNS = ("action", "run_date", "program_id", "change_summary")
FIRST = [program(1), program(2)]
THIRD = [program(1, credits=42)]


def test_revision_log_tracks_late_file_through_failure_and_repair(
    spark, make_tables, store, tmp_path
):
    inbox = Inbox(spark, f"{tmp_path}/in", schemas.ARCHIVE_FILES)
    log = RevisionLog(store)

    def announce_files(
        file_ids: str, second_file_rows: list[dict] | None, arrival_time: int, **options
    ):
        tables = make_tables(
            **archive(
                {1: FIRST, 2: second_file_rows, 3: THIRD},
                arrived_at={2: make_timestamp(arrival_time)},
            )
        )
        inbox.deliver(tables.archive().files.filter(f"file_id IN ({file_ids})"))
        return arrivals.monitor_announcements(
            inbox.watch(), tables, store, row_limit=5, **options
        )

    process_available(announce_files("1, 3", None, 4, log_revisions=True))
    initial_rows = collect_sorted_rows(Ledger(store).read())
    job = announce_files("2", [program(1, credits=41)], 4)
    for after_commit in (False, True):
        with crash_at_commit(after_commit):
            process_available(job)
        assert log.latest == 1 + after_commit
    # Repair the file in place, then redeliver its stale notification.
    process_available(announce_files("2", FIRST, 5))
    process_available(announce_files("2", FIRST, 4))

    assert log.latest == 4
    assert collect_sorted_rows(log.read(), "revision", *ACTION_COLUMNS) == [
        (1, "inserted", day(3), 1, "credits: 40 → 42"),
        (1, "inserted", day(3), 2, None),
        (2, "deleted", day(3), 2, None),
        (2, "inserted", day(2), 1, "credits: 40 → 41"),
        (2, "inserted", day(2), 2, None),
        (2, "updated", day(3), 1, "credits: 41 → 42"),
        (3, "deleted", day(2), 1, "credits: 40 → 41"),
        (3, "deleted", day(2), 2, None),
        (3, "inserted", day(3), 2, None),
        (3, "updated", day(3), 1, "credits: 40 → 42"),
    ]
    assert [collect_sorted_rows(log.as_of(revision)) for revision in (0, 1, 4)] == [
        [],
        initial_rows,
        collect_sorted_rows(Ledger(store).read()),
    ]
    assert collect_sorted_rows(
        log.since(1), "action", "program_id", "previous_date"
    ) == [("updated", n, day(2)) for n in (1, 2)]
    assert collect_sorted_rows(log.since(3)) == []
    with pytest.raises(ValueError, match="no revision 5"):
        log.since(5)


def test_revisions_command_captures_batch_job_changes(spark, store, tmp_path_factory):
    def backfill_and_list_changes(files: dict, after_revision: int) -> list[tuple]:
        data_dir = write_tables(tmp_path_factory.mktemp("tables"), **archive(files))
        assert main(["backfill", "--data", data_dir, "--store", store.folder.uri]) == 0
        assert (
            main(
                [
                    "revisions",
                    "--store",
                    store.folder.uri,
                    "--after",
                    str(after_revision),
                    "--output",
                    f"{data_dir}/o",
                ]
            )
            == 0
        )
        return collect_sorted_rows(
            spark.read.parquet(f"{data_dir}/o"), "action", "run_date", "change_type"
        )

    files = {1: FIRST, 3: FIRST[:1]}
    assert backfill_and_list_changes(files, 0) == [("inserted", day(3), "removed")]
    assert backfill_and_list_changes(files | {2: FIRST[:1]}, 1) == [
        ("deleted", day(3), "removed"),
        ("inserted", day(2), "removed"),
    ]
