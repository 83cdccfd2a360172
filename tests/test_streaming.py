"""Test streaming fault tolerance: interrupted or replayed micro-batches cause no data loss or duplicates."""

import time
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

from snapledger.operators.joins import local_frame
from snapledger.plans.listings import SavedViews
from snapledger.sources import schemas
from snapledger.sources.files import Folder
from snapledger.sources.ledger import Ledger
from snapledger.streaming import arrivals, changes
from snapledger.streaming.inbox import (
    Inbox,
    process_available,
    split_into_batches,
    keep_running,
)
from tests.builders import (
    archive,
    batch_row,
    day,
    file_name,
    make_timestamp,
    program,
    collect_sorted_rows,
)

# Out-of-order input: the correction arrives before the original row and is then redelivered.
BATCHES = [
    batch_row(2, 1, 7, "5/1/25", division="Nueva", sent_at=make_timestamp(1)),
    batch_row(1, 1, "7.0", "2025-01-05", division="Vieja", sent_at=make_timestamp(2)),
    batch_row(1, 2, 7, "2/1/25", change_type="removed", sent_at=make_timestamp(2)),
    batch_row(2, 1, 7, "5/1/25", division="Nueva", sent_at=make_timestamp(2)),
]


def unfiltered_views(spark) -> SavedViews:
    views_df = local_frame(
        spark, [(1, "added"), (2, "removed")], "view_id bigint, change_type string"
    )
    return SavedViews(views_df.to(schemas.LISTING_VIEWS))


JOBS = {
    "upsert": (
        lambda stream, store: changes.upsert_changes(stream, Ledger(store)),
        lambda store: collect_sorted_rows(
            Ledger(store).read(), "change_type", "division"
        ),
        [("added", "Nueva"), ("removed", None)],
    ),
    "counts": (
        changes.count_changes_monthly,
        lambda store: collect_sorted_rows(store.read(changes.MONTHLY_COUNTS)),
        [(day(1), "added", "Nueva", 1), (day(1), "removed", "Sin clasificar", 1)],
    ),
    "status": (
        changes.track_program_status,
        lambda store: collect_sorted_rows(changes.get_program_statuses(store)),
        [(7, "Activo", "added", "Nueva", day(2), day(5), 2)],
    ),
    "alerts": (
        lambda stream, store: changes.emit_alerts(
            stream, unfiltered_views(store.spark), store
        ),
        lambda store: collect_sorted_rows(store.read(changes.ALERTS)),
        [(1, 7, day(5), "added"), (2, 7, day(2), "removed")],
    ),
}


@contextmanager
def crash_at_commit(after: bool):
    """Inject a failure just before or after the store commits, and assert that the streaming query fails."""
    original_create_text = Folder.create_text

    def crash(*args) -> None:
        if after:
            original_create_text(*args)
        raise OSError("power cut")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Folder, "create_text", crash)
        yield


@pytest.mark.parametrize("name", JOBS)
def test_stream_recovers_from_crash_before_or_after_commit(
    spark, make_tables, store, tmp_path, name
):
    job, read_result, expected = JOBS[name]
    batches_df = make_tables(ledger_batches=BATCHES).batches()
    inbox = Inbox(spark, f"{tmp_path}/in", schemas.LEDGER_BATCHES)
    inbox.deliver(batches_df.filter(batches_df.sent_at == make_timestamp(1)))
    with crash_at_commit(after=True):
        process_available(job(inbox.watch(), store))
    committed_rows = read_result(store)
    assert len(committed_rows) == 1

    inbox.deliver(batches_df.filter(batches_df.sent_at == make_timestamp(2)))
    with crash_at_commit(after=False):
        process_available(job(inbox.watch(), store))
    assert read_result(store) == committed_rows

    process_available(job(inbox.watch(), store))
    assert read_result(store) == expected


def test_alert_is_emitted_once_and_retained_after_correction(
    spark, make_tables, store, tmp_path
):
    views = [
        {"view_id": 1, "change_type": "added"},
        {"view_id": 2, "change_type": "added", "division": "Vieja"},
    ]
    tables = make_tables(ledger_batches=BATCHES, listing_views=views)
    inbox = Inbox(spark, f"{tmp_path}/in", schemas.LEDGER_BATCHES)
    for batch_seq in (1, 2, 1):
        inbox.deliver(tables.batches().filter(f"batch_seq = {batch_seq}"))
        process_available(
            changes.emit_alerts(inbox.watch(), SavedViews(tables.views()), store)
        )
        assert collect_sorted_rows(store.read(changes.ALERTS)) == [
            (1, 7, day(5), "added"),
            (2, 7, day(5), "added"),
        ]


def test_late_and_corrected_files_update_ledger(spark, make_tables, store, tmp_path):
    programs = [program(1), program(2)]
    files = {1: programs, 2: programs[:1], 3: programs[:1], 4: programs}
    tables = make_tables(**archive(files, file_name={4: file_name(3, "__120000")}))
    inbox = Inbox(spark, f"{tmp_path}/in", schemas.ARCHIVE_FILES)
    steps = {
        "1, 3": [(day(3), "removed")],
        "4": [],
        "2": [(day(2), "removed"), (day(3), "added")],
    }
    for file_ids, expected in steps.items():
        inbox.deliver(tables.archive().files.filter(f"file_id IN ({file_ids})"))
        process_available(
            arrivals.monitor_announcements(inbox.watch(), tables, store, row_limit=5)
        )
        assert (
            collect_sorted_rows(Ledger(store).read(), "run_date", "change_type")
            == expected
        )


def test_running_stream_processes_new_files(spark, make_tables, store, tmp_path):
    inbox = Inbox(spark, f"{tmp_path}/in", schemas.LEDGER_BATCHES)
    job, read_result, expected = JOBS["counts"]
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            keep_running, job(inbox.watch(), store), "200 milliseconds"
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        (query,) = spark.streams.active
        try:
            inbox.deliver(make_tables(ledger_batches=BATCHES).batches())
            query.processAllAvailable()
        finally:
            query.stop()
    assert read_result(store) == expected


def test_split_into_batches_returns_each_row_once_in_order(make_tables):
    input_df = make_tables(
        ledger_batches=[batch_row(number // 2, number, 1, None) for number in range(12)]
    ).batches()
    batches = [
        collect_sorted_rows(batch_df, "batch_seq", "row_pos")
        for batch_df in split_into_batches(input_df, "sent_at")
    ]
    assert list(map(len, batches)) == [4, 4, 4]
    assert sum(batches, []) == collect_sorted_rows(input_df, "batch_seq", "row_pos")
