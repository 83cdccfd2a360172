"""Tests that compaction changes only the file layout and keeps read cost independent of the number of appends."""

from collections import Counter

import pytest
from pyspark.sql import DataFrame

from snapledger.cli import main
from snapledger.operators.joins import local_frame
from snapledger.plans.backfill import backfill
from snapledger.plans.dashboard import RECORDS
from snapledger.sources import schemas
from snapledger.sources.compaction import (
    COMPACTION_REPORT,
    SUPERSEDED_FILES,
    FolderStats,
    compact,
    compact_store,
    select_compaction_candidates,
)
from snapledger.sources.files import Folder
from snapledger.sources.ledger import Ledger
from snapledger.sources.store import Dataset, Store
from snapledger.streaming.arrivals import ANNOUNCED_FILES, monitor_announcements
from snapledger.streaming.inbox import Inbox, process_available
from tests.builders import archive, program, collect_sorted_rows

COLUMNS = "part int, kind string, note string"
NOTES = Dataset("notes", partition_by=("part", "kind"))


def count_rows(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def test_compacts_only_fragmented_partitions_and_preserves_rows_and_schema(
    spark, store
):
    repeated = [(1, "a/b", ""), (1, "a/b", ""), (1, "c", None), (None, None, " x\n")]
    store.append(
        NOTES, local_frame(spark, [*repeated, (2, "c", "alone")], COLUMNS).coalesce(1)
    )
    store.append(
        NOTES,
        local_frame(spark, repeated, COLUMNS).selectExpr("*", "7 AS later").coalesce(1),
    )
    original_df = store.read(NOTES)
    original_files = store.read(NOTES).inputFiles()

    result = compact(store, NOTES)
    assert (
        result.files_before,
        result.files_after,
        result.folders_before,
        result.folders_after,
    ) == (7, 4, 5, 3)
    assert store.read(NOTES).dtypes == original_df.dtypes
    assert (
        count_rows(store.read(NOTES))
        == count_rows(original_df)
        == Counter(
            [(*row, later) for row in repeated for later in (None, 7)]
            + [(2, "c", "alone", None)]
        )
    )
    assert (
        len(set(original_files) - set(store.read(NOTES).inputFiles()))
        == result.superseded.count()
        == 6
    )

    folders = store.folders(NOTES)
    assert compact(store, NOTES).superseded.isEmpty()
    assert store.folders(NOTES) == folders
    store.append(NOTES, local_frame(spark, [(2, "c", "more")], COLUMNS))
    assert collect_sorted_rows(store.read(NOTES, [2]), "note") == [
        ("alone",),
        ("more",),
    ]


def test_large_partition_is_split_across_files_and_not_recompacted(spark, store):
    dataset = Dataset("digests", partition_by=("part",))
    target_bytes = 400_000
    df = spark.range(0, 40_000, numPartitions=24).selectExpr(
        "int(id % 100 = 0) part", "sha2(string(id), 256) digest"
    )
    store.append(dataset, df)
    result = compact(store, dataset, target_bytes)
    n_bytes = sum(row.length for row in result.superseded.collect())
    assert result.files_before == 48
    assert (
        n_bytes / target_bytes / 2
        < len(store.read(dataset, [0]).inputFiles())
        < n_bytes / target_bytes + 1
    )
    assert count_rows(store.read(dataset)) == count_rows(df)

    compacted_files = set(store.read(dataset, [0]).inputFiles())
    store.append(dataset, df.limit(200).repartition(3))
    compact(store, dataset, target_bytes)
    assert len(set(store.read(dataset).inputFiles()) - compacted_files) == 2
    assert compacted_files < set(store.read(dataset).inputFiles())


def test_interrupted_compaction_leaves_dataset_unchanged(spark, store, monkeypatch):
    def crash(*_) -> None:
        raise OSError("power cut")

    for note in "ab":
        store.append(NOTES, local_frame(spark, [(1, "a", note)], COLUMNS))
    folders = store.folders(NOTES)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(Folder, "create_text", crash)
        compact(store, NOTES)
    reopened_store = Store(spark, store.folder.uri)
    assert (reopened_store.folders(NOTES), reopened_store.read(NOTES).count()) == (
        folders,
        2,
    )
    assert compact(reopened_store, NOTES).files_after == 1
    assert collect_sorted_rows(reopened_store.read(NOTES), "note") == [("a",), ("b",)]


def test_cli_compacts_fragmented_datasets_and_reports_superseded_files(
    spark, store, capsys
):
    dataset = Dataset("lines", format="json")
    df = local_frame(spark, [(1, "a", 'say "x"')], COLUMNS).coalesce(1)
    store.replace(NOTES, df)
    for batch_df in (df, df.limit(0), df):
        store.append(dataset, batch_df)
    assert main(["compact", "--store", store.folder.uri]) == 0
    assert "lines: 2 files before, 1 after" in capsys.readouterr().out
    assert collect_sorted_rows(store.read(COMPACTION_REPORT)) == [("lines", 2, 1, 3, 1)]
    assert collect_sorted_rows(store.read(dataset)) == [(1, "a", 'say "x"')] * 2
    superseded = [
        row.path.rpartition("/")[0] for row in store.read(SUPERSEDED_FILES).collect()
    ]
    assert len(superseded) == len(set(superseded) & set(store.unused_folders())) == 2

    with pytest.raises(ValueError, match="no data set other"):
        compact_store(store, ["other"])
    with pytest.raises(ValueError, match="published whole"):
        compact(store, RECORDS)


@pytest.mark.parametrize("delivery_bytes", [1, 300, 7000])
def test_folder_count_scales_with_data_size_and_compaction_size_is_bounded(
    delivery_bytes,
):
    target_bytes, folders = 10_000, []
    for batch_number in range(1, 1001):
        folders.append(FolderStats(f"rows/{batch_number}", 1, delivery_bytes))
        assert len(folders) <= 9 + 2 * batch_number * delivery_bytes // target_bytes
        for group in (
            select_compaction_candidates(folders, target_bytes)
            if batch_number % 8 == 0
            else ()
        ):
            n_bytes = sum(folder.n_bytes for folder in group)
            assert n_bytes < target_bytes // 2 + 8 * delivery_bytes
            folders = [
                *set(folders).difference(group),
                FolderStats(f"rows/folded{batch_number}", 1, n_bytes),
            ]


def test_monitor_bounds_folder_count_and_preserves_ledger_across_restarts(
    spark, make_tables, tmp_path
):
    tables = make_tables(
        **archive({n: [program(0, credits=n), program(n)] for n in range(1, 8)})
    )
    inbox = Inbox(spark, f"{tmp_path}/in", schemas.ARCHIVE_FILES)
    folder_counts = []
    for file_id in (1, 2, 4, 5, 3, 7, 6):
        inbox.deliver(tables.archive().files.filter(f"file_id = {file_id}"))
        store = Store(spark, f"{tmp_path}/streamed")
        process_available(
            monitor_announcements(
                inbox.watch(), tables, store, row_limit=5, compact_every=2
            )
        )
        folder_counts.append(len(store.folders(ANNOUNCED_FILES)))
    assert folder_counts == [1, 2, 1, 2, 1, 2, 1]

    batch_store = Store(spark, f"{tmp_path}/at_once")
    backfill(tables.archive(5), tables.lookup(), batch_store)
    assert count_rows(Ledger(store).read()) == count_rows(Ledger(batch_store).read())
    assert len(store.folders(Ledger(store).dataset)) == 6
