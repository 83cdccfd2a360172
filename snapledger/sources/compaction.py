"""Small-file compaction: rewrite a dataset into fewer files without changing its rows.

A folder is never rewritten once it holds at least half the target file size and is not fragmented. Only the remaining
folders of a partition are merged. Each compaction therefore rewrites the data added since the last one plus half a
file per affected partition, and the resulting file count depends only on the data.

New files replace the old ones in a single commit, so an interrupted compaction leaves the dataset unchanged.
"""

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.operators.columns import union_by_name
from snapledger.operators.joins import local_frame
from snapledger.session import batched_listing, estimate_parallelism
from snapledger.sources.schemas import LONG, TEXT, build_schema
from snapledger.sources.store import Dataset, Store

log = logging.getLogger(__name__)

TARGET_FILE_BYTES = 128 << 20
APPENDS_PER_COMPACTION = 8

_METRIC_COLUMNS = ("files_before", "files_after", "folders_before", "folders_after")
COMPACTION_REPORT = Dataset(
    "compaction_report",
    build_schema({"dataset": TEXT}, dict.fromkeys(_METRIC_COLUMNS, LONG)),
)
SUPERSEDED_FILES = Dataset(
    "superseded_files", build_schema(dataset=TEXT, path=TEXT, length=LONG)
)


@dataclass(frozen=True)
class FolderStats:
    """File statistics for a dataset folder. ``is_splintered`` flags fragmentation: too many files for its size."""

    name: str
    n_files: int = 0
    n_bytes: int = 0
    is_splintered: bool = False

    @property
    def partition(self) -> str:
        """The partition suffix of a name like ``ledger/write=<id>/run_date=2026-05-18``; empty if unpartitioned."""
        return "".join(self.name.split("/")[2:])


@dataclass(frozen=True)
class CompactionResult:
    """The metrics and superseded files from compacting a dataset."""

    dataset: str
    files_before: int
    files_after: int
    folders_before: int
    folders_after: int
    superseded: DataFrame
    """``path`` and ``length`` of the replaced files. They are safe to delete once earlier readers have finished."""


def compact(
    store: Store, dataset: Dataset, target_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Compact a dataset's small files, preserving all rows and columns. Later appends are unaffected."""
    if dataset.publication:
        raise ValueError(
            f"{dataset.name} is published whole each time, so there is nothing to compact."
        )
    stats = _collect_folder_stats(store, dataset, store.folders(dataset), target_bytes)
    replaced, written = _compact_folders(
        store, dataset, select_compaction_candidates(stats, target_bytes), target_bytes
    )
    n_before = sum(folder.n_files for folder in stats)
    n_after = (
        n_before
        - sum(folder.n_files for folder in replaced)
        + _list_data_files(store, written).count()
    )
    log.info("Compacted %s from %d files to %d.", dataset.name, n_before, n_after)
    superseded = _list_data_files(store, [folder.name for folder in replaced])
    return CompactionResult(
        dataset.name,
        n_before,
        n_after,
        len(stats),
        len(store.folders(dataset)),
        superseded,
    )


def compact_store(
    store: Store, names: Sequence[str] = (), target_bytes: int = TARGET_FILE_BYTES
) -> list[CompactionResult]:
    """Compact the named datasets, or by default all with incremental writes, and record the results.

    File and folder counts are written to ``compaction_report``, and replaced files are listed in ``superseded_files``.
    """
    datasets = store.datasets()
    if unknown := set(names) - datasets.keys():
        raise ValueError(f"The store has no data set {', '.join(sorted(unknown))}.")
    selected = [datasets[name] for name in names] or list(
        filter(store.additions, datasets.values())
    )
    with store.transaction():
        results = [compact(store, dataset, target_bytes) for dataset in selected]
        metrics = [
            [getattr(result, name) for name in COMPACTION_REPORT.schema.names]
            for result in results
        ]
        superseded_dfs = [
            result.superseded.withColumn("dataset", F.lit(result.dataset))
            for result in results
        ]
        superseded = union_by_name(
            local_frame(store.spark, [], SUPERSEDED_FILES.schema), *superseded_dfs
        )
        store.replace(
            COMPACTION_REPORT,
            local_frame(store.spark, metrics, COMPACTION_REPORT.schema).coalesce(1),
        )
        store.replace(SUPERSEDED_FILES, superseded.hint("rebalance"))
    return results


def compact_when_due(store: Store, min_appends: int = APPENDS_PER_COMPACTION) -> None:
    """Compact each dataset with at least ``min_appends`` appends since its last automatic compaction.

    Intended for long-running jobs: the check uses the manifest, and only partitions with multiple folders are listed.
    """
    for dataset in store.datasets().values():
        job = f"compact {dataset.name}"
        if store.additions(dataset) - max(store.progress(job), 0) >= min_appends:
            partitions = _group_by_partition(map(FolderStats, store.folders(dataset)))
            candidates = [
                folder.name
                for folders in partitions
                if len(folders) > 1
                for folder in folders
            ]
            stats = _collect_folder_stats(store, dataset, candidates, TARGET_FILE_BYTES)
            with store.transaction():
                _compact_folders(
                    store,
                    dataset,
                    select_compaction_candidates(stats, TARGET_FILE_BYTES),
                    TARGET_FILE_BYTES,
                )
                store.record_progress(job, store.additions(dataset))


def select_compaction_candidates(
    folders: Iterable[FolderStats], target_bytes: int
) -> list[list[FolderStats]]:
    """Return undersized or fragmented folders by partition, where a rewrite would reduce the file or folder count."""
    candidates = (
        folder
        for folder in folders
        if folder.is_splintered or folder.n_bytes < target_bytes // 2
    )
    return [
        group
        for group in _group_by_partition(candidates)
        if len(group) > 1 or group[0].is_splintered
    ]


def _group_by_partition(folders: Iterable[FolderStats]) -> list[list[FolderStats]]:
    groups = defaultdict(list)
    for folder in folders:
        groups[folder.partition].append(folder)
    return list(groups.values())


def _list_data_files(store: Store, folders: Sequence[str]) -> DataFrame:
    """List the ``path`` and ``length`` of the data files in ``folders`` without opening them."""
    if not folders:
        return local_frame(store.spark, [], "path string, length bigint")
    reader = store.spark.read.format("binaryFile").option("recursiveFileLookup", True)
    with batched_listing(store.spark):
        return reader.load(list(map(store.folder.path, folders))).select(
            "path", "length"
        )


def _collect_folder_stats(
    store: Store, dataset: Dataset, folders: Sequence[str], target_bytes: int
) -> list[FolderStats]:
    """Collect file statistics with one record per folder, the same granularity as the manifest."""
    if not folders:
        return []
    rel_path = F.substr("path", F.lit(len(store.folder.uri) + 2))
    # A folder may have subpartitions below its leading partition, each of which needs at least one file.
    by_leaf_dir = _list_data_files(store, folders).groupBy(
        F.regexp_extract(rel_path, "(?s)^(.*)/", 1).alias("part")
    )
    stats_df = (
        by_leaf_dir.agg(F.count("*").alias("n_files"), F.sum("length").alias("n_bytes"))
        .groupBy(F.substring_index("part", "/", 3))
        .agg(
            F.sum("n_files"),
            F.sum("n_bytes"),
            F.bool_or(F.expr(f"n_files > 2 * n_bytes div {target_bytes} + 1")),
        )
    )
    stats_by_folder = {row[0]: FolderStats(*row) for row in stats_df.collect()}
    return [stats_by_folder.get(name, FolderStats(name)) for name in folders]


def _compact_folders(
    store: Store, dataset: Dataset, groups: list[list[FolderStats]], target_bytes: int
) -> tuple[list[FolderStats], list[str]]:
    """Rewrite each group of folders and return the replaced folders and the new folder names."""
    small_groups = [group for group in groups if _total_bytes(group) <= target_bytes]
    large_groups = [group for group in groups if _total_bytes(group) > target_bytes]
    written = []
    with store.transaction():
        for batch in filter(None, (small_groups, large_groups)):
            old_folders = [folder.name for group in batch for folder in group]
            df, n_files = (
                store.read_folders(dataset, old_folders),
                sum(map(_total_bytes, batch)) // target_bytes + 1,
            )
            if batch is small_groups:
                n_tasks = max(
                    n_files, min(len(batch), estimate_parallelism(store.spark))
                )
                repartitioned = df.repartition(n_tasks, *dataset.partition_by)
            else:
                # Range partitioning by source file splits large partitions evenly and colocates rows ingested together.
                with_source = df.select(
                    F.struct("*").alias("row"), F.input_file_name().alias("file")
                )
                range_keys = [
                    *(F.col("row")[name] for name in dataset.partition_by),
                    "file",
                ]
                repartitioned = with_source.repartitionByRange(
                    n_files, *range_keys
                ).select("row.*")
            new_folders = store.replace_folders(dataset, repartitioned, old_folders)
            if store.read_folders(dataset, new_folders).count() != df.count():
                raise RuntimeError(
                    f"Compacting {dataset.name} would change its number of rows; it stays as it is."
                )
            written += new_folders
    return [folder for group in groups for folder in group], written


def _total_bytes(folders: Iterable[FolderStats]) -> int:
    return sum(folder.n_bytes for folder in folders)
