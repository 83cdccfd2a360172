"""Streaming jobs for incoming files: announcements of archived downloads, and workbooks in a watched directory tree."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from snapledger.operators.diff import SnapshotDiff
from snapledger.plans.backfill import backfill
from snapledger.plans.ingest import ingest_workbooks
from snapledger.plans.monitor import RunReport, report_stages
from snapledger.plans.revisions import RevisionLog
from snapledger.plans.tallies import publish_front_page
from snapledger.sources import schemas
from snapledger.sources.archive import ERROR, Archive
from snapledger.sources.compaction import APPENDS_PER_COMPACTION
from snapledger.sources.run_log import RunLog, logged_sizes
from snapledger.sources.store import Dataset, Store
from snapledger.sources.tables import Tables
from snapledger.sources.workbook_tree import WorkbookTree
from snapledger.streaming.inbox import build_idempotent_writer, get_micro_batch_files

ANNOUNCED_FILES = Dataset("announced_files", schemas.ARCHIVE_FILES)

# Progress key counting the micro-batches that changed a run. Each report records the count at its last refresh.
_UPDATES = "run updates"


def monitor_announcements(
    announcements: DataFrame,
    tables: Tables,
    store: Store,
    row_limit: int | None = None,
    compact_every: int = APPENDS_PER_COMPACTION,
    log_revisions: bool = False,
    reports: bool = False,
    front_page: bool = False,
) -> DataStreamWriter:
    """Keep the ledger equal to a backfill of all files announced so far, regardless of arrival order.

    The stream carries announcements rather than rows because removals are inferred from missing rows: a partial file
    would look like a mass removal. The archive's rows are listed again for each micro-batch. A late or corrected file
    reprocesses only its own run and the next. Stored announcements are compacted every ``compact_every`` micro-batches.

    A file repaired in place is announced again with a later ``arrived_at``; duplicate announcements have no effect.
    With ``log_revisions``, or if the store already has revisions, each micro-batch is committed with its own revision.

    With ``reports``, the division report, the latest run's digest and the hand-off files are kept in sync with the
    ledger. A failed report is logged and retried after the next micro-batch, without blocking the stream or other reports.

    With ``front_page``, each micro-batch is committed with a new version of the front page and charts. This reads
    only the micro-batch's files and the entries of new or reprocessed runs.
    """
    lookup = tables.lookup()
    revisions = RevisionLog(store)

    def process_batch(batch_df: DataFrame) -> None:
        store.append(ANNOUNCED_FILES, batch_df)
        archive = _load_announced_archive(tables, store, row_limit)
        run_dates = backfill(archive, lookup, store)
        if run_dates:
            store.record_progress(_UPDATES, store.progress(_UPDATES) + 1)
        if log_revisions or revisions.latest:
            revisions.record(run_dates)
        if front_page:
            publish_front_page(archive, store, tables.absent_ledger_columns())

    after_commit = (
        partial(_refresh_reports, tables, store, row_limit) if reports else None
    )
    return build_idempotent_writer(
        announcements, store, "monitor", process_batch, compact_every, after_commit
    )


def _load_announced_archive(
    tables: Tables, store: Store, row_limit: int | None
) -> Archive:
    return Archive(
        _deduplicate_announcements(store.read(ANNOUNCED_FILES)),
        tables.archive_rows(),
        row_limit,
    )


def _refresh_reports(tables: Tables, store: Store, row_limit: int | None) -> None:
    """Rewrite stale reports, committing each atomically with the ledger version it reflects."""
    ledger_version = store.progress(_UPDATES)
    run_log = RunLog(store)

    def get_latest_diff() -> SnapshotDiff | None:
        archive = _load_announced_archive(tables, store, row_limit)
        archive.sizes |= logged_sizes(run_log.by_date(), archive.chosen)
        runs = archive.runs(run_log.without_withdrawn(archive.chosen)[-2:])
        return archive.diff(runs[-1]) if runs and runs[-1].outcome != ERROR else None

    def refresh_stage(stage: str) -> None:
        with store.transaction():
            stages[stage]()
            store.record_progress(f"report {stage}", ledger_version)

    stages = report_stages(tables, store, get_latest_diff)
    report = RunReport()
    for stage in stages:
        if store.progress(f"report {stage}") < ledger_version:
            report.attempt(stage, partial(refresh_stage, stage))
    if report.errors:
        report.save(store, max(run_log.by_date(), default=None))


def _deduplicate_announcements(announcements: DataFrame) -> DataFrame:
    """Return the latest row per file. A later re-arrival sets ``fingerprint`` to its time, so its runs are reprocessed."""
    latest = F.max(F.struct("arrived_at", "readable", "file_name", "absent_columns"))
    files_df = announcements.groupBy("file_id").agg(
        latest.alias("last"), F.min("arrived_at").alias("first_arrived_at")
    )
    fingerprint = F.when(
        F.col("last.arrived_at") > F.col("first_arrived_at"),
        F.unix_micros("last.arrived_at"),
    )
    return files_df.select("file_id", "last.*", fingerprint.alias("fingerprint"))


def load_arriving_workbooks(
    tree: WorkbookTree, store: Store, header_names: Mapping[str, str] | None = None
) -> DataStreamWriter:
    """Load each new workbook in the tree into the typed snapshot table exactly once, and log its outcome.

    The stream processes each path only once. To load a failed download repaired in place, run the batch job on the store.
    """
    stream_name = "workbook_inbox"

    def process_batch(batch_df: DataFrame) -> None:
        ingest_workbooks(
            tree.completed(batch_df, get_micro_batch_files(store, stream_name)),
            store,
            header_names,
        )

    return build_idempotent_writer(tree.watch(), store, stream_name, process_batch)
