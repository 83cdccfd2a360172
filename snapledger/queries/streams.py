"""Queries that run the streaming jobs by replaying a table in arrival order.

After each batch, the stream processes all available data and stops, so later batches resume from the checkpoint.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from snapledger.plans.ingest import LOAD_LOG, WORKBOOK_ROWS
from snapledger.plans.listings import SavedViews
from snapledger.plans.revisions import RevisionLog
from snapledger.plans.tallies import OVERVIEW
from snapledger.queries.ledger import MERGED_COLUMNS
from snapledger.session import new_work_dir
from snapledger.sources.ledger import Ledger
from snapledger.sources.store import Store
from snapledger.sources.tables import Tables
from snapledger.sources.workbook_tree import WorkbookTree
from snapledger.streaming import arrivals, changes
from snapledger.streaming.inbox import Inbox, process_available, split_into_batches

_RUN_ENTRY_COLUMNS = (
    "run_date",
    "program_id",
    "previous_date",
    "change_type",
    "row_pos",
    "division",
    "status",
    "change_summary",
)


def _replay_stream(
    df: DataFrame,
    time_column: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
) -> None:
    inbox = Inbox(df.sparkSession, new_work_dir(df.sparkSession, "inbox"), df.schema)
    writer = build_writer(inbox.watch())
    for batch in split_into_batches(df, time_column):
        inbox.deliver(batch)
        process_available(writer)


def _run_monitor_stream(
    spark: SparkSession, data_dir: str, **extra_options: bool
) -> Store:
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "monitor-stream")
    archive = tables.archive()
    options = {"row_limit": archive.row_limit, **extra_options}
    _replay_stream(
        archive.files,
        "arrived_at",
        partial(arrivals.monitor_announcements, tables=tables, store=store, **options),
    )
    return store


def monitor_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the ledger from a stream of archive file notifications and return it."""
    return (
        Ledger(_run_monitor_stream(spark, data_dir)).read().select(*_RUN_ENTRY_COLUMNS)
    )


def ledger_revisions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay archive file notifications in three batches and return each batch's inserts, updates and deletes."""
    return (
        RevisionLog(_run_monitor_stream(spark, data_dir, log_revisions=True))
        .read()
        .select("revision", "action", *_RUN_ENTRY_COLUMNS)
    )


def overview_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the overview page from stored counts as archive file notifications arrive, and return it."""
    return _run_monitor_stream(spark, data_dir, front_page=True).read(OVERVIEW)


def workbook_inbox_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest workbooks as they arrive in a directory tree and return each one's outcome, row and programme counts."""
    tree = WorkbookTree(spark, new_work_dir(spark, "workbooks"))
    store = Store.scratch(spark, "workbook-stream")
    writer = arrivals.load_arriving_workbooks(tree, store)
    for batch in split_into_batches(Tables(spark, data_dir).workbooks(), "arrived_at"):
        tree.unpack(batch)
        process_available(writer)
    counts = (
        store.read(WORKBOOK_ROWS)
        .groupBy("workbook_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("program_id").alias("n_programs"),
        )
    )
    outcomes = store.read(LOAD_LOG).select("workbook_id", "outcome", "snapshot_date")
    return outcomes.join(counts, "workbook_id", "left").fillna(0)


def ledger_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of change rows into the existing ledger and return it."""
    tables = Tables(spark, data_dir)
    ledger = Ledger(Store.scratch(spark, "ledger-stream"))
    ledger.inherit(tables.ledgers())
    _replay_stream(
        tables.batches(), "sent_at", lambda df: changes.upsert_changes(df, ledger)
    )
    return ledger.read().select(*MERGED_COLUMNS)


def change_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate a stream of change rows into monthly counts per division and return them."""
    store = Store.scratch(spark, "counts-stream")
    _replay_stream(
        Tables(spark, data_dir).batches(),
        "sent_at",
        lambda df: changes.count_changes_monthly(df, store),
    )
    return store.read(changes.MONTHLY_COUNTS)


def program_status_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each programme's latest status from out-of-order change rows and return the final states."""
    store = Store.scratch(spark, "status-stream")
    _replay_stream(
        Tables(spark, data_dir).batches(),
        "sent_at",
        lambda df: changes.track_program_status(df, store),
    )
    return changes.get_program_statuses(store)


def view_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert for each incoming change that matches a saved view and return all alerts."""
    tables = Tables(spark, data_dir)
    store = Store.scratch(spark, "alert-stream")
    views = SavedViews(tables.views())
    _replay_stream(
        tables.batches(), "sent_at", lambda df: changes.emit_alerts(df, views, store)
    )
    return store.read(changes.ALERTS)
