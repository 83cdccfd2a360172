"""Command-line interface with one subcommand per job."""

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from snapledger.model import CHANGE_TYPES, NOTICE_ROWS
from snapledger.plans import (
    backfill,
    dashboard,
    divisions,
    ingest,
    legacy,
    onboarding,
    snapshots,
    trends,
    upkeep,
)
from snapledger.plans.column_types import (
    infer_column_types,
    extract_data_cells,
    find_type_mismatches,
)
from snapledger.plans.digest import DIGEST
from snapledger.plans.listings import RECORD_COLUMNS, SavedViews
from snapledger.plans.monitor import MonitoringRun
from snapledger.plans.office_report import build_office_pages
from snapledger.plans.pages import AbsentColumns
from snapledger.plans.reconciliation import BALANCE, period, reconcile
from snapledger.plans.record_chunks import RECORDS_PER_CHUNK, publish_chunks
from snapledger.plans.replay import REPLAY_ISSUES, verify_ledger
from snapledger.plans.revisions import RevisionLog
from snapledger.plans.take_over import OFFICE_RUNS, RowLimits, take_over
from snapledger.plans.tallies import (
    StoredTallies,
    publish_front_page,
    absent_columns_from_tallies,
)
from snapledger.plans.workbook_layouts import header_drift, sheet_inventory
from snapledger.queries.directory import all_queries
from snapledger.session import build_session
from snapledger.sources import schemas
from snapledger.sources.archive import BLOCKED, MAX_GROWTH_RATIO, NO_ROW_LIMIT, Archive
from snapledger.sources.compaction import (
    SUPERSEDED_FILES,
    TARGET_FILE_BYTES,
    compact_store,
)
from snapledger.sources.downloads import with_stored_downloads
from snapledger.sources.ledger import (
    ORIGIN_BATCH,
    Ledger,
    to_ledger_entries,
    write_ledger_export,
)
from snapledger.sources.run_log import RunLog
from snapledger.sources.sheets import read_sheet_cells
from snapledger.sources.store import Store
from snapledger.sources.tables import Tables
from snapledger.sources.workbook_tree import WorkbookTree, read_workbook
from snapledger.streaming import arrivals, changes
from snapledger.streaming.inbox import Inbox, process_available, keep_running


def _read_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _row_limit(text: str) -> int | None:
    return None if text == "own" else int(text)


_OPTIONS = {
    "name": {"help": "name of the query", "choices": all_queries(), "metavar": "NAME"},
    "--data": {"help": "folder of the input tables", "required": True},
    "--store": {
        "help": "output folder, which also holds the state of earlier runs",
        "required": True,
    },
    "--date": {
        "help": "date of the run, YYYY-MM-DD",
        "type": dt.date.fromisoformat,
        "required": True,
    },
    "--since": {
        "help": "first day of the period (default: the last but one snapshot)",
        "type": dt.date.fromisoformat,
    },
    "--until": {
        "help": "last day of the period (default: the last snapshot)",
        "type": dt.date.fromisoformat,
    },
    "--office": {
        "help": "the folder to work on, if the tables were imported from those of several offices"
    },
    "--row-limit": {
        "help": "take a download with more clean rows for unfiltered, and block its runs; 'own' holds each office to "
        f"{float(MAX_GROWTH_RATIO)} times its first readable download (default: no limit)",
        "type": _row_limit,
        "default": NO_ROW_LIMIT,
        "metavar": "ROWS|own",
    },
    "--office-limits": {
        "help": "JSON file of other row limits, by folder",
        "type": _read_json,
        "default": {},
    },
    "--ledgers": {
        "help": "root of a folder tree of ledger workbooks",
        "required": True,
    },
    "--sort-by": {
        "help": "displayed column",
        "choices": RECORD_COLUMNS,
        "default": "obtained_on",
        "metavar": "NAME",
    },
    "--descending": {"help": "greatest first", "action": "store_true"},
    "--by-value": {
        "help": "compare numbers and dates by value, not as the text shown",
        "action": "store_true",
    },
    "--workbooks": {"help": "root of a folder tree of workbooks", "required": True},
    "--workbook": {"help": "path of one workbook", "required": True},
    "--download": {
        "help": "workbook that the portal has filtered already (default: the table portal_rows)"
    },
    "--headers": {
        "help": "JSON file that maps sheet headers to column names",
        "type": _read_json,
    },
    "--type": {
        "help": "change type of the ledger",
        "choices": CHANGE_TYPES,
        "required": True,
    },
    "--inbox": {
        "help": "folder into which the stream's rows are delivered as Parquet",
        "required": True,
    },
    "--every": {
        "help": "keep running and look for input this often, as in '1 minute' (default: drain and stop)"
    },
    "--dataset": {
        "help": "a data set of the store (default: all that have grown)",
        "action": "append",
        "default": [],
    },
    "--file-mb": {
        "help": "size of the files to aim for, in MiB",
        "type": int,
        "default": TARGET_FILE_BYTES >> 20,
    },
    "--sheet": {
        "help": "name of the sheet (default: %(default)s)",
        "default": ingest.PROGRAM_SHEET,
    },
    "--chunk-size": {
        "help": "records per file (default: %(default)s)",
        "type": int,
        "default": RECORDS_PER_CHUNK,
    },
    "--log-revisions": {
        "help": "record what each delivery does to the ledger",
        "action": "store_true",
    },
    "--reports": {
        "help": "keep the division report, the digest and the hand-off current",
        "action": "store_true",
    },
    "--front-page": {
        "help": "publish the front page and the charts with each delivery",
        "action": "store_true",
    },
    "--period": {
        "help": "unit of time (default: month)",
        "choices": trends.MONTHS_PER_PERIOD,
        "default": "month",
    },
    "--notice-rows": {
        "help": "rows at a sheet's end to skip (default: 2)",
        "type": int,
        "default": NOTICE_ROWS,
    },
    "--after": {
        "help": "the last revision that you have seen (default: none)",
        "type": int,
        "default": 0,
    },
    "--output": {
        "help": "new folder for the result as Parquet (default: show its first rows)"
    },
}


def _subcommand(*options: str) -> Callable:
    """Mark a method of :class:`Commands` as a subcommand with the given options."""

    def decorator(method: Callable) -> Callable:
        method.options = (
            (*options, "--office")
            if "--data" in options and "name" not in options
            else options
        )
        return method

    return decorator


class Commands:
    """Subcommand handlers. An integer return value is used as the exit code."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace):
        self._spark = spark
        self._args = args

    @cached_property
    def _tables(self) -> Tables:
        return Tables(self._spark, self._args.data, self._args.office)

    @cached_property
    def _store(self) -> Store:
        return Store(self._spark, self._args.store)

    @cached_property
    def _archive(self) -> Archive:
        return with_stored_downloads(
            self._tables.archive(self._args.row_limit, required=False), self._store
        )

    @cached_property
    def _ledger(self) -> Ledger:
        ledger = Ledger(self._store)
        ledger.inherit(self._tables.ledgers())
        return ledger

    @cached_property
    def _tree(self) -> WorkbookTree:
        return WorkbookTree(self._spark, self._args.workbooks)

    def _downloaded_workbook(self) -> DataFrame:
        return onboarding.workbook_to_download(
            read_workbook(self._spark, self._args.download), self._args.headers
        )

    def _entries_to_publish(self) -> DataFrame:
        return (
            self._ledger.read()
            if Ledger(self._store).exists()
            else self._tables.ledgers(required=True)
        )

    def _current_tallies(self) -> tuple[DataFrame, AbsentColumns]:
        stored = StoredTallies(self._ledger.store)
        stored.count_runs()
        return stored.read(), absent_columns_from_tallies(
            stored.read(), self._tables.absent_ledger_columns()
        )

    def _data_cells(self) -> DataFrame:
        return extract_data_cells(
            self._tree.read(),
            self._args.sheet,
            self._args.headers,
            self._args.notice_rows,
        )

    def _arriving_changes(self) -> DataFrame:
        return Inbox(self._spark, self._args.inbox, schemas.LEDGER_BATCHES).watch()

    def _show_or_write(self, df: DataFrame) -> None:
        if self._args.output:
            df.write.parquet(self._args.output)
        else:
            df.show()

    def _run_stream(self, writer: DataStreamWriter) -> None:
        if self._args.every:
            keep_running(writer, self._args.every)
        else:
            process_available(writer)

    @_subcommand(
        "--data", "--store", "--date", "--row-limit", "--download", "--headers"
    )
    def monitor(self) -> int:
        """Archive the latest download, record its changes, and write the reports, digest and CSV export."""
        run = MonitoringRun(
            self._tables, self._store, self._args.date, self._args.row_limit
        )
        if self._args.download:
            run = replace(run, read_download=self._downloaded_workbook, scope={})
        report = run.record_and_report()
        print(f"Outcome: {report.outcome}")
        return int(any(report.errors.values()) or report.outcome in BLOCKED)

    @_subcommand("--data", "--store", "--row-limit")
    def backfill(self) -> int:
        """Backfill missing or outdated ledger runs from the archive."""
        dates = backfill.backfill(
            self._archive, self._tables.lookup(), self._ledger.store
        )
        runs = RunLog(self._store).by_date()
        blocked = [
            runs[date]
            for date in dates
            if date in runs and runs[date].outcome in BLOCKED
        ]
        print(
            f"Runs made: {len(dates)}",
            *[f"Blocked: {run.run_date}, {run.outcome}" for run in blocked],
            sep="\n",
        )
        return int(bool(blocked))

    @_subcommand("--data", "--store", "--row-limit")
    def withdraw(self) -> None:
        """Exclude unreadable and oversized files, and recover the changes missed because of them."""
        recovered = backfill.exclude_invalid_files(
            self._archive, self._tables.lookup(), self._ledger.store
        )
        print(f"Entries recovered: {recovered.count()}")

    @_subcommand("--data", "--store", "--row-limit")
    def catalog(self) -> None:
        """Merge new snapshots into the cumulative programme catalog."""
        snapshots.merge_into_catalog(
            self._archive, self._archive.snapshots(), self._store
        )

    @_subcommand("--data", "--store", "--row-limit")
    def verify(self) -> int:
        """Replay the stored ledger on the first snapshot and record mismatches with later snapshots."""
        verify_ledger(self._archive, Ledger(self._store), self._store)
        issue_counts = dict(
            self._store.read(REPLAY_ISSUES).groupBy("issue").count().collect()
        )
        print(f"Disagreements: {issue_counts or 'none'}")
        return int(bool(issue_counts))

    @_subcommand("--data", "--store", "--row-limit", "--since", "--until")
    def reconcile(self) -> None:
        """Publish the rows and codes added, removed and retained between two dates, and show the reconciled totals."""
        reconcile(
            self._archive,
            period(self._archive, self._args.since, self._args.until),
            self._store,
        )
        self._store.read(BALANCE).show(vertical=True)

    @_subcommand("--data", "--store", "--row-limit")
    def legacy(self) -> None:
        """Run the legacy credit-based comparison on the two latest snapshots."""
        legacy.run_legacy_job(
            self._archive,
            self._tables.lookup(),
            self._tables.legacy_ledger(),
            self._store,
        )

    @_subcommand("--data", "--store")
    def migrate(self) -> None:
        """Merge the legacy ledger into the current ledger."""
        legacy_entries = legacy.read_version_ledger(
            self._store, self._tables.legacy_ledger()
        )
        legacy.migrate_legacy_ledger(legacy_entries, self._ledger).groupBy(
            "action"
        ).count().show()

    @_subcommand("--data", "--store")
    def merge_batches(self) -> None:
        """Upsert pending batches of change records into the ledger."""
        self._ledger.upsert(to_ledger_entries(self._tables.batches(), ORIGIN_BATCH))

    @_subcommand("--data", "--store", "--row-limit")
    def refresh_status(self) -> None:
        """Update each ledger entry's status from the latest snapshot."""
        upkeep.refresh_status(self._ledger.read(), self._archive, self._ledger)

    @_subcommand("--data", "--store")
    def reclassify(self) -> None:
        """Update each ledger entry's division from the current lookup table."""
        upkeep.reclassify(self._ledger.read(), self._tables.lookup(), self._ledger)

    @_subcommand("--data", "--store")
    def report(self) -> None:
        """Write the division chart data and the CSV export from the ledger."""
        divisions.write_division_report(self._ledger.read(), self._store)
        write_ledger_export(self._ledger.read(), self._store)

    @_subcommand("--data", "--store", "--date", "--row-limit")
    def dashboard(self) -> None:
        """Publish the data for the dashboard pages."""
        absent = self._tables.absent_ledger_columns()
        dashboard.publish_dashboard(
            self._archive,
            self._entries_to_publish(),
            self._store,
            self._args.date,
            absent,
        )

    @_subcommand("--data", "--store", "--row-limit")
    def front_page(self) -> None:
        """Publish the front page and charts, incrementally counting only new runs and files."""
        run_dates = publish_front_page(
            self._archive, self._ledger.store, self._tables.absent_ledger_columns()
        )
        print(f"Run dates counted: {len(run_dates)}")

    @_subcommand("--data", "--store", "--row-limit", "--output")
    def front_page_history(self) -> None:
        """List the front page metrics and rankings as of each date, alongside the previous date's values."""
        stored, (tallies, absent) = StoredTallies(self._store), self._current_tallies()
        stored.count_files(self._archive)
        self._show_or_write(trends.overview_history(tallies, stored.sizes(), absent))

    @_subcommand("--data", "--store", "--period")
    def export_trends(self) -> None:
        """Publish each ranking as time series for a stacked chart."""
        tallies, absent = self._current_tallies()
        trends.publish_trends(tallies, self._store, self._args.period, absent)

    @_subcommand("--data", "--store", "--chunk-size")
    def export_listings(self) -> None:
        """Publish listing records as ordered JSON chunks, with an index of their positions and dates."""
        absent = self._tables.absent_ledger_columns()
        publish_chunks(
            self._entries_to_publish(), self._store, self._args.chunk_size, absent
        )

    @_subcommand("--store", "--after", "--output")
    def revisions(self) -> None:
        """Record a ledger revision and list the entries inserted, updated or deleted since a given revision."""
        revision_log = RevisionLog(self._store)
        print(f"Revision: {revision_log.record()}")
        self._show_or_write(revision_log.since(self._args.after))

    @_subcommand(
        "--data", "--store", "--sort-by", "--descending", "--by-value", "--output"
    )
    def listing(self) -> None:
        """List each saved view of the stored ledger, including entries written by runs, sorted by one column."""
        sort_args = self._args.sort_by, self._args.descending, not self._args.by_value
        listing_df = SavedViews(self._tables.views()).sorted_listing(
            self._ledger.read(), RECORD_COLUMNS, *sort_args
        )
        self._show_or_write(listing_df)

    @_subcommand("--workbooks", "--sheet", "--output")
    def cells(self) -> None:
        """List every cell in the selected sheet of each workbook as text, with its row, column and header."""
        self._show_or_write(read_sheet_cells(self._tree.read(), self._args.sheet))

    @_subcommand("--workbooks", "--headers", "--output")
    def sheets(self) -> None:
        """List every sheet of each workbook in a directory tree, with its size and content type."""
        self._show_or_write(sheet_inventory(self._tree.read(), self._args.headers))

    @_subcommand("--workbooks", "--sheet", "--headers", "--output")
    def header_drift(self) -> None:
        """List the columns added, removed or reordered between consecutive download dates in each folder."""
        self._show_or_write(
            header_drift(self._tree.read(), self._args.sheet, self._args.headers)
        )

    @_subcommand("--workbooks", "--sheet", "--headers", "--notice-rows", "--output")
    def column_types(self) -> None:
        """List the inferred column types for the selected sheet of each workbook, with cell counts by type."""
        self._show_or_write(infer_column_types(self._data_cells()))

    @_subcommand("--workbooks", "--sheet", "--headers", "--notice-rows", "--output")
    def stray_cells(self) -> None:
        """List errors, unevaluated formulas and other cells that do not match their column's type, by cell address."""
        self._show_or_write(find_type_mismatches(self._data_cells()))

    @_subcommand("--workbooks", "--store", "--headers")
    def ingest(self) -> None:
        """Load a directory tree of workbooks into a typed snapshot table, quarantining invalid files."""
        ingest.ingest_workbooks(self._tree.read(), self._store, self._args.headers)
        self._store.read(ingest.LOAD_LOG).groupBy("outcome").count().show()

    @_subcommand("--workbooks", "--data", "--store", "--headers")
    def compare_workbooks(self) -> None:
        """Compare the two latest workbooks in each folder."""
        ingest.compare_workbooks(
            self._tree.read(), self._tables.lookup(), self._store, self._args.headers
        )
        self._store.read(DIGEST).orderBy("change_type", "position").show()

    @_subcommand("--workbooks", "--data", "--headers")
    def import_archive(self) -> None:
        """Sync the archive tables with folders of downloaded workbooks."""
        onboarding.import_archive(self._tree.read(), self._tables, self._args.headers)

    @_subcommand("--workbook", "--data", "--headers")
    def import_lookup(self) -> None:
        """Create the lookup table from a workbook."""
        onboarding.import_lookup(
            read_workbook(self._spark, self._args.workbook),
            self._tables,
            self._args.headers,
        )

    @_subcommand("--workbook", "--type", "--data", "--headers")
    def import_ledger(self) -> None:
        """Import the existing ledger for one change type from a workbook."""
        workbook = read_workbook(self._spark, self._args.workbook)
        onboarding.import_ledger(
            workbook, self._args.type, self._tables, self._args.headers
        )

    @_subcommand("--workbooks", "--data", "--headers")
    def import_ledgers(self) -> None:
        """Sync the imported ledgers with each folder's three ledger workbooks."""
        onboarding.import_ledgers(self._tree.read(), self._tables, self._args.headers)
        self._tables.of_all_offices(onboarding.LEDGER_FORMAT.log_table).groupBy(
            "outcome"
        ).count().show()

    @_subcommand("--workbooks", "--data", "--headers")
    def import_legacy(self) -> None:
        """Sync the legacy ledger table with each folder's legacy workbooks."""
        onboarding.import_legacy_ledger(
            self._tree.read(), self._tables, self._args.headers
        )
        self._tables.of_all_offices(onboarding.LEGACY_FORMAT.log_table).groupBy(
            "outcome"
        ).count().show()

    @_subcommand("--data", "--output")
    def office_report(self) -> None:
        """Report on each office's imported ledgers, using the columns available."""
        pages = build_office_pages(
            onboarding.read_imported_entries(self._tables),
            onboarding.read_imported_files(self._tables),
        )
        self._show_or_write(
            pages
            if self._args.office is None
            else pages.filter(pages["folder"] == self._args.office)
        )

    @_subcommand(
        "--workbooks",
        "--ledgers",
        "--data",
        "--store",
        "--headers",
        "--row-limit",
        "--office-limits",
    )
    def take_over(self) -> int:
        """Import each office's ledger workbooks and process its later downloads, or sync changed files."""
        workbook_dfs = [
            tree.read()
            for tree in (self._tree, WorkbookTree(self._spark, self._args.ledgers))
        ]
        if self._args.office is not None:
            workbook_dfs = [
                df.filter(df["folder"] == self._args.office) for df in workbook_dfs
            ]
        limits = RowLimits(self._args.row_limit, self._args.office_limits)
        take_over(
            *workbook_dfs,
            self._tables.lookup(),
            self._store,
            self._args.headers,
            limits,
        )
        outcome_counts = dict(
            self._store.read(OFFICE_RUNS).groupBy("outcome").count().collect()
        )
        print(f"Runs by outcome: {outcome_counts}")
        return int(any(outcome in BLOCKED for outcome in outcome_counts))

    @_subcommand(
        "--inbox",
        "--data",
        "--store",
        "--row-limit",
        "--log-revisions",
        "--reports",
        "--front-page",
        "--every",
    )
    def stream_monitor(self) -> None:
        """Update the ledger from a stream of archive file notifications."""
        file_events = Inbox(
            self._spark, self._args.inbox, schemas.ARCHIVE_FILES
        ).watch()
        options = {
            name: getattr(self._args, name)
            for name in ("row_limit", "log_revisions", "reports", "front_page")
        }
        self._run_stream(
            arrivals.monitor_announcements(
                file_events, self._tables, self._ledger.store, **options
            )
        )

    @_subcommand("--workbooks", "--store", "--headers", "--every")
    def stream_workbooks(self) -> None:
        """Ingest workbooks as they arrive in a directory tree."""
        self._run_stream(
            arrivals.load_arriving_workbooks(
                self._tree, self._store, self._args.headers
            )
        )

    @_subcommand("--inbox", "--data", "--store", "--every")
    def stream_upsert(self) -> None:
        """Upsert incoming change records into the ledger."""
        self._run_stream(changes.upsert_changes(self._arriving_changes(), self._ledger))

    @_subcommand("--inbox", "--store", "--every")
    def stream_counts(self) -> None:
        """Maintain counts of incoming change records by month and division."""
        self._run_stream(
            changes.count_changes_monthly(self._arriving_changes(), self._store)
        )

    @_subcommand("--inbox", "--store", "--every")
    def stream_status(self) -> None:
        """Track each programme's latest status from incoming change records."""
        self._run_stream(
            changes.track_program_status(self._arriving_changes(), self._store)
        )

    @_subcommand("--inbox", "--data", "--store", "--every")
    def stream_alerts(self) -> None:
        """Emit alerts for incoming change records that match a saved view's filters."""
        views = SavedViews(self._tables.views())
        self._run_stream(
            changes.emit_alerts(self._arriving_changes(), views, self._store)
        )

    @_subcommand("name", "--data", "--output")
    def query(self) -> None:
        """Run a predefined query."""
        self._show_or_write(
            all_queries()[self._args.name](self._spark, self._args.data)
        )

    @_subcommand("--store", "--dataset", "--file-mb")
    def compact(self) -> None:
        """Compact small files in append-only datasets and record the superseded files."""
        for result in compact_store(
            self._store, self._args.dataset, self._args.file_mb << 20
        ):
            print(
                f"{result.dataset}: {result.files_before} files before, {result.files_after} after"
            )
        print(
            "Superseded files are listed in",
            *self._store.locations()[SUPERSEDED_FILES.name],
        )

    @_subcommand("--store")
    def folders(self) -> None:
        """Print the store's dataset locations and unused folders as JSON."""
        print(
            json.dumps(
                {
                    "datasets": self._store.locations(),
                    "unused": self._store.unused_folders(),
                },
                indent=2,
            )
        )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for all subcommands."""
    parser = argparse.ArgumentParser(
        prog="snapledger", description="Monitor changes between registry snapshots."
    )
    subcommands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, method in vars(Commands).items():
        if hasattr(method, "options"):
            summary = inspect.getdoc(method)
            subcommand = subcommands.add_parser(
                name.replace("_", "-"), help=summary, description=summary
            )
            subcommand.set_defaults(command=method)
            for option in method.options:
                subcommand.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Parse the arguments, run the selected subcommand and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("snapledger").setLevel(logging.INFO)
    return (
        args.command(Commands(SparkSession.getActiveSession() or build_session(), args))
        or 0
    )
