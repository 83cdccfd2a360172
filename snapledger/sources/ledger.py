"""The change ledger: a single table of entries, partitioned by run date and change type.

Programme attributes are stored as strings to preserve manually entered values in ledgers imported from other tools.
``program_id`` and ``run_date`` are parsed from those strings once, and are null if parsing fails.
"""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapledger.functions.changes import format_value, status_flag
from snapledger.functions.dates import format_date, parse_date_multi
from snapledger.functions.numbers import lenient_integer, money
from snapledger.model import ATTRIBUTE_COLUMNS, CHANGE_TYPES, PROGRAM_TYPES
from snapledger.operators.columns import union_by_name
from snapledger.operators.diff import DiffCounts, change_type_counts
from snapledger.operators.membership import key_presence
from snapledger.operators.ranking import keep_last
from snapledger.session import run_concurrently
from snapledger.sources import schemas
from snapledger.sources.store import Dataset, Store

# Entry origins: an imported ledger, the legacy job, a monitoring run or a correction batch.
ORIGIN_LEDGER = "ledger"
ORIGIN_LEGACY = "legacy"
ORIGIN_RUN = "run"
ORIGIN_BATCH = "batch"

EXPORT_DATASETS = {
    name: Dataset(f"hand_off_{name}", schema, format="csv", publication="hand_off")
    for name, schema in schemas.LEDGER_FILES.items()
}

_STORED_AS_TEXT = [
    name
    for name in ATTRIBUTE_COLUMNS
    if schemas.LEDGER_COLUMN_TYPES[name] != PROGRAM_TYPES[name]
]


def to_ledger_entries(df: DataFrame, origin: str) -> DataFrame:
    """Add ``origin``, ``program_id``, ``run_date`` and, if missing, ``batch_seq`` to raw ledger rows."""
    key_columns = {
        "origin": F.lit(origin),
        "program_id": lenient_integer("program_code"),
        "run_date": parse_date_multi("obtained_on"),
    }
    if "batch_seq" not in df.columns:
        key_columns["batch_seq"] = F.lit(0).cast("bigint")
    return df.withColumns(key_columns)


def run_entries(changes: DataFrame) -> DataFrame:
    """Convert the typed, dated change rows produced by runs to ledger entries."""
    input_columns = set(changes.columns)
    text_columns = {
        column: format_value(column, PROGRAM_TYPES[name])
        for name in _STORED_AS_TEXT
        for column in (name, f"{name}_prev", f"{name}_new")
        if column in input_columns
    }
    return changes.withColumns(
        {
            **text_columns,
            "program_code": F.col("program_id").cast("string"),
            "obtained_on": format_date("run_date", day_first=True),
            "status": status_flag("change_type"),
            "origin": F.lit(ORIGIN_RUN),
            "batch_seq": F.lit(0).cast("bigint"),
        }
    )


def cast_entries(entries: DataFrame, credits_type: str = "int") -> DataFrame:
    """Parse the credits, tuition and registration date columns. Invalid or out-of-range values become null."""
    parsers = {
        "credits": lambda column: lenient_integer(column).try_cast(credits_type),
        "tuition": money,
        "registered_on": parse_date_multi,
    }
    return entries.withColumns(
        {
            column: parse(column)
            for name, parse in parsers.items()
            for column in (name, f"{name}_prev")
        }
    )


def deduplicate_entries(entries: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Deduplicate entries by change type, programme and run date, regardless of arrival order.

    Run and batch entries take precedence over imported ones; ties go to the latest batch, then the latest row. An
    entry with a null programme or date is deduplicated only against redeliveries of the same row.
    """
    has_null_key = F.isnull("program_id") | F.isnull("run_date")
    fallback_key = F.when(has_null_key, F.struct("origin", "batch_seq", "row_pos"))
    precedence = [
        F.col("origin").isin(ORIGIN_RUN, ORIGIN_BATCH),
        "batch_seq",
        "row_pos",
        "origin",
    ]
    return keep_last(
        entries,
        ["program_id", "run_date", "change_type", *scope, fallback_key],
        precedence,
    )


def diff_ledgers(before: DataFrame, after: DataFrame) -> DataFrame:
    """Label each distinct entry of two ledger versions with an ``action``: ``kept``, ``deleted`` or ``inserted``."""
    combined = after.withColumn("is_current", F.lit(True)).unionByName(
        before.withColumn("is_current", F.lit(False))
    )
    return key_presence(combined, before.columns).selectExpr(
        *before.columns,
        "CASE WHEN n_current = 0 THEN 'deleted' WHEN n_previous = 0 THEN 'inserted' ELSE 'kept' END AS action",
    )


class Ledger:
    """The ledger table in a store. ``scope`` names extra string key columns that separate independent catalogues."""

    def __init__(self, store: Store, scope: Sequence[str] = ()):
        self.store = store
        self._scope = scope
        schema = StructType(
            [
                *schemas.STORED_LEDGER,
                *schemas.build_schema(dict.fromkeys(scope, schemas.TEXT)),
            ]
        )
        self.dataset = Dataset("ledger", schema, ("run_date", "change_type"))

    def read(self, run_dates: Sequence[dt.date | None] | None = None) -> DataFrame:
        """Read entries, optionally filtered by run date. The result is empty if the ledger does not exist."""
        # change_type is never null, but empty strings in partition columns are read back as null.
        return self.store.read(self.dataset, run_dates).fillna({"change_type": ""})

    def exists(self) -> bool:
        """Return whether the ledger has been written."""
        return self.store.has(self.dataset)

    @staticmethod
    def of_runs(entries: DataFrame) -> DataFrame:
        """Filter to the entries produced by snapshot comparison runs."""
        return entries.filter(F.col("origin") == ORIGIN_RUN)

    def run_counts(self, run_dates: Sequence[dt.date]) -> dict[dt.date, DiffCounts]:
        """Count the snapshot rows represented by stored run entries, per date. Dates without entries are omitted."""
        totals = (
            self.of_runs(self.read(run_dates))
            .groupBy("run_date")
            .agg(*change_type_counts(F.col("copies")))
        )
        return {date: DiffCounts(*counts) for date, *counts in totals.collect()}

    def replace(self, entries: DataFrame) -> None:
        """Overwrite the entire ledger with ``entries``, without deduplicating."""
        self.store.replace(self.dataset, self._laid_out(entries))

    def append(self, entries: DataFrame) -> None:
        """Append entries without modifying existing ones."""
        self.store.append(self.dataset, self._laid_out(entries))

    def inherit(self, entries: DataFrame) -> None:
        """Upsert entries from imported ledgers, unless the import has already run."""
        if self.store.progress("inherit") < 0:
            with self.store.transaction():
                self.upsert(entries)
                self.store.record_progress("inherit", 0)

    def upsert(self, entries: DataFrame) -> None:
        """Upsert entries using :func:`deduplicate_entries`, rewriting only the affected run date partitions."""
        if not self.exists():
            self.replace(deduplicate_entries(entries, self._scope))
        elif run_dates := [
            row.run_date for row in entries.select("run_date").distinct().collect()
        ]:
            self._merge(self.read(run_dates), entries, run_dates)

    def replace_runs(self, entries: DataFrame, run_dates: Sequence[dt.date]) -> None:
        """Replace the stored run entries for ``run_dates`` with the results of a rerun.

        A run has one entry per programme, so a merge is needed only if these dates have entries from other origins.
        """
        if not self.exists():
            self.replace(entries)
        elif (
            non_run_entries := self.read(run_dates).filter(
                F.col("origin") != ORIGIN_RUN
            )
        ).isEmpty():
            self.store.replace_partitions(
                self.dataset, self._laid_out(entries), run_dates
            )
        else:
            self._merge(non_run_entries, entries, run_dates)

    def exchange(self, stale: DataFrame, condition: Column, entries: DataFrame) -> None:
        """Delete rows matching ``stale`` on ``condition`` and upsert ``entries``, rewriting only affected run dates."""
        if not self.exists():
            self.upsert(entries)
            return
        affected = (
            self.read()
            .join(stale, condition, "left_semi")
            .select("run_date")
            .union(entries.select("run_date"))
        )
        if run_dates := [row.run_date for row in affected.distinct().collect()]:
            self._merge(
                self.read(run_dates).join(stale, condition, "left_anti"),
                entries,
                run_dates,
            )

    def _merge(
        self,
        existing: DataFrame,
        entries: DataFrame,
        run_dates: Sequence[dt.date | None],
    ) -> None:
        merged = deduplicate_entries(union_by_name(existing, entries), self._scope)
        self.store.replace_partitions(self.dataset, self._laid_out(merged), run_dates)

    def _laid_out(self, entries: DataFrame) -> DataFrame:
        # Rebalancing produces few files per partition while still splitting very large runs across tasks.
        return entries.hint("rebalance", *self.dataset.partition_by)


def write_ledger_export(entries: DataFrame, store: Store) -> None:
    """Export each change type's entries as CSV using its own schema, replacing the previous export."""

    def make_writer(change_type: str):
        dataset = EXPORT_DATASETS[change_type]
        export_df = entries.filter(F.col("change_type") == change_type).to(
            dataset.schema
        )
        return lambda: store.replace(dataset, export_df)

    with store.transaction():
        run_concurrently(store.spark, *map(make_writer, CHANGE_TYPES))


def read_ledger_export(store: Store) -> DataFrame:
    """Read ledger entries from the latest CSV export."""
    ledgers = [
        store.read(dataset).withColumn("change_type", F.lit(name))
        for name, dataset in EXPORT_DATASETS.items()
    ]
    return to_ledger_entries(union_by_name(*ledgers), ORIGIN_LEDGER)
