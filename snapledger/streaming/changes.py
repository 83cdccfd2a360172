"""Streaming jobs for change rows, which may be duplicated, corrected by later batches, or weeks late.

These jobs use no watermark because late rows must never be dropped, and none depends on arrival order.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from snapledger.functions.changes import status_flag
from snapledger.functions.text import fill_null
from snapledger.model import UNCLASSIFIED
from snapledger.operators.ranking import keep_last
from snapledger.plans.listings import SavedViews
from snapledger.session import run_concurrently, pin
from snapledger.sources.ledger import ORIGIN_BATCH, Ledger, to_ledger_entries
from snapledger.sources.schemas import DATE, LONG, TEXT, build_schema
from snapledger.sources.store import Dataset, Store
from snapledger.streaming.inbox import build_idempotent_writer

MONTHLY_COUNTS = Dataset(
    "monthly_counts",
    build_schema(run_month=DATE, change_type=TEXT, division=TEXT, n=LONG),
)
_COUNTED_CHANGES = Dataset(
    "counted_changes",
    build_schema(
        change_type=TEXT,
        program_id=LONG,
        run_date=DATE,
        batch_seq=LONG,
        row_pos=LONG,
        division=TEXT,
        run_month=DATE,
    ),
    partition_by=("run_month",),
)
STATUS_UPDATES = Dataset(
    "status_updates",
    build_schema(
        program_id=LONG,
        status=TEXT,
        last_change_type=TEXT,
        division=TEXT,
        first_run_date=DATE,
        last_run_date=DATE,
        n_changes=LONG,
        delivery=LONG,
    ),
)
# Status updates are compacted to the latest state per programme after this many micro-batches.
BATCHES_PER_COMPACTION = 16
ALERTS = Dataset(
    "alerts",
    build_schema(view_id=LONG, program_id=LONG, run_date=DATE, change_type=TEXT),
)


def _to_valid_entries(changes: DataFrame) -> DataFrame:
    return to_ledger_entries(changes, ORIGIN_BATCH).dropna(
        subset=["program_id", "run_date"]
    )


def upsert_changes(changes: DataFrame, ledger: Ledger) -> DataStreamWriter:
    """Upsert each micro-batch into the ledger. A late row from an older batch never overwrites a newer one."""
    return build_idempotent_writer(
        changes,
        ledger.store,
        "upsert",
        lambda df: ledger.upsert(to_ledger_entries(df, ORIGIN_BATCH)),
    )


def count_changes_monthly(changes: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain change counts by month, change type and division.

    A correction can move a change to another division, so the latest row for each change is kept in a narrow
    table partitioned by month. Only the months affected by a micro-batch are recomputed.
    """

    def process_batch(batch_df: DataFrame) -> None:
        months = [
            row.run_month for row in batch_df.select("run_month").distinct().collect()
        ]
        candidates_df = store.read(_COUNTED_CHANGES, months).unionByName(batch_df)
        latest_df = pin(
            keep_last(
                candidates_df,
                ["program_id", "run_date", "change_type"],
                ["batch_seq", "row_pos"],
            )
        )
        new_counts_df = latest_df.groupBy("run_month", "change_type", "division").agg(
            F.count("*").alias("n")
        )
        counts_df = (
            store.read(MONTHLY_COUNTS)
            .filter(~F.col("run_month").isin(months))
            .unionByName(new_counts_df)
        )
        run_concurrently(
            store.spark,
            lambda: store.replace_partitions(
                _COUNTED_CHANGES, latest_df.hint("rebalance", "run_month"), months
            ),
            lambda: store.replace(MONTHLY_COUNTS, counts_df),
        )

    group_columns = {
        "run_month": F.trunc("run_date", "month"),
        "division": fill_null("division", UNCLASSIFIED),
    }
    projected_df = (
        _to_valid_entries(changes)
        .withColumns(group_columns)
        .select(*_COUNTED_CHANGES.schema.names)
    )
    return build_idempotent_writer(
        projected_df, store, MONTHLY_COUNTS.name, process_batch
    )


def track_program_status(
    changes: DataFrame, store: Store, fold_every: int = BATCHES_PER_COMPACTION
) -> DataStreamWriter:
    """Track each programme's latest status in streaming state, and publish the states updated by each micro-batch.

    A programme's state holds its distinct changes, at most one per run and change type. Compaction ensures that
    readers merge updates from at most ``fold_every`` micro-batches, however long the stream has run.
    """
    latest = F.max_by(
        F.struct("change_type", "division"),
        F.struct("run_date", "batch_seq", "row_pos"),
    )
    states_df = (
        _to_valid_entries(changes)
        .groupBy("program_id")
        .agg(
            status_flag(latest["change_type"]).alias("status"),
            latest["change_type"].alias("last_change_type"),
            latest["division"].alias("division"),
            F.min("run_date").alias("first_run_date"),
            F.max("run_date").alias("last_run_date"),
            F.size(F.collect_set(F.struct("change_type", "run_date")))
            .cast("bigint")
            .alias("n_changes"),
        )
    )

    def process_batch(batch_df: DataFrame) -> None:
        batch_id = store.progress(STATUS_UPDATES.name)
        store.append(
            STATUS_UPDATES,
            batch_df.withColumn("delivery", F.lit(batch_id).cast("bigint")),
        )
        if (batch_id + 1) % fold_every == 0:
            store.replace(STATUS_UPDATES, _get_latest_states(store))

    return build_idempotent_writer(
        states_df, store, STATUS_UPDATES.name, process_batch
    ).outputMode("update")


def get_program_statuses(store: Store) -> DataFrame:
    """Return the latest published state of each programme."""
    return _get_latest_states(store).drop("delivery")


def _get_latest_states(store: Store) -> DataFrame:
    return keep_last(store.read(STATUS_UPDATES), ["program_id"], ["delivery"])


def emit_alerts(
    changes: DataFrame, views: SavedViews, store: Store
) -> DataStreamWriter:
    """Append an alert the first time a change matches a saved view's filters. Alerts are never repeated or retracted.

    An alert is new if all its matches so far arrived in the same micro-batch. Unlike ``dropDuplicates``, this
    aggregation combines duplicate changes before the shuffle.
    """
    matches_df = views.shown(_to_valid_entries(changes)).withColumn(
        "batch_time", F.current_timestamp()
    )
    alerts_df = matches_df.groupBy(*ALERTS.schema.names).agg(
        F.expr("min(batch_time) = max(batch_time) AS is_new")
    )

    def process_batch(batch_df: DataFrame) -> None:
        store.append(ALERTS, batch_df.filter("is_new").drop("is_new"))

    return build_idempotent_writer(
        alerts_df, store, ALERTS.name, process_batch
    ).outputMode("update")
