"""Inbox folders used as streaming sources, and helpers for running streams against a store.

Each streaming job returns a configured writer. :func:`process_available` processes pending input and stops, which suits
a scheduled job; :func:`keep_running` runs indefinitely. Both resume from the checkpoint in the job's store.
"""

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from snapledger.session import batched_listing
from snapledger.sources.compaction import APPENDS_PER_COMPACTION, compact_when_due
from snapledger.sources.files import Folder, uri_to_path
from snapledger.sources.store import Store


class Inbox:
    """A landing folder for Parquet files with a declared schema."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self._spark = spark
        self._path = path
        self._schema = schema
        Folder(spark, path).create()

    def deliver(self, df: DataFrame) -> None:
        """Append rows to the inbox."""
        df.to(self._schema).write.mode("append").parquet(self._path)

    def watch(self) -> DataFrame:
        """Return a stream of the inbox's rows. Files are never skipped because of their age."""
        return (
            self._spark.readStream.schema(self._schema)
            .option("maxFileAge", "36500d")
            .parquet(self._path)
        )


def build_idempotent_writer(
    stream_df: DataFrame,
    store: Store,
    stream_name: str,
    process_batch: Callable[[DataFrame], None],
    compact_every: int = APPENDS_PER_COMPACTION,
    after_commit: Callable[[], None] | None = None,
) -> DataStreamWriter:
    """Build a writer that runs ``process_batch`` per micro-batch and commits its writes atomically with the batch id.

    After a failure Spark replays the last batch, which is either applied in full or skipped if already committed.
    Offsets and state are checkpointed in the store alongside the data. Appended data is compacted every
    ``compact_every`` batches, so the number of folders a batch must open stays bounded.
    ``after_commit`` is called after each batch is committed, and again if that batch is replayed.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.progress(stream_name):
            # Stateful operators commit their state only if the batch is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with store.transaction():
                store.record_progress(stream_name, batch_id)
                process_batch(batch_df)
            compact_when_due(store, compact_every)
        if after_commit:
            after_commit()

    return stream_df.writeStream.option(
        "checkpointLocation", _checkpoint_path(store, stream_name)
    ).foreachBatch(handle_batch)


def get_micro_batch_files(store: Store, stream_name: str) -> DataFrame:
    """Return the ``path`` and ``modificationTime`` of each file in a file stream's current micro-batch.

    Reads the stream's checkpoint to avoid listing the watched folder a second time.
    """
    batch_id = store.progress(stream_name)
    reader = store.spark.read.schema("path string, timestamp bigint, batchId bigint")
    source_log_df = reader.json(
        f"{_checkpoint_path(store, stream_name)}/sources/0/{{{batch_id},{batch_id}.compact}}"
    )
    return source_log_df.filter(F.col("batchId") == batch_id).select(
        uri_to_path("path").alias("path"),
        F.timestamp_millis("timestamp").alias("modificationTime"),
    )


def _checkpoint_path(store: Store, stream_name: str) -> str:
    return store.folder.path(f"_streams/{stream_name}")


def process_available(writer: DataStreamWriter) -> None:
    """Process all available input, then stop."""
    _run(writer.trigger(availableNow=True))


def keep_running(writer: DataStreamWriter, interval: str) -> None:
    """Poll for new input at a trigger interval such as ``1 minute``, until the stream is stopped or fails."""
    _run(writer.trigger(processingTime=interval))


def _run(writer: DataStreamWriter) -> None:
    with batched_listing(SparkSession.active()):
        writer.start().awaitTermination()


def split_into_batches(
    df: DataFrame, time_column: str, count: int = 3
) -> Iterator[DataFrame]:
    """Split historical rows into consecutive time ranges with similar row counts, for replay in arrival order."""
    time_micros = F.unix_micros(time_column)
    boundaries = df.agg(
        F.percentile_approx(time_micros, [step / count for step in range(1, count + 1)])
    ).first()[0] or [0]
    for lower_bound, upper_bound in pairwise([None, *boundaries[:-1], None]):
        batch_df = df if lower_bound is None else df.filter(time_micros > lower_bound)
        yield (
            batch_df
            if upper_bound is None
            else batch_df.filter(time_micros <= upper_bound)
        )
