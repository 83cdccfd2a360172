"""SparkSession setup and checkpointing of intermediate results to shared storage."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile methods above this size. Consecutive jobs reuse most of their generated code.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Clean up unreferenced checkpoints so they do not accumulate in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Streaming state has one entry per programme and is too large for the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Capturing expression call sites and verbose plan descriptions is slow for wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a SparkSession tuned for these jobs. The tuning does not affect results."""
    builder = SparkSession.builder.appName("snapledger").config(
        map={**_DEFAULT_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def estimate_parallelism(spark: SparkSession) -> int:
    """Estimate the number of tasks needed to saturate the cluster, even before executors are allocated."""
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions))


@contextmanager
def _override_default_config(
    spark: SparkSession, setting: str, value: str
) -> Iterator[None]:
    """Temporarily override a performance-only setting, unless the session sets it explicitly."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def batched_listing(spark: SparkSession) -> AbstractContextManager:
    """List multiple paths per task. Spark's default of one task per path costs more than reading the files."""
    return _override_default_config(
        spark,
        "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        str(estimate_parallelism(spark)),
    )


def parallel_writes(spark: SparkSession) -> AbstractContextManager:
    """Use all cores for small writes. AQE would coalesce them into one task that writes partitions sequentially."""
    return _override_default_config(
        spark, "spark.sql.adaptive.coalescePartitions.minPartitionSize", "32k"
    )


def concurrent_partition_writers(spark: SparkSession) -> AbstractContextManager:
    """Keep one writer open per partition to avoid buffering and sorting all of a task's rows uncompressed.

    A task that exceeds the open writer limit falls back to sorting its remaining rows.
    """
    return _override_default_config(
        spark, "spark.sql.maxConcurrentOutputFileWriters", "32"
    )


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="snapledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def pin(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to shared storage so that it survives executor loss."""
    get_checkpoint_dir(frame.sparkSession)
    return frame.checkpoint()


def materialize(frame: DataFrame) -> DataFrame:
    """Checkpoint the small result of a large computation and immediately clean up its shuffle files."""
    with _override_default_config(
        frame.sparkSession,
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled",
        "true",
    ):
        # Spark reads this setting at DataFrame creation, so a new DataFrame is needed.
        return pin(frame.select("*"))


def run_concurrently[T](spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently to make use of idle cores."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
