"""Read a directory tree of downloaded workbooks as a table like ``schemas.WORKBOOKS``.

``folder`` is a file's directory relative to the root, and ``workbook_id`` is a hash of its folder and name. A tree
unpacked from a table preserves the table's ids and names regardless of file system naming rules: files are named by
id, and a hidden mapping table stores their original folders and names.
"""

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.operators.ranking import keep_last
from snapledger.session import batched_listing, estimate_parallelism
from snapledger.sources.files import Folder, get_input_file_paths

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_UNPACKED_NAME_PATTERN = r"^(-?[0-9]{1,19})\.unpacked\z"
_ORIGINAL_NAMES_PATH = "_unpacked/names"
# Decoding tasks per core, so that a straggler does not leave the other cores idle for long.
_TASK_WAVES = 2

# Hadoop URI schemes mapped to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class WorkbookTree:
    """Batch and streaming source for the workbooks under a root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = Folder(spark, root)

    def read(self) -> DataFrame:
        """Read all files from a single listing. ``arrived_at`` is the modification time, or now for empty files."""
        with batched_listing(self._spark):
            files_df = self._spark.read.format("binaryFile").load(
                self._root.uri, recursiveFileLookup=True
            )
        return self._as_workbooks(
            self._empty_files(files_df).unionByName(files_df.drop("length"))
        )

    def watch(self) -> DataFrame:
        """Return a stream of new files. Pass each micro-batch through :meth:`completed`."""
        self._root.create()
        reader = self._spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        with batched_listing(self._spark):
            # Moved files keep their old modification time, so raise maxFileAge to avoid skipping them.
            return reader.load(
                self._root.uri, recursiveFileLookup=True, maxFileAge="36500d"
            ).drop("length")

    def completed(self, scanned_df: DataFrame, listed_df: DataFrame) -> DataFrame:
        """Return a micro-batch's workbooks: the files in ``scanned_df`` plus the empty files in ``listed_df``.

        Spark's scan silently skips empty files, but failed downloads must be reported.
        """
        workbooks_df = self._as_workbooks(
            listed_df.withColumn("content", F.lit(b"")).unionByName(scanned_df)
        )
        return keep_last(workbooks_df, ["workbook_id"], [F.length("file_bytes")])

    @staticmethod
    def _empty_files(scanned_df: DataFrame) -> DataFrame:
        """Return the zero-byte files, which are listed as inputs but skipped by the scan."""
        skipped_df = get_input_file_paths(scanned_df).join(
            scanned_df.select("path"), "path", "left_anti"
        )
        return skipped_df.withColumns(
            {"modificationTime": F.current_timestamp(), "content": F.lit(b"")}
        )

    def unpack(self, workbooks_df: DataFrame) -> None:
        """Write each workbook row to a file. Each write is atomic and idempotent, so task retries are safe."""
        arrow_uri = self._arrow_uri()

        def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            filesystem, base_path = arrow_fs.FileSystem.from_uri(arrow_uri)
            for batch in batches:
                for row, content in zip(
                    batch.drop_columns("file_bytes").to_pylist(),
                    batch["file_bytes"],
                    strict=True,
                ):
                    folder = f"{base_path}/{row['folder_id']}"
                    filesystem.create_dir(folder)
                    temp_path = f"{folder}/.draft-{uuid.uuid4().hex}"
                    with filesystem.open_output_stream(temp_path) as file:
                        file.write(content.as_buffer())
                    filesystem.move(
                        temp_path, f"{folder}/{row['workbook_id']}.unpacked"
                    )
                yield batch.select(["workbook_id"])

        names_df = workbooks_df.select("workbook_id", "folder", "file_name")
        names_df.write.mode("append").parquet(self._root.path(_ORIGINAL_NAMES_PATH))
        files_df = workbooks_df.select(
            "workbook_id", F.hex(F.xxhash64("folder")).alias("folder_id"), "file_bytes"
        )
        files_df.mapInArrow(write_files, "workbook_id bigint").write.format(
            "noop"
        ).mode("append").save()

    def _arrow_uri(self) -> str:
        scheme, _, rest = self._root.uri.partition(":")
        return f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"

    def _as_workbooks(self, files_df: DataFrame) -> DataFrame:
        """Derive workbook ids and names, and repartition evenly: shuffling costs far less than decoding."""
        relative_path = F.substr("path", F.lit(len(self._root.uri) + 2))
        file_name = F.substring_index("path", "/", -1)
        unpacked_id = F.regexp_extract(file_name, _UNPACKED_NAME_PATTERN, 1).try_cast(
            "bigint"
        )
        workbooks_df = files_df.select(
            F.coalesce(unpacked_id, F.xxhash64(relative_path)).alias("workbook_id"),
            F.regexp_extract(relative_path, "(?s)^(.*)/", 1).alias("folder"),
            file_name.alias("file_name"),
            F.col("modificationTime").alias("arrived_at"),
            F.col("content").alias("file_bytes"),
        ).repartition(_TASK_WAVES * estimate_parallelism(self._spark), "workbook_id")
        if not self._root.exists(_ORIGINAL_NAMES_PATH):
            return workbooks_df
        reader = self._spark.read.schema(
            "workbook_id bigint, folder string, file_name string"
        )
        names_df = (
            reader.parquet(self._root.path(_ORIGINAL_NAMES_PATH))
            .distinct()
            .toDF("workbook_id", "true_folder", "true_name")
        )
        return (
            workbooks_df.join(names_df, "workbook_id", "left")
            .withColumns(
                {
                    "folder": F.coalesce("true_folder", "folder"),
                    "file_name": F.coalesce("true_name", "file_name"),
                }
            )
            .select(*workbooks_df.columns)
        )


def read_workbook(spark: SparkSession, path: str) -> DataFrame:
    """Read a single workbook file as a one-row DataFrame."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr(
            "0L AS workbook_id",
            "substring_index(path, '/', -1) AS file_name",
            "modificationTime AS arrived_at",
            "content AS file_bytes",
        )
    )
