"""An output folder whose datasets are updated atomically.

Overwriting files in place loses the old data if the job fails midway, and prevents a job from merging into a table
that it reads. Instead, every write goes to a new subfolder, and a small manifest, committed last, lists the subfolders
that make up each dataset::

    ledger/write=w3f9…/run_date=2026-05-18/change_type=added/part-….parquet
    _manifests/0000000007.json

Datasets for external consumers belong to a *publication*. Each version of a publication has its own folder,
which can be read directly, and a pointer file names the latest complete version::

    dashboard-0000000008-5c1e…/records/page=added/part-….json
    dashboard.latest

Data files are never modified or deleted, so a DataFrame read earlier stays valid. A store supports one writer at a time.
"""

import json
import re
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass
from functools import lru_cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapledger.operators.joins import broadcast_if_small, local_frame
from snapledger.session import (
    batched_listing,
    new_work_dir,
    parallel_writes,
    concurrent_partition_writers,
)
from snapledger.sources.files import Folder

_MANIFESTS = "_manifests"
_WRITE_PREFIX = "write=w"
_VERSION_NAME_PATTERN = re.compile(r".+-[0-9]{10}-[0-9a-f]{32}")
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_FORMAT_OPTIONS = {
    "parquet": {},
    "json": {"encoding": "UTF-8", "lineSep": "\n"},
    # Quoting follows RFC 4180. Multiline CSV files are not splittable, so each file is kept small
    # enough for a single task to read and for a spreadsheet to open.
    "csv": {
        "header": True,
        "encoding": "UTF-8",
        "quoteAll": True,
        "escape": '"',
        "multiLine": True,
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "maxRecordsPerFile": 500_000,
    },
}


@dataclass(frozen=True)
class Dataset:
    """A named table in a store. If ``schema`` is set, reads return an empty DataFrame until the first write."""

    name: str
    schema: StructType | None = None
    partition_by: tuple[str, ...] = ()
    format: str = "parquet"
    publication: str | None = None
    """The publication that the dataset belongs to, if any. Published datasets are always overwritten in full."""
    from_scan: bool = False
    """Whether rows come directly from a scan, with many per task. If so, partitions are written without a sort."""

    def folders_of(self, folders: list[str], partitions: Iterable) -> list[str]:
        """Return the folders matching the given date or numeric values of the leading partition column."""
        partition_names = {
            f"{self.partition_by[0]}={_NULL_PARTITION if value is None else value}"
            for value in partitions
        }
        return [
            folder for folder in folders if folder.rpartition("/")[2] in partition_names
        ]

    def partition_of(self, folder: str) -> str | None:
        """Extract the leading partition column's date or numeric value from a folder path, as a string."""
        value = folder.rpartition(f"/{self.partition_by[0]}=")[2]
        return None if value == _NULL_PARTITION else value


def _manifest_name(version: int) -> str:
    return f"{_MANIFESTS}/{version:010}.json"


class Store:
    """Reads and writes the datasets in one output folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self._pending: dict | None = None
        self._pending_id = ""
        self._latest_seen = 0
        self._manifest_text = lru_cache(maxsize=1)(self.folder.read_text)

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> "Store":
        """Create an empty store in the session's shared working directory."""
        return cls(spark, new_work_dir(spark, purpose))

    @contextmanager
    def transaction(self) -> Iterator[None]:
        """Commit all writes in the block atomically on exit, or none of them if it raises.

        A block with no writes leaves the store unchanged.
        """
        if self._pending is not None:
            yield
            return
        self._pending, self._pending_id = self._manifest(), uuid.uuid4().hex
        self._pending["number"] += 1
        initial_manifest_json = json.dumps(self._pending)
        try:
            yield
            if json.dumps(self._pending) == initial_manifest_json:
                return
            version_folders = self._pending.pop("editions", {})
            self.folder.create_text(
                _manifest_name(self._pending["number"]), json.dumps(self._pending)
            )
            for publication, version_folder in version_folders.items():
                self.folder.set_text(f"{publication}.latest", version_folder)
        finally:
            self._pending = None

    def has(self, dataset: Dataset) -> bool:
        """Return whether the dataset has been written."""
        return dataset.name in self._manifest()["datasets"]

    def datasets(self) -> dict[str, Dataset]:
        """Return the written datasets by name, as described in the manifest."""
        return {
            name: Dataset(
                name,
                None,
                tuple(layout["partition_by"]),
                layout["format"],
                layout["publication"],
            )
            for name, entry in self._manifest()["datasets"].items()
            if (layout := entry.get("layout"))
        }

    def folders(self, dataset: Dataset) -> list[str]:
        """Return the subfolders that currently make up the dataset."""
        return self._state(dataset)[1]

    def additions(self, dataset: Dataset) -> int:
        """Return the total number of incremental writes, meaning those that kept some of the dataset's folders."""
        return self._manifest()["datasets"].get(dataset.name, {}).get("additions", 0)

    def read(self, dataset: Dataset, partitions: Iterable | None = None) -> DataFrame:
        """Read the current dataset, optionally pruned to the given values of its leading partition column."""
        folders = self.folders(dataset)
        return self.read_folders(
            dataset,
            folders if partitions is None else dataset.folders_of(folders, partitions),
        )

    def read_folders(self, dataset: Dataset, folders: list[str]) -> DataFrame:
        """Read a subset of the dataset's :meth:`folders` using its current schema."""
        schema = self._state(dataset)[0]
        if schema is None:
            raise FileNotFoundError(
                f"No data set {dataset.name!r} has been written to {self.folder.uri}"
            )
        if not folders:
            return local_frame(self.spark, [], schema)
        reader = (
            self.spark.read.format(dataset.format)
            .schema(schema)
            .options(**_FORMAT_OPTIONS[dataset.format])
        )
        paths = [self.folder.path(folder) for folder in folders]
        root_folder = folders[0].partition("/")[0]
        base_path = (
            root_folder
            if root_folder == dataset.name
            else f"{root_folder}/{dataset.name}"
        )
        with batched_listing(self.spark):
            return reader.load(paths, basePath=self.folder.path(base_path)).to(schema)

    def locations(self) -> dict[str, list[str]]:
        """Return the current folder paths of each dataset, for external consumers."""
        datasets = self._manifest()["datasets"]
        return {
            name: list(map(self.folder.path, entry["folders"]))
            for name, entry in datasets.items()
        }

    def replace(self, dataset: Dataset, df: DataFrame) -> None:
        """Overwrite the entire dataset with ``df``."""
        with self.transaction():
            self._add(dataset, df, dataset.schema, [])

    def replace_partitions(
        self, dataset: Dataset, df: DataFrame, partitions: Iterable
    ) -> None:
        """Overwrite the given partitions with ``df``. Those with no rows in ``df`` become empty."""
        self.replace_folders(
            dataset, df, dataset.folders_of(self.folders(dataset), partitions)
        )

    def replace_folders(
        self, dataset: Dataset, df: DataFrame, stale_folders: Iterable[str]
    ) -> list[str]:
        """Replace a subset of the dataset's :meth:`folders` with ``df`` and return the new folders."""
        with self.transaction():
            schema, folders = self._state(dataset)
            excluded_folders = set(stale_folders)
            return self._add(
                dataset,
                df,
                schema,
                [folder for folder in folders if folder not in excluded_folders],
            )

    def replace_rows(
        self, dataset: Dataset, df: DataFrame, stale_keys_df: DataFrame, key: str
    ) -> None:
        """Delete the rows whose ``key`` is in ``stale_keys_df`` and insert ``df``. With no stale keys, this appends.

        For a partitioned dataset, ``stale_keys_df`` must also include the leading partition column, and only the
        affected partitions are rewritten.
        """
        if not self.has(dataset) or stale_keys_df.isEmpty():
            folders = []
        elif dataset.partition_by:
            partitions = [
                value
                for (value,) in stale_keys_df.select(dataset.partition_by[0])
                .distinct()
                .collect()
            ]
            folders = dataset.folders_of(self.folders(dataset), partitions)
        else:
            folders = self.folders(dataset)
        if folders:
            retained_df = self.read_folders(dataset, folders).join(
                broadcast_if_small(stale_keys_df.select(key)), key, "left_anti"
            )
            df = df.unionByName(retained_df, allowMissingColumns=True)
        self.replace_folders(
            dataset, df.hint("rebalance", *dataset.partition_by), folders
        )

    def append(self, dataset: Dataset, df: DataFrame) -> None:
        """Append rows to the dataset. New columns are merged into the schema and are null in existing rows."""
        with self.transaction():
            self._add(dataset, df, *self._state(dataset))

    def progress(self, job: str) -> int:
        """Return the job's last committed step, such as a streaming micro-batch, or -1 if there is none."""
        return self._manifest()["progress"].get(job, -1)

    def record_progress(self, job: str, step: int) -> None:
        """Mark a step as complete in the same transaction as its writes, so that it is not reprocessed."""
        with self.transaction():
            self._pending["progress"][job] = step

    def unused_folders(self) -> list[str]:
        """Return folders that no dataset references. They are safe to delete once no job reads or writes the store."""
        active_folders = {
            folder
            for entry in self._manifest()["datasets"].values()
            for folder in entry["folders"]
        }
        subfolders = [
            f"{name}/{child}"
            for name in self.folder.names()
            for child in self.folder.names(name)
        ]
        active_roots = {folder.partition("/")[0] for folder in active_folders}
        unused = [
            name
            for name in self.folder.names()
            if _VERSION_NAME_PATTERN.fullmatch(name) and name not in active_roots
        ]
        for write_folder in (
            subfolder
            for subfolder in subfolders
            if f"/{_WRITE_PREFIX}" in subfolder and subfolder not in active_folders
        ):
            child_paths = [
                f"{write_folder}/{child}" for child in self.folder.names(write_folder)
            ]
            unused += (
                [
                    child_path
                    for child_path in child_paths
                    if child_path not in active_folders
                ]
                if active_folders.intersection(child_paths)
                else [write_folder]
            )
        return [self.folder.path(folder) for folder in unused]

    def _manifest(self) -> dict:
        if self._pending is not None:
            return self._pending
        if version := self._latest_number():
            return json.loads(self._manifest_text(_manifest_name(version)))
        return {"number": 0, "datasets": {}, "progress": {}}

    def _latest_number(self) -> int:
        """Find the latest manifest version by exponential search from the last one seen.

        Versions are consecutive, so no directory listing is needed.
        """

        def is_missing(version: int) -> bool:
            return not self.folder.exists(_manifest_name(version))

        latest, stride = self._latest_seen, 1
        while not is_missing(latest + stride):
            latest, stride = latest + stride, 2 * stride
        self._latest_seen = latest + bisect_left(
            range(latest + 1, latest + stride), True, key=is_missing
        )
        return self._latest_seen

    def _new_folder(self, dataset: Dataset) -> str:
        if not dataset.publication:
            return f"{dataset.name}/{_WRITE_PREFIX}{uuid.uuid4().hex}"
        version_folder = (
            f"{dataset.publication}-{self._pending['number']:010}-{self._pending_id}"
        )
        self._pending.setdefault("editions", {})[dataset.publication] = version_folder
        return f"{version_folder}/{dataset.name}"

    def _state(self, dataset: Dataset) -> tuple[StructType | None, list[str]]:
        entry = self._manifest()["datasets"].get(dataset.name)
        return (
            (StructType.fromJson(entry["schema"]), entry["folders"])
            if entry
            else (dataset.schema, [])
        )

    def _add(
        self,
        dataset: Dataset,
        df: DataFrame,
        schema: StructType | None,
        retained_folders: list[str],
    ) -> list[str]:
        if schema is not None and schema.names != df.columns:
            df = local_frame(self.spark, [], schema).unionByName(
                df, allowMissingColumns=True
            )
        target_folder = self._new_folder(dataset)
        writer = df.write.format(dataset.format).options(
            **_FORMAT_OPTIONS[dataset.format]
        )
        if dataset.partition_by:
            spark = df.sparkSession
            with parallel_writes(spark), (
                concurrent_partition_writers(spark)
                if dataset.from_scan
                else nullcontext()
            ):
                writer.partitionBy(*dataset.partition_by).save(
                    self.folder.path(target_folder)
                )
            new_folders = [
                f"{target_folder}/{name}" for name in self.folder.names(target_folder)
            ]
        else:
            writer.save(self.folder.path(target_folder))
            new_folders = [target_folder]
        self._pending["datasets"][dataset.name] = {
            "schema": df.schema.toNullable().jsonValue(),
            "layout": {
                name: getattr(dataset, name)
                for name in ("partition_by", "format", "publication")
            },
            "additions": self.additions(dataset) + bool(retained_folders),
            "folders": retained_folders + new_folders,
        }
        return new_folders
