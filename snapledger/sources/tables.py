"""Input tables: Parquet files or folders named ``<table>.parquet``, read with explicit schemas.

Tables imported from workbook directory trees must stay in sync with their source files. They are therefore kept as
datasets in a store under the ``imported`` subfolder, and are read the same way as the other tables.
"""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapledger.model import CHANGE_TYPES
from snapledger.operators.columns import union_by_name
from snapledger.operators.joins import local_frame
from snapledger.sources import schemas
from snapledger.sources.archive import Archive
from snapledger.sources.files import Folder
from snapledger.sources.ledger import ORIGIN_LEDGER, to_ledger_entries
from snapledger.sources.lookup import DivisionLookup
from snapledger.sources.store import Dataset, Store

_SEVERAL_OFFICES = "_SEVERAL_OFFICES"

_WORKBOOK_SOURCE_SCHEMA = schemas.build_schema(
    folder=schemas.TEXT, workbook_id=schemas.LONG
)
_DOWNLOAD_SOURCE_SCHEMA = schemas.build_schema(
    folder=schemas.TEXT, snapshot_date=schemas.DATE
)
IMPORTED_TABLES = {
    dataset.name: dataset
    for dataset in (
        Dataset(
            "archive_files",
            StructType([*schemas.ARCHIVE_FILES, *schemas.IMPORTED_FILE]),
        ),
        Dataset(
            "archive_rows",
            StructType([*schemas.ARCHIVE_ROWS, *_DOWNLOAD_SOURCE_SCHEMA]),
            ("snapshot_date",),
        ),
        *(
            Dataset(
                f"ledger_{change_type}",
                StructType([*_WORKBOOK_SOURCE_SCHEMA, *ledger_schema]),
            )
            for change_type, ledger_schema in schemas.LEDGER_FILES.items()
        ),
        Dataset(
            "legacy_ledger",
            StructType([*_WORKBOOK_SOURCE_SCHEMA, *schemas.LEGACY_LEDGER]),
        ),
        Dataset("ledger_imports", schemas.IMPORT_LOG),
        Dataset("legacy_imports", schemas.IMPORT_LOG),
    )
}


class Tables:
    """Provides access to the input tables in one folder.

    Imported tables may contain data from multiple offices, identified by the ``folder`` column. A job that processes
    one catalogue must then specify its ``office``, so that it never compares or merges data across offices.
    """

    def __init__(self, spark: SparkSession, data_dir: str, office: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, data_dir)
        self._office = office

    @cached_property
    def imports(self) -> Store:
        """The store that holds the ``IMPORTED_TABLES``."""
        return Store(self.spark, self._folder.path("imported"))

    def archive(self, row_limit: int | None = None, required: bool = True) -> Archive:
        """Load the archive of earlier downloads. A new installation has none, which is an error only if ``required``."""
        is_imported = self._is_imported("archive_files")
        files_schema = (
            IMPORTED_TABLES["archive_files"].schema
            if is_imported
            else schemas.ARCHIVE_FILES
        )
        files_df = self._read("archive_files", files_schema, required)
        return Archive(
            files_df, self.archive_rows(required=self.has("archive_files")), row_limit
        )

    def archive_rows(self, required: bool = True) -> DataFrame:
        """Read the raw rows of all archived files."""
        return self._read("archive_rows", schemas.ARCHIVE_ROWS, required)

    def download(self) -> DataFrame:
        """Read the latest portal download, unfiltered and not yet archived, omitting columns missing from the source."""
        return self._read("portal_rows", schemas.PORTAL_ROWS).drop(
            *self._absent("portal_rows", schemas.PORTAL_ROWS)
        )

    def lookup(self) -> DivisionLookup:
        """Load the lookup from field of study to division."""
        return DivisionLookup(self._read("field_divisions", schemas.FIELD_DIVISIONS))

    def ledger_file(self, change_type: str, required: bool = False) -> DataFrame:
        """Read one inherited ledger, omitting the columns it lacks. A missing ledger reads as empty unless ``required``."""
        name_and_schema = f"ledger_{change_type}", schemas.LEDGER_FILES[change_type]
        return self._read(*name_and_schema, required).drop(
            *self._absent(*name_and_schema)
        )

    def ledgers(
        self, change_types: Sequence[str] = CHANGE_TYPES, required: bool = False
    ) -> DataFrame:
        """Union the inherited ledgers as entries, including duplicate and invalid rows. Missing columns are null."""
        ledger_dfs = [
            self._read(
                f"ledger_{change_type}", schemas.LEDGER_FILES[change_type], required
            ).withColumn("change_type", F.lit(change_type))
            for change_type in change_types
        ]
        return to_ledger_entries(union_by_name(*ledger_dfs), ORIGIN_LEDGER)

    def absent_ledger_columns(
        self, change_types: Sequence[str] = CHANGE_TYPES
    ) -> list[tuple[str, str]]:
        """Return a ``(change_type, column)`` pair for each column missing from a ledger."""
        missing_by_type = {
            change_type: self._absent(
                f"ledger_{change_type}", schemas.LEDGER_FILES[change_type]
            )
            for change_type in change_types
        }
        return [
            (change_type, column)
            for change_type, columns in missing_by_type.items()
            for column in columns
        ]

    def batches(self) -> DataFrame:
        """Read the pending change rows to be merged into the ledger."""
        return self._read("ledger_batches", schemas.LEDGER_BATCHES)

    def legacy_ledger(self) -> DataFrame:
        """Read the legacy job's ledger entries."""
        return to_ledger_entries(
            self._read("legacy_ledger", schemas.LEGACY_LEDGER), ORIGIN_LEDGER
        )

    def views(self) -> DataFrame:
        """Read the saved filter settings of the dashboard's listings."""
        return self._read("listing_views", schemas.LISTING_VIEWS)

    def workbooks(self, name: str = "workbooks") -> DataFrame:
        """Read a table of workbooks, one per row."""
        return self._read(name, schemas.WORKBOOKS)

    def header_names(self) -> dict[str, str]:
        """Load the manually maintained header-to-column mapping, using the first non-null entry for each header."""
        mappings_df = self._read("header_names", schemas.HEADER_NAMES).dropna(
            subset=["header", "column_name"]
        )
        return dict(
            mappings_df.groupBy("header")
            .agg(F.min_by("column_name", "row_pos"))
            .collect()
        )

    def of_all_offices(self, name: str) -> DataFrame:
        """Read an imported table for all offices, including its ``folder`` column. Empty if nothing has been imported."""
        return self.imports.read(IMPORTED_TABLES[name])

    def has(self, name: str) -> bool:
        """Return whether the table exists in the folder."""
        return self._is_plain(name) or self._is_imported(name)

    def create(self, name: str, df: DataFrame) -> None:
        """Write a new table. Raise ``FileExistsError`` if one with that name already exists."""
        if self.has(name):
            raise FileExistsError(
                f"There is a table {name} in {self._folder.uri} already."
            )
        df.write.parquet(self._path(name))

    def admit_import(self, table_names: Sequence[str], files_df: DataFrame) -> None:
        """Reject name conflicts with plain tables, and mark the tables as multi-office if ``files_df`` spans folders."""
        if conflicting_names := list(filter(self._is_plain, table_names)):
            raise FileExistsError(
                f"{self._folder.uri} has tables that were not imported: {', '.join(conflicting_names)}"
            )
        min_folder, max_folder = files_df.agg(F.min("folder"), F.max("folder")).first()
        for name in table_names:
            if min_folder != max_folder and not self._has_several_offices(name):
                self._folder.create_text(f"{_SEVERAL_OFFICES}/{name}", "")

    def _path(self, name: str) -> str:
        return self._folder.path(f"{name}.parquet")

    def _is_plain(self, name: str) -> bool:
        return self._folder.exists(f"{name}.parquet")

    def _is_imported(self, name: str) -> bool:
        return name in IMPORTED_TABLES and self.imports.has(IMPORTED_TABLES[name])

    def _has_several_offices(self, name: str) -> bool:
        return self._folder.exists(f"{_SEVERAL_OFFICES}/{name}")

    def _absent(self, name: str, schema: StructType) -> list[str]:
        if self._is_imported(name):
            # Imported ledgers have the full schema; the import log records which columns the source workbook lacked.
            log_df = self._read("ledger_imports", schemas.IMPORT_LOG)
            log_entry = log_df.filter(
                f"'ledger_' || change_type = '{name}' AND absent_columns IS NOT NULL"
            ).first()
            return log_entry.absent_columns if log_entry else []
        stored_columns = (
            self.spark.read.parquet(self._path(name)).columns
            if self.has(name)
            else schema.names
        )
        return [column for column in schema.names if column not in stored_columns]

    def _read(self, name: str, schema: StructType, required: bool = True) -> DataFrame:
        if self._is_plain(name):
            schema_with_folder = schemas.build_schema(
                {field.name: field.dataType for field in schema}
                | {"folder": schemas.TEXT}
            )
            df = self.spark.read.schema(
                schema if self._office is None else schema_with_folder
            ).parquet(self._path(name))
        elif self._is_imported(name):
            df = self.of_all_offices(name)
        elif required:
            raise FileNotFoundError(
                f"The table {name} is missing from {self._folder.uri}"
            )
        else:
            return local_frame(self.spark, [], schema)
        if self._office is not None:
            df = df.filter(F.isnull("folder") | (F.col("folder") == self._office))
        elif self._has_several_offices(name):
            raise ValueError(
                f"The table {name} holds the folders of several offices. Name the one to work on."
            )
        return df if df.columns == schema.names else df.select(*schema.names)
