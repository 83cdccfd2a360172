"""Queries over the archive's files and the tables derived directly from its snapshots."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.model import PROGRAM_COLUMNS
from snapledger.operators.columns import union_by_name
from snapledger.operators.footers import drop_footer
from snapledger.plans import file_catalog, snapshots
from snapledger.sources.cleaning import clean_programs, in_scope
from snapledger.sources.downloads import STORED_FILES, STORED_ROWS, archive_files
from snapledger.sources.store import Store
from snapledger.sources.tables import Tables

_FOLDER_KEY = ("source", "folder")


def _all_files(tables: Tables) -> DataFrame:
    """Union the archive and workbook file listings, treating the archive as a single folder."""
    common_columns = ("file_name", "arrived_at")
    archived = tables.archive().files.selectExpr(
        "'archive' AS source", "'' AS folder", "file_id", *common_columns
    )
    return archived.union(
        tables.workbooks().selectExpr(
            "'workbooks'", "folder", "workbook_id", *common_columns
        )
    )


def snapshot_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every file with a date in its name, with its revision and its ``is_chosen`` and ``is_late`` flags."""
    catalog = file_catalog.snapshot_catalog(
        _all_files(Tables(spark, data_dir)), _FOLDER_KEY
    )
    return catalog.select(
        "source", "file_id", "snapshot_date", "revision", "is_chosen", "is_late"
    )


def previous_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dated file's previous snapshot, both currently and as of the file's arrival time."""
    return file_catalog.previous_snapshot(
        _all_files(Tables(spark, data_dir)), _FOLDER_KEY
    ).select(
        "source",
        "file_id",
        "snapshot_date",
        "previous_file_id",
        "previous_date",
        "gap_days",
        "known_file_id",
    )


def archive_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all downloads into an empty append-only archive twice, and return statistics for each stored file."""
    source = Tables(spark, data_dir).archive()
    store = Store.scratch(spark, "archive")
    for _ in range(2):
        archive_files(store, source.files, source.rows)
    stored = union_by_name(store.read(STORED_FILES), store.read(STORED_ROWS))
    return stored.groupBy("snapshot_date", "revision", "file_id").agg(
        F.count("row_pos").alias("n_rows"),
        F.count_distinct("program_code").alias("n_codes"),
        F.zeroifnull(F.sum(F.length("program_name"))).alias("name_chars"),
    )


def scope_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest download's cleaned rows for active postgraduate programmes at active institutions."""
    rows = drop_footer(Tables(spark, data_dir).download(), file=())
    return clean_programs(rows.filter(in_scope())).select("row_pos", *PROGRAM_COLUMNS)


def normalize_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the archive's raw sheets to a single typed table of dated snapshots, and return it."""
    store = Store.scratch(spark, "snapshots")
    snapshots.normalize_archive(Tables(spark, data_dir).archive(), store)
    return store.read(snapshots.SNAPSHOTS)


def enrich_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all cleaned snapshot rows to the lookup on field of study, giving one row per university division."""
    tables = Tables(spark, data_dir)
    archive = tables.archive()
    rows = tables.lookup().with_every_division(archive.clean_rows(archive.snapshots()))
    return rows.select(
        "snapshot_date",
        "row_pos",
        "division_pos",
        "program_id",
        "field_detailed",
        "division",
    )


def current_catalog_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the cumulative programme catalogue from all snapshots but the latest, then upsert the latest into it."""
    archive = Tables(spark, data_dir).archive()
    store = Store.scratch(spark, "catalog")
    all_snapshots = archive.snapshots()
    snapshots.merge_into_catalog(archive, all_snapshots[:-1], store)
    snapshots.merge_into_catalog(archive, all_snapshots, store)
    return store.read(snapshots.CATALOG)


def catalog_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the programme count, institution count and mean tuition per division as of each month end."""
    tables = Tables(spark, data_dir)
    return snapshots.catalog_as_of_month_ends(tables.archive(), tables.lookup())
