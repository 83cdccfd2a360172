"""Publish the data for the dashboard's four pages as JSON Lines, with each dataset partitioned by page."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from snapledger.model import CHANGE_TYPES, MODIFIED
from snapledger.operators.columns import union_by_name
from snapledger.operators.joins import local_frame
from snapledger.plans import listings, pages
from snapledger.session import run_concurrently
from snapledger.sources.archive import Archive
from snapledger.sources.schemas import DATE, LONG, TEXT, build_schema
from snapledger.sources.store import Dataset, Store

DASHBOARD = "dashboard"
INDEX_PAGE = "index"


def _page_partitioned_dataset(
    name: str, publication: str = DASHBOARD, **columns
) -> Dataset:
    return Dataset(
        name, build_schema(page=TEXT, **columns), ("page",), "json", publication
    )


RECORDS = _page_partitioned_dataset(
    "records",
    row_pos=LONG,
    position=LONG,
    **dict.fromkeys(listings.RECORD_COLUMNS, TEXT)
)
OPTIONS = _page_partitioned_dataset("options", facet=TEXT, value=TEXT, position=LONG)
SERIES = _page_partitioned_dataset(
    "series", subject=TEXT, section=TEXT, position=LONG, label=TEXT, n=LONG
)
PAIRS = _page_partitioned_dataset(
    "pairs",
    row_pos=LONG,
    credits_before=DoubleType(),
    credits_after=DoubleType(),
    label=TEXT,
    axis_max=DoubleType(),
)
CHARTS = _page_partitioned_dataset(
    "charts",
    publication="charts",
    series=TEXT,
    labels=ArrayType(TEXT),
    counts=ArrayType(LONG),
)
PUBLICATION = Dataset(
    "publication", build_schema(published_on=DATE), format="json", publication=DASHBOARD
)

_DATASET_PAGES = (
    (SERIES, (INDEX_PAGE, *CHANGE_TYPES)),
    (RECORDS, CHANGE_TYPES),
    (OPTIONS, CHANGE_TYPES),
    (PAIRS, (MODIFIED,)),
)


def _write(store: Store, dataset: Dataset, df: DataFrame) -> None:
    store.replace(
        dataset, df.withColumnRenamed("change_type", "page").to(dataset.schema)
    )


def export_records(
    entries: DataFrame, store: Store, absent: pages.AbsentColumns = ()
) -> None:
    """Write each entry as a string-valued record for its listing. Columns in ``absent`` are omitted from the JSON."""
    _write(store, RECORDS, listings.to_display_records(entries, absent))


def export_charts(
    entries: DataFrame, store: Store, absent: pages.AbsentColumns = ()
) -> None:
    """Write every timeline and ranking as parallel arrays, the format that charting libraries expect."""
    _write(store, CHARTS, pages.build_chart_series(entries, absent))


def _export_options(entries: DataFrame, store: Store) -> None:
    _write(store, OPTIONS, listings.facet_values(entries))


def _export_pairs(entries: DataFrame, store: Store) -> None:
    _write(
        store,
        PAIRS,
        pages.before_after_pairs(entries).withColumn("page", F.lit(MODIFIED)),
    )


def _export_series(
    archive: Archive, entries: DataFrame, store: Store, absent: pages.AbsentColumns
) -> None:
    overview_df = pages.build_overview_page(archive, entries, absent).withColumn(
        "change_type", F.lit(INDEX_PAGE)
    )
    ledger_pages_df = pages.build_ledger_pages(entries, absent=absent).withColumn(
        "subject", F.col("change_type")
    )
    _write(store, SERIES, ledger_pages_df.unionByName(overview_df))


def get_remaining_absent_columns(
    entries: DataFrame, absent: pages.AbsentColumns
) -> pages.AbsentColumns:
    """Return the (change type, column) pairs in ``absent`` for which no entry has a non-null value yet."""
    has_value_exprs = [
        F.bool_or((F.col("change_type") == change_type) & F.isnotnull(name))
        for change_type, name in absent
    ]
    presence_flags = entries.agg(*has_value_exprs).first() if absent else ()
    return [
        pair
        for pair, is_present in zip(absent, presence_flags, strict=True)
        if not is_present
    ]


def publish_dashboard(
    archive: Archive,
    entries: DataFrame,
    store: Store,
    published_on: dt.date,
    absent: pages.AbsentColumns = (),
) -> None:
    """Write all datasets to a new folder, then atomically replace the previous publication.

    ``absent`` lists the columns missing from the legacy ledgers.
    """
    entries = entries.filter(F.col("change_type").isin(*CHANGE_TYPES))
    absent = get_remaining_absent_columns(entries, absent)
    with store.transaction():
        run_concurrently(
            store.spark,
            partial(export_records, entries, store, absent),
            partial(_export_options, entries, store),
            partial(_export_pairs, entries, store),
            partial(_export_series, archive, entries, store, absent),
        )
        store.replace(
            PUBLICATION, local_frame(store.spark, [(published_on,)], PUBLICATION.schema)
        )


def count_published_rows(store: Store) -> DataFrame:
    """Return ``n_rows`` per page and dataset, counted from the written files."""
    zero_counts = [
        (page, dataset.name, 0)
        for dataset, page_names in _DATASET_PAGES
        for page in page_names
    ]
    published_dfs = [
        store.read(dataset).select(
            "page", F.lit(dataset.name).alias("dataset"), F.lit(1).alias("n")
        )
        for dataset, _ in _DATASET_PAGES
    ]
    counts_df = union_by_name(
        local_frame(store.spark, zero_counts, "page string, dataset string, n bigint"),
        *published_dfs
    )
    return counts_df.groupBy("page", "dataset").agg(F.sum("n").alias("n_rows"))
