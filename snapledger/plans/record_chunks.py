"""Publish listing records in chunks, so a browser can fetch the visible rows instead of a whole ledger.

Each chunk is a JSON Lines file of consecutive, ordered records from one listing. An index records each file's position
and run date ranges, so scrolling to a row or selecting a date loads only the relevant files.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from snapledger.functions.text import empty_to_null
from snapledger.model import CHANGE_TYPES
from snapledger.plans.dashboard import RECORDS, get_remaining_absent_columns
from snapledger.plans.listings import to_display_records
from snapledger.plans.pages import AbsentColumns
from snapledger.sources.schemas import LONG, TEXT, build_schema
from snapledger.sources.store import Dataset, Store

LISTINGS = "listings"
RECORDS_PER_CHUNK = 1000

_CHUNK_KEY = ("page", "chunk")
CHUNKS = Dataset(
    "record_chunks",
    StructType([*build_schema(chunk=LONG), *RECORDS.schema]),
    _CHUNK_KEY,
    "json",
    LISTINGS,
)
CHUNK_INDEX = Dataset(
    "chunk_index",
    build_schema(
        page=TEXT,
        chunk=LONG,
        first_position=LONG,
        n_records=LONG,
        newest=TEXT,
        oldest=TEXT,
        n_undated=LONG,
        file=TEXT,
    ),
    ("page",),
    "json",
    LISTINGS,
)


def publish_chunks(
    entries: DataFrame,
    store: Store,
    chunk_size: int = RECORDS_PER_CHUNK,
    absent: AbsentColumns = (),
) -> None:
    """Write every listing in chunks of ``chunk_size`` records, numbered from 1, along with the chunk index.

    The index is computed from the written files. Its ``file`` path is relative to the edition directory, and ``newest``
    and ``oldest`` are null for a chunk with no dated records. An empty listing produces no chunks.
    """
    if chunk_size < 1:
        raise ValueError("A chunk needs room for at least one record.")
    listing_entries = entries.filter(F.col("change_type").isin(*CHANGE_TYPES))
    records = to_display_records(
        listing_entries, get_remaining_absent_columns(listing_entries, absent)
    ).withColumnRenamed("change_type", "page")
    chunked = records.withColumn(
        "chunk", F.expr(f"(position - 1) div {chunk_size:d} + 1")
    ).to(CHUNKS.schema)
    with store.transaction():
        store.replace(
            CHUNKS,
            chunked.repartition(*_CHUNK_KEY).sortWithinPartitions(
                *_CHUNK_KEY, "position"
            ),
        )
        store.replace(CHUNK_INDEX, _build_chunk_index(store.read(CHUNKS)))


def _build_chunk_index(written_chunks: DataFrame) -> DataFrame:
    # Relative to the edition directory, a path consists of the dataset, one segment per partition column and the file.
    relative_path = F.substring_index(F.input_file_name(), "/", -len(_CHUNK_KEY) - 2)
    records = written_chunks.select(
        *_CHUNK_KEY,
        "position",
        empty_to_null("obtained_on").alias("date"),
        relative_path.alias("file"),
    )
    return (
        records.groupBy(*_CHUNK_KEY, "file")
        .agg(
            F.min("position").alias("first_position"),
            F.count("*").alias("n_records"),
            F.max("date").alias("newest"),
            F.min("date").alias("oldest"),
            F.count_if(F.isnull("date")).alias("n_undated"),
        )
        .to(CHUNK_INDEX.schema)
    )
