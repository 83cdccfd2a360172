"""Detect workbooks that have changed since they were processed.

A corrected download keeps its name and may keep its size, while a copy gets a new modification time. Workbooks are
therefore identified by a content hash. Hashing is much cheaper than decoding.
"""

import json
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.operators.joins import MAX_BROADCAST_POSITIONS, broadcast_if_small
from snapledger.sources.store import Dataset, Store


def with_fingerprint(
    df: DataFrame, header_names: Mapping[str, str] | None
) -> DataFrame:
    """Add ``fingerprint``, a hash of every input that affects workbook parsing, including the header mapping."""
    header_hash = F.xxhash64(
        F.lit(json.dumps(dict(header_names or {}), sort_keys=True))
    )
    return df.withColumn(
        "fingerprint",
        F.xxhash64("workbook_id", "folder", "file_name", header_hash, "file_bytes"),
    )


def filter_unprocessed_workbooks(
    workbooks: DataFrame,
    header_names: Mapping[str, str] | None,
    store: Store,
    import_log: Dataset,
) -> DataFrame:
    """Return new or modified workbooks: those whose ``fingerprint`` is not in ``import_log``."""
    fingerprinted = with_fingerprint(workbooks, header_names)
    if not store.has(import_log):
        return fingerprinted
    processed = broadcast_if_small(
        store.read(import_log).select("fingerprint"), MAX_BROADCAST_POSITIONS
    )
    return fingerprinted.join(processed, "fingerprint", "left_anti")
