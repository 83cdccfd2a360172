"""Substring deduplication: remove passages that already appear in an earlier document.

Every window of ``width`` consecutive words is Rabin-Karp hashed and counted across the corpus. Windows that also appear
in a document with a smaller id are merged into maximal intervals, which are removed from the text.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.llm.documents import (
    unique_column_name,
    text_checksum,
    valid_utf8_text,
    join_document_results,
)
from snapledger.llm.tokens import (
    WHITE_SPACE_TOKENIZER,
    lengths_to_offsets,
    parent_indices,
    iter_chunks,
    concat_ranges,
    utf8_bytes,
)
from snapledger.llm.window_counts import CountedChunk, WindowCounter
from snapledger.session import materialize

_INTERVALS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def remove_repeated_passages(
    docs: DataFrame, width: int = 13, **counter_options: int
) -> DataFrame:
    """Remove from ``text`` every word covered by a window that also appears in a document with a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly as they appear in the input. Each word is removed with its
    trailing whitespace, and the remaining text keeps its layout. Adds ``n_words``, ``n_removed`` and ``removed``, the
    intervals ``start <= word < end`` of zero-based word indices.

    Duplicates within a document are kept, and rows that share a ``doc_id`` are not deduplicated against each other.
    Rows with a null ``doc_id``, null text or fewer than ``width`` words are unchanged. ``counter_options`` may set the
    ``piece_bytes`` and ``fan_out`` of ``WindowCounter``, which do not affect the result.
    """
    join_keys = {"doc_id": F.col("doc_id"), "checksum": text_checksum()}
    joined_df, result_col = join_document_results(
        docs, repeated_intervals(docs, width, **counter_options), join_keys
    )
    removed = F.coalesce(
        F.col(result_col)["removed"], F.array().cast(_INTERVALS_SCHEMA)
    )
    deduped_col = unique_column_name(joined_df, "cut")
    remove_intervals_udf = F.arrow_udf(
        _remove_intervals_batch, "text string, n_words bigint"
    )
    return (
        joined_df.withColumn(
            deduped_col, remove_intervals_udf(valid_utf8_text(), removed)
        )
        .withColumns(
            {
                "text": F.when(F.isnotnull("text"), F.col(deduped_col)["text"]),
                "n_words": F.col(deduped_col)["n_words"],
                "n_removed": F.aggregate(
                    removed,
                    F.lit(0).cast("bigint"),
                    lambda acc, x: acc + x["end"] - x["start"],
                ),
                "removed": removed,
            }
        )
        .drop(result_col, deduped_col)
    )


def repeated_intervals(
    docs: DataFrame, width: int = 13, **counter_options: int
) -> DataFrame:
    """Return ``doc_id``, text ``checksum`` and the ``removed`` intervals for documents with duplicate passages."""
    if width < 1:
        raise ValueError("A window needs at least one word.")

    def merge_windows(chunk: CountedChunk) -> pa.Table:
        rows = parent_indices(chunk.bounds)
        duplicates = np.flatnonzero(
            (chunk.n_docs > 1) & (chunk.holders < chunk.doc_ids[rows])
        )
        rows = rows[duplicates]
        starts = duplicates - chunk.bounds[rows]
        is_start = (np.diff(rows, prepend=-1) > 0) | (
            np.diff(starts, prepend=0) > width
        )
        intervals = pa.StructArray.from_arrays(
            [starts[is_start], starts[np.roll(is_start, -1)] + width], ["start", "end"]
        )
        doc_rows, counts = np.unique(rows[is_start], return_counts=True)
        removed = pa.ListArray.from_arrays(lengths_to_offsets(counts), intervals)
        return pa.table(
            {
                "doc_id": chunk.doc_ids[doc_rows],
                "checksum": chunk.checksums[doc_rows],
                "removed": removed,
            }
        )

    counter = WindowCounter(width, holders="smallest", **counter_options)
    return materialize(
        counter.apply(
            docs,
            merge_windows,
            f"doc_id bigint, checksum bigint, removed {_INTERVALS_SCHEMA}",
        ).distinct()
    )


def _remove_intervals_batch(texts: pa.Array, removed: pa.Array) -> pa.Array:
    return pa.concat_arrays(
        [_remove_intervals(texts[rows], removed[rows]) for rows in iter_chunks(texts)]
    )


def _remove_intervals(texts: pa.Array, removed: pa.ListArray) -> pa.StructArray:
    data, offsets = utf8_bytes(texts)
    word_starts = np.append(
        np.flatnonzero(WHITE_SPACE_TOKENIZER.locate(data, offsets)[1]), len(data)
    )
    word_offsets = np.searchsorted(word_starts, offsets)
    rows = parent_indices(lengths_to_offsets(pc.list_value_length(removed).to_numpy()))
    intervals = removed.flatten()
    starts, ends = (
        word_starts[word_offsets[rows] + intervals.field(name).to_numpy()]
        for name in ("start", "end")
    )
    lengths = np.minimum(ends, offsets[rows + 1]) - starts
    output_data = np.delete(data, concat_ranges(starts, lengths))
    output_offsets = (
        offsets - lengths_to_offsets(np.bincount(rows, lengths, len(texts)))
    ).astype(np.int32)
    deduped_texts = pa.StringArray.from_buffers(
        len(texts), pa.py_buffer(output_offsets), pa.py_buffer(output_data)
    )
    return pa.StructArray.from_arrays(
        [deduped_texts, np.diff(word_offsets)], ["text", "n_words"]
    )
