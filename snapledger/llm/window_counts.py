"""Count every window of consecutive words (n-gram) across the corpus and join the counts back to each document.

This takes two shuffles, neither of which moves any text:

1. Each *chunk*, a few megabytes of documents, emits one count request per distinct window. Even a window that appears
   in a third of the corpus therefore costs only one request per chunk. Requests are bucketed by hash and aggregated.
2. Windows that appear in multiple documents get a response. Responses are grouped with their chunk's document list and
   its *repeats*: later occurrences within the chunk, which reuse the response for the first occurrence.

A window is identified by a 64-bit Rabin-Karp hash within a bucket selected by a second, independent hash. Bucket size
stays constant as the corpus grows, so the collision probability per window stays near 2**-44 at any scale.

Requests are several times the size of the stored text. When the number of buckets exceeds a chunk's fan-out, they are
counted in multiple *passes*, one range of buckets at a time, and each pass's shuffle files are freed before the next.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import Literal

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from snapledger.llm.blocks import BLOCK_SCHEMA, FAN_OUT, ShuffleChannel
from snapledger.llm.documents import text_checksum, valid_utf8_text
from snapledger.llm.tokens import (
    WHITE_SPACE_TOKENIZER,
    CHUNK_BYTES,
    RollingHash,
    lengths_to_offsets,
    iter_chunks,
    mix64,
    sliding_windows,
)
from snapledger.session import pin, materialize, estimate_parallelism

# ``window`` is the window's index within its chunk. ``more`` is the sum of the hashed ids of the chunk's documents
# after ``doc_id`` that also contain the window.
_REQUEST_DTYPE = np.dtype(
    [
        ("address", "i8"),
        ("piece", "i8"),
        ("hash", "u8"),
        ("doc_id", "i8"),
        ("more", "u8"),
        ("n_docs", "i4"),
        ("window", "i4"),
    ]
)
_RESPONSE_DTYPE = np.dtype(
    [("address", "i8"), ("holders", "i8"), ("n_docs", "i8"), ("window", "i4")]
)
_REPEAT_CHANNEL = ShuffleChannel(
    "echo",
    np.dtype([("address", "i8"), ("window", "i4"), ("first", "i4"), ("again", "?")]),
)
_DOCUMENT_CHANNEL = ShuffleChannel(
    "document",
    np.dtype([("address", "i8"), ("doc_id", "i8"), ("checksum", "i8"), ("size", "i4")]),
)

# Each pass rescans the corpus. Beyond this limit, each pass relays its requests instead; see ``ShuffleChannel``.
_MAX_TURNS = 6
_BUCKETS_PER_TASK = 8
_CHUNKS_PER_TASK = 32


@dataclass(frozen=True)
class CountedChunk:
    """A chunk of documents and their window counts in text order. Document ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    doc_ids: np.ndarray
    checksums: np.ndarray
    bounds: np.ndarray
    n_docs: np.ndarray
    """Document frequency: the number of corpus rows that contain the window."""
    holders: np.ndarray
    """Aggregate of those rows' ids, set only when ``n_docs > 1``; see ``WindowCounter.holders``."""
    again: np.ndarray
    """Whether the window appeared earlier in the same document."""


@dataclass(frozen=True)
class WindowCounter:
    """Counts windows of ``width`` whitespace-separated words. Rows with a null ``doc_id`` are ignored."""

    width: int
    holders: Literal["smallest", "digest"]
    """How to aggregate the documents containing a window: minimum ``doc_id``, or a 64-bit digest of all their ids."""
    lower_case: bool = False
    """Whether to lowercase ASCII letters before hashing."""
    short_texts_count: bool = False
    """Whether a text with fewer than ``width`` words counts as one window instead of none."""
    piece_bytes: int = CHUNK_BYTES
    fan_out: int = FAN_OUT

    def apply(
        self,
        docs: DataFrame,
        summarise: Callable[[CountedChunk], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Count the windows in ``docs``, apply ``summarise`` to each chunk and return the resulting rows."""
        n_chunks = (
            docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
        ) // self.piece_bytes + 1
        n_buckets = max(
            n_chunks // 2,
            min(4 * estimate_parallelism(docs.sparkSession), self.fan_out),
        )
        n_passes = min(-(-n_buckets // self.fan_out), _MAX_TURNS)
        request_channel = ShuffleChannel(
            "question", _REQUEST_DTYPE, -(-n_buckets // n_passes), self.fan_out
        )
        response_channel = ShuffleChannel(
            "answer", _RESPONSE_DTYPE, n_chunks, self.fan_out
        )

        def emit_requests(
            pass_index: int, batches: Iterator[pa.RecordBatch]
        ) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch[rows]
                for batch in batches
                for rows in iter_chunks(batch["text"], self.piece_bytes)
            )
            for index, chunk in enumerate(
                chunks, TaskContext.get().partitionId() << 32
            ):
                yield from self._ask(
                    chunk,
                    mix64(np.array([index])).view(np.int64)[0],
                    request_channel,
                    pass_index,
                    n_passes,
                )

        def count_bucket(blocks: pa.Table) -> pa.Table:
            responses = response_channel.pack(
                self._count(request_channel.unpack(blocks), response_channel)
            )
            return pa.Table.from_batches([responses, *request_channel.others(blocks)])

        def run_pass(texts: DataFrame, pass_index: int) -> DataFrame:
            requests = texts.mapInArrow(
                partial(emit_requests, pass_index), BLOCK_SCHEMA
            )
            return _group_by_address(
                request_channel, requests, _BUCKETS_PER_TASK
            ).applyInArrow(count_bucket, BLOCK_SCHEMA)

        def summarise_chunk(blocks: pa.Table) -> pa.Table:
            return summarise(
                _build_counted_chunk(
                    _DOCUMENT_CHANNEL.unpack(blocks),
                    response_channel.unpack(blocks),
                    _REPEAT_CHANNEL.unpack(blocks),
                )
            )

        # Sort so that each window's smallest id comes first in a chunk, and task retries produce the same chunks.
        texts = (
            docs.select(
                F.col("doc_id").cast("bigint"),
                text_checksum().alias("checksum"),
                valid_utf8_text().alias("text"),
            )
            .where(F.isnotnull("doc_id"))
            .sortWithinPartitions("doc_id", "checksum")
        )
        if n_passes == 1:
            counts_df = run_pass(texts, 0)
        else:
            # Every pass must produce the same chunks, even if the cluster changes between passes.
            pinned_df = pin(texts)
            counts_df = reduce(
                DataFrame.union,
                [materialize(run_pass(pinned_df, i)) for i in range(n_passes)],
            )
        return _group_by_address(
            response_channel, counts_df, _CHUNKS_PER_TASK
        ).applyInArrow(summarise_chunk, schema)

    def _hash_windows(
        self, texts: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's row index, identifying hash and bucket hash."""
        tokens = WHITE_SPACE_TOKENIZER(
            pc.ascii_lower(texts) if self.lower_case else texts
        )
        widths = np.clip(
            np.diff(tokens.bounds),
            1 if self.short_texts_count else self.width,
            self.width,
        )
        starts, rows = sliding_windows(tokens.bounds, widths)
        word_hashes = tokens.hashes()
        ends = starts + widths[rows]
        return (
            rows,
            RollingHash(word_hashes).of(starts, ends),
            RollingHash(mix64(word_hashes)).of(starts, ends),
        )

    def _ask(
        self,
        chunk: pa.RecordBatch,
        chunk_id: int,
        request_channel: ShuffleChannel,
        pass_index: int,
        n_passes: int,
    ) -> Iterator[pa.RecordBatch]:
        doc_ids = chunk["doc_id"].to_numpy()
        rows, hashes, bucket_hashes = self._hash_windows(chunk["text"])
        # Codes are assigned in order of appearance, so the running maximum increases exactly at first occurrences.
        codes = pd.factorize(hashes)[0]
        is_first = np.diff(np.maximum.accumulate(codes), prepend=-1) > 0
        unique_idx = np.flatnonzero(is_first)
        repeat_idx = np.flatnonzero(~is_first)
        first_idx = unique_idx[codes[repeat_idx]]
        seen_in_doc = (rows[repeat_idx] == rows[first_idx]) | pd.Index(
            codes[repeat_idx] * len(chunk) + rows[repeat_idx]
        ).duplicated()
        if pass_index == 0:
            doc_fields = {
                "checksum": chunk["checksum"].to_numpy(),
                "size": np.bincount(rows, minlength=len(chunk)),
            }
            yield _DOCUMENT_CHANNEL.pack(
                _DOCUMENT_CHANNEL.records(
                    len(chunk), address=chunk_id, doc_id=doc_ids, **doc_fields
                )
            )
            yield _REPEAT_CHANNEL.pack(
                _REPEAT_CHANNEL.records(
                    len(repeat_idx),
                    address=chunk_id,
                    window=repeat_idx,
                    first=first_idx,
                    again=seen_in_doc,
                )
            )

        requests = request_channel.records(
            len(unique_idx),
            address=(bucket_hashes[unique_idx] >> 16) % request_channel.n_addresses,
            piece=chunk_id,
            window=unique_idx,
            hash=hashes[unique_idx],
            doc_id=doc_ids[rows[unique_idx]],
            n_docs=1,
        )
        cross_doc_idx = repeat_idx[~seen_in_doc]
        np.add.at(requests["n_docs"], codes[cross_doc_idx], 1)
        np.add.at(
            requests["more"], codes[cross_doc_idx], mix64(doc_ids[rows[cross_doc_idx]])
        )
        yield request_channel.pack(
            requests
            if n_passes == 1
            else requests[mix64(bucket_hashes[unique_idx]) % n_passes == pass_index]
        )

    def _count(
        self, requests: np.ndarray, response_channel: ShuffleChannel
    ) -> np.ndarray:
        codes, unique_hashes = pd.factorize(requests["hash"])
        n_docs = np.bincount(codes, requests["n_docs"])
        duplicate_idx = np.flatnonzero(n_docs[codes] > 1)
        requests = requests.take(duplicate_idx)
        codes = codes[duplicate_idx]
        if self.holders == "smallest":
            doc_id_aggs = np.full(len(unique_hashes), np.iinfo(np.int64).max)
            np.minimum.at(doc_id_aggs, codes, requests["doc_id"])
        else:
            doc_id_aggs = np.zeros(len(unique_hashes), np.int64)
            np.add.at(
                doc_id_aggs,
                codes,
                (mix64(requests["doc_id"]) + requests["more"]).view(np.int64),
            )
        return response_channel.records(
            len(requests),
            address=requests["piece"],
            window=requests["window"],
            n_docs=n_docs[codes],
            holders=doc_id_aggs[codes],
        )


def _group_by_address(
    channel: ShuffleChannel, blocks: DataFrame, addresses_per_task: int
) -> GroupedData:
    """Group blocks by address, scaling the number of partitions with the corpus size."""
    n_partitions = max(
        estimate_parallelism(blocks.sparkSession),
        channel.n_addresses // addresses_per_task,
    )
    return (
        channel.relayed(blocks, n_partitions)
        .repartition(n_partitions, "address")
        .groupBy("address")
    )


def _build_counted_chunk(
    documents: np.ndarray, responses: np.ndarray, repeats: np.ndarray
) -> CountedChunk:
    offsets = lengths_to_offsets(documents["size"])
    n_docs = np.ones(offsets[-1], np.int64)
    doc_id_aggs = np.zeros(offsets[-1], np.int64)
    seen_in_doc = np.zeros(offsets[-1], bool)
    for values, response_values in (
        (n_docs, responses["n_docs"]),
        (doc_id_aggs, responses["holders"]),
    ):
        values[responses["window"]] = response_values
        values[repeats["window"]] = values[repeats["first"]]
    seen_in_doc[repeats["window"]] = repeats["again"]
    return CountedChunk(
        documents["doc_id"].copy(),
        documents["checksum"].copy(),
        offsets,
        n_docs,
        doc_id_aggs,
        seen_in_doc,
    )
