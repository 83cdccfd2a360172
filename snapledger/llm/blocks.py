"""Shuffle small fixed-size records in compressed blocks.

Shuffling one row per word costs about 20 bytes per row, several times the size of the text. Records with the same
destination are therefore packed into one row and byte-transposed, so only high-entropy bytes take up space once
compressed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

BLOCK_SCHEMA = "address bigint, kind string, block binary"
FAN_OUT = 4096

_ARROW_SCHEMA = pa.schema(
    {"address": pa.int64(), "kind": pa.string(), "block": pa.binary()}
)


@dataclass(frozen=True)
class ShuffleChannel:
    """Serializes and routes one record kind. The shuffle key is ``address``, with about ``n_addresses`` values.

    Each sender emits at most about ``fan_out`` blocks. With more addresses than that, blocks would shrink to single
    records, so records are radix-partitioned by address, low digits first, at the cost of one extra shuffle per digit.
    """

    kind: str
    dtype: np.dtype
    n_addresses: int = 1
    fan_out: int = FAN_OUT

    def records(self, count: int, **fields: np.ndarray | int) -> np.ndarray:
        """Create a structured array of ``count`` records with the given field values. Other fields are zero."""
        records = np.zeros(count, self.dtype)
        for name, values in fields.items():
            records[name] = values
        return records

    def pack(self, records: np.ndarray, shuffle_round: int = 1) -> pa.RecordBatch:
        """Partition ``records`` into compressed blocks for the given shuffle round."""
        modulus = self.fan_out**shuffle_round
        groups, keys = pd.factorize(
            records["address"] % modulus
            if modulus < self.n_addresses
            else records["address"]
        )
        order = np.argsort(groups.astype(np.min_scalar_type(len(keys))), kind="stable")
        record_bytes = records.view(np.uint8).reshape(len(records), self.dtype.itemsize)
        compressor = zstandard.ZstdCompressor(level=1)
        group_indices = np.split(order, np.cumsum(np.bincount(groups)))[:-1]
        blocks = [
            compressor.compress(record_bytes.take(indices, axis=0).T.tobytes())
            for indices in group_indices
        ]
        return pa.record_batch(
            [keys, [self.kind] * len(keys), blocks], schema=_ARROW_SCHEMA
        )

    def unpack(self, blocks: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Decompress this channel's blocks and return their records."""
        decompressor = zstandard.ZstdDecompressor()
        record_size = self.dtype.itemsize
        packed = blocks["block"].filter(pc.equal(blocks["kind"], self.kind)).to_pylist()
        record_bytes = np.empty(
            (
                sum(map(zstandard.frame_content_size, packed)) // record_size,
                record_size,
            ),
            np.uint8,
        )
        offset = 0
        for block in packed:
            decoded = (
                np.frombuffer(decompressor.decompress(block), np.uint8)
                .reshape(record_size, -1)
                .T
            )
            record_bytes[offset : offset + len(decoded)] = decoded
            offset += len(decoded)
        return record_bytes.reshape(-1).view(self.dtype)

    def others(self, blocks: pa.Table | pa.RecordBatch) -> list[pa.RecordBatch]:
        """Return the blocks that belong to other channels."""
        return (
            pa.table(blocks)
            .filter(pc.not_equal(blocks["kind"], self.kind))
            .cast(_ARROW_SCHEMA)
            .to_batches()
        )

    def relayed(
        self, blocks: DataFrame, n_partitions: int, shuffle_round: int = 1
    ) -> DataFrame:
        """Shuffle and repack until each of this channel's blocks is keyed by its records' full address."""
        if self.fan_out**shuffle_round >= self.n_addresses:
            return blocks

        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from self.others(batch)
                for start in range(0, len(batch), self.fan_out):
                    yield self.pack(
                        self.unpack(batch.slice(start, self.fan_out)), shuffle_round + 1
                    )

        shuffled_df = blocks.repartition(n_partitions, "address").sortWithinPartitions(
            "address"
        )
        return self.relayed(
            shuffled_df.mapInArrow(repack, BLOCK_SCHEMA),
            n_partitions,
            shuffle_round + 1,
        )
