"""Join helpers that handle skewed keys."""

from collections.abc import Iterable, Sequence
from functools import reduce
from operator import and_

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from snapledger.session import pin, estimate_parallelism

MAX_BROADCAST_ROWS = 100_000
MAX_BROADCAST_BYTES = 32 << 20
MAX_BROADCAST_POSITIONS = 1_000_000

# The Bloom filter uses 16 bits per key, stored in blocks of 64-bit words, and is capped at 32 MiB.
MAX_SIEVE_KEYS = 1 << 24
_WORDS_PER_BLOCK = 32
_KEYS_PER_BLOCK = 4 * _WORDS_PER_BLOCK


def local_frame(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so it needs no Python worker and the optimizer knows its size."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def _measure_for_broadcast(materialized: DataFrame, max_rows: int) -> tuple[int, bool]:
    """Return the row count and whether the DataFrame is small enough to broadcast."""
    row_bytes = F.octet_length(F.struct("*").cast("string"))
    n_rows, n_bytes = materialized.agg(
        F.count("*"), F.zeroifnull(F.sum(row_bytes))
    ).first()
    return n_rows, n_rows <= max_rows and n_bytes <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Materialize ``df`` and add a broadcast hint if it is small enough; otherwise fall back to a shuffle join."""
    materialized = pin(df)
    _, is_small = _measure_for_broadcast(materialized, max_rows)
    return F.broadcast(materialized) if is_small else materialized


def bloom_filter_rows(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], n_keys: int
) -> DataFrame:
    """Filter ``rows`` to the keys in ``lookup`` without shuffling them. The false positive rate is about 0.5%.

    The Bloom filter is stored in a broadcast table, and each key sets four bits of one word. Above ``MAX_SIEVE_KEYS``
    the false positive rate increases, but there are never false negatives.
    """
    n_blocks = min(n_keys, MAX_SIEVE_KEYS) // _KEYS_PER_BLOCK + 1
    key_hash = F.xxhash64(
        *[F.col(name).try_cast(rows.schema[name].dataType) for name in key]
    ).alias("_digest")
    block = F.expr(f"pmod(_digest >> 32, {n_blocks})")
    word = F.expr(f"int(pmod(_digest >> 24, {_WORDS_PER_BLOCK}))")
    mask = F.expr(
        " | ".join(
            f"shiftleft(1L, int((_digest >> {shift}) & 63))" for shift in (0, 6, 12, 18)
        )
    )
    words = F.array(
        *[
            F.bit_or(F.when(word == i, mask).otherwise(0))
            for i in range(_WORDS_PER_BLOCK)
        ]
    )
    # Repartition the hashes by block first, so that each task does not shuffle its own full-size partial filter.
    hashes = lookup.select(key_hash).withColumn("_block", block).repartition("_block")
    bloom_filter = F.broadcast(hashes.groupBy("_block").agg(words.alias("_words")))
    might_contain = (block == F.col("_block")) & (
        F.get("_words", word).bitwiseAND(mask) == mask
    )
    return (
        rows.select("*", key_hash)
        .join(bloom_filter, might_contain)
        .drop("_digest", "_block", "_words")
    )


def fetch_rows_by_key(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    max_broadcast_rows: int = MAX_BROADCAST_POSITIONS,
    together: Sequence[str] = (),
) -> DataFrame:
    """Fetch the wide ``rows`` whose ``key`` appears in a precomputed ``lookup`` table.

    ``lookup`` should have only a few small columns. It is broadcast if it fits the broadcast limits, which avoids
    shuffling ``rows``. Otherwise a Bloom filter prunes ``rows``, so only matches and false positives are shuffled, once.

    ``together`` is a subset of the key that has few lookup rows per value and that the caller groups or joins on next.
    The caller can then reuse that shuffle, provided the Bloom filter drops the non-matching rows of any hot value.
    """
    materialized = pin(lookup)
    n_keys, is_small = _measure_for_broadcast(materialized, max_broadcast_rows)
    if is_small:
        return rows.join(F.broadcast(materialized), list(key))
    candidates = bloom_filter_rows(rows, materialized, key, n_keys)
    if not together or n_keys > MAX_SIEVE_KEYS:
        return candidates.join(materialized, list(key))
    entry_fields = [name for name in materialized.columns if name not in together]
    grouped_lookup = materialized.groupBy(*together).agg(
        F.collect_list(F.struct(*entry_fields)).alias("_listed")
    )
    other_keys = [name for name in entry_fields if name in key]
    matches = F.filter(
        "_listed",
        lambda x: reduce(
            and_, (x[name] == F.col(name) for name in other_keys), F.lit(True)
        ),
    )
    value_columns = [
        F.col("_own")[name].alias(name) for name in entry_fields if name not in key
    ]
    joined = candidates.join(grouped_lookup, list(together)).withColumn(
        "_own", F.explode(matches)
    )
    return joined.select(
        *key, *[name for name in rows.columns if name not in key], *value_columns
    )


def null_safe_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``key`` with null-safe equality, keeping one copy of the key columns.

    ``lookup`` is typically aggregated by ``key``. A regular join would reuse that aggregate's partitioning, which
    prevents adaptive query execution (AQE) from splitting skewed partitions. Null-safe keys are hashed differently,
    so both sides are shuffled for the join itself and a hot key can be spread across tasks.
    """
    aliases = {name: f"_fact_{name}" for name in key}
    conditions = [
        F.equal_null(F.col(name), F.col(alias)) for name, alias in aliases.items()
    ]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def salted_join(
    rows: DataFrame, others: Sequence[DataFrame], key: Sequence[str], salt_by: str
) -> DataFrame:
    """Run a many-to-many join with salting, so that a hot key's output is spread across tasks.

    AQE detects skew from a join's input size, so it would not split these partitions. ``rows`` is salted with a hash
    of the ``salt_by`` column, and ``others`` are replicated for each salt. A key never has more salts than rows.
    """
    n_partitions = estimate_parallelism(rows.sparkSession)
    n_salts = broadcast_if_small(
        rows.groupBy(*key).agg(
            F.least(F.count("*"), F.lit(n_partitions)).alias("_shares")
        )
    )
    salted = rows.join(n_salts, list(key)).withColumn(
        "_share", F.pmod(F.xxhash64(salt_by), "_shares")
    )
    joined = salted.drop("_shares").repartition(n_partitions, *key, "_share")
    for other in others:
        replicated = other.join(n_salts, list(key)).withColumn(
            "_share", F.expr("explode(sequence(0, _shares - 1))")
        )
        joined = joined.join(replicated.drop("_shares"), [*key, "_share"])
    return joined.drop("_share")
