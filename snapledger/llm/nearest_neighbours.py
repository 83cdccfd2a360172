"""Exact maximum inner product search, implemented as a block matrix join on quantised vectors.

Queries and candidates are hash-partitioned into blocks and quantised to int8. Each (query block, candidate block) pair
forms a tile, which holds only the quantised codes. A tile's integer matrix product estimates all its scores, and the
quantisation errors bound each estimate. A query's top lower bounds across all tiles give a pruning threshold
(``floor``), and the query probes only the blocks whose upper bound reaches it. The remaining pairs are rescored in
double precision, and the top-k lists are merged with heaps. The bounds always hold, so the result matches an exhaustive
search.
"""

import heapq
from collections.abc import Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.llm.tokens import lengths_to_offsets
from snapledger.operators.joins import broadcast_if_small
from snapledger.session import pin, materialize, estimate_parallelism

_BLOCKS_SCHEMA = """dimension int, is_query boolean, block bigint, ids array<bigint>, digests array<bigint>, codes binary,
             scales array<double>, errors array<double>"""
_BOUNDS_SCHEMA = (
    "vec_id bigint, digest bigint, block bigint, lows array<double>, high double"
)
_PROBES_SCHEMA = "vec_id bigint, digest bigint, floor double, blocks array<bigint>"
_TOP_K_SCHEMA = "query_id bigint, scores array<double>, ids array<bigint>"
# The vector digest distinguishes queries that share an id.
_QUERY_KEY = ["vec_id", "digest"]
_BLOCK_KEY = ["dimension", "block"]
_MAX_BLOCK_VALUES = 2 << 20
# Number of scores a task computes per batch.
_VALUES_PER_BATCH = 1 << 20


def nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 20,
    query_block: int = 2048,
    candidate_block: int = 8192,
) -> DataFrame:
    """Return the top ``k`` candidates per query by inner product as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``embedding``; other columns are ignored. Ranks start at 1, a query never matches
    its own id, and ties go to the smaller id. Scores are summed from left to right in double precision. Only vectors of
    the same dimension are compared. Rows with a null id are skipped, as are vectors that are null, zero, or contain a
    null or non-finite component. Duplicate ids count once, with their best score. Blocks hold about ``query_block`` and
    ``candidate_block`` vectors, or fewer in high dimensions; block size does not affect the result.
    """
    if k < 1:
        raise ValueError("At least one neighbour must be asked for.")
    vectors = pin(
        _filter_valid_vectors(queries, is_query=True).unionByName(
            _filter_valid_vectors(candidates, is_query=False)
        )
    )

    def count_blocks(condition: Column, block_size: int) -> Column:
        return F.ceil(
            F.count_if(condition)
            / F.least(F.lit(block_size), F.ceil(_MAX_BLOCK_VALUES / F.col("dimension")))
        )

    is_query = F.col("is_query")
    grid = broadcast_if_small(
        vectors.groupBy("dimension")
        .agg(
            count_blocks(is_query, query_block).alias("n_rows"),
            count_blocks(~is_query, candidate_block).alias("n_columns"),
        )
        .where("n_rows > 0 AND n_columns > 0")
    )
    n_partitions = estimate_parallelism(vectors.sparkSession)
    blocked_vectors = (
        vectors.join(grid, "dimension")
        .withColumn(
            "block",
            F.pmod(F.xxhash64("vec_id"), F.expr("if(is_query, n_rows, n_columns)")),
        )
        .drop("n_rows", "n_columns")
    )
    bounds = (
        blocked_vectors.groupBy("dimension", "is_query", "block")
        .applyInArrow(
            lambda rows: _quantise(_prune_duplicate_candidates(rows, k)), _BLOCKS_SCHEMA
        )
        .join(grid, "dimension")
        .withColumn(
            "other",
            F.explode(F.expr("sequence(0, if(is_query, n_columns, n_rows) - 1)")),
        )
        .withColumns(
            {
                "row": F.expr("if(is_query, block, other)"),
                "column": F.expr("if(is_query, other, block)"),
            }
        )
        .repartition(n_partitions, "dimension", "row", "column")
        .groupBy("dimension", "row", "column")
        .applyInArrow(lambda tile: _compute_tile_bounds(tile, k), _BOUNDS_SCHEMA)
    )
    probes = (
        materialize(
            bounds.repartition(*_QUERY_KEY)
            .sortWithinPartitions(*_QUERY_KEY)
            .mapInArrow(lambda batches: _plan_probes(batches, k), _PROBES_SCHEMA)
            .join(vectors.where(is_query).dropDuplicates(_QUERY_KEY), _QUERY_KEY)
        )
        .withColumn("block", F.explode("blocks"))
        .drop("blocks")
    )

    # Salt the probes and replicate hot blocks to limit skew: no task gets more queries than a block has candidates.
    salt_counts = broadcast_if_small(
        probes.groupBy(*_BLOCK_KEY).agg(
            count_blocks(is_query, candidate_block).alias("n_shares")
        )
    )
    salts = F.expr(
        "if(is_query, array(pmod(xxhash64(vec_id), n_shares)), sequence(0, n_shares - 1))"
    )
    partial_top_k = (
        probes.unionByName(blocked_vectors.where(~is_query), allowMissingColumns=True)
        .join(salt_counts, _BLOCK_KEY)
        .withColumn("share", F.explode(salts))
        .groupBy(*_BLOCK_KEY, "share")
        .applyInArrow(lambda rows: _probe_block(rows, k), _TOP_K_SCHEMA)
    )
    by_query = partial_top_k.repartition("query_id").sortWithinPartitions("query_id")
    top_k = by_query.mapInArrow(lambda batches: _merge(batches, k), _TOP_K_SCHEMA)
    return top_k.select(
        "query_id", F.posexplode(F.arrays_zip("ids", "scores")).alias("place", "found")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.col("found.ids").alias("vec_id"),
        F.col("found.scores").alias("score"),
    )


def _filter_valid_vectors(df: DataFrame, is_query: bool) -> DataFrame:
    vector = F.col("embedding")
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    return df.where(
        F.isnotnull("vec_id") & is_finite & F.exists(vector, lambda x: x != 0)
    ).select(
        F.col("vec_id").cast("bigint"),
        vector,
        F.array_size(vector).alias("dimension"),
        F.lit(is_query).alias("is_query"),
        (F.xxhash64(vector) if is_query else F.lit(0)).alias("digest"),
    )


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return (
        pc.list_flatten(rows["embedding"])
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )


def _prune_duplicate_candidates(rows: pa.Table, k: int) -> pa.Table:
    """Keep the ``k + 1`` smallest ids among identical candidate vectors, since the rest can never be returned."""
    ids = rows["vec_id"].to_numpy()
    vectors = _to_matrix(rows)
    groups = np.unique(
        vectors.view(f"V{vectors[0].nbytes}").ravel(), return_inverse=True
    )[1]
    return rows.take(
        _top_indices_per_group(
            groups, ids, [ids], len(rows) if rows["is_query"][0].as_py() else k + 1
        )
    )


def _quantise(rows: pa.Table) -> pa.Table:
    """Quantise a block into a single row with each vector's int8 codes, scale and quantisation error norm."""
    vectors = _to_matrix(rows)
    max_abs = np.abs(vectors).max(axis=1)
    scaled = vectors / max_abs[:, None] * 127
    codes = np.rint(scaled)
    # The epsilon covers floating-point error, both here and in the scores.
    errors = np.linalg.norm(scaled - codes, axis=1) + 1e-6
    key = {name: rows[name][:1] for name in ("dimension", "is_query", "block")}
    return pa.table(
        key
        | {
            "ids": [rows["vec_id"].to_numpy()],
            "digests": [rows["digest"].to_numpy()],
            "codes": [codes.astype(np.int8).tobytes()],
            "scales": [max_abs / 127],
            "errors": [errors],
        }
    )


class _QuantisedBlock:
    """A block deserialised into NumPy arrays. ``errors`` and ``lengths`` are norms in units of each vector's scale."""

    def __init__(self, row: pa.Table):
        arrays = (
            row[name][0].values.to_numpy()
            for name in ("ids", "digests", "scales", "errors")
        )
        self.ids, self.digests, self.scales, self.errors = arrays
        self.number = row["block"][0].as_py()
        codes = np.frombuffer(row["codes"][0].as_py(), np.int8).reshape(
            len(self.ids), -1
        )
        # BLAS has no integer matrix product, so use a float type that represents every partial sum exactly.
        self.codes = codes.astype(
            np.float32 if codes.shape[1] * 127**2 < 2**24 else np.float64
        )
        self.lengths = np.linalg.norm(codes, axis=1)


def _sides(rows: pa.Table) -> tuple[pa.Table, pa.Table]:
    return rows.filter(rows["is_query"]), rows.filter(pc.invert(rows["is_query"]))


def _iter_score_bounds(
    queries: _QuantisedBlock, candidates: _QuantisedBlock
) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield lower and upper score bounds for each batch of queries, in units of the query's scale."""
    batch_size = max(1, _VALUES_PER_BATCH // len(candidates.ids))
    # With q = Q + e and c = C + f, q·c - Q·C = Q·f + e·c, and Cauchy-Schwarz bounds both terms.
    norm_bounds = np.array([candidates.errors, candidates.lengths + candidates.errors])
    for batch in (
        slice(start, start + batch_size)
        for start in range(0, len(queries.ids), batch_size)
    ):
        products = queries.codes[batch] @ candidates.codes.T
        error_bounds = (
            np.column_stack([queries.lengths[batch], queries.errors[batch]])
            @ norm_bounds
        )
        yield batch, (products - error_bounds) * candidates.scales, (
            products + error_bounds
        ) * candidates.scales


def _compute_tile_bounds(tile: pa.Table, k: int) -> pa.Table:
    """Return each query's maximum upper bound in the tile and its top ``k + 1`` lower bounds, one vector per id."""
    queries, candidates = map(_QuantisedBlock, _sides(tile))
    unique_indices = np.unique(candidates.ids, return_index=True)[1]
    n_bounds = min(k + 1, len(unique_indices))
    tables = []
    for batch, lower_bounds, upper_bounds in _iter_score_bounds(queries, candidates):
        top_bounds = np.partition(
            lower_bounds.take(unique_indices, axis=1), -n_bounds, axis=1
        )[:, -n_bounds:]
        tables.append(
            pa.table(
                {
                    "vec_id": queries.ids[batch],
                    "digest": queries.digests[batch],
                    "block": np.full(len(top_bounds), candidates.number),
                    "lows": pa.ListArray.from_arrays(
                        np.arange(len(top_bounds) + 1) * n_bounds, top_bounds.ravel()
                    ),
                    "high": upper_bounds.max(axis=1),
                }
            )
        )
    return pa.concat_tables(tables)


def _plan_probes(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Compute each query's threshold, a score ``k`` other ids are guaranteed to reach, and the blocks to probe."""

    def iter_plans() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for (vec_id, digest), tiles in groupby(rows, itemgetter(*_QUERY_KEY)):
            lower_bounds, probes = [-np.inf] * (k + 1), []
            for chunk in batched(tiles, 4096):
                lower_bounds = heapq.nlargest(
                    k + 1, chain(lower_bounds, *map(itemgetter("lows"), chunk))
                )
                block_bounds = chain(probes, map(itemgetter("high", "block"), chunk))
                probes = [
                    (upper_bound, block)
                    for upper_bound, block in block_bounds
                    if upper_bound >= lower_bounds[k]
                ]
            yield {
                "vec_id": vec_id,
                "digest": digest,
                "floor": lower_bounds[k],
                "blocks": [block for _, block in probes],
            }

    return map(pa.RecordBatch.from_pylist, map(list, batched(iter_plans(), 256)))


def _probe_block(rows: pa.Table, k: int) -> pa.Table:
    """Compute exact scores for a block's candidates that may reach a query's threshold and return its top ``k``."""
    query_rows, candidate_rows = _sides(rows)
    candidate_rows = _prune_duplicate_candidates(candidate_rows, k)
    queries = _QuantisedBlock(_quantise(query_rows))
    candidates = _QuantisedBlock(_quantise(candidate_rows))
    query_matrix = _to_matrix(query_rows)
    candidate_matrix = _to_matrix(candidate_rows)
    thresholds = query_rows["floor"].to_numpy()
    tables = []
    for batch, _, upper_bounds in _iter_score_bounds(queries, candidates):
        query_idx, candidate_idx = np.nonzero(
            (upper_bounds >= thresholds[batch, None])
            & (queries.ids[batch, None] != candidates.ids)
        )
        scores = np.zeros(len(query_idx))
        ids = candidates.ids[candidate_idx]
        for component in range(query_matrix.shape[1]):
            scores += (
                query_matrix[batch][query_idx, component]
                * candidate_matrix[candidate_idx, component]
            )
        top_idx = _top_indices_per_group(query_idx, ids, [-scores, ids], k)
        offsets = lengths_to_offsets(
            np.bincount(query_idx[top_idx], minlength=len(upper_bounds))
        )
        tables.append(
            pa.table(
                {
                    "query_id": queries.ids[batch],
                    "scores": pa.ListArray.from_arrays(offsets, scores[top_idx]),
                    "ids": pa.ListArray.from_arrays(offsets, ids[top_idx]),
                }
            )
        )
    return pa.concat_tables(tables)


def _top_indices_per_group(
    groups: np.ndarray, ids: np.ndarray, sort_keys: list[np.ndarray], limit: int
) -> np.ndarray:
    """Return the indices of the first ``limit`` distinct ids per group, ordered by group and then ``sort_keys``."""
    ranked = pd.DataFrame({"group": groups, "id": ids}).take(
        np.lexsort([*reversed(sort_keys), groups])
    )
    return ranked.drop_duplicates().groupby("group").head(limit).index.to_numpy()


def _merge(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge each query's sorted top-k lists, in chunks to bound the heap size. Input must be grouped by query."""

    def iter_merged_rows() -> Iterator[dict]:
        rows = (row for batch in batches for row in batch.to_pylist())
        for query_id, partial_results in groupby(rows, itemgetter("query_id")):
            top_k: dict[int, float] = {}
            for chunk in batched(
                (
                    zip(row["ids"], row["scores"], strict=True)
                    for row in partial_results
                ),
                256,
            ):
                ranked = heapq.merge(
                    top_k.items(), *chunk, key=lambda hit: (-hit[1], hit[0])
                )
                top_k = {}
                for vec_id, score in ranked:
                    top_k.setdefault(vec_id, score)
                    if len(top_k) == k:
                        break
            yield {
                "query_id": query_id,
                "scores": list(top_k.values()),
                "ids": list(top_k),
            }

    schema = pa.schema(
        {
            "query_id": pa.int64(),
            "scores": pa.list_(pa.float64()),
            "ids": pa.list_(pa.int64()),
        }
    )
    for rows in batched(iter_merged_rows(), 4096):
        yield pa.RecordBatch.from_pylist(rows, schema)
