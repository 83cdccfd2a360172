"""k-means on quantised integer vectors, with distances computed from per-dimension lookup tables.

Components are scaled and floored, so each dimension has few distinct values. In each iteration, a task precomputes the
squared difference for every dimension, every distinct value in its block of vectors, and every centroid. A vector's
distances to all centroids are then the sum of one lookup table row per dimension.

All arithmetic is on integers, so the result does not depend on partitioning or summation order. Vectors are never
shuffled: each task emits one partial sum per cluster, regardless of cluster size. The rare vector or centroid that
could overflow 64-bit arithmetic falls back to Python's arbitrary-precision integers, without slowing down the rest.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.operators.joins import local_frame
from snapledger.session import pin

MAX_CENTROID_VALUES = 1 << 23
"""Maximum number of components across all centroids, which are sent to every task."""

# Squared distances always fit in 64 bits when both vectors have a squared norm below this limit.
_MAX_SQUARED_NORM = 2.0**60
# Number of distances a task computes at a time.
_DISTANCES_PER_BLOCK = 1 << 18
# Arbitrary-precision sums are split into digits of this many bits, which Spark can safely sum over billions of tasks.
_DIGIT_BITS = 32


@dataclass(frozen=True)
class ClusteringResult:
    """The result of ``cluster_vectors``."""

    members: DataFrame
    """One row per vector: ``vec_id``, its ``cluster`` and its squared ``distance`` from that cluster's centroid."""
    clusters: DataFrame
    """One row per ``cluster``, including empty ones: its integer ``centroid``, its ``size`` and ``cluster_inertia``,
    the sum of its members' distances. Each row also has the total ``inertia``."""
    centroids: list[list[int]]
    """The exact centroids, in cluster order. In both DataFrames, values that overflow 64 bits are null."""


def cluster_vectors(
    embeddings: DataFrame,
    k: int,
    dimension: int,
    rounds: int = 10,
    scale: int = 256,
    seed: int = 0,
) -> ClusteringResult:
    """Run k-means on the ``embedding`` column, quantising each component ``x`` to ``floor(scale * x)``.

    Centroids are numbered from 0 and initialised to the ``k`` vectors with the smallest SHA-256 of ``seed:vec_id``, or
    to all vectors if there are fewer. Each round assigns every vector to its nearest centroid, breaking ties by lowest
    cluster id, and updates every centroid to the floored mean of its vectors. Empty clusters keep their centroid. A
    final assignment follows the last round.

    Rows with a null ``vec_id`` are skipped, as are vectors that are null, are not of length ``dimension``, or contain
    a component that is null or non-finite after scaling. All others are included, regardless of magnitude. Duplicate
    rows each count; initial vectors that share an id are ordered by value. Other columns are ignored, and empty input
    produces no clusters.
    """
    if k < 1 or dimension < 1 or k * dimension > MAX_CENTROID_VALUES:
        raise ValueError(
            f"k and the dimension must be positive, and their product at most {MAX_CENTROID_VALUES}."
        )
    points = pin(_quantise_embeddings(embeddings, dimension, scale))
    sample_hash = F.sha2(
        F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256
    )
    centroids = _to_integer_array(
        _to_matrix(
            points.orderBy(sample_hash, "point").limit(k).toArrow()["point"], dimension
        )
    )
    for _ in range(rounds):
        previous = centroids
        centroids = _update_centroids(centroids, points)
        if np.array_equal(previous, centroids):
            break
    members = pin(_assign_clusters(points, centroids))
    return ClusteringResult(
        members, _summarise_clusters(centroids, members), centroids.tolist()
    )


def assign_vectors(
    embeddings: DataFrame, centroids: list[list[int]], scale: int = 256
) -> DataFrame:
    """Assign new vectors to ``centroids`` fitted at the same scale, returning ``members`` as in ``cluster_vectors``."""
    if not centroids:
        raise ValueError("There is no centroid to assign vectors to.")
    return _assign_clusters(
        _quantise_embeddings(embeddings, len(centroids[0]), scale),
        _to_integer_array(np.array(centroids, object)),
    )


def nearest_centroids(
    points: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the nearest centroid's index (lowest on ties) and squared distance for each integer-valued point."""
    clusters = np.zeros(len(points), np.int32)
    distances = np.full(len(points), np.inf, object)
    for rows, centroid_ids in product(
        _split_by_magnitude(points), _split_by_magnitude(centroids)
    ):
        dist_matrix = _compute_distances(
            _to_integer_array(points[rows]), _to_integer_array(centroids[centroid_ids])
        )
        nearest = centroid_ids[dist_matrix.argmin(axis=1)]
        min_dist = dist_matrix.min(axis=1)
        best_dist = distances[rows]
        is_better = (min_dist < best_dist) | (
            (min_dist == best_dist) & (nearest < clusters[rows])
        )
        clusters[rows[is_better]], distances[rows[is_better]] = (
            nearest[is_better],
            min_dist[is_better],
        )
    return clusters, distances


def _compute_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    distances = np.zeros(
        (len(points), len(centroids)), np.result_type(points, centroids)
    )
    for point_values, centroid_values in zip(points.T, centroids.T, strict=True):
        codes, uniques = pd.factorize(point_values)
        lookup_table = np.square(uniques[:, None] - centroid_values)
        distances += lookup_table[codes]
    return distances


def _is_small(vectors: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return (
            np.square(vectors.astype(float, copy=False)).sum(axis=1) < _MAX_SQUARED_NORM
        )


def _split_by_magnitude(vectors: np.ndarray) -> list[np.ndarray]:
    """Split row indices into those safe for 64-bit arithmetic and the rest, omitting empty groups."""
    is_small = _is_small(vectors)
    return [rows for rows in map(np.flatnonzero, (is_small, ~is_small)) if len(rows)]


def _to_integer_array(vectors: np.ndarray) -> np.ndarray:
    """Cast integer-valued vectors to int64 if all are small enough, otherwise to arbitrary-precision integers."""
    return (
        vectors.astype(np.int64)
        if _is_small(vectors).all()
        else np.frompyfunc(int, 1, 1)(vectors)
    )


def _quantise_embeddings(
    embeddings: DataFrame, dimension: int, scale: int
) -> DataFrame:
    """Drop invalid vectors, then scale and floor the rest. Values stay doubles, which represent them exactly."""

    def apply_scale(component: Column) -> Column:
        return component.cast("double") * scale

    def safe_floor(value: Column) -> Column:
        # Larger doubles are already integral, and may overflow the bigint that Spark's floor returns.
        return F.when(
            F.abs(value) < 2.0**52, F.floor(value).cast("double")
        ).otherwise(value)

    # A null component makes this null, and Spark treats NaN as greater than any number.
    is_finite = F.forall("embedding", lambda x: F.abs(apply_scale(x)) < np.inf)
    valid = embeddings.where(
        F.isnotnull("vec_id") & (F.array_size("embedding") == dimension) & is_finite
    )
    point = F.transform("embedding", lambda x: safe_floor(apply_scale(x))).alias(
        "point"
    )
    return valid.select(F.col("vec_id").cast("bigint"), point)


def _to_matrix(list_array: pa.Array | pa.ChunkedArray, dimension: int) -> np.ndarray:
    return pc.list_flatten(list_array).to_numpy().reshape(-1, dimension)


def _blocks(
    batches: Iterator[pa.RecordBatch], n_centroids: int
) -> Iterator[pa.RecordBatch]:
    block_size = max(_DISTANCES_PER_BLOCK // max(n_centroids, 1), 1)
    return (
        batch.slice(start, block_size)
        for batch in batches
        for start in range(0, len(batch), block_size)
    )


def _split_digits(values: np.ndarray) -> Iterator[np.ndarray]:
    """Yield the digits of arbitrary-precision integers, least significant first. The last digit is signed."""
    while (np.abs(values) >> _DIGIT_BITS).any():
        yield (values % (1 << _DIGIT_BITS)).astype(np.int64)
        values = values >> _DIGIT_BITS
    yield values.astype(np.int64)


def _update_centroids(centroids: np.ndarray, points: DataFrame) -> np.ndarray:
    """Run one k-means iteration and return the updated centroids."""
    n_centroids, dimension = centroids.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums_by_dtype = {}
        sizes = np.zeros(n_centroids, np.int64)
        for block in _blocks(batches, n_centroids):
            vectors = _to_matrix(block["point"], dimension)
            clusters = nearest_centroids(vectors, centroids)[0]
            sizes += np.bincount(clusters, minlength=n_centroids)
            for rows in _split_by_magnitude(vectors):
                int_vectors = _to_integer_array(vectors[rows])
                sums = sums_by_dtype.setdefault(
                    int_vectors.dtype, np.zeros(centroids.shape, int_vectors.dtype)
                )
                np.add.at(sums, clusters[rows], int_vectors)
        non_empty = np.flatnonzero(sizes)
        # Append each cluster's size as an extra component.
        task_sums = sum(
            (sums[non_empty] for sums in sums_by_dtype.values()),
            np.zeros((len(non_empty), dimension), object),
        )
        for place, digits in enumerate(
            _split_digits(np.column_stack([task_sums, sizes[non_empty]]))
        ):
            digit_lists = pa.ListArray.from_arrays(
                np.arange(len(non_empty) + 1) * (dimension + 1), digits.ravel()
            )
            yield pa.record_batch(
                {
                    "cluster": non_empty,
                    "place": np.full(len(non_empty), place),
                    "digits": digit_lists,
                }
            )

    digit_sums = (
        points.select("point")
        .mapInArrow(
            compute_partial_sums, "cluster bigint, place bigint, digits array<bigint>"
        )
        .select("cluster", "place", F.posexplode("digits").alias("component", "digit"))
        .groupBy("cluster", "component", "place")
        .sum("digit")
        .toArrow()
    )
    clusters, components, places, digits = (
        column.to_numpy() for column in digit_sums.columns
    )
    totals = np.zeros((n_centroids, dimension + 1), object)
    np.add.at(
        totals,
        (clusters, components),
        digits.astype(object) << (places * _DIGIT_BITS).astype(object),
    )
    updated = centroids.astype(object)
    non_empty = np.unique(clusters)
    updated[non_empty] = totals[non_empty, :-1] // totals[non_empty, -1:]
    return _to_integer_array(updated)


def _int64_or_none(number: int | float) -> int | None:
    return number if -(2**63) <= number < 2**63 else None


def _assign_clusters(points: DataFrame, centroids: np.ndarray) -> DataFrame:
    n_centroids, dimension = centroids.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches, n_centroids):
            clusters, distances = nearest_centroids(
                _to_matrix(block["point"], dimension), centroids
            )
            assignments = {
                "cluster": clusters,
                "distance": pa.array(map(_int64_or_none, distances), pa.int64()),
            }
            yield pa.record_batch({"vec_id": block["vec_id"]} | assignments)

    return points.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint")


def _summarise_clusters(centroids: np.ndarray, members: DataFrame) -> DataFrame:
    aggregates = (
        F.count("*"),
        F.count("distance"),
        F.sum(F.col("distance").cast("decimal(28,0)")),
    )
    sizes = [0] * len(centroids)
    inertias = [0] * len(centroids)
    for cluster, size, n_non_null, total in (
        members.groupBy("cluster").agg(*aggregates).collect()
    ):
        sizes[cluster], inertias[cluster] = size, (
            int(total) if n_non_null == size else np.inf
        )
    inertia = _int64_or_none(sum(inertias))
    rows = [
        (
            cluster,
            list(map(_int64_or_none, centroid)),
            sizes[cluster],
            _int64_or_none(inertias[cluster]),
            inertia,
        )
        for cluster, centroid in enumerate(centroids.tolist())
    ]
    schema = "cluster int, centroid array<bigint>, size bigint, cluster_inertia bigint, inertia bigint"
    return local_frame(members.sparkSession, rows, schema)
