"""Tests that lookup-table k-means matches an integer reference implementation of Lloyd's algorithm."""

import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from snapledger.llm.clustering import assign_vectors, cluster_vectors, nearest_centroids
from snapledger.operators.joins import local_frame
from tests.llm.corpora import with_conflicting_columns

INVALID_VECTORS = [
    None,
    [],
    [1.0],
    [1.0, 2.0, 3.0, 4.0],
    [None, 0.0, 0.0],
    [math.nan, 0, 0],
    [0, -math.inf, 0],
]


def make_vectors_df(spark, rows, n_partitions: int = 3):
    return local_frame(
        spark, rows, "vec_id bigint, embedding array<double>"
    ).repartition(n_partitions)


def nearest(point: list[int], centroids: list[list[int]]) -> tuple[int, int]:
    distances = [
        sum((x - c) ** 2 for x, c in zip(point, centroid, strict=True))
        for centroid in centroids
    ]
    return distances.index(min(distances)), min(distances)


def reference_kmeans(
    rows: list[tuple], k: int, rounds: int, scale: int, seed: int
) -> tuple[Counter, list[list[int]]]:
    points = [
        (vec_id, [math.floor(scale * x) for x in vector]) for vec_id, vector in rows
    ]
    shuffled = sorted(
        (hashlib.sha256(f"{seed}:{vec_id}".encode()).hexdigest(), point)
        for vec_id, point in points
    )
    centroids = [point for _, point in shuffled[:k]]
    for _ in range(rounds):
        clusters = [
            [point for _, point in points if nearest(point, centroids)[0] == n]
            for n in range(len(centroids))
        ]
        means = [
            [sum(values) // len(cluster) for values in zip(*cluster, strict=True)]
            for cluster in clusters
        ]
        centroids = [
            mean or centroid for mean, centroid in zip(means, centroids, strict=True)
        ]
    return (
        Counter((vec_id, *nearest(point, centroids)) for vec_id, point in points),
        centroids,
    )


@settings(deadline=None)
@given(
    arrays(
        np.int64, (12, 3), elements=st.integers(-2, 2) | st.integers(-(2**29), 2**29)
    )
)
def test_nearest_centroids_returns_exact_distances(values):
    points, centroids = values[4:], values[:4]
    actual = list(zip(*nearest_centroids(points, centroids), strict=True))
    assert actual == [nearest(point, centroids.tolist()) for point in points.tolist()]


@pytest.mark.parametrize(
    ("k", "rounds", "scale", "n_partitions"),
    [(12, 4, 256, 7), (9, 6, 1, 1), (5, 0, 10, 3)],
)
def test_clustering_matches_reference_kmeans(spark, k, rounds, scale, n_partitions):
    rng = random.Random(k)
    rows = [
        (n, [rng.gauss(0, 1) for _ in range(3)] if n % 3 else [0.5, -0.5, 0.0])
        for n in range(-20, 220)
    ]
    rows += [rows[1], (rows[2][0], [3.0, 3.0, 3.0]), (900, [4e6, 0.0, -0.0])]
    invalid_rows = [*enumerate(INVALID_VECTORS, 1000), (None, [1.0, 1.0, 1.0])]
    vectors_df = with_conflicting_columns(
        make_vectors_df(spark, rows + invalid_rows, n_partitions)
    )
    result = cluster_vectors(
        vectors_df, k, dimension=3, rounds=rounds, scale=scale, seed=4
    )

    members, centroids = reference_kmeans(rows, k, rounds, scale, seed=4)
    assert Counter(map(tuple, result.members.collect())) == members
    distances = [
        [distance for _, cluster, distance in members.elements() if cluster == n]
        for n in range(k)
    ]
    assert sorted(map(tuple, result.clusters.collect())) == [
        (
            n,
            centroids[n],
            len(cluster_distances),
            sum(cluster_distances),
            sum(map(sum, distances)),
        )
        for n, cluster_distances in enumerate(distances)
    ]


@settings(deadline=None)
@given(
    arrays(
        float,
        (12, 2),
        elements=st.sampled_from(
            [0, 1, -1, 2**29, 2**30, -(2**30), 2**31, 2.0**70, -1e300]
        ),
    )
)
def test_nearest_centroids_is_exact_beyond_int64_and_ties_pick_first_centroid(values):
    int_values = [list(map(int, row)) for row in values]
    actual = list(zip(*nearest_centroids(values[4:], values[:4]), strict=True))
    assert actual == [nearest(point, int_values[:4]) for point in int_values[4:]]


def test_large_magnitude_vectors_are_clustered_and_only_int64_overflows_are_null(spark):
    rng = random.Random(8)
    outliers = [
        [1e300, 0.0],
        [-3e38, 1.5],
        [-3.1e38, -1.5],
        [1e7, 0.5],
        [1e7 + 1, -5e6],
    ]
    rows = list(
        enumerate([[rng.gauss(0, 1), rng.gauss(0, 1)] for _ in range(60)] + outliers)
    )
    result = cluster_vectors(make_vectors_df(spark, rows), k=6, dimension=2, rounds=4)

    members, centroids = reference_kmeans(rows, k=6, rounds=4, scale=256, seed=0)
    expected = {
        (vec_id, cluster, distance if distance < 2**63 else None)
        for vec_id, cluster, distance in members
    }
    assert result.centroids == centroids
    assert set(map(tuple, result.members.collect())) == expected
    assert (
        set(
            map(
                tuple,
                assign_vectors(
                    make_vectors_df(spark, rows), result.centroids
                ).collect(),
            )
        )
        == expected
    )
    overflow_clusters = {
        cluster for _, cluster, distance in expected if distance is None
    }
    assert (
        overflow_clusters
        == {
            row.cluster
            for row in result.clusters.filter("cluster_inertia IS NULL").collect()
        }
        != set()
    )
    assert result.clusters.filter("inertia IS NOT NULL").isEmpty()


def test_ties_pick_first_centroid_and_empty_cluster_is_retained(spark):
    result = cluster_vectors(
        make_vectors_df(spark, [(1, [-0.5]), (2, [-0.25])]), k=5, dimension=1, scale=1
    )
    assert sorted(map(tuple, result.clusters.collect())) == [
        (0, [-1], 2, 0, 0),
        (1, [-1], 0, 0, 0),
    ]


def test_centroid_mean_is_floored_not_truncated(spark):
    result = cluster_vectors(
        make_vectors_df(spark, [(1, [-1.0, 1.0]), (2, [-2.0, 2.0])]),
        k=1,
        dimension=2,
        scale=1,
    )
    assert tuple(result.clusters.first()) == (0, [-2, 1], 2, 2, 2)


def test_high_dimensional_vectors_are_not_truncated_and_inertia_overflow_is_null(spark):
    rows = [(n, [0.0] * 2999 + [(-1) ** n * 1e9]) for n in range(20)]
    result = cluster_vectors(make_vectors_df(spark, rows), k=1, dimension=3000, scale=1)
    assert {row.distance for row in result.members.collect()} == {10**18}
    assert result.clusters.first()[2:] == (20, None, None)


@pytest.mark.parametrize("rows", [[], list(enumerate(INVALID_VECTORS))])
def test_returns_no_clusters_without_valid_vectors(spark, rows):
    result = cluster_vectors(make_vectors_df(spark, rows), k=4, dimension=3)
    assert result.members.collect() == result.clusters.collect() == []
