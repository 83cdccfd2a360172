"""Test that the quantised block join returns the same nearest neighbours as a brute-force search."""

import math

import numpy as np
import pytest

from snapledger.llm.nearest_neighbours import nearest_neighbours
from snapledger.operators.joins import local_frame
from tests.llm.corpora import with_conflicting_columns

INVALID_VECTORS = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 1.0], [1.0, -math.inf]]


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        local_frame(spark, rows, "vec_id bigint, embedding array<float>")
    )


def search(spark, queries, candidates, k, **blocks) -> list[tuple]:
    neighbours_df = nearest_neighbours(
        make_vectors_df(spark, queries), make_vectors_df(spark, candidates), k, **blocks
    )
    return sorted(map(tuple, neighbours_df.collect()))


def brute_force_knn(queries, candidates, k) -> list[tuple]:
    neighbours = []
    for query_id, query in sorted(queries):
        scored = [
            (-np.cumsum(np.multiply(query, vector))[-1], vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id and len(vector) == len(query)
        ]
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return neighbours


@pytest.mark.parametrize("blocks", [{}, {"query_block": 16, "candidate_block": 60}])
def test_matches_brute_force_with_ties_mixed_scales_and_quantisation_collisions(
    spark, blocks
):
    rng = np.random.default_rng(5)
    scaled_vectors = rng.normal(size=(200, 12)) * 10.0 ** rng.integers(-3, 1, (200, 1))
    duplicates = np.tile(scaled_vectors[0], (200, 1))
    near_duplicates = 1 + rng.normal(size=(200, 12)) * 1e-4
    matrix = rng.permutation(
        np.concatenate([scaled_vectors, duplicates, near_duplicates])
    ).astype(np.float32)
    rows = [*enumerate(matrix.tolist()), (1000, [1.0, 2.0]), (1001, [-3.0, 1.0])]
    assert search(spark, rows[::10], rows, 7, **blocks) == brute_force_knn(
        rows[::10], rows, 7
    )


def test_ignores_invalid_vectors_and_deduplicates_ids(spark):
    rows = [
        (1, [1.0, 0.0]),
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [3.0, 1.0]),
        (None, [9.0, 9.0]),
    ]
    rows += enumerate(INVALID_VECTORS, 10)
    assert search(spark, rows, rows, 5) == [(1, 1, 2, 3.0), (2, 1, 1, 3.0)]


@pytest.mark.parametrize(
    ("queries", "candidates"),
    [([], []), ([(1, [1.0])], []), ([(1, [1.0])], [(1, [1.0])])],
)
def test_returns_empty_result_without_candidates(spark, queries, candidates):
    assert search(spark, queries, candidates, 3) == []


def test_high_dimensional_vectors_are_not_truncated(spark):
    matrix = np.ones((12, 20_000), np.float32)
    matrix[:, -1] = np.random.default_rng(6).normal(size=12)
    rows = list(enumerate(matrix.tolist()))
    assert search(spark, rows[:3], rows, 4, candidate_block=5) == brute_force_knn(
        rows[:3], rows, 4
    )
