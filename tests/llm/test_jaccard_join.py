"""Test that the tiled Jaccard join finds the same links as a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from snapledger.llm import jaccard_join
from snapledger.llm.jaccard_join import drop_near_duplicates, jaccard_components
from snapledger.llm.jaccard_tiles import link_tile, size_bands
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    generate_near_duplicates,
    make_distinct_words,
    words,
)


def brute_force_jaccard_join(
    texts: dict[int, str | None], width: int, threshold: Fraction
) -> dict[int, tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        tokens = words((text or "").encode().lower().decode())
        shingles[doc_id] = {
            tuple(tokens[start : start + width])
            for start in range(max(len(tokens) - width + 1, bool(tokens)))
        }
    components = {doc_id: {doc_id} for doc_id in texts}
    n_links = dict.fromkeys(texts, 0)
    for left, right in combinations(texts, 2):
        if shingles[left] and len(shingles[left] & shingles[right]) >= threshold * len(
            shingles[left] | shingles[right]
        ):
            n_links[left] += 1
            n_links[right] += 1
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {
        doc_id: (
            doc_id,
            len(shingles[doc_id]),
            min(components[doc_id]),
            n_links[doc_id],
        )
        for doc_id in texts
    }


def run_jaccard_join(spark, texts, *args, **kwargs) -> dict[int, tuple]:
    result_df = jaccard_components(corpus(spark, texts), *args, **kwargs)
    return {doc_id: tuple(row) for doc_id, row in collect_by_doc_id(result_df).items()}


@pytest.mark.parametrize(
    ("width", "threshold", "options"),
    [
        (5, "0.8", {}),
        (5, "0.8", {"block_size": 4, "piece_bytes": 2000}),
        (5, "0.8", {"piece_bytes": 2000, "fan_out": 4}),
        (2, "0.5", {"block_size": 16}),
        (3, "1", {}),
    ],
)
def test_matches_brute_force(spark, width, threshold, options):
    texts = {
        (i * 37) % 401 - 9: text
        for i, text in enumerate(
            generate_near_duplicates(width, 300) + EDGE_CASE_TEXTS * 2
        )
    }
    assert run_jaccard_join(
        spark, texts, width, float(threshold), **options
    ) == brute_force_jaccard_join(texts, width, Fraction(threshold))


@pytest.mark.parametrize("block_size", [3, 20])
def test_skipping_already_connected_pairs_preserves_components(spark, block_size):
    rng = random.Random(block_size)
    cluster = [
        " ".join(
            f"w{n}" if rng.random() > 0.025 else rng.choice("xy") for n in range(80)
        )
        for _ in range(200)
    ]
    texts = dict(enumerate(cluster + generate_near_duplicates(block_size, 200)))
    expected = {
        doc_id: row[:3]
        for doc_id, row in brute_force_jaccard_join(texts, 5, Fraction(4, 5)).items()
    }
    assert (
        run_jaccard_join(spark, texts, count_links=False, block_size=block_size)
        == expected
    )


def test_comparisons_scale_roughly_linearly_with_near_duplicates(spark, monkeypatch):
    def count_candidate_pairs(n_copies: int) -> int:
        def link_tile_spy(members, threshold):
            sizes = np.unique(members["block"].to_numpy(), return_counts=True)[1]
            n_pairs.add(int(sizes[0] * sizes[-1]))
            return link_tile(members, threshold)

        n_pairs = spark.sparkContext.accumulator(0)
        rng = random.Random(1)
        monkeypatch.setattr(jaccard_join, "link_tile", link_tile_spy)
        texts = [
            f"a{rng.randrange(90)} {make_distinct_words(0, 60)} z{rng.randrange(90)}"
            for _ in range(n_copies)
        ]
        result = run_jaccard_join(
            spark, dict(enumerate(texts)), count_links=False, block_size=50
        )
        assert {row[2] for row in result.values()} == {0}
        return n_pairs.value

    assert count_candidate_pairs(1200) < 2.6 * count_candidate_pairs(600)


def test_threshold_is_inclusive_and_components_are_transitive(spark):
    texts = {
        4: make_distinct_words(0, 68),
        3: make_distinct_words(0, 84),
        2: make_distinct_words(0, 104),
        1: make_distinct_words(0, 130),
    }
    assert run_jaccard_join(spark, texts) == {
        4: (4, 64, 2, 1),
        3: (3, 80, 2, 2),
        2: (2, 100, 2, 1),
        1: (1, 126, 1, 0),
    }


def test_documents_with_unique_suffixes_link_only_when_threshold_is_met(spark):
    texts = {
        doc_id: f"{make_distinct_words(0, 44)} {make_distinct_words(0, 8, f'own{doc_id}-')}"
        for doc_id in range(30)
    }
    texts |= {
        doc_id: f"{make_distinct_words(100, 144)} serial{doc_id}"
        for doc_id in range(30, 60)
    }
    for corpus_texts in (texts, texts | {99: make_distinct_words(0, 44)}):
        assert run_jaccard_join(spark, corpus_texts) == brute_force_jaccard_join(
            corpus_texts, 5, Fraction(4, 5)
        )


def test_long_texts_are_not_truncated(spark):
    texts = {
        1: make_distinct_words(0, 100_000),
        2: make_distinct_words(5000, 105_000),
        3: make_distinct_words(0, 30_000) + make_distinct_words(0, 70_000, " x"),
    }
    assert [row[2] for _, row in sorted(run_jaccard_join(spark, texts).items())] == [
        1,
        1,
        3,
    ]


@pytest.mark.parametrize("threshold", [Fraction(4, 5), Fraction(1, 3), Fraction(1)])
def test_compatible_set_sizes_are_at_most_one_band_apart(threshold):
    sizes = np.arange(1, 5000)
    max_match_sizes = sizes * threshold.denominator // threshold.numerator
    assert (
        size_bands(max_match_sizes, threshold) - size_bands(sizes, threshold)
    ).max() <= 1


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    rows = [
        (None, "same"),
        (None, "same"),
        (2, "same"),
        (2, "same"),
        (3, "SAME"),
        (4, ""),
        (5, ""),
        (6, None),
    ]
    deduped_df = drop_near_duplicates(corpus(spark, rows)).orderBy("doc_id")
    assert [row.doc_id for row in deduped_df.collect()] == [None, None, 2, 4, 5, 6]
