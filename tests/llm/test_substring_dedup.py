"""Test that substring deduplication removes the same passages as a brute-force search."""

import pytest

from snapledger.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    generate_near_duplicates,
    make_distinct_words,
    words,
)


def reference_substring_dedup(
    texts: dict[int, str | None], width: int
) -> dict[int, list[str]]:
    seen, deduped = set(), {}
    for doc_id in sorted(texts):
        tokens = words(texts[doc_id])
        windows = [
            tuple(tokens[start : start + width])
            for start in range(len(tokens) - width + 1)
        ]
        duplicate_indices = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        deduped[doc_id] = [
            word for i, word in enumerate(tokens) if i not in duplicate_indices
        ]
        seen.update(windows)
    return deduped


@pytest.mark.parametrize(
    ("width", "sizes"), [(13, {}), (4, {"piece_bytes": 900, "fan_out": 5}), (1, {})]
)
def test_matches_brute_force(spark, width, sizes):
    texts = {
        (i * 37) % 211 - 50: text
        for i, text in enumerate(generate_near_duplicates(1, 150) + EDGE_CASE_TEXTS * 2)
    }
    result = collect_by_doc_id(
        remove_repeated_passages(corpus(spark, texts), width, **sizes)
    )
    assert {
        doc_id: words(row.text) for doc_id, row in result.items()
    } == reference_substring_dedup(texts, width)
    for doc_id, row in result.items():
        assert (
            row.n_words
            == len(words(texts[doc_id]))
            == row.n_removed + len(words(row.text))
        )
        assert all(
            prev.end < curr.start
            for prev, curr in zip(row.removed, row.removed[1:], strict=False)
        )
        assert row.removed or row.text == texts[doc_id]


def test_merges_adjacent_windows_and_preserves_remaining_whitespace(spark):
    texts = {
        1: "a b c",
        2: "d e f",
        3: "  x\n\na b\tc d e f y  z a b c ",
        4: "q q q q q q q",
    }
    result = collect_by_doc_id(remove_repeated_passages(corpus(spark, texts), 3))
    assert [tuple(interval) for interval in result[3].removed] == [(1, 7), (9, 12)]
    assert [result[doc_id].text for doc_id in texts] == [
        "a b c",
        "d e f",
        "  x\n\ny  z ",
        "q q q q q q q",
    ]


def test_rows_with_null_or_equal_ids_are_not_deduplicated_against_each_other(spark):
    rows = [
        (None, "a b"),
        (1, "a b"),
        (1, "a b"),
        (2, "a b c"),
        (2, "a b c"),
        (2, "other text"),
    ]
    result = (
        remove_repeated_passages(corpus(spark, rows), 2)
        .orderBy("doc_id", "text")
        .collect()
    )
    assert [row.text for row in result] == ["a b", "a b", "a b", "c", "c", "other text"]


def test_text_exceeding_chunk_size_is_not_truncated(spark):
    texts = {
        1: make_distinct_words(0, 400_000),
        2: "start " + make_distinct_words(399_980, 400_000),
    }
    result = collect_by_doc_id(remove_repeated_passages(corpus(spark, texts)))
    assert (result[1].n_words, result[1].n_removed, result[2].text) == (
        400_000,
        0,
        "start ",
    )
