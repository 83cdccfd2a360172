"""Test that line deduplication removes only the later occurrences of repeated three-line windows."""

import random

from pyspark.sql import functions as F

from snapledger.llm.line_dedup import drop_repeated_lines, remove_repeated_lines
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_by_doc_id, corpus


def reference_line_dedup(texts: dict[int, str | None]) -> dict[int, str | None]:
    seen, deduped = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines, duplicate_indices = (text or "").split("\n"), set()
        for start in range(len(lines) - 2):
            window = tuple(line.strip(" \t\v\f\r") for line in lines[start : start + 3])
            if any(window) and window in seen:
                duplicate_indices.update(range(start, start + 3))
            seen.add(window)
        deduped[doc_id] = text and "\n".join(
            line for i, line in enumerate(lines) if i not in duplicate_indices
        )
    return deduped


def test_matches_brute_force(spark):
    rng = random.Random(2)
    lines = ["a", " a\r", "b", "c", "d é", "e", "", "", "\t"]
    texts = dict(
        enumerate(
            ["\n".join(rng.choices(lines, k=rng.randrange(14))) for _ in range(80)]
            + EDGE_CASE_TEXTS
        )
    )
    result = collect_by_doc_id(remove_repeated_lines(corpus(spark, texts)))
    assert {doc_id: row.text for doc_id, row in result.items()} == reference_line_dedup(
        texts
    )


def test_merges_removed_lines_into_intervals(spark):
    texts = {1: "a\nb\nc\nd", 2: "x\na\nb\nc\nd\ny\na\nb\nz", 3: "p\nq\nr\n-\np\nq\nr"}
    result = collect_by_doc_id(remove_repeated_lines(corpus(spark, texts)))
    actual = [
        (row.n_lines, row.n_removed, list(map(tuple, row.removed)))
        for row in map(result.get, texts)
    ]
    assert actual == [(4, 0, []), (9, 4, [(1, 5)]), (7, 3, [(4, 7)])]


def test_drop_repeated_lines_preserves_columns_and_drops_only_emptied_documents(spark):
    rows = [
        (None, "a\nb\nc"),
        (1, "a\nb\nc"),
        (1, "a\nb\nc"),
        (2, "a\nb\nc\n"),
        (3, "a\nb\nc\nné"),
        (4, ""),
        (5, None),
    ]
    deduped_df = drop_repeated_lines(
        corpus(spark, rows).withColumn("n_chars", F.length("text"))
    ).orderBy("doc_id")
    assert list(map(tuple, deduped_df.collect())) == [
        (None, "a\nb\nc", 5),
        (1, "a\nb\nc", 5),
        (1, "a\nb\nc", 5),
        (3, "né", 2),
        (4, "", 0),
        (5, None, None),
    ]


def test_long_text_is_not_truncated(spark):
    lines = [f"line {number}" for number in range(50_000)]
    result = collect_by_doc_id(
        remove_repeated_lines(
            corpus(spark, {1: "\n".join(lines[-3:]), 2: "\n".join(lines)})
        )
    )
    assert result[2].text == "\n".join(lines[:-3])
