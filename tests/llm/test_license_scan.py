"""Test that diagonal voting finds exact phrases at any offset, as well as edited notices. All texts are synthetic."""

import random
import re

import pytest

from snapledger.llm.license_scan import scan_licenses
from snapledger.llm.license_templates import (
    BASE_PHRASES,
    KNOWN_LICENSES,
    LicenseTemplate,
)
from snapledger.llm.queries import license_scan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    corpus,
    make_distinct_words,
)


def reference_scan_metrics(text: str | None) -> tuple:
    tokens = re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )
    matches = [
        (start, phrase.label)
        for start in range(len(tokens))
        for phrase in BASE_PHRASES
        if tokens[start : start + len(phrase.text.split())] == phrase.text.split()
    ]
    starts = [start for start, _ in matches]
    labels = ",".join(sorted({label for _, label in matches}))
    return (
        len(tokens),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_base_phrase_scan_matches_brute_force(spark, tmp_path):
    rng = random.Random(4)
    fragments = "under the|MIT License|the mit|MİT license|cc BY|nc|by-nc|Apache_License|version 2.0".split(
        "|"
    )
    random_texts = [
        rng.choice(" ,\n ").join(rng.choices(fragments, k=rng.randrange(30)))
        for _ in range(150)
    ]
    texts = dict(
        enumerate(
            [
                *random_texts,
                *EDGE_CASE_TEXTS,
                "cc by nc",
                make_distinct_words(0, 200_000) + " CC BY-NC",
            ]
        )
    )
    corpus(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    result = collect_by_doc_id(license_scan(spark, str(tmp_path)))
    assert {doc_id: row[1:6] for doc_id, row in result.items()} == {
        doc_id: reference_scan_metrics(text) for doc_id, text in texts.items()
    }
    assert all(
        row.labels == row.base_labels and row.score == bool(row.n_base)
        for row in result.values()
    )


def test_every_template_matches_its_own_text(spark):
    texts = dict(
        enumerate(f"Before. {template.text} After." for template in KNOWN_LICENSES)
    )
    for doc_id, row in collect_by_doc_id(scan_licenses(corpus(spark, texts))).items():
        assert (1, row.n_words - 1, doc_id, KNOWN_LICENSES[doc_id].label, 1.0) in map(
            tuple, row.spans
        )


def test_merges_neighbouring_diagonals_and_verifies_spans(spark):
    texts = {
        1: f"{make_distinct_words(0, 15)} two more {make_distinct_words(15, 40)}",
        2: f"{make_distinct_words(0, 10)} {make_distinct_words(13, 30)} changed {make_distinct_words(31, 40)}",
        3: f"{make_distinct_words(0, 40)} {make_distinct_words(0, 40)}",
        4: f"{make_distinct_words(20, 40)} {make_distinct_words(0, 20)}",
        5: f"{make_distinct_words(0, 20)} {make_distinct_words(0, 30, 'x')} {make_distinct_words(20, 40)}",
        6: make_distinct_words(0, 31),
    }
    result = collect_by_doc_id(
        scan_licenses(
            corpus(spark, texts),
            [LicenseTemplate("terms", make_distinct_words(0, 40), 0.8)],
        )
    )
    assert {
        doc_id: [(span.start, span.end, span.score) for span in row.spans]
        for doc_id, row in result.items()
    } == {
        1: [(0, 42, 40 / 42)],
        2: [(0, 37, 36 / 40)],
        3: [(0, 40, 1.0), (40, 80, 1.0)],
        4: [],
        5: [],
        6: [],
    }


def test_duplicate_rows_produce_one_result(spark):
    rows = [(1, "cc by nc"), (1, "cc by nc"), (None, "all rights reserved")]
    result = collect_by_doc_id(scan_licenses(corpus(spark, rows)))
    assert {
        doc_id: [span.label for span in row.spans] for doc_id, row in result.items()
    } == {
        1: ["cc-by-nc"],
        None: ["proprietary"],
    }


def test_rejects_template_below_minimum_length(spark):
    with pytest.raises(ValueError, match="fewer than 3 words"):
        scan_licenses(corpus(spark, {}), [LicenseTemplate("mit", "MIT license")])
