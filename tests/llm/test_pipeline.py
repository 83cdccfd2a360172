"""Test that each pipeline stage removes only the content it targets."""

from collections import Counter

import pytest

import corpus_pipeline
from snapledger.llm.documents import read_table
from tests.llm.corpora import collect_by_doc_id, make_distinct_words


def test_each_stage_filters_expected_documents(spark, write_corpus):
    footer = "Home\nAbout us\nContact"
    question = make_distinct_words(0, 20, "quiz")
    texts = {
        doc_id: make_distinct_words(0, 60, f"d{doc_id}w") + "." for doc_id in range(20)
    }
    # Synthetic texts, deliberately corrupted for this test.
    texts |= {
        doc_id: make_distinct_words(0, 60, f"d{doc_id}w").replace(" ", " | ")
        for doc_id in range(20, 26)
    }
    texts |= {
        1: f"{texts[1]}\n{footer}",
        2: f"{footer}\n{texts[2]}",
        30: footer,
        31: f"{texts[3]} Thanks.",
        32: f"Solve {question.replace('quiz9 ', 'this ')}.",
    }
    folder = write_corpus(
        documents=[
            (doc_id, text, "en", f"source{doc_id % 2}", len(text))
            for doc_id, text in texts.items()
        ],
        labels=[(doc_id, int(doc_id < 20), 0) for doc_id in range(24)],
        benchmark=[(1, question)],
    )
    docs = input_df = read_table(spark, folder, "documents")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before = collect_by_doc_id(docs)
        docs = stage(spark, docs, folder).checkpoint()
        assert docs.dtypes == input_df.dtypes
        dropped_ids[name] = sorted(before.keys() - collect_by_doc_id(docs).keys())
    assert dropped_ids == {
        "quality_classifier": [20, 21, 22, 23, 24, 25],
        "line_dedup": [30],
        "jaccard_join": [31],
        "decontamination": [32],
    }
    output_rows = collect_by_doc_id(docs)
    input_rows = collect_by_doc_id(input_df)
    assert [
        doc_id for doc_id in output_rows if output_rows[doc_id] != input_rows[doc_id]
    ] == [2]
    assert (
        output_rows[2].n_chars
        == len(output_rows[2].text)
        == len(texts[2]) - len(footer) - 1
    )

    mixed_df = corpus_pipeline.run(spark, folder)
    assert dict(mixed_df.groupBy("source").count().collect()) == {
        "source0": 20,
        "source1": 10,
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_duplicate_rows_and_null_ids(spark, odd_tables, name, stage):
    docs = read_table(spark, odd_tables, "documents")
    edge_case_df = docs.union(docs).union(
        docs.withColumn("doc_id", docs["doc_id"] + None)
    )
    result_df = stage(spark, edge_case_df, odd_tables)
    assert result_df.columns == docs.columns
    assert {row.finding for row in result_df.collect()} == {"mine"}


def test_each_stage_retains_expected_edge_case_rows(spark, write_corpus):
    multiline_text = "One\nTwo\nThree"
    long_text = make_distinct_words(0, 30_000)
    # Synthetic text, deliberately corrupted for this test.
    corrupt_text = " | ".join("abcdefgh")
    rows = [
        (1, None),
        (2, ""),
        *((n, multiline_text) for n in (3, 3, None, 4)),
        (5, long_text),
        (6, corrupt_text),
        (None, corrupt_text),
    ]
    folder = write_corpus(
        documents=[(*row, None, None, None) for row in rows],
        labels=[
            *((doc_id, 1, None) for doc_id in (1, 3, 5)),
            (6, 0, None),
            (4, None, None),
        ],
        benchmark=[(None, make_distinct_words(29_980, 30_000)), (2, None)],
    )
    docs = read_table(spark, folder, "documents")
    results = {
        name: stage(spark, docs, folder).collect()
        for name, stage in corpus_pipeline.STAGES
    }
    retained_ids = {
        name: Counter(row.doc_id for row in result) for name, result in results.items()
    }
    assert retained_ids.pop("source_mix").keys() == {3, 4, 5, 6, None}
    assert retained_ids == {
        "quality_classifier": Counter([1, 2, 3, 3, None, 4, 5]),
        "line_dedup": Counter([1, 2, 3, 3, None, 5, 6, None]),
        "jaccard_join": Counter([1, 2, 3, None, 5, 6, None]),
        "decontamination": Counter([1, 2, 3, 3, None, 4, 6, None]),
    }


def test_empty_corpus_produces_empty_mix(spark, empty_tables):
    assert corpus_pipeline.run(spark, empty_tables).isEmpty()
