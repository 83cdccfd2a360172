"""Fixtures that provide directories of corpus tables."""

import pytest

from snapledger.operators.joins import local_frame
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_distinct_words,
    with_conflicting_columns,
)

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}


@pytest.fixture(scope="session")
def samples(table_folder) -> str:
    return table_folder("sf0.01")


@pytest.fixture(scope="session")
def write_corpus(spark, tmp_path_factory):
    """Write the given rows as tables, adding columns whose names collide with those the operators use."""

    def _write_corpus(**rows_by_table: list[tuple]) -> str:
        corpus_dir = tmp_path_factory.mktemp("corpus")
        for name, schema in SCHEMAS.items():
            df = with_conflicting_columns(
                local_frame(spark, rows_by_table.get(name, []), schema)
            )
            df.write.parquet(str(corpus_dir / f"{name}.parquet"))
        return str(corpus_dir)

    return _write_corpus


@pytest.fixture(scope="session")
def odd_tables(write_corpus) -> str:
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, make_distinct_words(0, 30_000)]
    return write_corpus(
        documents=[
            (n, text, ["en", None, "de"][n % 3], [None, "web"][n % 2], None)
            for n, text in enumerate(texts)
        ],
        labels=[
            (n, [1, 0, None][n % 3], [None, 0, 1][n % 3]) for n in range(len(texts) + 2)
        ],
        benchmark=[
            (1, make_distinct_words(5, 25)),
            (1, make_distinct_words(5, 25)),
            (2, None),
            (None, ""),
        ],
    )


@pytest.fixture(scope="session")
def empty_tables(write_corpus) -> str:
    return write_corpus()
