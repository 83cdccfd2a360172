"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapledger.operators.joins import local_frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "1234 --",
    "no break İ 😀 漢字",
    "a\x00b\x0bc\x1cd\r\n",
]
# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "finding",
    "result",
    "cut",
    "checksum",
    "hash",
    "words",
    "position",
    "start",
    "row",
    "plan",
    "size",
    "ticket",
    "label",
    "leaked",
    "score",
    "n_words",
    "n_removed",
    "epoch",
    "dotted.name",
    "contaminated",
    "lang_pred",
    "removed",
    "n_lines",
    "predicted",
    "n_tokens",
    "clauses",
    "weight",
    "form",
    "n_units",
    "output_sha256",
    "restored_sha256",
    "point",
    "cluster",
    "distance",
)


def corpus(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable[tuple]
) -> DataFrame:
    """Build a documents DataFrame from an ID-to-text mapping or (id, text) rows, shuffled across partitions."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    return local_frame(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def collect_by_doc_id(df: DataFrame) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_distinct_words(start: int, end: int, prefix: str = "w") -> str:
    """Return a space-separated string of distinct, numbered words."""
    return " ".join(f"{prefix}{number}" for number in range(start, end))


def generate_near_duplicates(seed: int, n_texts: int, n_edits: int = 3) -> list[str]:
    """Generate random texts and near-duplicates of them by substituting, inserting or deleting words."""
    rng = random.Random(seed)
    texts: list[list[str]] = []
    for _ in range(n_texts):
        if not texts or rng.random() < 0.1:
            texts.append(
                [
                    f"w{rng.randrange(40)}"
                    for _ in range(rng.choice([3, 5, 14, 60, 95, 130]))
                ]
            )
            continue
        tokens = list(rng.choice(texts))
        for _ in range(rng.randrange(n_edits)):
            position = rng.randrange(len(tokens) + 1)
            tokens[position : position + rng.randrange(3)] = [
                f"W{rng.randrange(40)}"
            ] * rng.choice([0, 1, 1, 7])
        texts.append(tokens)
    return [rng.choice([" ", "\n", " \t"]).join(text) for text in texts]


def executed_plan(df: DataFrame) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
