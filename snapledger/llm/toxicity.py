"""Score texts for toxicity by matching their clauses against a weighted finite-state grammar.

The grammar (``toxicity_grammar``) operates on word classes and includes common English words. Labelled documents extend
its vocabulary with insults from other languages and communities, and calibrate how clause weights map to a score.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.llm.documents import valid_utf8_text, with_struct_fields
from snapledger.llm.tokens import (
    Tokenizer,
    lengths_to_offsets,
    parent_indices,
    iter_chunks,
    mix64,
)
from snapledger.llm.toxicity_grammar import (
    CLAUSE_ENDS,
    END,
    EPITHET,
    INSULT,
    LOADED_EPITHET,
    OTHER,
    PAUSE,
    QUOTE,
    TRIGGERS,
    WORD_CLASSES,
    Transducer,
    clause_grammar,
)
from snapledger.llm.training import sample_labelled_docs

_PUNCTUATION = f"{CLAUSE_ENDS}{WORD_CLASSES[QUOTE]}{WORD_CLASSES[PAUSE]}".replace(
    " ", ""
)
_TOKENIZER = Tokenizer(word=r"[\p{L}\p{M}]", sign=f"[{_PUNCTUATION}]")
_MATCHES_SCHEMA = (
    "n_tokens bigint, clauses array<struct<start: bigint, end: bigint, weight: double>>"
)
_STEM_LENGTHS = (7, 6, 5, 4, 3)


def _built_in_classes() -> dict[str, int]:
    classes = {
        word: symbol for symbol, words in WORD_CLASSES.items() for word in words.split()
    }
    return classes | dict.fromkeys(CLAUSE_ENDS, END)


@dataclass(frozen=True)
class ToxicityModel:
    """The grammar's vocabulary and the score calibration coefficients. The defaults work without training."""

    classes: Mapping[str, int] = field(default_factory=_built_in_classes)
    insult_stems: tuple[str, ...] = ()
    """Out-of-vocabulary words that start with one of these stems are classified as insults."""
    coefficients: tuple[float, ...] = (-2.0, 4.0, 0.0)
    """Log-odds coefficients for the intercept, log(1 + total clause weight) and log(1 + token count)."""

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        min_ratio: float = 30.0,
        sample_bytes: int = 16 << 20,
    ) -> "ToxicityModel":
        """Fit a model to ``labels`` (``doc_id``, and ``label`` 1 for toxic) on a ``sample_bytes`` sample of ``docs``.

        See ``sample_labelled_docs`` for sampling and invalid label handling. A word or stem is learned as an insult if
        it is at least ``min_ratio`` times as frequent in toxic documents as in others and the difference is
        statistically significant. Returns the default model unless both labels are present.
        """
        sample = sample_labelled_docs(docs, labels, sample_bytes).withColumn(
            "toxic", F.col("label").cast("int") == 1
        )
        if sample.select("toxic").distinct().count() < 2:
            return cls()
        words, stems = _induce_insults(_count_contexts(sample), min_ratio)
        built_in = _built_in_classes()
        loaded_epithets = {
            word: LOADED_EPITHET for word in words if built_in.get(word) == EPITHET
        }
        model = cls(
            dict.fromkeys(words, INSULT) | built_in | loaded_epithets, tuple(stems)
        )

        # Sample weights correct for class balancing, so scores are comparable across corpus sizes.
        matched_df = model.match(sample).withColumnRenamed("weight", "stands_for")
        features = (
            matched_df.groupBy(*_score_features(), "toxic", "stands_for")
            .count()
            .toArrow()
            .to_pandas()
        )
        return replace(
            model,
            coefficients=_fit_calibration(
                features.sort_values(list(features)), model.coefficients
            ),
        )

    def match(self, docs: DataFrame) -> DataFrame:
        """Add ``n_tokens`` and ``clauses``: the zero-based token range and weight of each positive-weight clause."""
        transducer = clause_grammar()

        def match_batch(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [self._match(texts[rows], transducer) for rows in iter_chunks(texts)]
            )

        return with_struct_fields(
            docs, F.arrow_udf(match_batch, _MATCHES_SCHEMA)(valid_utf8_text())
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the ``match`` columns, a ``score`` from 0 to 1, and ``predicted`` (1 if ``score >= 0.5``, else 0).

        Null and empty texts score the same as any text without matches. Duplicate rows get identical scores.
        """
        intercept, weight_coef, length_coef = self.coefficients
        weight, length = _score_features()
        score = 1 / (
            1 + F.exp(-(intercept + weight_coef * weight + length_coef * length))
        )
        return (
            self.match(docs)
            .withColumn("score", score)
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
        )

    def _classify(self, vocabulary: pa.Array) -> np.ndarray:
        indices = (
            pc.index_in(vocabulary, pa.array(list(self.classes), pa.string()))
            .fill_null(-1)
            .to_numpy()
        )
        symbols = np.array([*self.classes.values(), OTHER], np.int8)[indices]
        stems = pa.array(self.insult_stems, pa.string())
        for length in set(map(len, self.insult_stems)):
            has_stem = pc.is_in(
                pc.utf8_slice_codeunits(vocabulary, 0, length), stems
            ).to_numpy(zero_copy_only=False)
            symbols[has_stem & (indices < 0)] = INSULT
        return symbols

    def _match(self, texts: pa.Array, transducer: Transducer) -> pa.StructArray:
        tokens = _TOKENIZER(pc.utf8_lower(texts))
        symbols = self._classify(tokens.vocabulary)[tokens.codes]
        clause_offsets = np.union1d(tokens.bounds, np.flatnonzero(symbols == END) + 1)
        is_line_end = pc.equal(tokens.vocabulary, "\n").to_numpy(zero_copy_only=False)[
            tokens.codes
        ]
        quotes, unpaired_quotes = _pair_quotes(
            symbols, np.union1d(tokens.bounds, np.flatnonzero(is_line_end))
        )
        symbols[unpaired_quotes] = OTHER
        # Skip clauses without a trigger word, since they cannot match.
        triggers = np.flatnonzero(np.isin(symbols, TRIGGERS))
        candidates = np.unique(np.searchsorted(clause_offsets, triggers, "right"))
        starts = clause_offsets[candidates - 1]
        ends = clause_offsets[candidates]
        # Prepend an opening quote to any clause that starts inside a quotation.
        spans = zip(
            (np.searchsorted(quotes, starts) % 2).tolist(), starts, ends, strict=True
        )
        weights = np.array(
            [
                transducer.weigh([QUOTE] * n_open + symbols[a:b].tolist())
                for n_open, a, b in spans
            ],
            float,
        )
        starts = starts[weights > 0]
        ends = ends[weights > 0]
        weights = weights[weights > 0]
        rows = np.searchsorted(tokens.bounds, starts, "right") - 1
        doc_starts = tokens.bounds[rows]
        clauses = pa.StructArray.from_arrays(
            [starts - doc_starts, ends - doc_starts, weights],
            ["start", "end", "weight"],
        )
        doc_clauses = pa.ListArray.from_arrays(
            lengths_to_offsets(np.bincount(rows, minlength=len(texts))), clauses
        )
        return pa.StructArray.from_arrays(
            [np.diff(tokens.bounds), doc_clauses], ["n_tokens", "clauses"]
        )


def _pair_quotes(
    symbols: np.ndarray, line_starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair quotation marks within each line and return the paired and unpaired positions."""
    quotes = np.flatnonzero(symbols == QUOTE)
    offsets = np.searchsorted(quotes, line_starts)
    unpaired = offsets[1:][np.diff(offsets) % 2 == 1] - 1
    return np.delete(quotes, unpaired), quotes[unpaired]


def _score_features() -> list[Column]:
    """Return the scoring features. Length is zeroed for texts without matches, so they all score the same."""
    total = F.aggregate(
        "clauses", F.lit(0.0), lambda acc, clause: acc + clause["weight"]
    )
    return [
        F.log1p(total).alias("weight"),
        F.when(total > 0, F.log1p("n_tokens")).otherwise(0.0).alias("length"),
    ]


def _count_contexts(sample: DataFrame) -> pd.DataFrame:
    """Count each word's distinct contexts (previous and next token) in toxic and in clean texts.

    Unlike raw frequencies, these counts are not inflated by duplicate documents or long runs of the same word.
    """

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[rows] for batch in batches for rows in iter_chunks(batch["text"])
        ):
            tokens = _TOKENIZER(pc.utf8_lower(chunk["text"]))
            hashes, rows = tokens.hashes(), parent_indices(tokens.bounds)
            prev_hashes = np.roll(hashes, 1) * (np.diff(rows, prepend=-1) == 0)
            next_hashes = np.roll(hashes, -1) * (np.diff(rows, append=-1) == 0)
            yield pa.record_batch(
                {
                    "word": tokens.vocabulary.take(tokens.codes),
                    "context": (mix64(prev_hashes) + next_hashes).view(np.int64),
                    "toxic": chunk["toxic"].take(rows),
                }
            )

    contexts = sample.mapInArrow(
        extract_contexts, "word string, context bigint, toxic boolean"
    ).distinct()
    counts = contexts.groupBy("word").agg(
        F.count_if("toxic").alias("toxic"), F.count_if(~F.col("toxic")).alias("clean")
    )
    return counts.toArrow().to_pandas().set_index("word")


def _induce_insults(
    counts: pd.DataFrame, min_ratio: float
) -> tuple[list[str], list[str]]:
    """Return the words and stems that indicate toxicity.

    A stem must still meet ``min_ratio`` after excluding words already selected directly or through a longer stem.
    """
    n_toxic = counts["toxic"].sum()
    n_clean = counts["clean"].sum()
    if not n_toxic or not n_clean:
        return [], []
    toxic_fraction = n_toxic / (n_toxic + n_clean)
    # Above this log-likelihood ratio (LLR), fewer than one false positive is expected across the vocabulary.
    min_llr = math.log(len(counts))

    def meets_min_ratio(table: pd.DataFrame) -> pd.Series:
        return (table["toxic"] > 0) & (
            table["toxic"] * n_clean >= min_ratio * table["clean"] * n_toxic
        )

    def is_toxic_indicator(table: pd.DataFrame) -> pd.Series:
        n = table["toxic"] + table["clean"]
        expected = {"toxic": n * toxic_fraction, "clean": n * (1 - toxic_fraction)}
        llr = sum(
            table[label] * np.log(table[label].clip(lower=1) / expected[label])
            for label in expected
        )
        return meets_min_ratio(table) & (llr >= min_llr)

    is_selected = is_toxic_indicator(counts).to_numpy()
    words = sorted(counts.index[is_selected])
    stems = []
    for length in _STEM_LENGTHS:
        prefixes = counts.index.str[:length]
        is_toxic_stem = is_toxic_indicator(counts.groupby(prefixes, sort=False).sum())
        is_toxic_stem &= meets_min_ratio(
            counts.mul(~is_selected, axis=0).groupby(prefixes, sort=False).sum()
        )
        new_stems = sorted(
            stem for stem in is_toxic_stem.index[is_toxic_stem] if len(stem) == length
        )
        stems += new_stems
        is_selected = is_selected | prefixes.isin(new_stems)
    return words, stems


def _fit_calibration(
    features: pd.DataFrame, prior: tuple[float, ...], reg_param: float = 0.1
) -> tuple[float, ...]:
    """Fit a weighted logistic regression on the distinct feature rows, L2-regularised towards ``prior``."""
    inputs = np.column_stack(
        [np.ones(len(features)), features["weight"], features["length"]]
    )
    labels = features["toxic"].to_numpy(float)
    weights = (features["count"] * features["stands_for"]).to_numpy(float)
    # Using a fixed upper bound on the Hessian prevents overshooting, even if the classes are separable.
    inv_hessian_bound = np.linalg.inv(
        inputs.T @ (inputs * weights[:, None]) / 4 + reg_param * np.eye(len(prior))
    )
    coefficients = np.array(prior)
    for _ in range(500):
        residuals = labels - (1 + np.tanh(inputs @ coefficients / 2)) / 2
        coefficients += inv_hessian_bound @ (
            inputs.T @ (weights * residuals) - reg_param * (coefficients - prior)
        )
    return tuple(coefficients.tolist())
