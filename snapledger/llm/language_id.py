"""Language identification with word-to-n-gram backoff, based on the HeLI method of Jauhiainen et al. (2016).

A word seen in any training language is scored by its log frequency in each language. An out-of-vocabulary word backs
off to the mean log frequency of its longest known character n-grams. A text's score is the sum of its word scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapledger.llm.documents import valid_utf8_text, with_struct_fields
from snapledger.llm.tokens import (
    CHUNK_BYTES,
    RollingHash,
    Tokenizer,
    lengths_to_offsets,
    code_points,
    hash_strings,
    parent_indices,
    iter_chunks,
    concat_ranges,
    mix64,
    utf8_bytes,
    sliding_windows,
)
from snapledger.llm.training import sample_labelled_docs

UNDETERMINED = "und"

_TOKENIZER = Tokenizer(r"[\p{L}\p{M}]")
_WHOLE_WORD_ORDER = 0
# Maximum number of (word, language) scores that a task holds in memory at once.
_MAX_SCORES = 8_000_000


@dataclass(frozen=True)
class _NgramTable:
    """Sparse table of observed words, or n-grams of one order; each lists only the languages it occurs in."""

    order: int
    features: np.ndarray
    bounds: np.ndarray
    languages: np.ndarray
    gains: np.ndarray
    """Log frequency in each listed language, relative to the floor assigned to the other languages."""


@dataclass(frozen=True)
class LanguageModel:
    """Word and n-gram frequencies per language, in backoff order."""

    languages: list[str]
    levels: list[_NgramTable]

    @classmethod
    def fit(
        cls, labelled: DataFrame, max_order: int = 5, sample_bytes: int = 24 << 20
    ) -> "LanguageModel":
        """Train on the ``text`` and non-null ``lang`` of a sample of ``sample_bytes``; see ``sample_labelled_docs``.

        Every word and n-gram in the sample is kept, so ``sample_bytes`` is also the only limit on model size.
        """
        orders = [_WHOLE_WORD_ORDER, *range(max_order, 0, -1)]

        def count_partition_features(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for language in batch["label"].unique():
                    texts = batch["text"].filter(pc.equal(batch["label"], language))
                    for rows in iter_chunks(texts):
                        yield from _count_features(texts[rows], language, orders)

        sample = sample_labelled_docs(
            labelled,
            labelled.select("doc_id", F.col("lang").alias("label")),
            sample_bytes,
        )
        partial_counts = sample.mapInArrow(
            count_partition_features, "lang string, order int, feature bigint, n bigint"
        )
        counts = (
            partial_counts.groupBy("order", "feature", "lang")
            .agg(F.sum("n").alias("n"))
            .toArrow()
        )
        languages = counts["lang"].unique().sort()
        tables = (
            (order, counts.filter(pc.equal(counts["order"], order))) for order in orders
        )
        return cls(
            languages.to_pylist(),
            [
                _build_ngram_table(order, table, languages)
                for order, table in tables
                if len(table)
            ],
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and ``score``, the predicted language's normalised likelihood between 0 and 1.

        Ties go to the language that sorts first. A text that is null or has no letters gets ``und`` with score 0, as
        does every text if the model has no languages.
        """

        def identify(texts: pa.Array) -> pa.Array:
            max_bytes = min(CHUNK_BYTES, 4 * _MAX_SCORES // max(len(self.languages), 1))
            return pa.concat_arrays(
                [self._identify(texts[rows]) for rows in iter_chunks(texts, max_bytes)]
            )

        return with_struct_fields(
            docs,
            F.arrow_udf(identify, "lang_pred string, score double")(valid_utf8_text()),
        )

    def _identify(self, texts: pa.Array) -> pa.StructArray:
        predicted_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            tokens = _TOKENIZER(pc.utf8_lower(texts))
            rows = parent_indices(tokens.bounds)
            word_scores = self._score_words(tokens.vocabulary)
            text_scores = np.array(
                [
                    np.bincount(rows, gains[tokens.codes], len(texts))
                    for gains in word_scores
                ]
            )
            has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
                zero_copy_only=False
            )
            predicted_ids = np.where(
                has_letter, text_scores.argmax(axis=0), predicted_ids
            )
            scores = has_letter / np.exp(text_scores - text_scores.max(axis=0)).sum(
                axis=0
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(predicted_ids)
        return pa.StructArray.from_arrays([labels, scores], ["lang_pred", "score"])

    def _score_words(self, words: pa.Array) -> np.ndarray:
        """Return a (language, word) matrix, scoring each word at the first backoff level with any of its features."""
        scores = np.zeros((len(self.languages), len(words)))
        unscored = np.arange(len(words))
        for level in self.levels:
            features, word_idx = _hash_features(words.take(unscored), level.order)
            feature_idx = np.searchsorted(level.features[:-1], features)
            is_known = level.features[feature_idx] == features
            feature_idx = feature_idx[is_known]
            word_idx = word_idx[is_known]
            n_known = np.bincount(word_idx, minlength=len(unscored))
            n_entries = level.bounds[feature_idx + 1] - level.bounds[feature_idx]
            entries = concat_ranges(level.bounds[feature_idx], n_entries)
            word_idx = np.repeat(word_idx, n_entries)
            np.add.at(
                scores,
                (level.languages[entries], unscored[word_idx]),
                level.gains[entries] / n_known[word_idx],
            )
            unscored = unscored[n_known == 0]
        return scores


def _hash_features(words: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash whole words or their space-padded character n-grams, returning the hashes and their word indices."""
    if order == _WHOLE_WORD_ORDER:
        return hash_strings(words).view(np.int64), np.arange(len(words))
    padded = pc.binary_join_element_wise(" ", words, " ", "")
    starts, word_idx = sliding_windows(
        lengths_to_offsets(pc.utf8_length(padded).to_numpy()), order
    )
    char_hashes = mix64(code_points(utf8_bytes(padded)[0]))
    return RollingHash(char_hashes).of(starts, starts + order).view(np.int64), word_idx


def _count_features(
    texts: pa.Array, language: pa.Scalar, orders: list[int]
) -> Iterator[pa.RecordBatch]:
    tokens = _TOKENIZER(pc.utf8_lower(texts))
    frequencies = np.bincount(tokens.codes)
    for order in orders:
        features, word_idx = _hash_features(tokens.vocabulary, order)
        unique_features, codes = np.unique(features, return_inverse=True)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(unique_features)),
                "order": np.full(len(unique_features), order, np.int32),
                "feature": unique_features,
                "n": np.bincount(codes, frequencies[word_idx]).astype(np.int64),
            }
        )


def _build_ngram_table(order: int, counts: pa.Table, labels: pa.Array) -> _NgramTable:
    counts = counts.sort_by("feature")
    language_ids = pc.index_in(counts["lang"], labels).to_numpy()
    n = counts["n"].to_numpy()
    features, n_languages = np.unique(counts["feature"].to_numpy(), return_counts=True)
    language_totals = np.bincount(language_ids, n)
    # Smoothing: a feature unseen in a language gets the frequency of half an occurrence in the largest language.
    gains = np.log(n / language_totals[language_ids]) - np.log(
        0.5 / language_totals.max()
    )
    return _NgramTable(
        order,
        features,
        lengths_to_offsets(n_languages),
        language_ids,
        gains.astype(np.float32),
    )
