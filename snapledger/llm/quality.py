"""A quality classifier based on the naive Bayes support vector machine (NBSVM) of Wang and Manning (2012).

Texts are represented as binary n-gram features in two views: words and word shapes (case, punctuation, repetition).
Each feature is scaled by its log-count ratio between the two classes, and a linear model with hinge loss is fitted
on the scaled features by dual coordinate descent (Hsieh et al., 2008).
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapledger.llm.documents import valid_utf8_text
from snapledger.llm.tokens import (
    CHUNK_BYTES,
    RollingHash,
    Tokenizer,
    Tokens,
    lengths_to_offsets,
    hash_strings,
    parent_indices,
    iter_chunks,
    mix64,
    sliding_windows,
)
from snapledger.llm.training import sample_labelled_docs
from snapledger.session import pin

log = logging.getLogger(__name__)

_TOKENIZER = Tokenizer(word=r"[\p{L}\p{M}\p{N}]", sign=r"\S")
_WORD_ORDERS, _SHAPE_ORDERS = (1, 2), (1, 2, 3, 4)
# The n-grams of each view are hashed into 2**_VIEW_BITS buckets.
_VIEW_BITS = 20
_N_FEATURES = 2 << _VIEW_BITS
# A document on the margin boundary scores about 0.95 or 0.05.
_SIGMOID_SLOPE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """A fitted NBSVM model with a log-count ratio and a weight per feature."""

    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        cost: float = 4.0,
        sample_bytes: int = 12 << 20,
        max_epochs: int = 200,
    ) -> "QualityModel":
        """Train on a ``sample_bytes`` sample of the documents in ``labels`` (``doc_id``, and ``label`` 1 for good).

        See ``sample_labelled_docs`` for sampling and label edge cases. ``cost`` trades off hinge loss against L2
        regularisation. Training stops with a warning if it has not converged after ``max_epochs``. With only one class,
        every text is assigned that class; with no labels, every text scores 0.5.
        """
        features_udf = F.arrow_udf(_extract_feature_lists, "array<int>")
        sample = pin(
            sample_labelled_docs(docs, labels, sample_bytes).select(
                F.xxhash64("doc_id", "text").alias("turn"),
                (F.col("label").cast("int") == 1).alias("good"),
                features_udf("text").alias("features"),
            )
        )
        rows = sample.toArrow().sort_by("turn")
        is_positive = rows["good"].to_numpy()
        if is_positive.all() or not is_positive.any():
            zeros = np.zeros(_N_FEATURES, np.float32)
            return cls(
                zeros, zeros, float(is_positive.any()) - float((~is_positive).any())
            )

        counts = (
            sample.select("good", F.explode("features").alias("feature"))
            .groupBy("feature")
            .agg(
                F.count_if("good").alias("n_good"),
                F.count_if(~F.col("good")).alias("n_bad"),
            )
        )
        ratios = _log_count_ratios(counts.toArrow(), is_positive.mean())
        features = pc.list_flatten(rows["features"]).to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(rows["features"]).to_numpy())
        values = _scale_features(features, parent_indices(offsets), ratios)
        examples = list(
            zip(
                np.split(features, offsets[1:-1]),
                np.split(values, offsets[1:-1]),
                strict=True,
            )
        )
        signs = np.where(is_positive, 1, -1)
        return cls(
            ratios,
            *dual_coordinate_descent(
                examples, signs, _N_FEATURES, cost, max_epochs=max_epochs
            ),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score`` (between 0 and 1) and ``predicted`` (1 if the score is at least 0.5, otherwise 0).

        Null or blank texts have no n-grams, so their score depends only on the bias.
        """
        return docs.withColumn("score", self._score()).withColumn(
            "predicted", (F.col("score") >= 0.5).cast("int")
        )

    def accepted(self, docs: DataFrame) -> DataFrame:
        """Return the rows classified as good, without adding columns."""
        return docs.filter(self._score() >= 0.5)

    def _score(self) -> Column:
        def score(texts: pa.Array) -> pa.Array:
            margins = np.concatenate(
                [
                    self._margins(texts[chunk])
                    for chunk in iter_chunks(texts, CHUNK_BYTES // 2)
                ]
            )
            return pa.array((1 + np.tanh(_SIGMOID_SLOPE * margins / 2)) / 2)

        return F.arrow_udf(score, "double")(valid_utf8_text())

    def _margins(self, texts: pa.Array) -> np.ndarray:
        features, row_indices = _extract_binary_features(texts)
        terms = (
            _scale_features(features, row_indices, self.ratios) * self.weights[features]
        )
        return np.bincount(row_indices, terms, len(texts)) + self.bias


def dual_coordinate_descent(
    examples: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    n_features: int,
    cost: float,
    tolerance: float = 0.02,
    max_epochs: int = 200,
) -> tuple[np.ndarray, float]:
    """Return the weights and bias that minimise ``(|w|² + bias²) / 2 + cost * Σ max(0, 1 - sign * (w·x + bias))``.

    Each example is a sparse vector of distinct feature indices and their values. Each step solves for one example's
    dual variable exactly, until no projected gradient exceeds ``tolerance``.
    """
    weights = np.zeros(n_features)
    bias = 0.0
    duals = np.zeros(len(examples))
    hessian_diagonal = [values @ values + 1 for _, values in examples]
    permute = np.random.default_rng(0).permutation
    all_indices = np.arange(len(examples))
    active_set = all_indices
    for _ in range(max_epochs):
        max_gradient = 0.0
        for row in permute(active_set):
            features, values = examples[row]
            gradient = signs[row] * (weights[features] @ values + bias) - 1
            dual = min(max(duals[row] - gradient / hessian_diagonal[row], 0.0), cost)
            if step := (dual - duals[row]) * signs[row]:
                max_gradient = max(max_gradient, abs(gradient))
                duals[row] = dual
                weights[features] += step * values
                bias += step
        if max_gradient <= tolerance and active_set is all_indices:
            break
        # Between full passes, shrink the active set to the support vectors.
        active_set = all_indices if max_gradient <= tolerance else np.flatnonzero(duals)
    else:
        log.warning(
            "The coordinate descent has not converged after %d epochs; its last weights are used.",
            max_epochs,
        )
    return weights.astype(np.float32), float(bias)


def _token_shapes(tokens: Tokens, token_hashes: np.ndarray) -> np.ndarray:
    """Encode each word by its case, or as a repeat of the previous word. Punctuation and symbols keep their hashes."""

    def map_vocabulary(func: Callable[[pa.Array], pa.Array]) -> np.ndarray:
        return func(tokens.vocabulary).to_numpy(zero_copy_only=False)

    case_flags = (
        map_vocabulary(pc.utf8_is_lower)
        + 2 * map_vocabulary(pc.utf8_is_title)
        + 4 * map_vocabulary(pc.utf8_is_upper)
    )
    is_word = map_vocabulary(pc.utf8_is_alnum) | (map_vocabulary(pc.utf8_length) > 1)
    positions = np.flatnonzero(is_word[tokens.codes])
    row_indices = parent_indices(tokens.bounds)[positions]
    is_repeat = np.zeros(len(positions), bool)
    is_repeat[1:] = (token_hashes[positions[1:]] == token_hashes[positions[:-1]]) & (
        row_indices[1:] == row_indices[:-1]
    )
    shapes = token_hashes.copy()
    shapes[positions] = mix64(np.arange(9))[
        np.where(is_repeat, 8, case_flags[tokens.codes[positions]])
    ]
    return shapes


def _extract_binary_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct feature indices, flattened in row order, and the corresponding row indices."""
    tokens = _TOKENIZER(texts)
    token_hashes = hash_strings(pc.utf8_lower(tokens.vocabulary))[tokens.codes]
    keys = []
    for view, (hashes, orders) in enumerate(
        [
            (token_hashes, _WORD_ORDERS),
            (_token_shapes(tokens, token_hashes), _SHAPE_ORDERS),
        ]
    ):
        rolling_hash = RollingHash(hashes)
        for order in orders:
            starts, row_indices = sliding_windows(tokens.bounds, order)
            buckets = (
                rolling_hash.of(starts, starts + order) >> (64 - _VIEW_BITS)
            ).view(np.int64)
            keys.append(row_indices * _N_FEATURES + 2 * buckets + view)
    sorted_keys = np.sort(np.concatenate(keys))
    row_indices, features = np.divmod(
        sorted_keys[np.diff(sorted_keys, prepend=-1) > 0], _N_FEATURES
    )
    return features.astype(np.int32), row_indices


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    def iter_feature_lists() -> Iterator[pa.Array]:
        for chunk in iter_chunks(texts, CHUNK_BYTES // 2):
            features, row_indices = _extract_binary_features(texts[chunk])
            yield pa.ListArray.from_arrays(
                lengths_to_offsets(
                    np.bincount(row_indices, minlength=len(texts[chunk]))
                ),
                features,
            )

    return pa.concat_arrays(list(iter_feature_lists()))


def _log_count_ratios(counts: pa.Table, positive_rate: float) -> np.ndarray:
    """Compute log-count ratios, smoothed in proportion to the class priors so rare features favour neither class."""
    ratios = np.zeros(_N_FEATURES, np.float32)
    smoothing = 1 / min(positive_rate, 1 - positive_rate)
    positive_counts = counts["n_good"].to_numpy() / positive_rate + smoothing
    negative_counts = counts["n_bad"].to_numpy() / (1 - positive_rate) + smoothing
    ratios[counts["feature"].to_numpy()] = np.log(positive_counts / negative_counts)
    return ratios


def _scale_features(
    features: np.ndarray, row_indices: np.ndarray, ratios: np.ndarray
) -> np.ndarray:
    """Scale features by their ratios, capping each view's L2 norm at 1 per text so that long texts do not dominate."""
    values = ratios[features]
    views = 2 * row_indices + (features & 1)
    norms = np.sqrt(np.bincount(views, values * values)).astype(np.float32)
    return values / np.maximum(norms, 1)[views]
