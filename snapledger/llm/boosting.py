"""Histogram-based gradient-boosted decision trees for binary classification, using Newton steps on the logistic loss.

A fitted model is three small arrays, so tasks can score whole feature matrices without converting them to Spark rows.
"""

from dataclasses import dataclass

import numpy as np

_N_BINS = 32
_L2_REGULARIZATION = 8.0
_MIN_CHILD_HESSIAN = 0.5


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters for ``BoostedTrees``."""

    n_trees: int = 200
    depth: int = 5
    learning_rate: float = 0.15
    rows_per_tree: int = 8000
    """Approximate sample size per tree. Rows are sampled by gradient magnitude and weighted by inverse probability."""
    feature_share: float = 0.35
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row. Node ``i`` routes to ``2i + 2`` above its threshold, else to ``2i + 1``."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls, examples: np.ndarray, labels: np.ndarray, config: BoostingConfig
    ) -> "BoostedTrees":
        """Fit a model to boolean ``labels``. ``examples`` has one row per example and must not be empty."""
        rng = np.random.default_rng(config.seed)
        n_features = examples.shape[1]
        edges = np.array([_bin_edges(column) for column in examples.T])
        bins = np.column_stack(
            [
                bin_ids.astype(np.uint8)
                for bin_ids in map(np.searchsorted, edges, examples.T)
            ]
        )
        margins, trees = np.zeros(len(examples)), []
        for _ in range(config.n_trees):
            probabilities = (1 + np.tanh(margins / 2)) / 2
            residuals = labels - probabilities
            hessians = probabilities * (1 - probabilities)
            rates = np.minimum(
                1,
                np.abs(residuals)
                * config.rows_per_tree
                / max(np.abs(residuals).sum(), 1e-9),
            )
            rows = np.flatnonzero(rng.random(len(rates)) < rates)
            columns = rng.permutation(n_features)[
                : max(round(config.feature_share * n_features), 1)
            ]
            split_cols, split_bins, leaves = _fit_tree(
                bins[rows][:, columns],
                residuals[rows] / rates[rows],
                hessians[rows] / rates[rows],
                config.depth,
            )
            trees.append(
                (
                    columns[split_cols],
                    edges[columns[split_cols], split_bins],
                    config.learning_rate * leaves,
                )
            )
            margins += _predict_tree(examples, *trees[-1])
        return cls(*map(np.array, zip(*trees, strict=True)))

    def margins(self, examples: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each example."""
        trees = zip(self.features, self.thresholds, self.leaves, strict=True)
        return sum(
            (_predict_tree(examples, *tree) for tree in trees), np.zeros(len(examples))
        )


def _bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges: midpoints for a low-cardinality feature, else quantiles. The last bin is unbounded."""
    distinct = np.unique(values)
    inner_edges = (distinct[:-1] + distinct[1:]) / 2
    if len(inner_edges) >= _N_BINS:
        # Take half of the edges from the distinct values, so a sparse feature still gets bins for its nonzero values.
        levels = np.arange(1, _N_BINS // 2) / (_N_BINS // 2)
        inner_edges = np.union1d(
            np.quantile(values, levels), np.quantile(distinct, levels)
        )
    return np.append(inner_edges, np.full(_N_BINS - len(inner_edges), np.inf)).astype(
        values.dtype
    )


def _fit_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
) -> tuple[np.ndarray, ...]:
    """Fit one tree level by level. Return each split's column and last left bin, and each leaf's Newton step."""
    n_rows, n_columns = bins.shape
    bins_per_node = n_columns * _N_BINS
    flat_bins = bins + np.arange(n_columns) * _N_BINS
    weights = [np.repeat(values, n_columns) for values in (residuals, hessians)]
    node, splits = np.zeros(n_rows, np.int64), []
    for level in range(depth):
        hist_indices = (flat_bins + node[:, None] * bins_per_node).ravel()
        left_grad, left_hess = (
            np.bincount(hist_indices, values, bins_per_node << level)
            .reshape(-1, n_columns, _N_BINS)
            .cumsum(axis=2)
            for values in weights
        )
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        gains = left_grad**2 / (left_hess + _L2_REGULARIZATION) + right_grad**2 / (
            right_hess + _L2_REGULARIZATION
        )
        # Splitting after the last bin sends everything left, which is always allowed.
        gains[..., :-1][
            np.minimum(left_hess, right_hess)[..., :-1] < _MIN_CHILD_HESSIAN
        ] = -1
        split_cols, split_bins = np.divmod(
            gains.reshape(-1, bins_per_node).argmax(axis=1), _N_BINS
        )
        node = 2 * node + (bins[np.arange(n_rows), split_cols[node]] > split_bins[node])
        splits.append((split_cols, split_bins))
    leaves = np.bincount(node, residuals, 1 << depth) / (
        np.bincount(node, hessians, 1 << depth) + _L2_REGULARIZATION
    )
    return *map(np.concatenate, zip(*splits, strict=True)), leaves


def _predict_tree(
    examples: np.ndarray,
    features: np.ndarray,
    thresholds: np.ndarray,
    leaves: np.ndarray,
) -> np.ndarray:
    values = examples.ravel()
    row_offsets = np.arange(len(examples)) * examples.shape[1]
    node = np.zeros(len(examples), np.int64)
    for _ in range(len(features).bit_length()):
        node = 2 * node + 1 + (values[row_offsets + features[node]] > thresholds[node])
    return leaves[node - len(features)]
