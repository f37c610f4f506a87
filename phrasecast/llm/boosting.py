"""Histogram-based gradient-boosted trees for binary classification, fitted on a bounded sample.

The model is stored as three flat arrays. It scores a corpus inside Spark tasks, either by
vectorised traversal or as a single SQL expression.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

_NUM_BINS = 64
_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


class Forest(NamedTuple):
    """Complete binary trees in heap order: node ``i`` has children ``2i + 1`` and ``2i + 2``."""

    features: np.ndarray
    """The index of the split feature for each tree and internal node."""
    thresholds: np.ndarray
    """Split thresholds. Larger values go right; infinity marks a node that does not split."""
    leaves: np.ndarray
    prior: float

    def margins(self, rows: np.ndarray) -> np.ndarray:
        """Return the log-odds of class 1, traversing all trees for all rows one level at a time."""
        n_trees, n_internal = self.features.shape
        trees = np.arange(n_trees)
        nodes = np.zeros((len(rows), n_trees), np.intp)
        for _ in range(n_internal.bit_length()):
            values = np.take_along_axis(rows, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.prior + self.leaves[trees, nodes - n_internal].sum(axis=1)

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each row."""
        return _sigmoid(self.margins(rows))

    def probability_sql(self, feature_exprs: Sequence[str]) -> str:
        """Build the SQL equivalent of ``probabilities``, given one SQL expression per feature."""
        n_trees, n_internal = self.features.shape

        def subtree_sql(tree: int, node: int) -> str:
            if node >= n_internal:
                return f"{self.leaves[tree, node - n_internal]:.17e}"
            left = subtree_sql(tree, 2 * node + 1)
            threshold = self.thresholds[tree, node]
            if np.isinf(threshold):
                return left
            condition = f"{feature_exprs[self.features[tree, node]]} > {threshold:.17e}"
            return f"if({condition}, {subtree_sql(tree, 2 * node + 2)}, {left})"

        terms = ", ".join(
            [f"{self.prior:.17e}", *(subtree_sql(tree, 0) for tree in range(n_trees))]
        )
        return f"1 / (1 + exp(-aggregate(array({terms}), 0D, (total, term) -> total + term)))"


def fit_forest(
    rows: np.ndarray,
    labels: np.ndarray,
    n_trees: int,
    depth: int,
    learning_rate: float = 0.3,
) -> Forest:
    """Fit trees to the logistic loss with Newton steps, splitting on quantile bins of each feature.

    The result is deterministic for the same rows in the same order. With no training rows, the
    model predicts a probability of 0.5 for every input.
    """
    n_positives = labels.sum()
    prior = float(np.log((n_positives + 1) / (len(labels) - n_positives + 1)))
    n_internal = 2**depth - 1
    forest = Forest(
        np.zeros((n_trees, n_internal), np.intp),
        np.full((n_trees, n_internal), np.inf),
        np.zeros((n_trees, n_internal + 1)),
        prior,
    )
    if len(labels) == 0:
        return forest

    edges = np.array([_compute_bin_edges(column) for column in rows.T])
    bins = np.array([np.searchsorted(*pair) for pair in zip(edges, rows.T)])
    row_indices = np.arange(len(labels))
    margins = np.full(len(labels), prior)
    for tree in range(n_trees):
        predicted = _sigmoid(margins)
        gradients, hessians = labels - predicted, predicted * (1 - predicted)
        nodes = np.zeros(len(labels), np.intp)
        for n_nodes in 2 ** np.arange(depth):
            feature, split_bin = _find_best_splits(
                bins, nodes, n_nodes, gradients, hessians
            )
            forest.features[tree, n_nodes - 1 : 2 * n_nodes - 1] = feature
            forest.thresholds[tree, n_nodes - 1 : 2 * n_nodes - 1] = edges[
                feature, split_bin
            ]
            nodes = 2 * nodes + (bins[feature[nodes], row_indices] > split_bin[nodes])
        grad_sum, hess_sum = (
            np.bincount(nodes, values, n_internal + 1)
            for values in (gradients, hessians)
        )
        forest.leaves[tree] = learning_rate * grad_sum / (hess_sum + _L2_PENALTY)
        margins += forest.leaves[tree, nodes]
    return forest


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return upper bin edges, midway between each quantile and the next larger value.

    The last edge is infinite.
    """
    distinct = np.append(np.unique(values), np.inf)
    quantiles = np.quantile(values, np.linspace(0, 1, _NUM_BINS), method="lower")
    return (
        quantiles + distinct[np.searchsorted(distinct, quantiles, side="right")]
    ) / 2


def _find_best_splits(
    bins: np.ndarray,
    nodes: np.ndarray,
    n_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the split feature and the last bin that goes left, for each node of one level."""
    histogram_indices = nodes * _NUM_BINS + bins

    def cumulative_histograms(weights: np.ndarray) -> np.ndarray:
        histograms = [
            np.bincount(indices, weights, n_nodes * _NUM_BINS)
            for indices in histogram_indices
        ]
        return (
            np.reshape(histograms, (-1, n_nodes, _NUM_BINS))
            .swapaxes(0, 1)
            .cumsum(axis=2)
        )

    def leaf_score(grad_sum: np.ndarray, hess_sum: np.ndarray) -> np.ndarray:
        return grad_sum**2 / (hess_sum + _L2_PENALTY)

    left_grad = cumulative_histograms(gradients)
    left_hess = cumulative_histograms(hessians)
    total_grad = left_grad[..., -1:]
    total_hess = left_hess[..., -1:]
    gains = leaf_score(left_grad, left_hess) + leaf_score(
        total_grad - left_grad, total_hess - left_hess
    )
    gains = (gains - leaf_score(total_grad, total_hess)).reshape(n_nodes, -1)
    feature, split_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
    return feature, np.where(gains.max(axis=1) >= _MIN_GAIN, split_bin, _NUM_BINS - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))
