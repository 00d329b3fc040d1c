"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from latelane.llm.arrays import sigmoid

_L2_PENALTY = 1.0
_MIN_LEAF_ROWS = 3


@dataclass(frozen=True)
class Forest:
    """An ensemble of complete binary trees, one per array row. Node `n` has children `2n + 1` and `2n + 2`.

    A sample goes right when its `feature` exceeds the `threshold`, which is infinite if a node does not split.
    """

    base: float
    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1. Traversal is vectorised over samples and trees, one level per step."""
        num_trees, num_internal_nodes = self.feature.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(features), num_trees), np.intp)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(features, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree, node])
        return sigmoid(
            self.base + self.leaf[tree, node - num_internal_nodes].sum(axis=1)
        )


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    trees: int,
    depth: int,
    bins: int,
    rate: float,
) -> Forest:
    """Fit `trees` trees by Newton boosting on the log loss, starting from the smoothed log-odds of label 1."""
    base_logit = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    bin_edges = np.stack([_quantile_bin_edges(column, bins) for column in features.T])
    binned = np.stack(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, features.T)]
    )
    feature = np.zeros((trees, 2**depth - 1), np.intp)
    threshold = np.zeros(feature.shape)
    leaf = np.zeros((trees, 2**depth))
    logits = np.full(len(labels), base_logit)
    row_indices = np.arange(len(labels))
    for tree in range(trees):
        predicted = sigmoid(logits)
        gradient, hessian = predicted - labels, predicted * (1 - predicted)
        node = np.zeros(len(labels), np.intp)
        for num_nodes in 2 ** np.arange(depth):
            split_feature, split_bin = _find_best_splits(
                binned + node * bins, gradient, hessian, num_nodes, bins
            )
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            feature[tree, level], threshold[tree, level] = (
                split_feature,
                bin_edges[split_feature, split_bin],
            )
            node = 2 * node + (
                binned[split_feature[node], row_indices] > split_bin[node]
            )
        gradients, hessians = (
            np.bincount(node, values, 2**depth) for values in (gradient, hessian)
        )
        leaf[tree] = -rate * gradients / (hessians + _L2_PENALTY)
        logits += leaf[tree, node]
    return Forest(base_logit, feature, threshold, leaf)


def _quantile_bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Return upper edges of quantile bins, each midway between two observed values. Unused edges are infinite."""
    edges = np.full(bins, np.inf)
    values = np.unique(column)
    if len(values) > 1:
        quantiles = np.quantile(column, np.arange(1, bins) / bins, method="lower")
        lower_idx = np.unique(
            np.minimum(np.searchsorted(values, quantiles), len(values) - 2)
        )
        edges[: len(lower_idx)] = (values[lower_idx] + values[lower_idx + 1]) / 2
    return edges


def _find_best_splits(
    histogram_indices: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    num_nodes: int,
    bins: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the last bin of the left child for each node in a level."""

    def cumulative_histograms(weights: np.ndarray | None) -> np.ndarray:
        histograms = [
            np.bincount(idx, weights, num_nodes * bins).reshape(num_nodes, bins)
            for idx in histogram_indices
        ]
        return np.stack(histograms, axis=1).cumsum(axis=2)

    def leaf_score(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        return gradients**2 / (hessians + _L2_PENALTY)

    gradients = cumulative_histograms(gradient)
    hessians = cumulative_histograms(hessian)
    counts = cumulative_histograms(None)
    left_score = leaf_score(gradients, hessians)
    gain = (
        left_score
        + leaf_score(gradients[..., -1:] - gradients, hessians[..., -1:] - hessians)
        - left_score[..., -1:]
    )
    gain[np.minimum(counts, counts[..., -1:] - counts) < _MIN_LEAF_ROWS] = 0
    gain = gain.reshape(num_nodes, -1)
    split_feature, split_bin = np.divmod(gain.argmax(axis=1), bins)
    return split_feature, np.where(gain.max(axis=1) > 1e-9, split_bin, bins - 1)
