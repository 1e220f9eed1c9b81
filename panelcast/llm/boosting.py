"""Gradient-boosted trees for binary classification, trained on an in-memory sample."""

from dataclasses import dataclass

import numpy as np

from panelcast.llm.arrays import sigmoid

_BINS = 256
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class Tree:
    """A complete binary tree in heap order. Feature values above the split threshold go right."""

    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        node = np.zeros(len(features), np.int64)
        row_indices = np.arange(len(features))
        for _ in range(len(self.cuts).bit_length()):
            node = (
                2 * node
                + 1
                + (features[row_indices, self.features[node]] > self.cuts[node])
            )
        return self.leaves[node - len(self.cuts)]


@dataclass(frozen=True)
class BoostedTrees:
    base: float
    trees: tuple[Tree, ...] = ()

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        num_trees: int = 60,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit each tree as a Newton step on the logistic loss. With no data, predict 0.5."""
        base_score = float(
            np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))
        )
        if len(np.unique(labels)) < 2:
            return cls(base_score)
        bin_edges = np.stack([_compute_bin_edges(values) for values in features.T])
        bins = np.stack(
            [
                np.searchsorted(edges, values)
                for edges, values in zip(bin_edges, features.T)
            ]
        )
        log_odds = np.full(len(features), base_score)
        trees = []
        for _ in range(num_trees):
            probs = sigmoid(log_odds)
            trees.append(
                _grow_tree(
                    bins,
                    bin_edges,
                    labels - probs,
                    probs * (1 - probs),
                    depth,
                    learning_rate,
                )
            )
            log_odds += trees[-1].predict(features)
        return cls(base_score, tuple(trees))

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        base_scores = np.full(len(features), self.base)
        return sigmoid(
            sum((tree.predict(features) for tree in self.trees), base_scores)
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return the midpoints between adjacent distinct values, padded with infinity.

    If there are too many midpoints, only those at quantiles are kept.
    """
    distinct = np.unique(values)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) >= _BINS:
        quantiles = np.quantile(values, np.arange(1, _BINS) / _BINS, method="lower")
        indices = np.minimum(np.searchsorted(distinct, quantiles), len(midpoints) - 1)
        midpoints = midpoints[np.unique(indices)]
    return np.pad(midpoints, (0, _BINS - len(midpoints)), constant_values=np.inf)


def _grow_tree(
    bins: np.ndarray,
    bin_edges: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    learning_rate: float,
) -> Tree:
    """Grow a tree level-wise from histograms. A node without a useful split sends all rows left."""

    def leaf_score(residual_sum: np.ndarray, hessian_sum: np.ndarray) -> np.ndarray:
        return residual_sum**2 / (hessian_sum + _LEAF_PENALTY)

    node, row_indices = np.zeros(bins.shape[1], np.int64), np.arange(bins.shape[1])
    split_features, split_thresholds = [], []
    for level in range(depth):
        num_nodes = 2**level
        hist_indices = node * _BINS + bins
        left_sums = np.array(
            [
                [
                    np.bincount(indices, weights, num_nodes * _BINS)
                    for indices in hist_indices
                ]
                for weights in (residuals, hessians)
            ]
        )
        left_sums = left_sums.reshape(2, len(bins), num_nodes, _BINS).cumsum(axis=3)
        totals = left_sums[..., -1:]
        gains = (
            leaf_score(*left_sums)
            + leaf_score(*(totals - left_sums))
            - leaf_score(*totals)
        ).swapaxes(0, 1)
        gains = gains.reshape(num_nodes, -1)
        feature, split_bin = np.divmod(gains.argmax(axis=1), _BINS)
        split_bin[gains.max(axis=1) < 1e-6] = _BINS - 1
        split_features.append(feature)
        split_thresholds.append(bin_edges[feature, split_bin])
        node = 2 * node + (bins[feature[node], row_indices] > split_bin[node])
    residual_sum, hessian_sum = (
        np.bincount(node, weights, 2**depth) for weights in (residuals, hessians)
    )
    leaves = learning_rate * residual_sum / (hessian_sum + _LEAF_PENALTY)
    return Tree(
        np.concatenate(split_features), np.concatenate(split_thresholds), leaves
    )
