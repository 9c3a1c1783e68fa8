"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Training hyperparameters. ``smoothing`` is the L2 penalty on leaf values.

    Each tree samples a ``feature_share`` fraction of the features, so that the ensemble does not
    overfit to a single feature that happens to separate the training data.
    """

    trees: int = 60
    depth: int = 4
    bins: int = 64
    learning_rate: float = 0.2
    smoothing: float = 1.0
    feature_share: float = 0.3
    seed: int = 0


@dataclass(frozen=True)
class Forest:
    """Complete binary trees, one per array row. Node n has children 2n + 1 and 2n + 2.

    A sample goes to the right child if its value of ``feature`` exceeds ``threshold``.
    """

    feature: np.ndarray
    threshold: np.ndarray
    leaf_value: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict class 1 probabilities, vectorised over samples and trees at each level."""
        num_trees, num_internal_nodes = self.feature.shape
        tree = np.arange(num_trees)
        node = np.zeros((len(samples), num_trees), dtype=np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.feature[tree, node], axis=1)
            node = 2 * node + 1 + (values > self.threshold[tree, node])
        return _sigmoid(self.leaf_value[tree, node - num_internal_nodes].sum(axis=1))

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> Forest:
        return cls(**{name: np.array(rows) for name, rows in json.loads(text).items()})


def fit_forest(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> Forest:
    """Fit a forest to 0/1 labels using logistic loss. With no samples, it always predicts 0.5.

    Class weights are balanced so that ambiguous cases do not default to the majority class.
    """
    edges = _bin_edges(samples, params.bins)
    binned = np.column_stack(
        [np.searchsorted(e, column) for e, column in zip(edges, samples.T)]
    )
    weight = (
        len(labels)
        / 2
        / np.where(labels == 1, labels.sum(), len(labels) - labels.sum())
    )
    margin, trees = np.zeros(len(labels)), []
    rng = np.random.default_rng(params.seed)
    for _ in range(params.trees):
        prob = _sigmoid(margin)
        gradient, hessian = weight * (prob - labels), weight * prob * (1 - prob)
        sampled_features = rng.permutation(len(edges))[
            : math.ceil(len(edges) * params.feature_share)
        ]
        feature, last_left_bin, leaf = _grow_tree(
            binned[:, sampled_features], gradient, hessian, params
        )
        grad_sum, hess_sum = (
            np.bincount(leaf, w, 2**params.depth) for w in (gradient, hessian)
        )
        leaf_value = -params.learning_rate * grad_sum / (hess_sum + params.smoothing)
        margin += leaf_value[leaf]
        trees.append(
            (
                sampled_features[feature],
                edges[sampled_features[feature], last_left_bin],
                leaf_value,
            )
        )
    return Forest(*map(np.stack, zip(*trees)))


def _bin_edges(samples: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute the upper bin edges for each feature. The last bin is unbounded.

    Half the edges are quantiles. The rest are midpoints of the widest gaps between values,
    where a split leaves the largest margin for unseen data.
    """
    edges = np.full((samples.shape[1], num_bins), np.finfo(float).max)
    for feature, column in enumerate(samples.T):
        values = np.unique(column)
        if len(values) < 2:
            continue
        quantiles = np.quantile(
            column, np.arange(num_bins // 2) / (num_bins // 2), method="lower"
        )
        widest_gaps = np.argsort(-np.diff(values), kind="stable")[: num_bins // 2 - 1]
        gaps = np.union1d(np.searchsorted(values[:-2], quantiles), widest_gaps)
        edges[feature, : len(gaps)] = (values[gaps] + values[gaps + 1]) / 2
    return edges


def _grow_tree(
    binned: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Grow a tree level by level. Return its split features and bins, and each sample's leaf."""
    num_samples, num_features = binned.shape
    flat_bins = (binned + np.arange(num_features) * params.bins).ravel()
    weights = np.repeat(gradient, num_features), np.repeat(hessian, num_features)
    node = np.zeros(num_samples, dtype=np.int64)
    splits = []
    for level in range(params.depth):
        shape = (2**level, num_features, params.bins)
        hist_index = flat_bins + np.repeat(
            node * (num_features * params.bins), num_features
        )
        left_grad, left_hess = (
            np.bincount(hist_index, w, np.prod(shape)).reshape(shape).cumsum(axis=2)
            for w in weights
        )
        right_grad = left_grad[..., -1:] - left_grad
        right_hess = left_hess[..., -1:] - left_hess
        gain = left_grad**2 / (left_hess + params.smoothing)
        gain += right_grad**2 / (right_hess + params.smoothing)
        feature, last_left_bin = _select_best_splits(gain)
        node = 2 * node + (
            binned[np.arange(num_samples), feature[node]] > last_left_bin[node]
        )
        splits.append((feature, last_left_bin))
    return *map(np.concatenate, zip(*splits)), node


def _select_best_splits(gain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature and bin with the highest gain for each node.

    Splits that partition the samples identically have equal gain. Ties are broken by taking the
    middle of the longest run of empty bins, which leaves the widest margin for unseen data.
    """
    is_best = gain >= gain.max(axis=(1, 2), keepdims=True) * (1 - 1e-9)
    feature = is_best.sum(axis=2).argmax(axis=1)
    cumulative_ties = is_best[np.arange(len(gain)), feature].cumsum(axis=1)
    return feature, (2 * cumulative_ties >= cumulative_ties[:, -1:]).argmax(axis=1)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
