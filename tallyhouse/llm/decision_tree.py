"""A small decision tree classifier with Gini impurity splits and vectorized prediction."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class Split:
    """Internal node that routes rows with `feature` <= `threshold` to `low`, others to `high`."""

    feature: int
    threshold: float
    low: "Split | bool"
    high: "Split | bool"


Tree = Split | bool


def fit_tree(
    features: np.ndarray, labels: np.ndarray, max_depth: int, min_leaf_size: int = 1
) -> Tree:
    """Fit a tree to boolean labels. Leaves predict the majority class, or True if tied or empty."""
    majority = bool(2 * labels.sum() >= len(labels))
    if not max_depth or labels.all() or not labels.any():
        return majority
    splits = [
        (impurity, feature, threshold)
        for feature, values in enumerate(features.T)
        for impurity, threshold in _candidate_splits(values, labels, min_leaf_size)
    ]
    if not splits:
        return majority
    _, feature, threshold = min(splits)
    is_low = features[:, feature] <= threshold
    low, high = (
        fit_tree(features[mask], labels[mask], max_depth - 1, min_leaf_size)
        for mask in (is_low, ~is_low)
    )
    return low if low == high else Split(feature, threshold, low, high)


def _candidate_splits(
    values: np.ndarray, labels: np.ndarray, min_leaf_size: int
) -> Iterator[tuple[float, float]]:
    """Return (impurity, threshold) for each split with at least `min_leaf_size` rows per side."""
    levels, inverse = np.unique(values, return_inverse=True)
    n_low = np.cumsum(np.bincount(inverse))[:-1]
    n_low_true = np.cumsum(np.bincount(inverse, labels))[:-1]
    n_high = len(labels) - n_low
    n_high_true = labels.sum() - n_low_true
    impurities = n_low_true * (1 - n_low_true / n_low) + n_high_true * (
        1 - n_high_true / n_high
    )
    thresholds = (levels[:-1] + levels[1:]) / 2
    is_valid = np.minimum(n_low, n_high) >= min_leaf_size
    return zip(
        impurities[is_valid].round(9).tolist(),
        thresholds[is_valid].tolist(),
        strict=True,
    )


def predict(tree: Tree, features: np.ndarray) -> np.ndarray:
    """Predict the label of each row."""
    if isinstance(tree, bool) or not len(features):
        return np.full(len(features), tree is True)
    is_low = features[:, tree.feature] <= tree.threshold
    labels = np.empty(len(features), bool)
    labels[is_low] = predict(tree.low, features[is_low])
    labels[~is_low] = predict(tree.high, features[~is_low])
    return labels
