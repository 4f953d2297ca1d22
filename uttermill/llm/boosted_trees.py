"""Gradient-boosted decision trees that are fitted on a small sample and applied as SQL."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from uttermill.llm.calibration import sigmoid

# Feature values are integers in [0, FEATURE_LEVELS).
FEATURE_LEVELS = 64
_L2_PENALTY = 1.0
_MIN_GAIN = 0.5


@dataclass(frozen=True)
class SplitNode:
    feature: int
    cut: int
    low: SplitNode | float
    high: SplitNode | float


@dataclass(frozen=True)
class BoostedTrees:
    trees: tuple[SplitNode | float, ...]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def sql(self, features: str) -> str:
        """Return :meth:`log_odds` as a SQL expression over the ``features`` array."""
        tree_exprs = ", ".join(_tree_to_sql(tree, features) for tree in self.trees)
        return f"aggregate(array({tree_exprs}), 0D, (odds, leaf) -> odds + leaf)"


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 40,
    depth: int = 5,
    lr: float = 0.4,
) -> BoostedTrees:
    """Minimise the logistic loss, fitting each tree by a Newton step on histograms."""
    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(log_odds)
        trees.append(
            _grow_tree(features, labels - probs, probs * (1 - probs), depth, lr)
        )
        log_odds += _predict_tree(trees[-1], features)
    return BoostedTrees(tuple(trees))


def _grow_tree(
    features: np.ndarray,
    residuals: np.ndarray,
    hessians: np.ndarray,
    depth: int,
    lr: float,
) -> SplitNode | float:
    total_residual = residuals.sum()
    total_hessian = hessians.sum()
    leaf_value = float(lr * total_residual / (total_hessian + _L2_PENALTY))
    if depth == 0:
        return leaf_value
    n_features = features.shape[1]
    bin_ids = (features + FEATURE_LEVELS * np.arange(n_features)).ravel()

    def cumulative_histogram(values: np.ndarray) -> np.ndarray:
        sums = np.bincount(
            bin_ids, np.repeat(values, n_features), n_features * FEATURE_LEVELS
        )
        return sums.reshape(n_features, FEATURE_LEVELS).cumsum(axis=1)

    left_residual = cumulative_histogram(residuals)
    left_hessian = cumulative_histogram(hessians)
    gains = (
        left_residual**2 / (left_hessian + _L2_PENALTY)
        + (total_residual - left_residual) ** 2
        / (total_hessian - left_hessian + _L2_PENALTY)
        - total_residual**2 / (total_hessian + _L2_PENALTY)
    )
    if gains.max() < _MIN_GAIN:
        return leaf_value
    feature, threshold = divmod(int(gains.argmax()), FEATURE_LEVELS)
    is_left = features[:, feature] <= threshold
    children = (
        _grow_tree(features[m], residuals[m], hessians[m], depth - 1, lr)
        for m in (is_left, ~is_left)
    )
    return SplitNode(feature, threshold, *children)


def _predict_tree(tree: SplitNode | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, SplitNode):
        return tree
    is_left = features[:, tree.feature] <= tree.cut
    return np.where(
        is_left, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )


def _tree_to_sql(tree: SplitNode | float, features: str) -> str:
    if not isinstance(tree, SplitNode):
        return f"{tree!r}D"
    left_sql = _tree_to_sql(tree.low, features)
    right_sql = _tree_to_sql(tree.high, features)
    return f"IF({features}[{tree.feature}] <= {tree.cut}, {left_sql}, {right_sql})"
