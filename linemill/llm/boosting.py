"""Gradient-boosted decision trees that score rows as a plain SQL expression."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from linemill.llm.learning import sigmoid

MAX_SPLITS_PER_FEATURE = 32
# L2 regularisation on leaf values, and the minimum loss reduction required for a split.
LEAF_L2_PENALTY = 1.0
MIN_GAIN = 0.1


@dataclass(frozen=True)
class SplitNode:
    """A split that routes feature values <= ``cut`` to ``low``. Leaves are log-odds floats."""

    feature: int
    cut: int
    low: SplitNode | float
    high: SplitNode | float


@dataclass(frozen=True)
class BoostedTrees:
    """A tree ensemble over integer features whose leaf values sum to the log odds of label 1."""

    trees: tuple[SplitNode | float, ...]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return the predicted log odds for each row of the feature matrix."""
        return sum(
            (_predict_tree(tree, features) for tree in self.trees),
            np.zeros(len(features)),
        )

    def as_sql(self, features: str) -> str:
        """Return a SQL expression that computes the log odds from the SQL array ``features``."""

        def tree_to_sql(tree: SplitNode | float) -> str:
            if not isinstance(tree, SplitNode):
                return f"{tree!r}D"
            condition = f"{features}[{tree.feature}] <= {tree.cut}"
            return f"if({condition}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

        return " + ".join(map(tree_to_sql, self.trees))


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    n_trees: int = 30,
    max_depth: int = 5,
    learning_rate: float = 0.5,
) -> BoostedTrees:
    """Fit trees to minimise logistic loss, scaling each Newton step by ``learning_rate``."""
    splits = [
        (feature, int(threshold))
        for feature, values in enumerate(map(np.unique, features.T))
        for threshold in values[: -1 : len(values) // MAX_SPLITS_PER_FEATURE + 1]
    ]
    left_masks = features[:, [feature for feature, _ in splits]] <= [
        threshold for _, threshold in splits
    ]

    def build_tree(
        rows: np.ndarray, grad_hess: np.ndarray, depth_left: int
    ) -> SplitNode | float:
        total = grad_hess[:, rows].sum(axis=1)
        if depth_left and splits:
            left_sums = grad_hess[:, rows] @ left_masks[rows]
            gains = (
                _leaf_gain(left_sums)
                + _leaf_gain(total[:, None] - left_sums)
                - _leaf_gain(total)
            )
            best = int(np.argmax(gains))
            if gains[best] >= MIN_GAIN:
                children = rows[left_masks[rows, best]], rows[~left_masks[rows, best]]
                return SplitNode(
                    *splits[best],
                    *(
                        build_tree(child, grad_hess, depth_left - 1)
                        for child in children
                    ),
                )
        return float(learning_rate * total[0] / (total[1] + LEAF_L2_PENALTY))

    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(n_trees):
        probs = sigmoid(log_odds)
        grad_hess = np.stack([labels - probs, probs * (1 - probs)])
        trees.append(build_tree(np.arange(len(labels)), grad_hess, max_depth))
        log_odds += _predict_tree(trees[-1], features)
    return BoostedTrees(tuple(trees))


def calibrate_threshold(
    scores: np.ndarray, labels: np.ndarray, min_precision: float
) -> float:
    """Return the score threshold at which held-out rows have P(label 1) >= ``min_precision``.

    Finds the score where an isotonic regression of labels on scores reaches ``min_precision`` and
    returns the midpoint between it and the next lower score, or infinity if no score qualifies.
    """
    unique_neg_scores, inverse = np.unique(-scores, return_inverse=True)
    cumulative_gain = np.cumsum(np.bincount(inverse, labels - min_precision))
    if cumulative_gain.max(initial=0) <= 0:
        return float("inf")
    best = int(np.argmax(cumulative_gain))
    return -float(unique_neg_scores[best : best + 2].mean())


def _leaf_gain(grad_hess_sums: np.ndarray) -> np.ndarray:
    """Compute a leaf's loss reduction from the gradient and Hessian sums of its rows."""
    return grad_hess_sums[0] ** 2 / (2 * (grad_hess_sums[1] + LEAF_L2_PENALTY))


def _predict_tree(tree: SplitNode | float, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, SplitNode):
        return tree
    left_mask = features[:, tree.feature] <= tree.cut
    return np.where(
        left_mask, _predict_tree(tree.low, features), _predict_tree(tree.high, features)
    )
