"""Gradient-boosted trees that are fitted on a small sample and evaluated in Spark as a single SQL expression.

Spark ML's tree models score one feature vector per row. A SQL expression can score the elements of an array instead,
which avoids exploding each text's candidates into separate rows.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

NUM_TREES = 60
MAX_DEPTH = 4
LEARNING_RATE = 0.3
L2_PENALTY = 1.0
MIN_GAIN = 0.5


class SplitNode(NamedTuple):
    """An internal tree node. Rows whose feature value is at most ``bound`` go to ``low``. Leaves are plain floats."""

    feature: int
    bound: int
    low: SplitNode | float
    high: SplitNode | float


Tree = SplitNode | float


def expit(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _grow_tree(
    features: np.ndarray, gradients: np.ndarray, hessians: np.ndarray, depth: int
) -> Tree:
    """Grow a tree greedily to minimise the second-order approximation of the loss (Chen and Guestrin, 2016)."""
    grad, hess = gradients.sum(), hessians.sum()
    best_gain = grad**2 / (hess + L2_PENALTY) + MIN_GAIN
    split = None
    for feature, values in enumerate(features.T if depth else ()):
        left_grad, left_hess = (
            np.cumsum(np.bincount(values, weights, 1))
            for weights in (gradients, hessians)
        )
        gains = left_grad**2 / (left_hess + L2_PENALTY) + (grad - left_grad) ** 2 / (
            hess - left_hess + L2_PENALTY
        )
        if gains.max() > best_gain:
            best_gain = gains.max()
            split = (feature, int(np.flatnonzero(gains == gains.max()).mean()))
    if split is None:
        return float(-LEARNING_RATE * grad / (hess + L2_PENALTY))
    is_left = features[:, split[0]] <= split[1]
    return SplitNode(
        *split,
        *(
            _grow_tree(features[mask], gradients[mask], hessians[mask], depth - 1)
            for mask in (is_left, ~is_left)
        ),
    )


def _predict_tree(tree: Tree, features: np.ndarray) -> np.ndarray | float:
    if not isinstance(tree, SplitNode):
        return tree
    return np.where(
        features[:, tree.feature] <= tree.bound,
        _predict_tree(tree.low, features),
        _predict_tree(tree.high, features),
    )


def fit_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = NUM_TREES,
    depth: int = MAX_DEPTH,
) -> list[Tree]:
    """Fit boosted trees with log loss. Features must be small non-negative integers, used directly as bin indices."""
    trees, log_odds = [], np.zeros(len(labels))
    for _ in range(num_trees):
        probs = expit(log_odds)
        trees.append(_grow_tree(features, probs - labels, probs * (1 - probs), depth))
        log_odds += _predict_tree(trees[-1], features)
    return trees


def predict_margins(trees: list[Tree], features: np.ndarray) -> np.ndarray:
    """Return the sum of the trees' outputs for each row of features."""
    return sum(
        (_predict_tree(tree, features) for tree in trees), np.zeros(len(features))
    )


def margin_sql(trees: list[Tree], features_expr: str) -> str:
    """Build the Spark SQL equivalent of ``predict_margins`` for the feature array ``features_expr``."""

    def tree_to_sql(tree: Tree) -> str:
        if not isinstance(tree, SplitNode):
            return f"{tree!r}D"
        return f"if({features_expr}[{tree.feature}] <= {tree.bound}, {tree_to_sql(tree.low)}, {tree_to_sql(tree.high)})"

    return f"aggregate(array({', '.join(map(tree_to_sql, trees))}), 0D, (total, leaf) -> total + leaf)"


def fit_platt_scaling(scores: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log-odds (Platt, 1999).

    They are regularised towards 1 and 0 respectively, which is also the result for empty input.
    """
    design = np.column_stack([scores, np.ones(len(scores))])
    prior = np.array([1.0, 0.0])
    hessian_bound = design.T @ design / 4 + np.eye(2)
    coefs = prior
    while True:
        step = np.linalg.solve(
            hessian_bound, design.T @ (expit(design @ coefs) - labels) + coefs - prior
        )
        coefs = coefs - step
        if np.abs(step).max() < 1e-6:
            return float(coefs[0]), float(coefs[1])


def threshold_for_precision(
    probs: np.ndarray, labels: np.ndarray, precision: float, min_threshold: float
) -> float:
    """Return the lowest threshold, at least ``min_threshold``, above which held-out rows reach ``precision``."""
    thresholds = np.unique(np.append(probs[probs > min_threshold], min_threshold))
    return next(
        float(t)
        for t in thresholds
        if labels[probs > t].sum() >= precision * (probs > t).sum()
    )
