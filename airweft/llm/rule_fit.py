"""Fit a sparse rule ensemble (RuleFit; Friedman and Popescu, 2008) on a bounded sample."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEARNING_RATE = 0.3
MIN_LEAF_ROWS = 2
MIN_SPLIT_GAIN = 1e-3
LASSO_STEPS = 2000


class Condition(NamedTuple):
    """A split condition: ``feature > threshold`` if ``above``, otherwise ``feature <= threshold``."""

    feature: int
    above: bool
    threshold: float

    def holds(self, features: np.ndarray) -> np.ndarray:
        return (features[:, self.feature] > self.threshold) == self.above


Rule = tuple[Condition, ...]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function in a form that cannot overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def evaluate_rule(rule: Rule, features: np.ndarray) -> np.ndarray:
    """Return a mask of the rows that satisfy every condition of the rule."""
    return np.logical_and.reduce([condition.holds(features) for condition in rule])


def generate_candidate_rules(
    features: np.ndarray, labels: np.ndarray, trees: int, depth: int, seed: int
) -> list[Rule]:
    """Fit boosted trees with row and feature subsampling, and return each node's path as a rule."""
    rng = np.random.default_rng(seed)
    n_rows, n_features = features.shape
    logits, rules = np.zeros(n_rows), {}
    for _ in range(trees):
        row_indices = rng.permutation(n_rows)[: (2 * n_rows + 2) // 3]
        feature_indices = rng.permutation(n_features)[: (n_features + 1) // 2]
        probabilities = sigmoid(logits)
        residuals = labels - probabilities
        for path, is_leaf in _iter_tree_paths(
            features[row_indices], residuals[row_indices], feature_indices, depth
        ):
            if path:
                rules[_simplify_path(path)] = None
            if path and is_leaf:
                leaf_mask = evaluate_rule(path, features)
                hessian = (probabilities * (1 - probabilities))[leaf_mask].sum() + 1
                logits[leaf_mask] += (
                    LEARNING_RATE * residuals[leaf_mask].sum() / hessian
                )
    return list(rules)


def fit_lasso_logistic(
    rule_matrix: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimise mean log loss plus ``penalties · |weights|``.

    Uses accelerated proximal gradient descent (FISTA) over the distinct rows of ``rule_matrix``.
    """
    packed_rows = np.packbits(
        np.column_stack([rule_matrix, labels.astype(bool)]), axis=1
    )
    _, row_indices, counts = np.unique(
        packed_rows, axis=0, return_index=True, return_counts=True
    )
    sample_weights = counts / counts.sum()
    means = rule_matrix.mean(0)
    design = np.column_stack(
        [rule_matrix[row_indices] - means, np.ones(len(row_indices))]
    )
    step_size = 4 / np.linalg.norm(design * np.sqrt(sample_weights)[:, None], 2) ** 2
    shrinkage = step_size * np.append(penalties, 0)
    weights = lookahead = np.zeros(design.shape[1])
    for iteration in range(LASSO_STEPS):
        updated = (
            lookahead
            - step_size
            * (sample_weights * (sigmoid(design @ lookahead) - labels[row_indices]))
            @ design
        )
        prev_weights = weights
        weights = np.sign(updated) * np.maximum(np.abs(updated) - shrinkage, 0)
        lookahead = weights + iteration / (iteration + 3) * (weights - prev_weights)
    return float(weights[-1] - weights[:-1] @ means), weights[:-1]


def _iter_tree_paths(
    features: np.ndarray,
    residuals: np.ndarray,
    feature_indices: np.ndarray,
    depth: int,
    path: Rule = (),
) -> Iterator[tuple[Rule, bool]]:
    split = _find_best_split(features, residuals, feature_indices) if depth else None
    yield path, split is None
    for above in (False, True) if split else ():
        condition = Condition(split[0], above, split[1])
        mask = condition.holds(features)
        yield from _iter_tree_paths(
            features[mask],
            residuals[mask],
            feature_indices,
            depth - 1,
            (*path, condition),
        )


def _find_best_split(
    features: np.ndarray, residuals: np.ndarray, feature_indices: np.ndarray
) -> tuple[int, float] | None:
    """Return the feature and midpoint threshold that reduce the squared error the most."""
    n_rows = len(residuals)
    if n_rows < 2 * MIN_LEAF_ROWS:
        return None
    columns = features[:, feature_indices].T
    order = np.argsort(columns)
    values = np.take_along_axis(columns, order, 1)
    n_left = np.arange(1, n_rows)
    left_sums = np.cumsum((residuals - residuals.mean())[order], 1)[:, :-1]
    is_valid = (values[:, 1:] > values[:, :-1]) & (
        np.minimum(n_left, n_rows - n_left) >= MIN_LEAF_ROWS
    )
    gains = is_valid * left_sums**2 * n_rows / (n_left * (n_rows - n_left))
    column, split_index = np.unravel_index(gains.argmax(), gains.shape)
    if gains[column, split_index] < MIN_SPLIT_GAIN:
        return None
    return int(feature_indices[column]), float(
        values[column, split_index : split_index + 2].mean()
    )


def _simplify_path(path: Rule) -> Rule:
    """Keep only the last, and therefore tightest, condition per feature and direction."""
    return tuple(
        sorted(
            {
                (condition.feature, condition.above): condition for condition in path
            }.values()
        )
    )
