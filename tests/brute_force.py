"""Brute-force reference implementations of the model math, using registry rows as dictionaries."""

from itertools import combinations
from math import comb

import numpy as np


def make_random_model(
    rng, features: tuple[str, ...], n_trees: int, depth: int, hours: int
) -> dict:
    """Build a registry row of random trees with shuffled nodes and non-contiguous IDs."""
    nodes = []

    def build_subtree(
        tree_index: int, node_id: int, cover: float, remaining_depth: int
    ) -> None:
        node = {"tree": tree_index * 3, "node": node_id, "cover": cover}
        if remaining_depth == 0 or rng.random() < 0.15:
            nodes.append(node | {"leaf_value": rng.normal(10, 8)})
            return
        left = 2 * node_id + 2
        right = 2 * node_id + 1
        left_fraction = rng.uniform(0.01, 0.99)
        split = {"feature": rng.choice(features), "threshold": rng.integers(-4, 5) / 4}
        nodes.append(node | split | {"left_node": left, "right_node": right})
        build_subtree(tree_index, left, cover * left_fraction, remaining_depth - 1)
        build_subtree(
            tree_index, right, cover * (1 - left_fraction), remaining_depth - 1
        )

    for tree_index in range(n_trees):
        build_subtree(tree_index, 0, 100.0, depth if tree_index else 0)
    inputs = [
        {
            "feature": name,
            "display_name": f"{name}'s",
            "center": 10.0 * i,
            "spread": 20.0,
        }
        for i, name in enumerate(features)
    ]
    rng.shuffle(nodes)
    metadata = {"horizon_hours": hours, "model_name": "odd_TREES", "intercept": 2.5}
    return metadata | {"inputs": inputs, "nodes": nodes}


def worth(model: dict, row: dict, known_features=None) -> float:
    """Return the expected model output given only ``known_features`` (default: all features)."""
    scaled = {
        entry["feature"]: (
            0.0
            if row[entry["feature"]] is None
            else (row[entry["feature"]] - entry["center"]) / entry["spread"]
        )
        for entry in model["inputs"]
    }
    nodes = {(node["tree"], node["node"]): node for node in model["nodes"]}

    def evaluate_node(node: dict) -> float:
        if node.get("leaf_value") is not None:
            return node["leaf_value"]
        left, right = (
            nodes[node["tree"], node[side]] for side in ("left_node", "right_node")
        )
        if known_features is None or node["feature"] in known_features:
            return evaluate_node(
                left if scaled[node["feature"]] <= node["threshold"] else right
            )
        return (
            left["cover"] * evaluate_node(left) + right["cover"] * evaluate_node(right)
        ) / node["cover"]

    linear_term = sum(
        (entry.get("coefficient") or 0) * scaled[entry["feature"]]
        for entry in model["inputs"]
    )
    roots = [node for node in model["nodes"] if node["node"] == 0]
    return model["intercept"] + linear_term + sum(map(evaluate_node, roots))


def compute_shapley_values(model: dict, row: dict) -> list[float]:
    """Compute each feature's weighted mean marginal contribution over all subsets of the others."""
    features = [entry["feature"] for entry in model["inputs"]]
    return [
        sum(
            (worth(model, row, {*subset, feature}) - worth(model, row, set(subset)))
            / (len(features) * comb(len(features) - 1, size))
            for size in range(len(features))
            for subset in combinations(set(features) - {feature}, size)
        )
        for feature in features
    ]


def fit_ridge(inputs: np.ndarray, labels: np.ndarray, penalty: float = 10):
    """Fit by augmented least squares; return means, scales and coefficients (intercept last)."""
    means = inputs.mean(axis=0)
    scales = np.where(np.ptp(inputs, axis=0) > 0, inputs.std(axis=0), 1.0)
    n_features = inputs.shape[1]
    design_matrix = np.vstack(
        [
            np.column_stack([(inputs - means) / scales, np.ones(len(inputs))]),
            np.sqrt(penalty) * np.eye(n_features, n_features + 1),
        ]
    )
    return (
        means,
        scales,
        np.linalg.lstsq(design_matrix, np.append(labels, np.zeros(n_features)))[0],
    )


def compute_regression_metrics(actual: np.ndarray, predicted: np.ndarray) -> dict:
    """Return MAE, RMSE and R-squared. R-squared is ``None`` when the labels are constant."""
    mse = np.mean((actual - predicted) ** 2)
    return {
        "mae": np.mean(np.abs(actual - predicted)),
        "rmse": np.sqrt(mse),
        "r2": 1 - mse / np.var(actual) if np.ptp(actual) else None,
    }
