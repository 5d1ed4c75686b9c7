"""Prediction and Shapley values for fitted regression trees, one Arrow batch at a time."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airweft.models.shipping import register_pickle_by_value

# Process data in chunks of about this many elements so that they fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


class Trees(NamedTuple):
    """The nodes of a tree ensemble as parallel arrays. A leaf's children point to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    cover: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table, features: Sequence[str]) -> "Trees":
        """Build trees from a table with the registry's ``nodes`` schema, in any row order."""
        nodes = nodes.sort_by([("tree", "ascending"), ("node", "ascending")])
        node_ids = nodes["node"]
        tree_offsets = nodes["tree"].to_numpy().astype(np.int64) << 32
        global_ids = tree_offsets + node_ids.to_numpy()
        children = [
            np.searchsorted(
                global_ids, tree_offsets + pc.coalesce(nodes[side], node_ids).to_numpy()
            )
            for side in ("left_node", "right_node")
        ]
        is_leaf = nodes["leaf_value"].is_valid().to_numpy(zero_copy_only=False)
        feature_indices = pc.index_in(nodes["feature"], pa.array(features)).fill_null(0)
        return cls(
            roots=np.flatnonzero(node_ids.to_numpy() == 0),
            feature=feature_indices.to_numpy().astype(np.int64),
            threshold=nodes["threshold"].fill_null(0.0).to_numpy(),
            children=np.where(is_leaf, np.arange(len(global_ids)), children).T.copy(),
            value=nodes["leaf_value"].fill_null(0.0).to_numpy(),
            cover=nodes["cover"].to_numpy(),
        )

    def splits_by_depth(self, roots: np.ndarray) -> list[np.ndarray]:
        """Return the internal nodes of the trees at ``roots``, grouped by depth from the top."""
        levels, nodes = [], roots
        while len(splits := nodes[self.children[nodes, 0] != nodes]):
            levels.append(splits)
            nodes = self.children[splits].ravel()
        return levels

    def predict(self, scaled_features: np.ndarray) -> np.ndarray:
        """Return the sum of leaf values across all trees for each row."""
        depth = len(self.splits_by_depth(self.roots))
        sums = np.empty(len(scaled_features))
        rows_per_chunk = max(1, _CHUNK_SIZE // len(self.roots))
        for start in range(0, len(scaled_features), rows_per_chunk):
            chunk = np.ascontiguousarray(
                scaled_features[start : start + rows_per_chunk]
            )
            row_offsets = np.arange(len(chunk))[:, None] * chunk.shape[1]
            nodes = np.broadcast_to(self.roots, (len(chunk), len(self.roots)))
            for _ in range(depth):
                goes_right = chunk.take(
                    row_offsets + self.feature.take(nodes)
                ) > self.threshold.take(nodes)
                nodes = self.children.take(2 * nodes + goes_right)
            sums[start : start + rows_per_chunk] = self.value.take(nodes).sum(axis=1)
        return sums

    def expected_value(self) -> float:
        """Return the output with no features known: the sum of cover-weighted mean leaf values."""
        cover_fraction = np.zeros(len(self.value))
        cover_fraction[self.roots] = 1.0
        for splits in self.splits_by_depth(self.roots):
            children = self.children[splits]
            cover_fraction[children] = (
                self.cover[children]
                * (cover_fraction[splits] / self.cover[splits])[:, None]
            )
        return float(cover_fraction @ self.value)

    def shapley_values(self, scaled_features: np.ndarray) -> np.ndarray:
        """Compute exact Shapley values per row and feature, using node covers as the background.

        Rows that go the same way at every split of a tree get the same values from it, so each
        tree explains only one row per distinct decision pattern.
        """
        values = np.zeros(scaled_features.shape)
        feature_columns = np.ascontiguousarray(scaled_features.T)
        for root in self.roots:
            levels = self.splits_by_depth(np.array([root]))
            if not levels:
                continue
            splits = np.concatenate(levels)
            goes_right = (
                feature_columns[self.feature[splits]] > self.threshold[splits, None]
            )
            unique_indices, pattern_ids = _distinct_columns(goes_right)
            rows_per_chunk = max(8, _CHUNK_SIZE // (4 * len(splits)))
            chunks = np.array_split(
                unique_indices, 1 + len(unique_indices) // rows_per_chunk
            )
            explainer = _TreeShapExplainer(self, levels, scaled_features.shape[1])
            chunk_values = [explainer.explain(goes_right[:, chunk]) for chunk in chunks]
            values += np.concatenate(chunk_values)[pattern_ids]
        return values


class _TreeShapExplainer:
    """Computes Shapley values for a single tree.

    If each feature is known with probability t, the tree's expected value is a polynomial in t, and
    a Shapley value is the integral over t of the partial derivative with respect to that feature's
    probability (Owen, 1972). A leaf's weight has one factor per feature on its path: t if the row
    satisfies all conditions on that feature, plus (1 - t) times the fraction of the cover that
    does. Gauss-Legendre quadrature integrates this exactly. When a path splits on a feature again,
    the new factor replaces the ancestor's. A row satisfies neither condition, only the ancestor's,
    or both, so these three cases are precomputed for each node.
    """

    def __init__(self, trees: Trees, levels: list[np.ndarray], n_features: int):
        points, weights = np.polynomial.legendre.leggauss(
            (min(len(levels), n_features) + 1) // 2
        )
        t, weights = (points + 1) / 2, weights / 2
        nodes = np.concatenate(
            [levels[0], trees.children[np.concatenate(levels)].ravel()]
        )
        is_split = trees.children[nodes, 0] != nodes
        parent = np.concatenate([[0], np.flatnonzero(is_split).repeat(2)])
        split_feature = trees.feature[nodes[parent]]
        level_ends = 1 + 2 * np.cumsum([0, *map(len, levels)])

        cover_fraction = trees.cover[nodes] / trees.cover[nodes[parent]]
        last_condition = np.zeros((len(nodes), n_features), dtype=np.int32)
        self.earlier = np.zeros(len(nodes), dtype=int)
        for level in map(np.arange, level_ends, level_ends[1:]):
            last_condition[level] = last_condition[parent[level]]
            self.earlier[level] = last_condition[level, split_feature[level]]
            last_condition[level, split_feature[level]] = level
            cover_fraction[level] *= cover_fraction[self.earlier[level]]

        def compute_factor_and_slope(
            satisfied: list[int], fractions: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            delta = np.array(satisfied)[:, None] - fractions[:, None, None]
            factor = fractions[:, None, None] + t * delta
            return factor, delta / factor

        factor, slope = compute_factor_and_slope([0, 0, 1], cover_fraction)
        ancestor_factor, ancestor_slope = compute_factor_and_slope(
            [0, 1, 1], cover_fraction[self.earlier]
        )
        node_value = np.where(is_split, 1.0, trees.value[nodes])[:, None, None]
        self.ratios = (node_value * factor / ancestor_factor).reshape(-1, len(t))
        self.credits = (weights * (slope - ancestor_slope)).reshape(-1, len(t))
        self.tiers = [
            (slice(start, end), parent[start:end:2])
            for start, end in zip(level_ends, level_ends[1:])
        ]
        self.tested = np.eye(n_features)[split_feature]

    def explain(self, goes_right: np.ndarray) -> np.ndarray:
        """Return Shapley values per row and feature, given each row's direction at each split.

        A top-down pass multiplies the factors, then a bottom-up pass sums the leaves.
        """
        satisfied = np.ones((len(self.earlier), goes_right.shape[1]), dtype=bool)
        satisfied[1::2], satisfied[2::2] = ~goes_right, goes_right
        for level, _ in self.tiers:
            satisfied[level] &= satisfied.take(self.earlier[level], axis=0)
        case_indices = (
            3 * np.arange(len(satisfied))[:, None]
            + satisfied
            + satisfied.take(self.earlier, axis=0)
        )

        path_weights = self.ratios.take(case_indices, axis=0)
        flat_weights = path_weights.reshape(len(path_weights), -1)
        siblings = [
            flat_weights[level].reshape(len(parents), 2, -1)
            for level, parents in self.tiers
        ]
        for pairs, (_, parents) in zip(siblings, self.tiers):
            pairs *= flat_weights.take(parents, axis=0)[:, None]
        for pairs, (_, parents) in zip(siblings[::-1], self.tiers[::-1]):
            flat_weights[parents] = pairs[:, 0] + pairs[:, 1]
        return (
            np.einsum(
                "nrt,nrt->nr", path_weights, self.credits.take(case_indices, axis=0)
            ).T
            @ self.tested
        )


def _distinct_columns(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct column of a boolean matrix, and each column's pattern ID."""
    pattern_ids = np.zeros(bits.shape[1], dtype=np.int64)
    for start in range(0, len(bits), 32):
        for row in bits[start : start + 32]:
            pattern_ids = pattern_ids << 1 | row
        unique_patterns, pattern_ids = np.unique(pattern_ids, return_inverse=True)
    unique_indices = np.empty(len(unique_patterns), dtype=np.int64)
    unique_indices[pattern_ids] = np.arange(len(pattern_ids))
    return unique_indices, pattern_ids


register_pickle_by_value(__name__)
