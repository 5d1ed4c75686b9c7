"""Task-local NumPy data structures for an LSH forest (Bawa et al., 2005).

Each hash has one bit per random hyperplane and is prefixed with its tree index. A tree is stored as
a sorted array of hashes, so the vectors that share a prefix form a contiguous range.
"""

from typing import NamedTuple

import numpy as np

from airweft.llm.arrays import concat_ranges

HASH_BITS = 32


def hash_strings(
    vectors: np.ndarray, trees: int, seed: int, radius: float | None
) -> np.ndarray:
    """Compute each vector's hash in each tree. Pass ``None`` as the ``radius`` for queries.

    For indexed vectors, ``radius`` is their maximum norm. An extra coordinate maps them onto the
    unit sphere, where ranking by angle to a query is equivalent to ranking by inner product.
    """
    normalized = vectors / (radius or np.linalg.norm(vectors, axis=1, keepdims=True))
    extra_coordinate = np.sqrt(np.maximum(0, 1 - np.square(normalized).sum(axis=1)))
    normalized = np.column_stack([normalized, extra_coordinate]).astype(np.float32)
    shape = normalized.shape[1], trees * HASH_BITS
    hyperplanes = np.random.default_rng(seed).standard_normal(shape, np.float32)
    return (
        np.packbits(normalized @ hyperplanes > 0, axis=1).view(">u4")
        | np.arange(trees) << HASH_BITS
    )


def longest_prefix_lengths(tree: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the length of the longest prefix each hash shares with at least two tree entries.

    Two entries are required because one of them may be the query's own hash.
    """
    padded = np.pad(tree, 2, constant_values=1 << 52)
    neighbours = padded[np.searchsorted(tree, hashes)[:, None] + np.arange(4)]
    xor_distances = np.sort(neighbours ^ hashes[:, None])[:, 1]
    return np.maximum(0, HASH_BITS - np.frexp(xor_distances)[1])


def prefix_ranges(
    trees: np.ndarray, hashes: np.ndarray, depths
) -> tuple[np.ndarray, np.ndarray]:
    """Return start and end offsets of the entries sharing ``depths`` leading bits with each hash."""
    suffix_mask = (np.int64(1) << HASH_BITS - depths) - 1
    return np.searchsorted(trees, hashes & ~suffix_mask), np.searchsorted(
        trees, (hashes | suffix_mask) + 1
    )


class RecallTarget(NamedTuple):
    """A target of finding each of a query's top ``k`` vectors with probability >= ``recall``."""

    k: int
    recall: float
    trees: int
    radius: float

    def sufficient_depth(self, scores, norm: float):
        """Return the maximum prefix length that meets the recall target for each score."""
        per_tree_recall = 1 - (1 - self.recall) ** (1 / self.trees)
        bit_collision_prob = (
            1 - np.arccos(np.clip(scores / (norm * self.radius), -1, 0.999999)) / np.pi
        )
        return np.int32(
            np.log(per_tree_recall) / np.log(np.fmax(bit_collision_prob, 1e-300))
        )


class Query(NamedTuple):
    """A query with prefix length ``depth`` and a lower bound ``floor`` on its k-th best score."""

    query_id: int
    depth: int
    floor: float
    norm: float
    embedding: np.ndarray
    strings: np.ndarray


class Shard(NamedTuple):
    """A partition of the indexed vectors, with its portion of every tree.

    ``strings`` holds the sorted hashes and ``owners`` the row index of each hash's vector.
    """

    ids: np.ndarray
    vectors: np.ndarray
    strings: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray, hashes: np.ndarray) -> "Shard":
        """Build a shard from vectors and their hashes, as returned by ``hash_strings``."""
        order = np.argsort(hashes, axis=None)
        return cls(
            ids,
            vectors,
            hashes.take(order),
            (order // hashes.shape[1]).astype(np.int32),
        )

    def candidates(self, hashes: np.ndarray, depth: int) -> np.ndarray:
        """Return the indices of rows sharing ``depth`` leading bits with the query in any tree."""
        starts, ends = prefix_ranges(self.strings, hashes, depth)
        is_candidate = np.zeros(len(self.ids), bool)
        is_candidate[self.owners[concat_ranges(starts, ends - starts)]] = True
        return np.flatnonzero(is_candidate)

    def best(
        self, query: Query, target: RecallTarget, ascends: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the IDs and scores of the top-k prefix matches, excluding the query itself.

        If ``ascends`` is true, repeat with shorter prefixes, each time moving halfway to the depth
        estimated to meet the recall target.
        """
        depth = query.depth
        min_score = query.floor
        is_unseen = self.ids != query.query_id
        ids, scores = self.ids[:0], np.zeros(0)
        while True:
            candidates = self.candidates(query.strings, depth)
            candidates = candidates[is_unseen[candidates]]
            is_unseen[candidates] = False
            # Unlike matmul, einsum gives identical vectors identical scores regardless of position.
            products = np.einsum(
                "ij,j->i", self.vectors.take(candidates, 0), query.embedding
            )
            meets_min_score = products >= min_score
            ids = np.append(ids, self.ids[candidates[meets_min_score]])
            scores = np.append(scores, products[meets_min_score])
            top_k = np.lexsort((ids, -scores))[: target.k]
            ids, scores = ids[top_k], scores[top_k]
            min_score = scores[-1] if len(scores) == target.k else min_score
            if not ascends or depth <= (
                required_depth := target.sufficient_depth(min_score, query.norm)
            ):
                return ids, scores
            depth = (depth + required_depth) // 2
