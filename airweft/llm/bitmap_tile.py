"""Jaccard comparison of a tile's shingle sets: bitmap filtering, then exact verification."""

from fractions import Fraction

import numpy as np

from airweft.llm.arrays import sizes_to_parent_indices

BITS_PER_SHINGLE = 8


def bitmap_signatures(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Build one bitmap of 64-bit words per set, setting the bit that each shingle hashes to."""
    sizes = np.diff(bounds)
    num_bits = 64 * (int(sizes.max()) * BITS_PER_SHINGLE // 64 + 1)
    bits = np.zeros((len(sizes), num_bits), bool)
    bits[sizes_to_parent_indices(sizes), shingles % np.uint64(num_bits)] = True
    return np.packbits(bits, axis=1).view(np.uint64)


class Tile:
    """A bounded block of non-empty sorted sets of similar size, with their current group labels."""

    def __init__(self, shingles: np.ndarray, bounds: np.ndarray, threshold: Fraction):
        self.sets = np.split(shingles, bounds[1:-1])
        self.sizes = np.diff(bounds)
        self.bitmaps = bitmap_signatures(shingles, bounds)
        self.threshold = threshold
        self.groups = np.arange(len(self.sizes))

    def overlap_bounds(self, index: int, other_indices: np.ndarray) -> np.ndarray:
        """Return overlap upper bounds; each differing bit implies a shingle in only one set."""
        hamming_distances = np.bitwise_count(
            self.bitmaps[other_indices] ^ self.bitmaps[index]
        ).sum(1, np.int64)
        upper_bounds = (
            self.sizes[index] + self.sizes[other_indices] - hamming_distances
        ) // 2
        return np.minimum(
            upper_bounds, np.minimum(self.sizes[index], self.sizes[other_indices])
        )

    def overlap(self, index: int, other_index: int) -> int:
        """Return the exact intersection size of two sets."""
        left = self.sets[index]
        right = self.sets[other_index]
        return np.count_nonzero(
            right.take(np.searchsorted(right, left), mode="clip") == left
        )

    def is_enough(
        self, index: int, other_indices: np.ndarray | int, overlaps: np.ndarray | int
    ):
        """Return whether the overlaps meet the Jaccard threshold, using integer arithmetic."""
        union_sizes = self.sizes[index] + self.sizes[other_indices] - overlaps
        return (
            overlaps * self.threshold.denominator
            >= union_sizes * self.threshold.numerator
        )

    def candidates(self, index: int, eligible_mask: np.ndarray) -> np.ndarray:
        """Return the indices of eligible sets that pass the bitmap filter, likeliest first."""
        other_indices = np.flatnonzero(eligible_mask)
        upper_bounds = self.overlap_bounds(index, other_indices)
        is_candidate = self.is_enough(index, other_indices, upper_bounds)
        other_indices = other_indices[is_candidate]
        upper_bounds = upper_bounds[is_candidate]
        return other_indices[np.argsort(self.sizes[other_indices] - 2 * upper_bounds)]

    def all_links(self, sides: np.ndarray) -> list[tuple[int, int]]:
        """Return all pairs of similar sets from different join sides, with the higher index first."""
        return [
            (index, other_index)
            for index in range(1, len(sides))
            for other_index in self.candidates(index, sides[:index] != sides[index])
            if self.is_enough(index, other_index, self.overlap(index, other_index))
        ]

    def merge_groups(self, sides: np.ndarray) -> None:
        """Merge the groups of similar sets from different join sides, keeping the lowest label.

        Sets already in the same group are not compared, so a cluster of near-duplicates costs
        about one exact intersection per set.
        """
        groups = self.groups
        for index in range(1, len(sides)):
            eligible_mask = (sides[:index] != sides[index]) & (
                groups[:index] != groups[index]
            )
            candidate_indices = self.candidates(index, eligible_mask)
            while len(candidate_indices):
                other_index = candidate_indices[0]
                candidate_indices = candidate_indices[1:]
                if self.is_enough(index, other_index, self.overlap(index, other_index)):
                    min_label, max_label = sorted((groups[index], groups[other_index]))
                    groups[groups == max_label] = min_label
                    candidate_indices = candidate_indices[
                        groups[candidate_indices] != min_label
                    ]
