"""Compute a sequence packing plan from a histogram of piece lengths.

Implements non-negative least-squares histogram packing (Krell et al., 2021). Its cost depends on
the number of length classes, not the number of documents.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np

Combination = tuple[int, ...]


def plan_sequences(histogram: np.ndarray, max_depth: int) -> Counter[Combination]:
    """Return length combinations and repeat counts that exactly cover the histogram.

    ``histogram[n]`` is the number of pieces of length ``n``; its last index is the sequence
    capacity. Repeat counts are fitted and rounded, and remaining pieces are packed greedily.
    """
    capacity = len(histogram) - 1
    remaining = histogram.astype(np.int64)
    available_lengths = frozenset(np.flatnonzero(remaining).tolist())
    combinations = list(
        iter_exact_fit_combinations(capacity, max_depth, available_lengths, capacity)
    )
    repeats = non_negative_least_squares(combinations, histogram)
    plan = Counter()
    for index in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
        lengths, occurrences = np.unique(combinations[index], return_counts=True)
        count = min(
            round(repeats[index]), int((remaining[lengths] // occurrences).min())
        )
        remaining[lengths] -= count * occurrences
        plan[combinations[index]] = count
    return plan + best_fit_decreasing(remaining)


def iter_exact_fit_combinations(
    capacity: int, max_depth: int, lengths: frozenset[int], max_length: int
) -> Iterator[Combination]:
    """Yield each non-increasing combination of up to ``max_depth`` lengths summing to ``capacity``."""
    if capacity <= max_length and capacity in lengths:
        yield (capacity,)
    for first in range(min(max_length, capacity - 1), (capacity - 1) // max_depth, -1):
        if first in lengths:
            for rest in iter_exact_fit_combinations(
                capacity - first, max_depth - 1, lengths, first
            ):
                yield (first, *rest)


def non_negative_least_squares(
    combinations: list[Combination], histogram: np.ndarray
) -> np.ndarray:
    """Fit repeat counts to the histogram with the active-set method (Lawson and Hanson, 1974).

    The solution has at most as many non-zero counts as there are lengths, so rounding error is small.
    """
    repeats = np.zeros(len(combinations))
    if not combinations:
        return repeats
    max_depth = max(map(len, combinations))
    scale = histogram.max()
    slot_lengths = np.array(
        [(*lengths, *[0] * (max_depth - len(lengths))) for lengths in combinations]
    ).T.copy()
    target = histogram / scale
    support = np.zeros(0, int)
    coeffs = np.zeros(0)
    basis = np.zeros((0, len(histogram)))
    for _ in range(5 * len(histogram)):
        neg_gradient = (target - coeffs @ basis)[slot_lengths].sum(0)
        best_index = neg_gradient.argmax()
        if neg_gradient[best_index] < 1e-7:
            break
        support = np.append(support, best_index)
        coeffs = np.append(coeffs, 0.0)
        basis = np.vstack(
            [basis, np.bincount(combinations[best_index], minlength=len(histogram))]
        )
        while (
            unconstrained := np.linalg.solve(basis @ basis.T, basis @ target)
        ).min() < 0:
            infeasible = np.flatnonzero(unconstrained < 0)
            step_sizes = coeffs[infeasible] / (
                coeffs[infeasible] - unconstrained[infeasible]
            )
            coeffs += step_sizes.min() * (unconstrained - coeffs)
            keep_mask = np.arange(len(coeffs)) != infeasible[step_sizes.argmin()]
            support = support[keep_mask]
            coeffs = coeffs[keep_mask].clip(0)
            basis = basis[keep_mask]
        coeffs = unconstrained
    repeats[support] = coeffs * scale
    return repeats


def best_fit_decreasing(histogram: np.ndarray) -> Counter[Combination]:
    """Pack pieces, longest first, into the tightest-fitting bin, updating identical bins in bulk."""
    capacity = len(histogram) - 1
    bins_by_free_space: dict[int, list[tuple[Combination, int]]] = defaultdict(list)
    bins_by_free_space[capacity].append(((), int(histogram.sum())))
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space = next(
                space
                for space in range(length, capacity + 1)
                if bins_by_free_space[space]
            )
            combination, num_bins = bins_by_free_space[free_space].pop()
            pieces_per_bin = min(free_space // length, remaining)
            num_filled = min(num_bins, remaining // pieces_per_bin)
            if num_filled < num_bins:
                bins_by_free_space[free_space].append(
                    (combination, num_bins - num_filled)
                )
            bins_by_free_space[free_space - pieces_per_bin * length].append(
                (combination + (length,) * pieces_per_bin, num_filled)
            )
            remaining -= num_filled * pieces_per_bin
    plan = Counter()
    for free_space in range(capacity):
        for combination, num_bins in bins_by_free_space[free_space]:
            plan[combination] += num_bins
    return plan
