"""Online detection of all repetitions in a word sequence using catchers (after Kosolobov, 2015).

A *square* is a span immediately followed by a copy of itself. If its period is at least 2b - 1, its
first half contains a full block of b words that starts at a multiple of b. Every completed block
of 1, 2, 4, ... words therefore gets a *catcher*, which checks whether it recurs 2b - 1 to 4b - 2
words later. The suffix ending at each appended word is compared with the two active blocks of each
size. A match is extended backward once and then forward as new words arrive. Once it covers a full
period it is a square, and each further matching word shifts that square by one. Together these
squares form a *run*, which ends at the first mismatch.

Appending a batch of words is vectorized and equivalent to appending them one at a time.
"""

import numpy as np

from airweft.llm.arrays import run_start_mask

PRIME = 2**31 - 1
# Row indices of a span matrix, which has one column per span. END is exclusive.
START, END, PERIOD = range(3)
EMPTY_SPANS = np.zeros((3, 0), np.int64)


class RollingHash:
    """Compares any two spans of the appended words in constant time (Karp and Rabin, 1987).

    Equal spans always compare equal; unequal spans collide for only a few of the possible bases.
    """

    def __init__(self, capacity: int, base: int):
        self.words = np.zeros(capacity, np.int32)
        self.size = 0
        self._sums = np.zeros(capacity + 1, np.int64)
        self._powers = np.ones(1, np.int64)
        while len(self._powers) < capacity:
            next_powers = self._powers * pow(base, len(self._powers), PRIME) % PRIME
            self._powers = np.append(self._powers, next_powers)

    def append(self, words: np.ndarray) -> None:
        """Append words, encoded as integers in ``[0, PRIME)``."""
        new_slice = slice(self.size, self.size + len(words))
        self.words[new_slice], self.size = words, new_slice.stop
        self._sums[1:][new_slice] = self._sums[new_slice.start] + np.cumsum(
            words * self._powers[new_slice] % PRIME
        )

    def repeats(self, starts: np.ndarray, lengths, periods: np.ndarray) -> np.ndarray:
        """Return whether each span recurs one period later."""
        prefix_sums = self._sums
        span_hashes, shifted_hashes = (
            prefix_sums[pos + lengths] - prefix_sums[pos]
            for pos in (starts, starts + periods)
        )
        return (
            span_hashes % PRIME * self._powers[periods] - shifted_hashes
        ) % PRIME == 0

    def reach(
        self, positions: np.ndarray, periods: np.ndarray, backwards: bool
    ) -> np.ndarray:
        """Count the consecutive words from (or before) each position that recur one period later."""
        limits = positions if backwards else self.size - positions - periods
        match_lengths = np.zeros_like(positions)
        active = np.arange(len(positions))
        steps = np.ones_like(positions)
        is_doubling = np.ones(len(positions), bool)
        while len(active):
            lengths = np.minimum(match_lengths[active] + steps, limits[active])
            is_match = self.repeats(
                positions[active] - backwards * lengths, lengths, periods[active]
            )
            match_lengths[active[is_match]] = lengths[is_match]
            is_doubling &= is_match
            steps = np.where(is_doubling, 2 * steps, steps // 2)
            still_active = (steps > 0) & (match_lengths[active] < limits[active])
            active = active[still_active]
            steps = steps[still_active]
            is_doubling = is_doubling[still_active]
        return match_lengths


class PeriodicRunDetector:
    """Detects every run with a period up to ``max_period`` in at most ``capacity`` words."""

    def __init__(self, capacity: int, max_period: int, base: int):
        self._text = RollingHash(capacity, base)
        self._max_period = max_period
        block_sizes = (
            1 << level for level in range(((max_period + 1) // 2).bit_length())
        )
        self._comparisons = dict.fromkeys(block_sizes, EMPTY_SPANS)

    def append(self, words: np.ndarray) -> np.ndarray:
        """Append words and return the runs they terminate, each with its smallest period."""
        text = self._text
        prev_size = self._text.size
        runs = EMPTY_SPANS
        text.append(words)
        for block_size, open_spans in self._comparisons.items():
            matches = self._caught(
                self._suspects(block_size, prev_size),
                block_size,
                runs[:, runs[PERIOD] <= block_size],
            )
            matches = _drop_continuation_matches(
                _deduplicate_spans(matches, PERIOD, START)
            )
            matches[START] -= text.reach(
                matches[START], matches[PERIOD], backwards=True
            )
            starts, ends, periods = spans = _deduplicate_spans(
                np.hstack([open_spans, matches]), START, PERIOD
            )
            ends += text.reach(ends - periods, periods, backwards=False)
            self._comparisons[block_size] = spans[:, ends == text.size]
            runs = _deduplicate_spans(
                np.hstack([runs, spans[:, ends - starts >= 2 * periods]]), START, END
            )
        return runs[:, runs[END] < text.size]

    def _suspects(self, block_size: int, prev_size: int) -> np.ndarray:
        """Return candidate spans from an active block to a new suffix that ends in the same word."""
        text, spans = self._text, []
        for block_lag in (2, 3):
            first_end = max(prev_size + 1, (block_lag + 1) * block_size - 1)
            ends = np.arange(first_end, text.size + 1)
            block_ends = (ends + 1 & -block_size) - block_lag * block_size
            match_indices = np.flatnonzero(
                text.words[first_end - 1 : text.size] == text.words[block_ends - 1]
            )
            ends = ends[match_indices]
            block_ends = block_ends[match_indices]
            spans.append(np.array([block_ends - block_size, ends, ends - block_ends]))
        candidates = np.hstack(spans)
        return candidates[:, candidates[PERIOD] <= self._max_period]

    def _caught(
        self, candidates: np.ndarray, block_size: int, short_period_runs: np.ndarray
    ) -> np.ndarray:
        """Return the candidates whose block and suffix are equal.

        ``short_period_runs`` produce such matches at every offset, but also determine their extent.
        A match within one run is redundant, and a match between two runs extends as far as both do.
        """
        block_runs = _find_enclosing_runs(
            candidates[START], block_size, short_period_runs
        )
        is_new = block_runs[END] < candidates[END]
        is_new[is_new] = self._text.repeats(
            candidates[START, is_new], block_size, candidates[PERIOD, is_new]
        )
        (_, ends, periods), block_runs = candidates[:, is_new], block_runs[:, is_new]
        suffix_runs = _find_enclosing_runs(
            ends - block_size, block_size, short_period_runs
        )
        extended = (
            np.maximum(block_runs[START], suffix_runs[START] - periods),
            np.minimum(block_runs[END] + periods, suffix_runs[END]),
            periods,
        )
        return np.where(
            block_runs[PERIOD] == suffix_runs[PERIOD], extended, candidates[:, is_new]
        )


def _find_enclosing_runs(
    starts: np.ndarray, length: int, runs: np.ndarray
) -> np.ndarray:
    """Return each span's last-ending enclosing run, or the span itself; ``runs`` must be sorted by start."""
    runs = np.hstack([np.zeros((3, 1), np.int64), runs])
    runs = runs[:, runs[END] == np.maximum.accumulate(runs[END])]
    enclosing = runs[:, np.searchsorted(runs[START], starts, "right") - 1]
    return np.where(
        starts + length <= enclosing[END],
        enclosing,
        (starts, starts + length, 0 * starts),
    )


def _drop_continuation_matches(matches: np.ndarray) -> np.ndarray:
    """Drop matches that only continue the previous one; input must be sorted by period and start."""
    starts, ends, periods = matches
    return matches[:, run_start_mask(periods) | (starts > np.roll(ends - periods, 1))]


def _deduplicate_spans(
    spans: np.ndarray, primary_key: int, secondary_key: int
) -> np.ndarray:
    """Sort and deduplicate spans by two key rows, keeping the span with the smallest period."""
    spans = spans[:, np.lexsort(spans[[PERIOD, secondary_key, primary_key]])]
    return spans[:, run_start_mask(spans[primary_key], spans[secondary_key])]
