"""Vectorised tokenisation and hashing of text batches, without a Python object per word."""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airweft.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    run_start_mask,
    sizes_to_parent_indices,
    concat_ranges,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def text_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    bounds = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack_span_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Pack up to the first eight bytes of each span into a uint64."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return sliding_view[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of all bytes in each span. Spans must be non-empty."""
    chunk_counts = (ends - starts + 7) >> 3
    chunk_starts = np.repeat(starts, chunk_counts) + 8 * concat_ranges(0, chunk_counts)
    remaining = np.repeat(ends, chunk_counts) - chunk_starts
    chunk_hashes = mix(
        mix(pack_span_prefixes(data, chunk_starts, remaining))
        + remaining.astype(np.uint64) * GOLDEN_GAMMA
    )
    return np.diff(
        np.cumsum(chunk_hashes)[np.cumsum(chunk_counts) - 1], prepend=np.uint64(0)
    )


def hash_ngrams(hashes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Combine the ``length`` consecutive hashes at each start index into one 64-bit hash."""
    n_ngrams = max(0, len(hashes) - length + 1)
    combined = hashes[:n_ngrams].copy()
    for offset in range(1, length):
        combined *= GOLDEN_GAMMA
        combined += hashes[offset : offset + n_ngrams]
    return mix(combined[starts])


@dataclass(frozen=True)
class Words:
    """The whitespace-delimited words of a batch of texts, stored as spans of a UTF-8 buffer.

    Every text in ``data`` is followed by a newline. Text ``i`` starts at byte offset
    ``text_bounds[i]`` and at word index ``bounds[i]``.
    """

    data: np.ndarray
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        data, text_bounds = text_bytes(texts)
        data = np.insert(data, text_bounds[1:], ord("\n"))
        text_bounds = text_bounds + np.arange(len(text_bounds))
        word_boundaries = np.flatnonzero(np.diff(_is_whitespace(data), prepend=True))
        starts = word_boundaries[0::2].copy()
        ends = word_boundaries[1::2].copy()
        return cls(
            data, text_bounds, starts, ends, np.searchsorted(starts, text_bounds)
        )

    @property
    def counts(self) -> np.ndarray:
        """The word count of each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.BinaryArray:
        """Return the words as an Arrow binary array."""
        return to_binary_array(
            self.data[~_is_whitespace(self.data)],
            sizes_to_offsets(self.ends - self.starts),
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``length``-word window and the window count per text."""
        counts = np.maximum(0, self.counts - length + 1)
        return concat_ranges(self.bounds[:-1], counts), counts


def shingle_sets(
    texts: pa.Array | pa.ChunkedArray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array and its offsets.

    A shingle is ``length`` consecutive words after ASCII lowercasing. A shorter text yields one
    shingle, and a text with no words yields none.
    """
    words = Words.of(pc.ascii_lower(texts))
    padded_bounds = sizes_to_offsets(words.counts + length - 1)
    padded = np.zeros(padded_bounds[-1], np.uint64)
    padded[concat_ranges(padded_bounds[:-1], words.counts)] = words.hashes()
    counts = np.maximum(words.counts - length + 1, np.minimum(words.counts, 1))
    shingles = hash_ngrams(padded, concat_ranges(padded_bounds[:-1], counts), length)
    bounds = sizes_to_offsets(counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    distinct_mask = run_start_mask(shingles, sizes_to_parent_indices(counts))
    return shingles[distinct_mask], sizes_to_offsets(distinct_mask)[bounds]


def _is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
