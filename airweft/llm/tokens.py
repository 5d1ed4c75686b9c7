"""Batch tokenization with a ``tokenizers`` file, caching the token ids of each distinct word."""

import json
import os
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airweft.llm.arrays import to_binary_array, sizes_to_offsets, concat_ranges
from airweft.llm.words import text_bytes

MAX_REMEMBERED_BYTES = 8 << 20
PARTS_PER_STRING = 64
STRINGS_PER_CALL = 64

# UTF-8 lead bytes of all Unicode whitespace characters, plus control characters.
WHITESPACE_LEAD_BYTE_MASK = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)


class BatchTokenizer:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, returning ids.

    A plain byte-level tokenizer starts a new token at every space followed by a visible character.
    Texts are split at these boundaries, and the ids of each part are kept in a bounded cache.
    With any other tokenizer, texts are encoded without splitting.
    """

    def __init__(self, definition: str):
        self.definition = definition
        self.parts = pa.array([], pa.binary())
        self.ids = np.zeros(0, "<u4")
        self.bounds = np.zeros(1, np.int32)

    @cached_property
    def tokenizer(self) -> Tokenizer:
        # Each task has one core, so extra threads would only increase memory usage.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def token_bytes(self) -> np.ndarray:
        """Byte length of each token in a byte-level vocabulary, indexed by token id."""
        vocabulary = self.tokenizer.get_vocab()
        lengths = np.zeros(max(vocabulary.values()) + 1, np.int32)
        lengths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in self.tokenizer.get_added_tokens_decoder().items():
            lengths[token_id] = len(token.content.encode())
        return lengths

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets. Nulls are treated as empty."""
        data, text_offsets = text_bytes(texts)
        if not _can_split_on_spaces(self.tokenizer):
            return self._encode_spans(data, text_offsets)
        is_boundary = _token_boundary_mask(data)
        is_boundary[text_offsets] = True
        part_offsets = np.flatnonzero(is_boundary)
        parts = to_binary_array(data, part_offsets).dictionary_encode()
        cache_indices = self._remember(parts.dictionary)
        starts = self.bounds[cache_indices]
        sizes = self.bounds[cache_indices + 1] - self.bounds[cache_indices]
        starts = starts[parts.indices]
        sizes = sizes[parts.indices]
        return (
            self.ids[concat_ranges(starts, sizes)],
            sizes_to_offsets(sizes)[np.searchsorted(part_offsets, text_offsets)],
        )

    def _keep_first(self, count: int) -> None:
        """Evict all but the ``count`` oldest cache entries, which tend to be the most frequent."""
        self.parts, self.bounds = self.parts[:count], self.bounds[: count + 1]
        self.ids = self.ids[: self.bounds[-1]]

    def _remember(self, parts: pa.Array) -> np.ndarray:
        """Return the cache index of each distinct part, tokenizing and caching any misses."""
        if self.parts.nbytes > MAX_REMEMBERED_BYTES:
            self._keep_first(len(self.parts) // 2)
        match_indices = pc.index_in(self.parts, parts).fill_null(-1).to_numpy()
        cache_indices = np.full(len(parts), -1)
        cache_indices[match_indices[match_indices >= 0]] = np.flatnonzero(
            match_indices >= 0
        )
        misses = parts.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self.parts) + np.arange(len(misses))
        ids, bounds = self._encode_parts(misses)
        self.parts = pa.concat_arrays([self.parts, misses])
        self.bounds = np.append(
            self.bounds, (len(self.ids) + bounds[1:]).astype(np.int32)
        )
        self.ids = np.append(self.ids, ids)
        return cache_indices

    def _encode_parts(self, parts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize parts as concatenated strings for speed, then split the ids by byte offset."""
        data, bounds = text_bytes(parts)
        can_concat = _token_boundary_mask(data)[bounds] & (
            np.diff(bounds, append=0) > 1
        )
        is_boundary = ~can_concat | (np.arange(len(bounds)) % PARTS_PER_STRING == 0)
        ids, _ = self._encode_spans(data, bounds[is_boundary])
        return ids, np.searchsorted(sizes_to_offsets(self.token_bytes[ids]), bounds)

    def _encode_spans(
        self, data: np.ndarray, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        strings = to_binary_array(data, bounds).view(pa.string()).to_pylist()
        sizes, ids = [], [np.zeros(0, "<u4")]
        for start in range(0, len(strings), STRINGS_PER_CALL):
            batch = strings[start : start + STRINGS_PER_CALL]
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            batch_ids = [encoding.ids for encoding in encodings]
            sizes += map(len, batch_ids)
            ids.append(np.fromiter(chain.from_iterable(batch_ids), "<u4"))
        return np.concatenate(ids), sizes_to_offsets(np.array(sizes))


def _token_boundary_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of length ``len(data) + 1`` marking spaces followed by a visible character."""
    mask = np.zeros(len(data) + 1, bool)
    mask[:-2] = (data[:-1] == ord(" ")) & ~WHITESPACE_LEAD_BYTE_MASK[data[1:]]
    return mask


def _can_split_on_spaces(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    pre_tokenizer_config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        pre_tokenizer_config["type"] == "ByteLevel"
        and pre_tokenizer_config["use_regex"]
        and not pre_tokenizer_config["add_prefix_space"]
        and not any(
            token.lstrip or token.rstrip or " " in token.content
            for token in added_tokens
        )
    )
