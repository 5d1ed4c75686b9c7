"""Split texts into a tokenizer's pre-tokens and count the subword pieces in each pre-token.

Pieces never cross pre-token boundaries, so a text's token count is the sum over its pre-tokens.
"""

import json
import os
import re
from functools import cached_property
from pathlib import Path
from typing import Protocol

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, models

from airweft.llm.arrays import to_binary_array, to_list_array, concat_ranges
from airweft.llm.words import text_bytes

# Character classes that the byte-level regex distinguishes, and example characters for probing them.
UNKNOWN, LETTER, NUMBER, OTHER, BLANK = range(5)
CHAR_CLASS_EXAMPLES = {LETTER: "a", NUMBER: "1", OTHER: "!"}
# Suffixes that the byte-level regex keeps attached to a preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Byte-level vocabularies map these non-printable bytes to code points starting at U+0100.
INVISIBLE_BYTES = (*range(0x21), *range(0x7F, 0xA1), 0xAD)
# SentencePiece's whitespace marker.
SPACE_MARK = "▁"


class Splitter(Protocol):
    """Pre-tokenization interface to a tokenizer, without BOS/EOS tokens, truncation or padding."""

    def split(self, texts: pa.Array) -> pa.ListArray:
        """Return each text's pre-tokens as bytes. Texts must be valid UTF-8 and non-null."""

    def count_pieces(self, pre_tokens: list[bytes]) -> list[int]:
        """Return the number of tokens that each pre-token encodes to."""


def load_splitter(tokenizer_path: str) -> Splitter:
    """Load a splitter from a SentencePiece ``.model`` file or a ``tokenizers`` JSON file."""
    definition = Path(tokenizer_path).read_bytes()
    if tokenizer_path.endswith(".model"):
        return PieceSplitter(definition)
    is_plain = _is_plain_byte_level(json.loads(definition))
    return (ByteLevelSplitter if is_plain else PipelineSplitter)(definition)


class ByteLevelSplitter:
    """Vectorized implementation of the byte-level regex, using the tokenizer's character classes."""

    def __init__(self, definition: bytes):
        self.definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return _load_plain_tokenizer(self.definition)

    @cached_property
    def _added(self) -> set[bytes]:
        return {
            token.content.encode()
            for token in self._tokenizer.get_added_tokens_decoder().values()
        }

    @cached_property
    def _known_kinds(self) -> np.ndarray:
        return np.full(0x110000, UNKNOWN, np.uint8)

    def split(self, texts: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(texts)
        added_starts, added_ends = self._added_spans(data, offsets)
        is_hard_boundary = np.zeros(len(data) + 1, bool)
        is_hard_boundary[np.concatenate([offsets, added_starts, added_ends])] = True
        classes = self._byte_kinds(data)
        is_split = is_hard_boundary.copy()
        is_split[1:-1] |= classes[1:] != classes[:-1]

        # The last whitespace character before non-whitespace is its own pre-token, unless it is a
        # space, which attaches to the next pre-token.
        last_whitespace = np.flatnonzero(
            (classes[:-1] == BLANK) & is_split[1:-1] & ~is_hard_boundary[1:-1]
        )
        is_split[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
        while (is_continuation := data[last_whitespace] & 0xC0 == 0x80).any():
            last_whitespace -= is_continuation
        is_split[last_whitespace] = True

        apostrophes = np.flatnonzero((data == ord("'")) & is_split[:-1])
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for i, byte in enumerate(suffix, 1):
                matches = matches[~is_hard_boundary[matches + i]]
                matches = matches[data[matches + i] == byte]
            is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True

        is_split[concat_ranges(added_starts + 1, added_ends - added_starts - 1)] = False
        split_offsets = np.flatnonzero(is_split)
        return to_list_array(
            to_binary_array(data, split_offsets),
            np.searchsorted(split_offsets, offsets),
        )

    def count_pieces(self, pre_tokens: list[bytes]) -> list[int]:
        byte_to_unicode = {byte: 0x100 + i for i, byte in enumerate(INVISIBLE_BYTES)}
        tokenize = self._tokenizer.model.tokenize
        added_tokens = self._added
        return [
            (
                1
                if pre_token in added_tokens
                else len(
                    tokenize(pre_token.decode("latin-1").translate(byte_to_unicode))
                )
            )
            for pre_token in pre_tokens
        ]

    def _added_spans(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the start and end byte offsets of the added tokens in all texts."""
        longest_first = sorted(self._added, key=len, reverse=True)
        pattern = re.compile(b"|".join(map(re.escape, longest_first)) or b"(?!)")
        text_ranges = zip(offsets.tolist(), offsets[1:].tolist())
        spans = [
            match.span()
            for text_range in text_ranges
            for match in pattern.finditer(data, *text_range)
        ]
        return np.array(spans, np.int64).reshape(-1, 2).T

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Return, for each byte, the class of the UTF-8 character that it belongs to."""
        classes = self._kinds(np.arange(256))[data]
        lead_indices = np.flatnonzero(data >= 0xC0)
        sizes = 2 + (data[lead_indices] >= 0xE0) + (data[lead_indices] >= 0xF0)
        code_points = data[lead_indices] & (0x7F >> sizes)
        for i in (1, 2, 3):
            has_more = sizes > i
            code_points[has_more] = (
                code_points[has_more] << 6 | data[lead_indices[has_more] + i] & 0x3F
            )
        classes[concat_ranges(lead_indices, sizes)] = self._kinds(code_points).repeat(
            sizes
        )
        return classes

    def _kinds(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points by probing the tokenizer once each, since Unicode versions differ."""
        cache = self._known_kinds
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(code_points[cache[code_points] == UNKNOWN]):
            matches = (
                kind
                for kind, char in CHAR_CLASS_EXAMPLES.items()
                if len(pre_tokenize(char + chr(code_point))) == 1
            )
            cache[code_point] = next(matches, BLANK)
        return cache[code_points]


class PipelineSplitter:
    """Splitter for any ``tokenizers`` file. Added tokens become empty pre-tokens of one piece each."""

    def __init__(self, definition: bytes):
        self.definition = definition

    @cached_property
    def _model(self) -> models.Model:
        return _load_plain_tokenizer(self.definition).model

    @cached_property
    def _front(self) -> Tokenizer:
        """The tokenizer with a dummy model that matches nothing, so it returns whole pre-tokens."""
        tokenizer = _load_plain_tokenizer(self.definition)
        added_tokens = tokenizer.get_added_tokens_decoder()
        unk_id = min(set(range(len(added_tokens) + 1)) - added_tokens.keys())
        tokenizer.model = models.Unigram(
            [(os.urandom(16).hex(), 0.0)] * (unk_id + 1), unk_id
        )
        return tokenizer

    def split(self, texts: pa.Array) -> pa.ListArray:
        encode = self._front.encode
        added_tokens = self._front.get_added_tokens_decoder()
        encodings = (
            encode(text, add_special_tokens=False) for text in texts.to_pylist()
        )
        pre_token_lists = (
            [
                "" if token_id in added_tokens else token
                for token_id, token in zip(encoding.ids, encoding.tokens)
            ]
            for encoding in encodings
        )
        return pa.array(pre_token_lists, pa.list_(pa.binary()))

    def count_pieces(self, pre_tokens: list[bytes]) -> list[int]:
        return [
            len(self._model.tokenize(pre_token.decode())) if pre_token else 1
            for pre_token in pre_tokens
        ]


class PieceSplitter:
    """Splitter for SentencePiece models. Pre-tokens are normalized words with their leading spaces."""

    def __init__(self, definition: bytes):
        self.definition = definition
        processor = SentencePieceProcessor(model_proto=definition)
        vocab = processor.id_to_piece(list(range(processor.vocab_size())))
        if any(SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in vocab):
            raise ValueError(
                "This model's pieces reach across words, so it has no pre-tokens."
            )

    @cached_property
    def _pieces(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.definition)

    def split(self, texts: pa.Array) -> pa.ListArray:
        word_pattern = re.compile(f"{SPACE_MARK}*+[^{SPACE_MARK}]+|{SPACE_MARK}+")
        normalized = map(self._pieces.normalize, texts.to_pylist())
        return pa.array(map(word_pattern.findall, normalized), pa.list_(pa.binary()))

    def count_pieces(self, pre_tokens: list[bytes]) -> list[int]:
        words = [
            pre_token.decode().replace(SPACE_MARK, " ") for pre_token in pre_tokens
        ]
        # Prepend a dummy word so that each word's leading spaces are preserved exactly.
        encode = self._pieces.encode
        prefix_length = len(self._pieces.encode("a"))
        return [
            (
                len(encode(f"a{word}")) - prefix_length
                if word.startswith(" ")
                else len(encode(word))
            )
            for word in words
        ]


def _load_plain_tokenizer(definition: bytes) -> Tokenizer:
    tokenizer = Tokenizer.from_buffer(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _is_plain_byte_level(config: dict) -> bool:
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        and len({token["normalized"] for token in added_tokens}) < 2
    )
