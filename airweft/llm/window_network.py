"""Text classifier that scores sliding windows and is trained on document-level labels."""

import string
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airweft.llm import recurrent
from airweft.llm.arrays import sizes_to_offsets, sizes_to_parent_indices, concat_ranges
from airweft.llm.words import (
    Words,
    hash_spans,
    mix,
    shingle_sets,
    pack_span_prefixes,
    text_bytes,
)

WINDOW_WORDS, WINDOW_STRIDE = 32, 24
WIDTH, HIDDEN = 4, 8
NUM_BUCKETS = 1 << 19
NGRAM_BYTES = (4, 6, 8)
WINDOWS_PER_PASS = 1024
STRIP_CHARS = string.punctuation + "«»“”‘’„¿¡…–—"

EPOCHS = 3
STEPS_PER_EPOCH = 80
WINDOWS_PER_STEP = 128
LEARNING_RATE, EMBEDDING_RATE = 0.02, 1.0
WORD_DROPOUT = 0.25
# Assumed probability that a negative window is mislabelled as positive.
LABEL_NOISE = 0.05
# Buckets that occur in fewer texts are frozen, since training them would only overfit those texts.
MIN_DOC_FREQUENCY = 8


@dataclass(frozen=True)
class Windows:
    """A batch of texts split into overlapping windows of token IDs.

    Each vocabulary word has one hash bucket for the word itself and several for its character
    n-grams. Words are lowercased and stripped of surrounding punctuation before hashing.
    """

    tokens: np.ndarray
    token_bounds: np.ndarray
    word_buckets: np.ndarray
    gram_buckets: np.ndarray
    gram_bounds: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Windows":
        words = Words.of(texts)
        encoded = words.strings().view(pa.string()).dictionary_encode()
        normalized = pc.utf8_lower(
            pc.utf8_trim(encoded.dictionary, STRIP_CHARS)
        ).dictionary_encode()
        data, word_offsets = text_bytes(
            pc.binary_join_element_wise(" ", normalized.dictionary, " ", "")
        )
        word_sizes = np.diff(word_offsets)
        gram_counts = np.maximum(1, word_sizes[:, None] - NGRAM_BYTES + 1)
        gram_starts = concat_ranges(
            np.repeat(word_offsets[:-1], len(NGRAM_BYTES)), gram_counts.ravel()
        )
        gram_sizes = np.repeat(
            np.minimum(word_sizes[:, None], NGRAM_BYTES).ravel(), gram_counts.ravel()
        )

        max_offsets = np.maximum(0, words.counts - WINDOW_WORDS)
        window_counts = (words.counts > 0) - (-max_offsets // WINDOW_STRIDE)
        offsets = np.minimum(
            concat_ranges(0, window_counts) * WINDOW_STRIDE,
            np.repeat(max_offsets, window_counts),
        )
        return cls(
            tokens=normalized.indices.to_numpy()[encoded.indices],
            token_bounds=words.bounds,
            word_buckets=_hash_to_buckets(
                hash_spans(data, word_offsets[:-1], word_offsets[1:])
            ),
            gram_buckets=_hash_to_buckets(
                mix(pack_span_prefixes(data, gram_starts, gram_sizes))
            ),
            gram_bounds=sizes_to_offsets(gram_counts.sum(1)),
            starts=np.repeat(words.bounds[:-1], window_counts) + offsets,
            lengths=np.repeat(np.minimum(words.counts, WINDOW_WORDS), window_counts),
            bounds=sizes_to_offsets(window_counts),
        )

    def words_of(
        self, window_indices: np.ndarray | slice
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return token IDs and a mask that is false for padding, both of shape (steps, windows)."""
        steps = np.arange(WINDOW_WORDS)[:, None]
        token_ids = self.tokens.take(self.starts[window_indices] + steps, mode="clip")
        return token_ids, steps < self.lengths[window_indices]

    def grams_of(self, token_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated n-gram buckets of the tokens and the n-gram count per token."""
        counts = self.gram_bounds[token_ids + 1] - self.gram_bounds[token_ids]
        return (
            self.gram_buckets[concat_ranges(self.gram_bounds[token_ids], counts)],
            counts,
        )


@dataclass(frozen=True)
class WindowNetwork:
    """A recurrent network over word and character n-gram embeddings."""

    word_table: np.ndarray
    gram_table: np.ndarray
    weights: recurrent.Weights

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the maximum window probability for each text, or 0 if it has no words."""
        windows = Windows.of(texts)
        scores = np.zeros(len(texts))
        has_words = np.diff(windows.bounds) > 0
        max_logits = np.maximum.reduceat(
            self.logits(windows), windows.bounds[:-1][has_words]
        )
        scores[has_words] = _sigmoid(max_logits.astype(np.float64))
        return scores

    def logits(self, windows: Windows) -> np.ndarray:
        """Return the logit of every window."""
        embeddings = self.embed(
            windows.word_buckets, windows.gram_buckets, windows.gram_bounds
        )
        logits = np.zeros(len(windows.starts), np.float32)
        for start in range(0, len(logits), WINDOWS_PER_PASS):
            batch = slice(start, start + WINDOWS_PER_PASS)
            token_ids, mask = windows.words_of(batch)
            inputs = embeddings.take(token_ids, 0).mT * mask[:, None]
            logits[batch] = recurrent.forward(
                self.weights, inputs, mask, learning=False
            ).logits
        return logits

    def embed(
        self,
        word_buckets: np.ndarray,
        gram_buckets: np.ndarray,
        gram_bounds: np.ndarray,
    ) -> np.ndarray:
        """Concatenate each word's embedding with the sum of its n-gram embeddings."""
        gram_embeddings = np.add.reduceat(
            self.gram_table.take(gram_buckets, 0), gram_bounds[:-1]
        )
        return np.hstack([self.word_table.take(word_buckets, 0), gram_embeddings])


def train_network(
    texts: pa.ChunkedArray, labels: np.ndarray, seed: int
) -> WindowNetwork | None:
    """Train on texts labelled 0 or 1. Return ``None`` unless each class has a text with words.

    This is multiple-instance learning: every window of a negative text is negative, but only some
    windows of a positive text are positive. Each epoch therefore samples positives by the previous
    epoch's scores, and negatives both by those scores (hard negative mining) and at random.
    Near-duplicates with the same label share the weight of a single text.
    """
    sample_weights = _near_duplicate_weights(texts, labels)
    has_words = sample_weights > 0
    if len(set(labels[has_words])) < 2:
        return None
    rng = np.random.default_rng(seed)
    windows = Windows.of(texts.filter(has_words))
    labels = labels[has_words].astype(bool)
    sample_weights = sample_weights[has_words]
    tables, learning_rates = _init_embeddings(windows, labels, sample_weights)
    network = WindowNetwork(*tables, recurrent.init_weights(2 * WIDTH, HIDDEN, rng))
    embeddings = network.embed(
        windows.word_buckets, windows.gram_buckets, windows.gram_bounds
    )
    token_ids, mask = windows.words_of(slice(None))
    logits = 8 * (embeddings.sum(1)[token_ids] * mask).max(0)
    optimizer = _AdamOptimizer(network.weights)
    samples_per_pool = WINDOWS_PER_STEP // 4
    text_indices = sizes_to_parent_indices(np.diff(windows.bounds))
    negatives = np.flatnonzero(~labels[text_indices])
    targets = np.arange(WINDOWS_PER_STEP) < samples_per_pool
    for epoch in range(EPOCHS):
        logits = network.logits(windows) if epoch else logits
        ranked = np.lexsort(
            (np.minimum(logits, 4) + rng.gumbel(size=len(logits)), text_indices)
        )
        top_windows = ranked[windows.bounds[1:] - 1]
        hard_negatives = negatives[
            np.argsort(-logits[negatives])[: len(negatives) // 100 + 1]
        ]
        pools = top_windows[labels], top_windows[~labels], hard_negatives, negatives
        pool_weights = [sample_weights[text_indices[pool]] for pool in pools]
        samples = (
            rng.choice(
                pool, (STEPS_PER_EPOCH, samples_per_pool), p=weights / weights.sum()
            )
            for pool, weights in zip(pools, pool_weights)
        )
        for batch in np.hstack(list(samples)):
            optimizer.step(
                _train_step(network, learning_rates, windows, batch, targets, rng)
            )
    return network


def _hash_to_buckets(hashes: np.ndarray) -> np.ndarray:
    return (hashes & np.uint64(NUM_BUCKETS - 1)).astype(np.int32)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def _near_duplicate_weights(texts: pa.ChunkedArray, labels: np.ndarray) -> np.ndarray:
    """Weight each text by 1 / size of its same-label near-duplicate group, or 0 if it has no words.

    Counting every duplicate would make a text's benign words look predictive of the positive
    class. Near-duplicates are detected by their smallest shingle hashes (a bottom-k sketch).
    """
    shingles, bounds = shingle_sets(texts, 3)
    group_by_key = {}
    group_ids = np.arange(len(texts))
    for row, label in enumerate(labels.tolist()):
        sketch = [
            (label, shingle)
            for shingle in shingles[bounds[row] : bounds[row + 1]][:32].tolist()
        ]
        match_counts = Counter(
            group_by_key[key] for key in sketch if key in group_by_key
        )
        if match_counts and 3 * match_counts.total() >= 2 * len(sketch):
            group_ids[row] = max(match_counts, key=match_counts.get)
        for key in sketch:
            group_by_key.setdefault(key, group_ids[row])
    return (np.diff(bounds) > 0) / np.bincount(group_ids)[group_ids]


def _init_embeddings(
    windows: Windows, labels: np.ndarray, sample_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the initial embedding tables and per-bucket learning rates for words and n-grams.

    Embeddings start at 0 except for the first dimension, which encodes how strongly the bucket is
    associated with the positive class.
    """
    doc_freq = np.zeros((2, 2, NUM_BUCKETS))
    tokens_by_text = np.split(windows.tokens, windows.token_bounds[1:-1])
    for label, weight, tokens in zip(labels.tolist(), sample_weights, tokens_by_text):
        unique_ids = np.unique(tokens)
        doc_freq[0, int(label), windows.word_buckets[unique_ids]] += weight
        doc_freq[1, int(label), windows.grams_of(unique_ids)[0]] += weight
    negative_freq, positive_freq = doc_freq.swapaxes(0, 1)
    expected_freq = (
        negative_freq * (positive_freq.sum(1) / negative_freq.sum(1))[:, None]
    )
    association = positive_freq / (positive_freq + 5 * expected_freq + 3)
    tables = np.zeros((2, NUM_BUCKETS, WIDTH), np.float32)
    tables[:, :, 0] = [[2], [1]] * np.maximum(0, 2 * association - 1)
    return tables, EMBEDDING_RATE * (negative_freq + positive_freq >= MIN_DOC_FREQUENCY)


def _train_step(
    network: WindowNetwork,
    learning_rates: np.ndarray,
    windows: Windows,
    batch: np.ndarray,
    targets: np.ndarray,
    rng: np.random.Generator,
) -> recurrent.Weights:
    """Update the embeddings in place and return the gradients of the recurrent weights.

    Embeddings use plain SGD, which leaves rare words nearly unchanged. Dropout on the word
    embeddings forces the network to also learn from character n-grams.
    """
    token_ids, mask = windows.words_of(batch)
    unique_ids, inverse = np.unique(token_ids, return_inverse=True)
    gram_buckets, gram_counts = windows.grams_of(unique_ids)
    input_mask = np.repeat(mask[:, None], 2 * WIDTH, axis=1)
    input_mask[:, :WIDTH] &= (rng.random(token_ids.shape) >= WORD_DROPOUT)[:, None]
    embeddings = network.embed(
        windows.word_buckets[unique_ids], gram_buckets, sizes_to_offsets(gram_counts)
    )
    trace = recurrent.forward(
        network.weights, embeddings[inverse].mT * input_mask, mask, learning=True
    )
    probs = _sigmoid(trace.logits)
    soft_targets = targets * probs / (probs + LABEL_NOISE * (1 - probs))
    d_logits = (probs - soft_targets) / len(batch)
    gradients, d_inputs = recurrent.backward(network.weights, trace, d_logits)
    word_buckets = windows.word_buckets[unique_ids]
    for dim, d_dim in enumerate((d_inputs * input_mask).swapaxes(0, 1)):
        d_words = np.bincount(inverse.ravel(), d_dim.ravel())
        if dim < WIDTH:
            column = network.word_table[:, dim]
            buckets = word_buckets
            updates = learning_rates[0, word_buckets] * d_words
        else:
            column = network.gram_table[:, dim - WIDTH]
            buckets = gram_buckets
            updates = learning_rates[1, gram_buckets] * np.repeat(
                d_words / gram_counts, gram_counts
            )
        np.subtract.at(column, buckets, updates.astype(np.float32))
    return gradients


class _AdamOptimizer:
    """Adam optimizer (Kingma and Ba, 2015) with a learning rate that decays linearly to 0."""

    def __init__(self, weights: recurrent.Weights):
        self.weights, self.steps = weights, 0
        self.means = dict.fromkeys(weights, 0.0)
        self.squares = dict.fromkeys(weights, 0.0)

    def step(self, gradients: recurrent.Weights) -> None:
        learning_rate = LEARNING_RATE * (1 - self.steps / (EPOCHS * STEPS_PER_EPOCH))
        self.steps += 1
        for name, gradient in gradients.items():
            self.means[name] = 0.9 * self.means[name] + 0.1 * gradient
            self.squares[name] = 0.99 * self.squares[name] + 0.01 * gradient**2
            mean = self.means[name] / (1 - 0.9**self.steps)
            rms = np.sqrt(self.squares[name] / (1 - 0.99**self.steps))
            self.weights[name] -= learning_rate * mean / (rms + 1e-8)
