"""A small convolutional text classifier in NumPy (based on Kim, 2014), using hashed word embeddings.

A word's embedding is the mean of a few embedding table rows, selected by two hashes of the word and by hashes of its
prefixes, so no vocabulary is needed and inflected forms share features. Convolution filters of several widths are
followed by k-max pooling over the whole text and a logistic output layer. Pooling the top k activations instead of
only the maximum distinguishes isolated words from repeated use. The first embedding dimension is a frozen channel of
log-count ratios, which steers pooling towards discriminative words from the first training step.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tradetally.llm.text_buffers import (
    flatten_to_bytes,
    splitmix64,
    slices_by_size,
    hash_spans,
    find_true_runs,
)

NUM_BUCKETS = 1 << 20
EMBEDDING_DIM = 8
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
POOL_TOP_K = 3
STEM_BYTES = (4, 5, 6, 7)

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_TEXT_BYTES_PER_CHUNK = 2 << 20
_WORDS_PER_CHUNK = 1 << 14
_WINDOW_INDICES = np.arange(_WORDS_PER_CHUNK)[:, None] + np.arange(_MAX_FILTER_WIDTH)
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * EMBEDDING_DIM)
    < np.repeat(FILTER_WIDTHS, FILTERS_PER_WIDTH)[:, None] * EMBEDDING_DIM
)


class TokenizedText(NamedTuple):
    """A `sequence` of token IDs that index the rows of `buckets`. ID 0 is the padding appended to every text."""

    buckets: np.ndarray
    sequence: np.ndarray


def tokenize_texts(texts: pa.Array) -> Iterator[TokenizedText]:
    """Split each text into lowercase alphanumeric tokens. Null texts are treated as empty."""
    padding = np.zeros(_MAX_FILTER_WIDTH, np.int32)
    for chunk in slices_by_size(
        np.diff(flatten_to_bytes(texts)[1]), _TEXT_BYTES_PER_CHUNK
    ):
        data, offsets = flatten_to_bytes(pc.utf8_lower(texts[chunk]))
        starts, ends = find_true_runs(_word_byte_mask(data), offsets)
        encoded = pa.array(hash_spans(data, starts, ends)).dictionary_encode()
        token_ids = encoded.indices.to_numpy()
        hashes = encoded.dictionary.to_numpy()
        occurrence_indices = np.empty(len(hashes), np.int64)
        occurrence_indices[token_ids] = np.arange(len(token_ids))
        word_starts, word_ends = starts[occurrence_indices], ends[occurrence_indices]
        features = [
            hashes,
            hashes,
            *(
                hash_spans(data, word_starts, np.minimum(word_ends, word_starts + size))
                for size in STEM_BYTES
            ),
        ]
        salted = splitmix64(
            np.stack(features, axis=1) + np.arange(len(features), dtype=np.uint64)
        )
        buckets = np.pad(
            (salted % np.uint64(NUM_BUCKETS - 1)).astype(np.int32) + 1, ((1, 0), (0, 0))
        )
        for sequence in np.split(token_ids + 1, np.searchsorted(starts, offsets[1:-1])):
            yield TokenizedText(buckets, np.concatenate([sequence, padding]))


def _word_byte_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII alphanumeric and non-ASCII bytes, excluding Latin-1 symbols and general punctuation."""
    mask = _IS_WORD_BYTE.take(data)
    symbols = np.flatnonzero(data == 0xC2)
    punctuation = np.flatnonzero(data == 0xE2)
    punctuation = punctuation[data[punctuation + 1] <= 0x81]
    mask[
        np.concatenate(
            [symbols, symbols + 1, punctuation, punctuation + 1, punctuation + 2]
        )
    ] = False
    return mask


@dataclass
class TextCnn:
    table: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Predict the probability of label 1 for each text, without truncation."""
        logits, buckets, embeddings = [], None, None
        for tokens in tokenize_texts(texts):
            if tokens.buckets is not buckets:
                buckets = tokens.buckets
                embeddings = self._vectors(tokens.buckets)
            logits.append(
                np.vdot(self._pool(embeddings, tokens.sequence)[0], self.weights)
            )
        return _sigmoid(np.array(logits, np.float64) + self.bias)

    def _vectors(self, buckets: np.ndarray) -> np.ndarray:
        return self.table.take(buckets.T, axis=0).mean(axis=0)

    def _pool(
        self, embeddings: np.ndarray, sequence: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each filter's top-k ReLU activations in descending order, and their positions in the sequence."""
        maxima, positions = [], []
        filter_indices = np.arange(len(self.filters))
        num_windows = len(sequence) - _MAX_FILTER_WIDTH + 1
        for chunk_start in range(0, num_windows, _WORDS_PER_CHUNK):
            windows = sequence[chunk_start:].take(
                _WINDOW_INDICES[: num_windows - chunk_start]
            )
            feature_maps = (
                self.filters
                @ embeddings.take(windows, axis=0).reshape(len(windows), -1).T
            )
            for _ in range(POOL_TOP_K):
                max_indices = feature_maps.argmax(axis=1)
                maxima.append(feature_maps[filter_indices, max_indices])
                positions.append(chunk_start + max_indices)
                feature_maps[filter_indices, max_indices] = -np.inf
        maxima = np.array(maxima)
        positions = np.array(positions)
        top_k = np.argsort(-maxima, axis=0)[:POOL_TOP_K], filter_indices
        return np.maximum(maxima[top_k].T + self.filter_biases, 0), positions[top_k].T

    @classmethod
    def fit(
        cls,
        texts: pa.Array,
        labels: np.ndarray,
        prior: float,
        steps: int = 400,
        seed: int = 0,
    ) -> Self:
        """Train with Adagrad on class-balanced batches, then add the log-odds of `prior` to the bias.

        If either class has no examples, the model predicts the prior for every text.
        """
        rng = np.random.default_rng(seed)
        filters = rng.normal(0, 0.1, _FILTER_MASK.shape) * _FILTER_MASK
        filters[:, 0] += 1
        shapes = [
            (NUM_BUCKETS, EMBEDDING_DIM),
            (len(filters), 1),
            (len(filters), POOL_TOP_K),
            1,
        ]
        table, filter_biases, weights, bias = (
            np.zeros(shape, np.float32) for shape in shapes
        )
        model = cls(table, filters.astype(np.float32), filter_biases, weights, bias)
        texts_by_label = [
            list(_deduplicate_texts(texts.filter(labels == label))) for label in (0, 1)
        ]
        if all(texts_by_label):
            model.filter_biases -= rng.uniform(0, 1, filter_biases.shape).astype(
                np.float32
            )
            _Trainer(model, texts_by_label, rng).run(steps)
        model.bias += np.log(prior / (1 - prior))
        return model


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))


def _deduplicate_texts(texts: pa.Array) -> Iterator[TokenizedText]:
    """Yield tokenized texts with unused buckets pruned, skipping near-duplicates to avoid overfitting to rare words."""
    seen = set()
    for tokens in tokenize_texts(texts):
        unique_ids, sequence = np.unique(tokens.sequence, return_inverse=True)
        buckets = tokens.buckets[unique_ids]
        min_hashes = np.sort(buckets[:, :2], axis=0)[:7].T
        sketches = {row.tobytes() for row in min_hashes}
        if seen.isdisjoint(sketches):
            yield TokenizedText(buckets, sequence.astype(np.int32))
        seen |= sketches


class _Trainer:
    _TEXTS_PER_LABEL = 12
    _SMOOTHING = 16.0
    _RATE = 0.2
    _TABLE_RATE = 0.15
    _DECAY = 1e-4

    def __init__(
        self,
        model: TextCnn,
        texts_by_label: list[list[TokenizedText]],
        rng: np.random.Generator,
    ):
        self._model = model
        self._by_label = texts_by_label
        self._random = rng
        counts = np.zeros((2, NUM_BUCKETS), np.float32)
        for label, texts in enumerate(texts_by_label):
            for tokens in texts:
                counts[label, tokens.buckets] += 1
        class_sizes = np.array([[len(texts)] for texts in texts_by_label], np.float32)

        def compute_log_ratios(held_out_counts: list[int]) -> np.ndarray:
            rates = (
                np.maximum(counts - np.float32(held_out_counts)[:, None], 0)
                / class_sizes
                + self._SMOOTHING / class_sizes.sum()
            )
            return np.log(rates[1] / rates[0])

        model.table[:, 0] = compute_log_ratios([0, 0])
        # Train on leave-one-out ratios to avoid target leakage: unseen texts do not contribute to the counts.
        self._ratios_without_self = [
            compute_log_ratios([1, 0]),
            compute_log_ratios([0, 1]),
        ]

    def run(self, steps: int) -> None:
        model = self._model
        parameters = [model.filters, model.filter_biases, model.weights, model.bias]
        accumulators = [np.full_like(parameter, 0.01) for parameter in parameters]
        for _ in range(steps):
            gradients = [
                self._learn_from(texts[index], label)
                for label, texts in enumerate(self._by_label)
                for index in self._random.integers(
                    len(texts), size=self._TEXTS_PER_LABEL
                )
            ]
            for parameter, accumulator, sample_gradients in zip(
                parameters, accumulators, zip(*gradients)
            ):
                gradient = np.mean(sample_gradients, axis=0) + self._DECAY * parameter
                accumulator += gradient**2
                parameter -= self._RATE * gradient / np.sqrt(accumulator)

    def _learn_from(self, tokens: TokenizedText, label: int) -> list[np.ndarray]:
        """Update the embeddings used by the pooled windows in place, and return the other parameters' gradients."""
        model = self._model
        embeddings = model._vectors(tokens.buckets)
        embeddings[:, 0] = (
            self._ratios_without_self[label].take(tokens.buckets.T).mean(axis=0)
        )
        pooled, positions = model._pool(embeddings, tokens.sequence)
        error = _sigmoid(np.vdot(pooled, model.weights) + model.bias) - label
        grad_conv = error * model.weights * (pooled > 0)
        windows = tokens.sequence[positions[..., None] + np.arange(_MAX_FILTER_WIDTH)]
        if abs(error) > 0.01:
            grad_embeddings = (grad_conv[..., None] * model.filters[:, None]).reshape(
                -1, 1, EMBEDDING_DIM
            )
            np.subtract.at(
                model.table[:, 1:],
                tokens.buckets[windows.ravel()],
                self._TABLE_RATE * grad_embeddings[..., 1:],
            )
        grad_filters = np.einsum(
            "fm,fmi->fi", grad_conv, embeddings[windows].reshape(*positions.shape, -1)
        )
        return [
            grad_filters * _FILTER_MASK,
            grad_conv.sum(axis=1, keepdims=True),
            error * pooled,
            error,
        ]
