"""A convolutional text classifier in NumPy, after Kim, "Convolutional Neural Networks for Sentence Classification".

Each word is represented by its full form and two prefix stems, so the model generalises to unseen inflections.
All three are hashed to buckets, and each bucket found in at least two training texts has an embedding. Filters
of several widths are convolved over the whole text, max-pooled, and fed to a logistic output layer.

The first embedding component is a target encoding rather than a trained weight: how far the bucket's positive
rate exceeds the base rate. This lets the network learn from a few dozen examples without overfitting.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd

from reefwright.llm.batches import Ragged, chunk_ranges
from reefwright.llm.words import (
    Words,
    build_alphanumeric_table,
    distinct,
    compute_minhash_signatures,
    hash_shingles,
)

BATCH_BYTES = 2**18
PLACES_AT_ONCE = 2**14
FILTER_WIDTHS = np.repeat([1, 2, 3], 8)

_STEM_BYTES = (None, 4, 6)
_EMBEDDING_DIM = 4
_MAX_FILTER_WIDTH = int(FILTER_WIDTHS.max())
_WORD_VECTOR_DIM = len(_STEM_BYTES) * _EMBEDDING_DIM
_FILTER_MASK = (
    np.arange(_MAX_FILTER_WIDTH * _WORD_VECTOR_DIM)
    < FILTER_WIDTHS[:, None] * _WORD_VECTOR_DIM
)

# Prior: one bucket in a thousand is predictive, in which case one of these positive rates applies to its texts.
_TELLING_ODDS = 1e-3
_TELLING_SHARES = np.array([0.5, 0.75, 0.9, 0.99])

_TEXTS_PER_STEP = 32
_MAX_STEPS = 800
_MAX_EPOCHS = 30
_RATE, _EMBEDDING_RATE = 0.1, 0.1


@dataclass
class TextCnn:
    """The network's weights. The last embedding is all zeros and is used for unknown buckets and padding."""

    word_characters: np.ndarray
    buckets: pd.Index
    embeddings: np.ndarray
    filters: np.ndarray
    filter_biases: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def score(self, texts: Ragged) -> np.ndarray:
        """Return the positive-class probability of each text, without truncation."""
        words = self._padded_rows(_hash_to_buckets(texts, self.word_characters))
        pooled = np.full((len(texts), len(FILTER_WIDTHS)), -np.inf, np.float32)
        for start in range(0, words.offsets[-1], PLACES_AT_ONCE):
            stop = min(start + PLACES_AT_ONCE, words.offsets[-1])
            activations = self._convolve(
                self.embeddings.take(
                    words.values[start : stop + _MAX_FILTER_WIDTH - 1], axis=0
                )
            )
            rows = slice(
                words.offsets.searchsorted(start, "right") - 1,
                words.offsets.searchsorted(stop),
            )
            chunk_max = np.maximum.reduceat(
                activations, (words.offsets[rows] - start).clip(0), axis=1
            )
            pooled[rows] = np.maximum(pooled[rows], chunk_max.T)
        return self._classify(pooled)[1]

    def _padded_rows(self, buckets: Ragged) -> Ragged:
        """Return each word's embedding indices, padding around every text so that no filter spans two texts."""
        pad_width = _MAX_FILTER_WIDTH - 1
        offsets = buckets.offsets // len(_STEM_BYTES)
        rows = self.buckets.get_indexer(buckets.values)
        padded = np.insert(
            rows, np.repeat(buckets.offsets, pad_width * len(_STEM_BYTES)), -1
        )
        return Ragged(
            padded.reshape(-1, len(_STEM_BYTES)),
            offsets + pad_width * np.arange(len(offsets)),
        )

    def _convolve(self, embedded: np.ndarray) -> np.ndarray:
        """Compute each filter's activation at each position."""
        words = embedded.reshape(-1, _WORD_VECTOR_DIM)
        n_positions = len(embedded) - _MAX_FILTER_WIDTH + 1
        activations = self.filters[:, :_WORD_VECTOR_DIM] @ words[:n_positions].T
        for tap in range(1, _MAX_FILTER_WIDTH):
            active = slice(FILTER_WIDTHS.searchsorted(tap, "right"), None)
            activations[active] += (
                self.filters[active, tap * _WORD_VECTOR_DIM :][:, :_WORD_VECTOR_DIM]
                @ words[tap : tap + n_positions].T
            )
        return activations

    def _classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hidden = np.maximum(pooled + self.filter_biases, 0)
        return hidden, 0.5 + 0.5 * np.tanh(
            (hidden.astype(np.float64) @ self.weights + self.bias) / 2
        )

    def _gradients(
        self, words: Ragged, embedded: np.ndarray, labels: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Backpropagate the summed log loss. Return the dense gradients, affected embedding rows and their gradients."""
        activations = self._convolve(embedded)
        max_positions = np.stack(
            [
                start + activations[:, start:stop].argmax(axis=1)
                for start, stop in pairwise(words.offsets)
            ]
        )
        hidden, probabilities = self._classify(
            activations[np.arange(len(FILTER_WIDTHS)), max_positions]
        )
        errors = (probabilities - labels).astype(np.float32)
        pooled_grads = errors[:, None] * self.weights * (hidden > 0)
        windows = max_positions[:, :, None] + np.arange(_MAX_FILTER_WIDTH)
        filter_grads = (
            np.einsum(
                "tf,tfi->fi",
                pooled_grads,
                embedded[windows].reshape(*max_positions.shape, -1),
            )
            * _FILTER_MASK
        )
        dense_grads = [
            filter_grads,
            pooled_grads.sum(axis=0),
            errors @ hidden,
            errors.sum(keepdims=True),
        ]
        return (
            dense_grads,
            words.values[windows].ravel(),
            (pooled_grads[:, :, None] * self.filters).reshape(-1, _EMBEDDING_DIM),
        )

    def _descend(
        self,
        buckets: Ragged,
        labels: np.ndarray,
        scores_by_label: np.ndarray,
        seed: int,
    ) -> None:
        """Train in mini-batches: AdaGrad for dense weights, and plain SGD for embeddings to limit updates to rare words."""
        dense_params = [self.filters, self.filter_biases, self.weights, self.bias]
        accumulators = [np.ones_like(param) for param in dense_params]
        rng = np.random.default_rng(seed)
        steps_per_epoch = -(-len(labels) // _TEXTS_PER_STEP)
        epochs = (
            np.array_split(rng.permutation(len(labels)), steps_per_epoch)
            for _ in range(_MAX_EPOCHS)
        )
        for batch_indices in [step for epoch in epochs for step in epoch][:_MAX_STEPS]:
            words = self._padded_rows(buckets.take(batch_indices))
            embedded = self.embeddings.take(words.values, axis=0)
            text_span = slice(words.offsets[-1])
            embedded[text_span, :, 0] = scores_by_label[
                labels[batch_indices][words.owners, None], words.values[text_span]
            ]
            dense_grads, rows, row_grads = self._gradients(
                words, embedded, labels[batch_indices]
            )
            for param, accumulator, grad in zip(
                dense_params, accumulators, dense_grads
            ):
                accumulator += grad**2
                param -= _RATE * grad / np.sqrt(accumulator)
            np.subtract.at(
                self.embeddings[:, 1:],
                rows[rows >= 0],
                _EMBEDDING_RATE * row_grads[rows >= 0, 1:],
            )


def train(texts: Ragged, labels: np.ndarray, seed: int = 0) -> TextCnn:
    """Fit the network to texts labelled 0 or 1. If a class is missing, it always predicts the smoothed positive rate."""
    word_characters = build_alphanumeric_table()
    rng = np.random.default_rng(seed)
    buckets, labels = _build_training_examples(texts, labels, word_characters)
    vocabulary, neg_counts, pos_counts = _document_frequencies(buckets, labels)
    base_rate = (pos_counts.sum() + 1) / (pos_counts.sum() + neg_counts.sum() + 2)

    embeddings = np.zeros((len(vocabulary) + 1, _EMBEDDING_DIM), np.float32)
    embeddings[:-1] = rng.normal(0, 0.01, (len(vocabulary), _EMBEDDING_DIM))
    embeddings[:, 0] = _bucket_label_scores(neg_counts, pos_counts, base_rate)
    model = TextCnn(
        word_characters=word_characters,
        buckets=pd.Index(vocabulary),
        embeddings=embeddings,
        filters=(rng.normal(0, 0.3, _FILTER_MASK.shape) * _FILTER_MASK).astype(
            np.float32
        ),
        filter_biases=np.zeros(len(FILTER_WIDTHS), np.float32),
        weights=np.zeros(len(FILTER_WIDTHS), np.float32),
        bias=np.log([(labels.sum() + 0.1) / (len(labels) - labels.sum() + 0.9)]),
    )
    if 0 < labels.sum() < len(labels):
        # Train on leave-one-out counts to avoid target leakage, since new texts will not be in the counts either.
        leave_one_out_scores = np.stack(
            [
                _bucket_label_scores(neg_counts - 1, pos_counts, base_rate),
                _bucket_label_scores(neg_counts, pos_counts - 1, base_rate),
            ]
        )
        model._descend(buckets, labels, leave_one_out_scores, seed)
    return model


def _hash_to_buckets(texts: Ragged, word_characters: np.ndarray) -> Ragged:
    """Hash each text to 32-bit buckets in word order, with each word followed by its stems."""
    words = Words.made_of(texts, word_characters)
    stem_hashes = [
        words.hashes(stem_bytes).values.astype(np.uint32) + np.uint32(i)
        for i, stem_bytes in enumerate(_STEM_BYTES)
    ]
    return Ragged(
        np.stack(stem_hashes, axis=1).ravel(), words.offsets * len(stem_hashes)
    )


def _build_training_examples(
    texts: Ragged, labels: np.ndarray, word_characters: np.ndarray
) -> tuple[Ragged, np.ndarray]:
    """Return the texts' buckets and labels, dropping near-duplicates so their rare words do not look predictive."""
    bands_by_label = (set(), set())
    unique_indices = []
    lengths = []
    buffer = bytearray()
    for start, stop in chunk_ranges(texts.offsets, BATCH_BYTES):
        buckets = _hash_to_buckets(texts.part(start, stop), word_characters)
        non_empty_rows = np.flatnonzero(buckets.lengths)
        shingles = hash_shingles(
            Ragged(buckets.values.astype(np.uint64), buckets.offsets).take(
                non_empty_rows
            ),
            3 * len(_STEM_BYTES),
        )
        for row, bands in zip(
            non_empty_rows,
            compute_minhash_signatures(shingles, 8).view(np.uint64).tolist(),
        ):
            if (seen_bands := bands_by_label[labels[start + row]]).isdisjoint(bands):
                unique_indices.append(start + row)
                lengths.append(len(buckets[row]))
                buffer += buckets[row].tobytes()
            seen_bands.update(bands)
    return (
        Ragged.of_lengths(np.frombuffer(buffer, np.uint32), lengths),
        labels[unique_indices],
    )


def _document_frequencies(
    buckets: Ragged, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the buckets found in at least two texts, with their negative and positive document counts."""
    neg_buckets, pos_buckets = (
        _distinct_buckets_per_text(buckets, np.flatnonzero(labels == label))
        for label in (0, 1)
    )
    is_second_occurrence = np.diff(
        neg_buckets[1:] == neg_buckets[:-1], prepend=False
    ) & (neg_buckets[1:] == neg_buckets[:-1])
    candidates = np.union1d(neg_buckets[1:][is_second_occurrence], pos_buckets)
    counts = np.stack(
        [
            values.searchsorted(candidates, "right") - values.searchsorted(candidates)
            for values in (neg_buckets, pos_buckets)
        ]
    )
    is_frequent = counts.sum(axis=0) > 1
    return candidates[is_frequent], *counts[:, is_frequent]


def _distinct_buckets_per_text(buckets: Ragged, text_indices: np.ndarray) -> np.ndarray:
    """Concatenate the distinct buckets of each selected text, and sort the result in place to save memory."""
    buffer = bytearray()
    for chunk in np.array_split(text_indices, len(text_indices) // 64 + 1):
        buffer += distinct(buckets.take(chunk)).values.tobytes()
    values = np.frombuffer(buffer, np.uint32)
    values.sort()
    return values


def _bucket_label_scores(
    neg_counts: np.ndarray, pos_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Score each bucket by its expected positive rate above ``base_rate``, and append a 0 for unknown buckets."""
    rates = np.append(base_rate, base_rate + (1 - base_rate) * _TELLING_SHARES)
    priors = np.append(
        1, np.full(len(_TELLING_SHARES), _TELLING_ODDS / len(_TELLING_SHARES))
    )
    log_posteriors = (
        np.log(priors)
        + np.outer(pos_counts.clip(0), np.log(rates))
        + np.outer(neg_counts.clip(0), np.log1p(-rates))
    )
    odds = np.exp(log_posteriors - log_posteriors.max(axis=1, keepdims=True))
    return np.append(
        odds @ (rates - base_rate) / odds.sum(axis=1) / (1 - base_rate), 0
    ).astype(np.float32)
