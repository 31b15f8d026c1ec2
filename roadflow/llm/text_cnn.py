"""A convolutional text classifier (Kim, 2014) over hashed word embeddings, in NumPy.

A word is represented by the sum of the embeddings for its own hash and its stem's hash, so the
model generalises across word forms. Filters of several widths are convolved over the whole text,
followed by global max pooling and a logistic output layer.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from roadflow.llm.arrays import (
    lengths_to_offsets,
    row_indices,
    concat_ranges,
    run_offsets,
)
from roadflow.llm.texts import ALPHANUMERIC, TextBatch, Words

_HASH_BITS = 22
_STEM_BYTES = 5
_WORDS_PER_BATCH = 1 << 14

# Minimum document frequency for a hash to get its own embedding. Rarer hashes use the zero vector.
_MIN_TEXTS = 2

_EM_ROUNDS = 12
_PRIOR_CLEAN_TEXTS = 5


@dataclass(frozen=True)
class CnnSettings:
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 6
    epochs: int = 3
    min_steps: int = 300
    batch_texts: int = 32
    learning_rate: float = 0.02
    embedding_rate: float = 0.2
    word_dropout: float = 0.2
    seed: int = 0


def hashed_words(texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the word and stem hashes of every word, and the word count of each text."""
    words = texts.lower().runs(ALPHANUMERIC)
    stem_ends = np.minimum(words.ends, words.starts + _STEM_BYTES)
    stems = Words(words.data, words.starts, stem_ends, words.offsets)
    hashes = np.column_stack([words.hashes(), ~stems.hashes()]) >> 64 - _HASH_BITS
    return hashes.astype(np.int32), words.counts


@dataclass(frozen=True)
class TextCnn:
    """A text CNN. ``slots`` maps each hash to a row of ``embeddings``. Each row of ``filters`` is
    one filter, with an embedding-sized weight vector per word, zero-padded beyond its width.
    """

    slots: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    biases: np.ndarray
    weights: np.ndarray
    intercept: np.ndarray

    def scores(self, texts: TextBatch) -> np.ndarray:
        """Return the probability of the positive class for each text."""
        hashes, counts = hashed_words(texts)
        pooled, _ = self._pool(*self._lay_out(self.slots[hashes], counts))
        return self._output(pooled)

    @classmethod
    def undecided(cls) -> Self:
        """Return a constant model that predicts 0.5 for every text."""
        shapes = [(1, 1), (1, 1), 1, 1, 1]
        return cls(np.zeros(1 << _HASH_BITS, np.int32), *map(np.zeros, shapes))

    @classmethod
    def fit(
        cls,
        hashes: np.ndarray,
        counts: np.ndarray,
        labels: np.ndarray,
        settings: CnnSettings,
    ) -> Self:
        """Train on balanced batches of :func:`hashed_words`: SGD for embeddings, Adam otherwise."""
        rng = np.random.default_rng(settings.seed)
        offsets = lengths_to_offsets(counts)
        model, filter_mask = cls._untrained(
            *_compute_word_scores(hashes, offsets, labels), settings, rng
        )
        dense_params = (model.filters, model.biases, model.weights, model.intercept)
        moments = [np.zeros((2, *param.shape)) for param in dense_params]
        steps = max(
            settings.epochs * len(labels) // settings.batch_texts, settings.min_steps
        )
        class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
        for step in range(1, steps + 1):
            batch = np.concatenate(
                [
                    rng.choice(indices, settings.batch_texts // 2)
                    for indices in class_indices
                ]
            )
            input_ids = model.slots[
                hashes[concat_ranges(offsets[batch], counts[batch])]
            ]
            input_ids[rng.random(len(input_ids)) < settings.word_dropout] = 0
            active_ids, embedding_grads, dense_grads = model._gradients(
                input_ids, counts[batch], labels[batch]
            )
            dense_grads[0] *= filter_mask
            decay = 1 - step / (steps + 1)
            for param, grad, moment in zip(
                dense_params, dense_grads, moments, strict=True
            ):
                moment[0] += 0.1 * (grad - moment[0])
                moment[1] += 0.01 * (grad**2 - moment[1])
                grad_rms = np.sqrt(moment[1] / (1 - 0.99**step)) + 1e-8
                param -= (
                    settings.learning_rate
                    * decay
                    * moment[0]
                    / (1 - 0.9**step)
                    / grad_rms
                )
            np.subtract.at(
                model.embeddings,
                active_ids,
                settings.embedding_rate * decay * embedding_grads,
            )
            model.embeddings[0] = 0
        return model

    @classmethod
    def _untrained(
        cls,
        slots: np.ndarray,
        word_scores: np.ndarray,
        settings: CnnSettings,
        rng: np.random.Generator,
    ) -> tuple[Self, np.ndarray]:
        """Return an untrained model and the mask of weights within each filter's width.

        The leading embedding dimensions are initialised from ``word_scores``.
        """
        widths = np.repeat(settings.widths, settings.filters_per_width)
        filter_mask = (
            np.arange(max(widths) * settings.dimensions)
            < widths[:, None] * settings.dimensions
        )
        filters = rng.normal(0, 0.1, filter_mask.shape)
        filters[
            :, np.arange(filters.shape[1]) % settings.dimensions < word_scores.shape[1]
        ] += 0.5
        embeddings = np.zeros((len(word_scores), settings.dimensions), np.float32)
        embeddings[:, : word_scores.shape[1]] = word_scores
        filters = (filters * filter_mask).astype(np.float32)
        biases = np.zeros(len(widths))
        weights = np.full(len(widths), 0.5)
        return (
            cls(slots, embeddings, filters, biases, weights, np.array([-3.0])),
            filter_mask,
        )

    @property
    def _width(self) -> int:
        return self.filters.shape[1] // self.embeddings.shape[1]

    def _lay_out(
        self, input_ids: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Zero-pad each text and return the padded ids and each text's window offsets."""
        offsets = lengths_to_offsets(counts + self._width)
        padded = np.zeros(
            (offsets[-1] + self._width - 1, input_ids.shape[1]), input_ids.dtype
        )
        padded[concat_ranges(offsets[:-1] + self._width, counts)] = input_ids
        return padded, offsets

    def _pool(
        self, input_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the max-pooled ReLU activation and its window index for each text and filter."""
        maxima = np.full((len(offsets) - 1, len(self.filters)), -np.inf)
        max_idx = np.zeros(maxima.shape, np.int64)
        filter_idx = np.arange(len(self.filters))
        for start in range(0, offsets[-1], _WORDS_PER_BATCH):
            batch_ids = input_ids[start : start + _WORDS_PER_BATCH + self._width - 1]
            embedded = sum(
                self.embeddings.take(column, axis=0) for column in batch_ids.T
            )
            windows = sliding_window_view(embedded.ravel(), self.filters.shape[1])[
                :: embedded.shape[1]
            ]
            conv_out = self.filters @ np.ascontiguousarray(windows).T
            bounds = (offsets - start).clip(0, len(windows))
            for text_idx in np.flatnonzero(np.diff(bounds)):
                best_idx = bounds[text_idx] + conv_out[
                    :, bounds[text_idx] : bounds[text_idx + 1]
                ].argmax(axis=1)
                np.copyto(
                    max_idx[text_idx],
                    start + best_idx,
                    where=conv_out[filter_idx, best_idx] > maxima[text_idx],
                )
                np.maximum(
                    maxima[text_idx],
                    conv_out[filter_idx, best_idx],
                    out=maxima[text_idx],
                )
        return np.maximum(maxima + self.biases, 0), max_idx

    def _output(self, pooled: np.ndarray) -> np.ndarray:
        return np.exp(-np.logaddexp(0, -(pooled @ self.weights + self.intercept)))

    def _gradients(
        self, input_ids: np.ndarray, counts: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
        """Backpropagate the mean log loss.

        Returns the active embedding ids, their gradients, and the dense parameter gradients.
        """
        input_ids, offsets = self._lay_out(input_ids, counts)
        pooled, max_idx = self._pool(input_ids, offsets)
        errors = (self._output(pooled) - labels) / len(labels)
        conv_grads = errors[:, None] * self.weights * (pooled > 0)
        active_ids = input_ids[max_idx[:, :, None] + np.arange(self._width)]
        windows = self.embeddings[active_ids].sum(axis=3).reshape(*pooled.shape, -1)
        embedding_grads = (conv_grads[:, :, None] * self.filters).reshape(
            *active_ids.shape[:3], 1, -1
        )
        filter_grads = np.einsum("tf,tfw->fw", conv_grads, windows)
        return (
            active_ids,
            embedding_grads,
            [filter_grads, conv_grads.sum(axis=0), errors @ pooled, errors.sum()],
        )


def _compute_word_scores(
    hashes: np.ndarray, offsets: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the embedding row of each hash, and two positive-class association scores per row.

    Max pooling propagates gradients to only a few words, so a randomly initialised model fits
    whichever rare words happen to be selected. These scores are a better initialisation. The first
    is the probability that the hash causes a positive label, under a noisy-OR model fitted by EM:
    the words of a positive text share responsibility, so merely co-occurring words are explained
    away. The second is based on a lower confidence bound on the positive rate of texts containing
    the hash.
    """
    text_hashes = [
        np.sort(hashes[start:end], axis=None) for start, end in pairwise(offsets)
    ]
    text_hashes = [values[run_offsets(values)[:-1]] for values in text_hashes]
    doc_freq = np.bincount(np.concatenate(text_hashes), minlength=1 << _HASH_BITS)
    vocabulary = np.flatnonzero(doc_freq >= _MIN_TEXTS)
    slots = np.zeros(1 << _HASH_BITS, np.int32)
    slots[vocabulary] = np.arange(1, len(vocabulary) + 1)
    trials = np.concatenate([[np.inf], doc_freq[vocabulary] + _PRIOR_CLEAN_TEXTS])
    positives = [
        slots[values]
        for values, label in zip(text_hashes, labels, strict=True)
        if label
    ]
    input_ids = np.concatenate(positives)
    text_idx = row_indices(lengths_to_offsets(list(map(len, positives))))
    word_probs = np.full(len(trials), 1e-3)
    for _ in range(_EM_ROUNDS):
        text_probs = 1 - 0.999 * np.exp(
            np.bincount(text_idx, np.log1p(-word_probs)[input_ids])
        )
        word_probs *= (
            np.bincount(input_ids, 1 / text_probs[text_idx], len(trials)) / trials
        )
    positive_rate = np.bincount(input_ids, minlength=len(trials)) / trials
    lower_bound = positive_rate - np.sqrt(positive_rate * (1 - positive_rate) / trials)
    return slots, np.column_stack(
        [word_probs, np.maximum(lower_bound - labels.mean(), 0)]
    )
