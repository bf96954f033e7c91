"""A convolutional text classifier (Kim, 2014) on hashed word embeddings, trained with numpy.

A word's embedding is the sum of four rows of one embedding table: two indexed by hashes of the word and two by hashes
of its prefix, which inflected forms share. The model applies convolution filters of several widths, followed by
max-over-time pooling and a logistic output layer.
"""

import re
import string
from collections.abc import Sequence

import numpy as np

from plyflow.llm.units import Words, mix64
from plyflow.llm.workers import lengths_to_offsets

TABLE_BITS = 19
STEM_BYTES = 5
ROWS_PER_WORD = 4
MAX_EPOCHS = 80
# Embedding row 0 stays zero. It pads each text so that filters never span two texts and empty texts have an activation.
_PADDING = 0
_WORDS_PER_SLICE = 1 << 15
_FREQUENCY_THRESHOLD = 20
_EMBEDDING_LR_MULTIPLIER = 100
_DECAY = 0.3

_NON_ASCII_PUNCTUATION = re.compile(r"[^\w\x00-\x7f]")
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


def hash_words(texts: Sequence[bytes]) -> list[np.ndarray]:
    """Return the embedding indices of every word in each text, ignoring case and punctuation."""
    words = Words(
        [_normalize_text(text).translate(_PUNCTUATION_TO_SPACE) for text in texts]
    )
    hashes = np.stack([words.codes(), mix64(words.prefixes(STEM_BYTES))], axis=1).view(
        np.uint32
    )
    return np.split(
        np.maximum(hashes >> (32 - TABLE_BITS), _PADDING + 1), words.offsets[1:-1]
    )


def _normalize_text(text: bytes) -> bytes:
    if text.isascii():
        return text.lower()
    return _NON_ASCII_PUNCTUATION.sub(
        " ", text.decode(errors="replace").lower()
    ).encode()


class ConvolutionalClassifier:
    def __init__(
        self,
        widths: Sequence[int] = (1, 2, 3),
        filters_per_width: int = 8,
        dimensions: int = 8,
        seed: int = 0,
    ):
        self.random = np.random.default_rng(seed)
        filter_widths = np.repeat(widths, filters_per_width)
        # Filters are padded to the maximum width; the mask zeroes the taps beyond each filter's own width.
        self.taps = (np.arange(max(widths))[:, None] < filter_widths)[:, :, None]
        self.filters = (
            self.random.normal(0, 0.1, (*self.taps.shape[:2], dimensions)) * self.taps
        ).astype(np.float32)
        self.filter_bias = np.zeros(len(filter_widths), np.float32)
        self.embeddings = np.zeros((1 << TABLE_BITS, dimensions), np.float32)
        self.weights = np.zeros(len(filter_widths), np.float32)
        self.bias = np.zeros(1, np.float32)

    def score(self, texts: Sequence[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for each hashed text. Long texts are convolved in chunks."""
        indices, offsets = self._padded(texts)
        pooled = np.full((len(self.weights), len(texts)), -np.inf, np.float32)
        for start in range(0, offsets[-1], _WORDS_PER_SLICE):
            end = min(start + _WORDS_PER_SLICE, offsets[-1])
            activations = self._convolve(
                self._embed(indices[start : end + len(self.filters) - 1])
            )
            text_slice = slice(
                np.searchsorted(offsets, start, "right") - 1,
                np.searchsorted(offsets, end),
            )
            chunk_max = np.maximum.reduceat(
                activations, np.maximum(offsets[text_slice] - start, 0), axis=1
            )
            pooled[:, text_slice] = np.maximum(pooled[:, text_slice], chunk_max)
        return self._decide(pooled.T)[1]

    def fit(
        self,
        texts: Sequence[np.ndarray],
        labels: np.ndarray,
        steps: int = 800,
        batch_size: int = 32,
        lr: float = 0.01,
    ) -> "ConvolutionalClassifier":
        """Minimise the log loss with RMSProp, for ``steps`` batches or ``MAX_EPOCHS`` epochs, whichever comes first.

        With fewer than two classes, fit only the bias to the smoothed class prior.
        """
        steps = min(steps, MAX_EPOCHS * len(texts) // batch_size)
        labels = np.asarray(labels, bool)
        if labels.all() or not labels.any():
            self.bias[:] = np.log((labels.sum() + 0.5) / ((~labels).sum() + 1))
            return self
        self._start_from_counts(texts, labels)
        params = [self.bias, self.weights, self.filter_bias, self.filters]
        mean_squares = [np.zeros_like(param) for param in params]
        for step in range(steps):
            batch_idx, step_size = self.random.integers(
                len(texts), size=batch_size
            ), lr * (1 - step / steps)
            grads, indices, embedding_grad = self._gradients(
                [texts[i] for i in batch_idx], labels[batch_idx]
            )
            for param, grad, mean_square in zip(params, grads, mean_squares):
                mean_square += (grad**2 - mean_square) / min(step + 1, 100)
                param -= step_size * (
                    grad / (np.sqrt(mean_square) + 1e-3) + _DECAY * param
                )
            # Use plain SGD for the embeddings: adaptive steps would update rare words as much as informative ones.
            np.subtract.at(
                self.embeddings,
                indices,
                _EMBEDDING_LR_MULTIPLIER * step_size * embedding_grad,
            )
            self.embeddings[_PADDING] = 0
        return self

    def _start_from_counts(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> None:
        """Initialise the first embedding dimension to smoothed log-count ratios, and make every filter respond to it.

        Max pooling propagates gradients only to the argmax positions. With random initialisation these are arbitrary
        words, which the model memorises instead of finding informative ones. Only frequent embedding rows also get
        random values, which let wide filters learn phrases.
        """
        counts = np.zeros((2, len(self.embeddings)), np.float32)
        for indices, label in zip(texts, labels):
            counts[int(label), indices.ravel()] += 1
        class_fractions = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
        smoothed_counts = counts / class_fractions + 8
        is_frequent = counts.sum(axis=0) >= _FREQUENCY_THRESHOLD
        self.embeddings[is_frequent] = self.random.normal(
            0, 0.25, self.embeddings[is_frequent].shape
        )
        self.embeddings[:, 0] = (
            np.log(smoothed_counts[1] / smoothed_counts[0]) / ROWS_PER_WORD
        )
        self.filters[0, :, 0] += 1
        self.weights[:] = 2 / len(self.weights)
        max_ratios = np.array(
            [self._embed(indices)[:, 0].max(initial=0) for indices in texts]
        )
        self.bias[:] = -(max_ratios[labels].mean() + max_ratios[~labels].mean())

    def _gradients(
        self, texts: Sequence[np.ndarray], labels: np.ndarray
    ) -> tuple[list, np.ndarray, np.ndarray]:
        """Return the layer gradients, the embedding indices selected by max pooling, and their gradients."""
        indices, offsets = self._padded(texts)
        embedded = self._embed(indices)
        activations = self._convolve(embedded)
        peaks = np.array(
            [
                start + activations[:, start:end].argmax(axis=1)
                for start, end in zip(offsets, offsets[1:])
            ]
        )
        features, scores = self._decide(
            activations[np.arange(len(self.weights)), peaks]
        )

        error = ((scores - labels) / len(texts)).astype(np.float32)
        pooled_grad = error[:, None] * self.weights * (features > 0)
        windows = peaks + np.arange(len(self.filters))[:, None, None]
        word_grad = pooled_grad[None, :, :, None] * self.filters[:, None]
        filter_grad = (
            np.einsum("bf,tbfd->tfd", pooled_grad, embedded[windows]) * self.taps
        )
        return (
            [error.sum(), error @ features, pooled_grad.sum(axis=0), filter_grad],
            indices[windows],
            word_grad[..., None, :],
        )

    def _padded(self, texts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        padding = np.full((len(self.filters), ROWS_PER_WORD), _PADDING, np.uint32)
        indices = np.concatenate(
            [*(part for text in texts for part in (padding, text)), padding[1:]]
        )
        return indices, lengths_to_offsets([len(text) + len(padding) for text in texts])

    def _embed(self, indices: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in indices.T)

    def _convolve(self, embedded: np.ndarray) -> np.ndarray:
        """Return each filter's activation at each position, with one row per filter."""
        out_len = len(embedded) - len(self.filters) + 1
        return (
            np.hstack(self.filters)
            @ np.hstack(
                [embedded[tap:][:out_len] for tap in range(len(self.filters))]
            ).T
        )

    def _decide(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        features = np.maximum(pooled + self.filter_bias, 0)
        logits = (features.astype(np.float64) * self.weights).sum(axis=1) + self.bias
        return features, np.exp(-np.logaddexp(0, -logits))
