"""A convolutional text classifier in NumPy.

See Kim, "Convolutional neural networks for sentence classification", 2014. Filters of several
widths are convolved over a text's word embeddings, followed by global max pooling and a logistic
output layer. A discriminative phrase therefore has the same effect regardless of text length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from recolake.llm.words import Words, concat_ranges, start_offsets

# A word's embedding is the sum of two rows of one table: one for the word and one for its prefix.
NUM_EMBEDDING_SLOTS = 1 << 19
STEM_BYTES = 5


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and training hyperparameters. Training batches are class-balanced."""

    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 8
    steps: int = 1000
    batch_size: int = 32
    learning_rate: float = 0.01
    embedding_rate: float = 0.05
    seed: int = 0


def word_slots(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's two embedding indices and each text's word count."""
    words = Words.without_punctuation(texts)
    hashes = np.column_stack([words.hashes(), words.hashes(STEM_BYTES) >> 32])
    return (hashes % NUM_EMBEDDING_SLOTS).astype(np.int32), words.per_text


@dataclass(frozen=True)
class TextCnn:
    """Model weights. Narrow filters are right-padded with zeros to the maximum width."""

    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    @property
    def width(self) -> int:
        return self.filters.shape[1] // self.embeddings.shape[1]

    def windows(
        self, slots: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return sliding windows over the word embeddings and the number of windows per text.

        Texts are left-padded with zeros, so no window spans two texts and empty texts have windows.
        """
        window_counts = lengths + self.width
        dimensions = self.embeddings.shape[1]
        padded = np.zeros(
            (window_counts.sum() + self.width - 1, dimensions), np.float32
        )
        word_emb, stem_emb = (
            self.embeddings.take(column, axis=0) for column in slots.T
        )
        padded[concat_ranges(start_offsets(window_counts) + self.width, lengths)] = (
            word_emb + stem_emb
        )
        windows = sliding_window_view(padded.ravel(), self.width * dimensions)[
            ::dimensions
        ]
        return np.ascontiguousarray(windows), window_counts

    def classify(self, pooled: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's features and probability of label 1 from its max-pooled responses."""
        features = np.maximum(pooled + self.filter_bias, 0)
        return (
            features,
            (1 + np.tanh((features.astype(float) @ self.weights + self.bias) / 2)) / 2,
        )

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""
        windows, window_counts = self.windows(*word_slots(texts))
        pooled = np.maximum.reduceat(
            self.filters @ windows.T, start_offsets(window_counts), axis=1
        )
        return self.classify(pooled.T)[1]


def _log_count_ratios(texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Compute each slot's log-count ratio of label 1 to label 0, to initialise the embeddings.

    Max pooling passes gradients only to words that already respond strongly, so discriminative
    words need a warm start (Wang and Manning, "Baselines and bigrams", 2012). Counts are discounted
    by one text per label; otherwise every rare word would leak the label of its text.
    """
    doc_freqs = np.zeros((2, NUM_EMBEDDING_SLOTS), np.float32)
    for slots, label in zip(texts, labels):
        doc_freqs[label, slots.ravel()] += 1
    prior = (doc_freqs.sum(axis=1, keepdims=True) + 1) / (doc_freqs.sum() + 2)
    log_negative, log_positive = np.log1p(np.maximum(doc_freqs - 1, 0) / (8 * prior))
    return log_positive - log_negative


def _init_network(
    log_ratios: np.ndarray, settings: NetworkSettings, rng: np.random.Generator
) -> TextCnn:
    embeddings = np.zeros((NUM_EMBEDDING_SLOTS, settings.dimensions), np.float32)
    embeddings[:, 0] = log_ratios
    widths = np.repeat(settings.widths, settings.filters_per_width)
    mask = (
        np.arange(widths.max() * settings.dimensions)
        < widths[:, None] * settings.dimensions
    )
    filters = (rng.normal(0, 0.1, mask.shape) * mask).astype(np.float32)
    filters[:, :: settings.dimensions] = np.abs(filters[:, :: settings.dimensions])
    return TextCnn(
        embeddings,
        filters,
        np.zeros(len(widths)),
        np.full(len(widths), 0.1),
        np.zeros(1),
    )


def compute_gradients(
    network: TextCnn, texts: list[np.ndarray], labels: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Compute mean log loss gradients for the four dense parameters and per embedding slot."""
    lengths = np.array([len(text) for text in texts])
    slots = np.concatenate(texts)
    windows, window_counts = network.windows(slots, lengths)
    responses = network.filters @ windows.T
    local_argmax = np.array(
        [
            part.argmax(axis=1)
            for part in np.hsplit(responses, np.cumsum(window_counts)[:-1])
        ]
    )
    batch_argmax = local_argmax + start_offsets(window_counts)[:, None]
    features, probs = network.classify(
        responses[np.arange(len(responses)), batch_argmax]
    )

    errors = (probs - labels) / len(labels)
    pooled_grads = errors[:, None] * network.weights * (features > 0)
    filter_grads = np.einsum("tf,tfw->fw", pooled_grads, windows[batch_argmax]) * (
        network.filters != 0
    )
    dense_grads = [
        filter_grads,
        pooled_grads.sum(axis=0),
        errors @ features,
        errors.sum(keepdims=True),
    ]

    positions = local_argmax[:, :, None] + np.arange(-network.width, 0)
    word_grads = (pooled_grads[:, :, None] * network.filters).reshape(
        *positions.shape, -1
    )
    is_word = (positions >= 0) & (positions < lengths[:, None, None])
    word_indices = (positions + start_offsets(lengths)[:, None, None])[is_word]
    return (
        dense_grads,
        slots[word_indices].ravel(),
        np.repeat(word_grads[is_word], 2, axis=0),
    )


def train(
    texts: list[np.ndarray], labels: np.ndarray, settings: NetworkSettings
) -> TextCnn:
    """Fit a network on texts encoded by ``word_slots``. It predicts 0.5 if either class is missing.

    Dense parameters are optimised with Adam. Embeddings use plain SGD, so that a word's updates
    stay proportional to the evidence for it.
    """
    rng = np.random.default_rng(settings.seed)
    network = _init_network(_log_count_ratios(texts, labels), settings, rng)
    class_rows = [np.flatnonzero(labels == label) for label in (0, 1)]
    if not all(map(len, class_rows)):
        network.weights[:] = 0
        return network

    params = [network.filters, network.filter_bias, network.weights, network.bias]
    moments = [(np.zeros(param.shape), np.zeros(param.shape)) for param in params]
    for step in range(1, settings.steps + 1):
        batch = np.concatenate(
            [rng.choice(rows, settings.batch_size // 2) for rows in class_rows]
        )
        dense_grads, slots, slot_grads = compute_gradients(
            network, [texts[row] for row in batch], labels[batch]
        )
        decay = 1 - step / (settings.steps + 1)
        np.subtract.at(
            network.embeddings, slots, decay * settings.embedding_rate * slot_grads
        )
        step_size = (
            decay * settings.learning_rate * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
        )
        for param, grad, (first_moment, second_moment) in zip(
            params, dense_grads, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.001 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
    return network
