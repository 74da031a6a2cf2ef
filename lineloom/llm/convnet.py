"""A small convolutional text classifier in NumPy (Kim, EMNLP 2014).

A word's vector is the sum of the embeddings of its hash and of its stems' hashes. Filters of
several widths are convolved over the vectors, k-max pooling keeps each filter's top activations
over the whole text, and a logistic output layer combines them. Using k = 3 rather than 1
(Kalchbrenner et al., ACL 2014) distinguishes sustained abuse from an isolated offensive word,
which most long texts contain.
"""

from dataclasses import dataclass
from functools import cached_property
from itertools import compress, pairwise
from string import ascii_letters, digits

import numpy as np

from lineloom.llm.words import NON_ASCII_BYTES, Words, lengths_to_offsets

WORD_BYTES = (ascii_letters + digits).encode() + NON_ASCII_BYTES
STEM_BYTES = (3, 4, 5, 7)
BUCKET_BITS = 24
COMMON_BUCKETS = 64
DISCRIMINATIVE_BUCKETS = 4096
# Critical value of the G statistic at p = 0.001.
MIN_CHI_SQUARE = 10.83
DIMENSIONS = 12
FILTER_WIDTHS = (1, 2, 3)
FILTERS_PER_WIDTH = 8
MAXIMA_PER_FILTER = 3

EPOCHS = 6
MIN_STEPS = 300
BATCH_TEXTS = 32
LEARNING_RATE = 0.1
EMBEDDING_RATE = 0.02
DROPOUT = 0.25


def hash_words(texts: list[bytes]) -> list[np.ndarray]:
    """Hash each text into one row per lower-cased word, holding its word and stem buckets."""
    words = Words(
        [text.decode(errors="replace").lower().encode() for text in texts], WORD_BYTES
    )
    ends = [
        words.ends,
        *(np.minimum(words.ends, words.starts + stem) for stem in STEM_BYTES),
    ]
    hashes = np.column_stack([words.span_hashes(words.starts, end) for end in ends])
    # A short word equals its stem. A distinct odd multiplier per column keeps them from colliding.
    buckets = hashes * np.arange(1, 2 * hashes.shape[1], 2, np.uint64) >> (
        64 - BUCKET_BITS
    )
    return np.split(buckets.astype(np.int32), words.bounds[1:-1])


@dataclass
class ConvNet:
    """A convolutional text classifier and its parameters.

    Only the sorted ``buckets`` have embeddings, starting at row 1. All others map to row 0, which
    is zero, so out-of-vocabulary words have no effect. ``filters`` holds one filter bank per
    width, with one matrix per window position.
    """

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: list[np.ndarray]
    filter_bias: np.ndarray
    output: np.ndarray

    def probabilities(self, texts: list[np.ndarray]) -> np.ndarray:
        """Return the probability of label 1 for each hashed text."""
        return _sigmoid(self.logits(texts))

    def logits(self, texts: list[np.ndarray]) -> np.ndarray:
        """Return the log odds of label 1 for each hashed text."""
        indices, offsets = _pack_sequences([self.rows_of(text) for text in texts])
        _, maxima = _k_max_pool(self._responses(self._vectors(indices)), offsets)
        return self._summary(maxima) @ self.output

    def rows_of(self, text: np.ndarray) -> np.ndarray:
        """Map a hashed text to embedding row indices."""
        return self._row_of_bucket[text]

    @cached_property
    def _row_of_bucket(self) -> np.ndarray:
        lookup = np.zeros(2**BUCKET_BITS, np.uint16)
        lookup[self.buckets] = np.arange(1, len(self.buckets) + 1)
        return lookup

    def _vectors(self, indices: np.ndarray) -> np.ndarray:
        return sum(self.embeddings.take(column, axis=0) for column in indices.T)

    def _responses(self, vectors: np.ndarray) -> np.ndarray:
        """Compute convolution activations, with one row per filter and one column per window."""
        num_windows = len(vectors) - max(FILTER_WIDTHS) + 1
        shifted = [
            vectors[shift : shift + num_windows].T
            for shift in range(max(FILTER_WIDTHS))
        ]
        return np.concatenate(
            [sum(map(np.matmul, bank, shifted)) for bank in self.filters]
        )

    def _summary(self, maxima: np.ndarray) -> np.ndarray:
        """Build output layer features: the pooled maxima after bias and ReLU, plus an intercept."""
        rectified = np.maximum(maxima + self.filter_bias, 0).reshape(len(maxima), -1)
        return np.column_stack([rectified, np.ones(len(maxima))])

    @property
    def parameters(self) -> list[np.ndarray]:
        return [self.embeddings, *self.filters, self.filter_bias, self.output]

    def gradients(
        self, texts: list[np.ndarray], labels: np.ndarray, dropout_mask: np.ndarray
    ) -> list[np.ndarray]:
        """Compute the gradient of the summed log loss with respect to each of ``parameters``.

        ``texts`` holds embedding row indices, and ``dropout_mask`` scales the pooled features.
        """
        indices, offsets = _pack_sequences(texts)
        vectors = self._vectors(indices)
        positions, maxima = _k_max_pool(self._responses(vectors), offsets)
        features = self._summary(maxima) * dropout_mask
        errors = _sigmoid(features @ self.output) - labels
        grad_features = errors[:, None] * self.output * dropout_mask * (features > 0)
        positions = np.concatenate(positions)
        grad_maxima = (
            grad_features[:, :-1].reshape(positions.shape).astype(self.embeddings.dtype)
        )
        grad_embeddings = np.zeros_like(self.embeddings)
        grad_filters = []
        per_bank = (
            np.hsplit(values, len(self.filters)) for values in (positions, grad_maxima)
        )
        for bank, starts, upstream_grad in zip(self.filters, *per_bank):
            word_positions = starts[:, None, :] + np.arange(len(bank))[:, None]
            upstream_grad = upstream_grad[:, None, :, None]
            grad_filters.append((upstream_grad * vectors[word_positions]).sum(axis=0))
            np.add.at(
                grad_embeddings,
                indices[word_positions],
                (upstream_grad * bank)[..., None, :],
            )
        grad_embeddings[0] = 0
        return [
            grad_embeddings,
            *grad_filters,
            grad_maxima.sum(axis=0),
            errors @ features,
        ]


def fit(texts: list[np.ndarray], labels: np.ndarray, seed: int = 0) -> ConvNet:
    """Train on hashed texts with Adagrad. Predictions are constant unless both labels occur."""
    rng = np.random.default_rng(seed)
    net = _init_network(*_select_buckets(texts, labels), rng)
    net.output[-1] = np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 1))
    if len(set(labels)) < 2:
        return net
    texts = [net.rows_of(text) for text in texts]
    accumulators = [np.full_like(param, 0.1) for param in net.parameters]
    rates = [EMBEDDING_RATE] + [LEARNING_RATE] * (len(accumulators) - 1)
    epochs = max(EPOCHS, MIN_STEPS * BATCH_TEXTS // max(len(texts), BATCH_TEXTS))
    for _ in range(epochs):
        for batch in np.array_split(
            rng.permutation(len(texts)), len(texts) // BATCH_TEXTS + 1
        ):
            dropout_mask = (rng.random((len(batch), len(net.output))) >= DROPOUT) / (
                1 - DROPOUT
            )
            dropout_mask[:, -1] = 1
            gradients = net.gradients(
                [texts[i] for i in batch], labels[batch], dropout_mask
            )
            for param, gradient, acc, rate in zip(
                net.parameters, gradients, accumulators, rates
            ):
                acc += gradient**2
                param -= rate * gradient / np.sqrt(acc)
    return ConvNet(
        net.buckets, net.embeddings, net.filters, net.filter_bias, net.output
    )


def _select_buckets(
    texts: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent and the most discriminative buckets, with their log count ratios.

    Giving every rare word an embedding would make the network overfit.
    """
    buckets, counts = _document_frequencies(texts, labels)
    label_shares = (counts.sum(axis=1, keepdims=True) + 1) / (counts.sum() + 2)
    expected = label_shares * np.maximum(counts.sum(axis=0), 1)
    g_statistic = 2 * (counts * np.log(np.maximum(counts, 1) / expected)).sum(axis=0)
    top_scoring = np.argsort(-g_statistic, kind="stable")[:DISCRIMINATIVE_BUCKETS]
    most_frequent = np.argsort(-counts.sum(axis=0), kind="stable")[:COMMON_BUCKETS]
    selected = np.union1d(
        top_scoring[g_statistic[top_scoring] >= MIN_CHI_SQUARE], most_frequent
    )
    negative_counts, positive_counts = (
        counts[:, selected] * label_shares.min() / label_shares + 1
    )
    return buckets[selected], np.log(positive_counts / negative_counts)


def _document_frequencies(
    texts: list[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the observed buckets and their document frequencies per label."""
    label_counts = []
    for label in (0, 1):
        doc_buckets = [
            np.zeros(0, np.int32),
            *map(_distinct, compress(texts, labels == label)),
        ]
        label_counts.append(np.unique(np.concatenate(doc_buckets), return_counts=True))
    buckets = np.union1d(*(label_buckets for label_buckets, _ in label_counts))
    counts = np.zeros((2, len(buckets)), np.int64)
    for row, (label_buckets, frequencies) in zip(counts, label_counts):
        row[np.searchsorted(buckets, label_buckets)] = frequencies
    return buckets, counts


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values, axis=None)
    return values[np.diff(values, prepend=-1) != 0]


def _init_network(
    buckets: np.ndarray, log_ratios: np.ndarray, rng: np.random.Generator
) -> ConvNet:
    """Initialize small random parameters, with log count ratios in embedding dimension 0.

    Max pooling only backpropagates to the words it selects. All filters start with a large weight
    on dimension 0 so that discriminative words are selected from the first step.
    """
    embeddings = rng.normal(0, 0.01, (len(buckets) + 1, DIMENSIONS)).astype(np.float32)
    embeddings[0], embeddings[1:, 0] = 0, log_ratios
    filters = []
    for width in FILTER_WIDTHS:
        bank = rng.normal(0, 0.1, (width, FILTERS_PER_WIDTH, DIMENSIONS)).astype(
            np.float32
        )
        bank[0, :, 0] += 1
        filters.append(bank)
    num_filters = FILTERS_PER_WIDTH * len(FILTER_WIDTHS)
    output = np.zeros(MAXIMA_PER_FILTER * num_filters + 1)
    return ConvNet(
        buckets, embeddings, filters, -rng.uniform(0, 1, num_filters), output
    )


def _pack_sequences(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated texts, padded so that no window spans two, and their offsets."""
    padding = np.zeros((max(FILTER_WIDTHS) - 1, 1 + len(STEM_BYTES)), np.uint16)
    packed = np.concatenate(
        [part for text in texts for part in (padding, text)] + [padding]
    )
    return packed, lengths_to_offsets([len(padding) + len(text) for text in texts])


def _k_max_pool(
    activations: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and values of the top activations, indexed by text, rank and filter.

    The selected entries of ``activations`` are overwritten in place with ``-inf``. A text with too
    few windows gets ``-inf`` for its remaining maxima.
    """
    filter_indices = np.arange(len(activations))
    positions = []
    maxima = []
    for _ in range(MAXIMA_PER_FILTER):
        positions.append(
            np.array(
                [a + activations[:, a:b].argmax(axis=1) for a, b in pairwise(offsets)]
            )
        )
        maxima.append(activations[filter_indices, positions[-1]])
        activations[filter_indices, positions[-1]] = -np.inf
    return np.stack(positions, axis=1), np.stack(maxima, axis=1)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
