"""A log-bilinear trigram model trained with noise-contrastive estimation (NCE).

The context embeddings are projected linearly to a predicted embedding, and a symbol's score is its
output embedding's dot product with that prediction. Training only has to distinguish observed
symbols from noise sampled from the unigram distribution (Mnih and Teh, "A fast and simple algorithm
for training neural probabilistic language models", 2012). Scores are relative to unigram
frequency, so an untrained model is the unigram model.
"""

from typing import Self

import numpy as np

from skygauge.llm.arrays import sigmoid

CONTEXT_SIZE = 2

_NOISE_GROUP_SIZE = 32
_FIRST_BATCH, _LARGEST_BATCH = 128, 4096
_SCORING_BATCH_SIZE = 1 << 14


class Network:
    """Model parameters stored in a flat vector ``values``, with a view for each matrix."""

    def __init__(self, values: np.ndarray, dimensions: int):
        self.values, self.dimensions = values, dimensions
        projection, symbol_params = np.split(
            values, [CONTEXT_SIZE * dimensions * dimensions]
        )
        table_size = len(symbol_params) // (2 * dimensions + 1) * dimensions
        inputs, outputs, self.biases = np.split(
            symbol_params, [table_size, 2 * table_size]
        )
        self.mixing, self.inputs, self.outputs = (
            matrix.reshape(-1, dimensions) for matrix in (projection, inputs, outputs)
        )

    @classmethod
    def untrained(cls, n_symbols: int, dimensions: int) -> Self:
        n_params = CONTEXT_SIZE * dimensions * dimensions + n_symbols * (
            2 * dimensions + 1
        )
        network = cls(np.zeros(n_params, np.float32), dimensions)
        network.inputs[:] = np.random.default_rng(0).normal(
            0, 0.1, network.inputs.shape
        )
        network.mixing[:] = np.tile(np.eye(dimensions), (CONTEXT_SIZE, 1))
        return network

    def predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated input embeddings and the predicted embedding of each context."""
        embedded = self.inputs.take(contexts, axis=0).reshape(len(contexts), -1)
        return embedded, embedded @ self.mixing

    def log_normalisers(self, frequencies: np.ndarray) -> np.ndarray:
        """Compute ``log(sum(frequency * exp(score)))`` over all symbols, for every context.

        A score has one additive term per context symbol, so one matrix product yields all sums.
        """
        scores = [
            self.inputs @ part @ self.outputs.T
            for part in np.split(self.mixing, CONTEXT_SIZE)
        ]
        scores[0] += self.biases + np.log(frequencies)
        maxima = [part.max(axis=1, keepdims=True) for part in scores]
        last, second_last = (
            np.exp(part - row_max, dtype=float) for part, row_max in zip(scores, maxima)
        )
        return np.log(last @ second_last.T).astype(np.float32) + maxima[0] + maxima[1].T

    def log_lifts(
        self, contexts: np.ndarray, symbols: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return ``log(P(symbol | context) / frequency)`` for each symbol."""
        log_lifts = (
            self.biases[symbols] - log_normalisers[contexts[:, 0], contexts[:, 1]]
        )
        for start in range(0, len(symbols), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            _, predicted = self.predict(contexts[batch])
            actual = self.outputs.take(symbols[batch], axis=0)
            log_lifts[batch] += np.einsum("td,td->t", predicted, actual)
        return log_lifts


class Trainer:
    """Trains a copy of a network with Adagrad, growing the batch size to reduce gradient noise."""

    def __init__(
        self,
        start: Network,
        frequencies: np.ndarray,
        n_noise: int,
        learning_rate: float,
        seed: int,
    ):
        # An unpickled array has its own dtype instance, which makes ``add.at`` 50 times slower.
        self.network = Network(start.values.astype(np.float32), start.dimensions)
        self.tokens_seen = 0
        self._squares = np.ones_like(self.network.values)
        self._cumulative = np.cumsum(frequencies)[:-1]
        self._noise = n_noise
        self._learning_rate = learning_rate
        self._random = np.random.default_rng(seed)

    def learn(self, contexts: np.ndarray, symbols: np.ndarray) -> None:
        """Train on one shuffled pass over the tokens, repeating a few to pad the last group."""
        group_size = _NOISE_GROUP_SIZE
        indices = np.resize(
            self._random.permutation(len(symbols)),
            -(-len(symbols) // group_size) * group_size,
        )
        while len(indices):
            batch_size = (
                min(_FIRST_BATCH + self.tokens_seen // 128, _LARGEST_BATCH)
                // group_size
                * group_size
            )
            batch = indices[:batch_size]
            indices = indices[batch_size:]
            draws = self._random.random((len(batch) // group_size, self._noise))
            noise = np.searchsorted(self._cumulative, draws)
            gradient = nce_gradient(
                self.network, contexts[batch], symbols[batch], noise
            )
            self._squares += gradient * gradient
            self.network.values += (
                self._learning_rate * gradient / np.sqrt(self._squares)
            )
            self.tokens_seen += len(batch)


def nce_gradient(
    network: Network, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
) -> np.ndarray:
    """Compute the NCE log-likelihood gradient. Each group of symbols shares a row of ``noise``."""
    (n_groups, n_noise), dimensions = noise.shape, network.dimensions
    embedded, predicted = network.predict(contexts)
    grouped = predicted.reshape(n_groups, -1, dimensions)
    positives = network.outputs.take(symbols, axis=0)
    negatives = network.outputs.take(noise, axis=0)
    logit_biases = network.biases - np.float32(np.log(n_noise))
    pos_error = sigmoid(
        -np.einsum("td,td->t", predicted, positives) - logit_biases[symbols]
    )[:, None]
    neg_error = sigmoid(grouped @ negatives.mT + logit_biases[noise][:, None, :])
    predicted_grad = pos_error * positives - (neg_error @ negatives).reshape(
        -1, dimensions
    )

    gradient = Network(np.zeros_like(network.values), dimensions)
    gradient.mixing[:] = embedded.T @ predicted_grad
    _scatter_add_rows(gradient.inputs, contexts, predicted_grad @ network.mixing.T)
    _scatter_add_rows(gradient.outputs, symbols, pos_error * predicted)
    _scatter_add_rows(gradient.outputs, noise, -(neg_error.mT @ grouped))
    np.add.at(gradient.biases, symbols, pos_error.ravel())
    np.add.at(gradient.biases, noise.ravel(), -neg_error.sum(axis=1).ravel())
    return gradient.values


def _scatter_add_rows(
    matrix: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    flat_indices = (
        np.arange(matrix.size).reshape(matrix.shape).take(row_indices, axis=0)
    )
    np.add.at(matrix.ravel(), flat_indices.ravel(), updates.ravel())
