"""A small bidirectional LSTM in NumPy that predicts a probability for each item in a sequence.

Sequences are concatenated into one matrix with one row per item. They are processed as a packed
batch, longest first, so each time step is one matrix multiplication and no padding is needed.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

Example = tuple[np.ndarray, np.ndarray]


class Network(NamedTuple):
    """Weights of the input, forward, backward and output layers. Each last row holds the bias."""

    embedding: np.ndarray
    forwards: np.ndarray
    backwards: np.ndarray
    output: np.ndarray

    @classmethod
    def draw(
        cls, n_features: int, hidden_size: int, rng: np.random.Generator
    ) -> "Network":
        def init_layer(n_in: int, n_out: int) -> np.ndarray:
            return (rng.normal(size=(n_in + 1, n_out)) / np.sqrt(n_in)).astype(
                np.float32
            )

        lstm_weights = init_layer(2 * hidden_size, 4 * hidden_size), init_layer(
            2 * hidden_size, 4 * hidden_size
        )
        return cls(
            init_layer(n_features, hidden_size),
            *lstm_weights,
            init_layer(3 * hidden_size, 1)
        )

    def embed(self, features: np.ndarray) -> np.ndarray:
        return np.tanh(_affine(features, self.embedding))

    def probabilities(self, embedded: np.ndarray, lengths: Sequence[int]) -> np.ndarray:
        """Return each item's probability, conditioned on its full sequence."""
        return self._forward(embedded, lengths, None, None)[0]

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, lengths: Sequence[int]
    ) -> list:
        """Compute the mean log loss gradient for each weight matrix, ignoring negative labels."""
        embedded, caches = self.embed(features), ([], [])
        probabilities, states = self._forward(embedded, lengths, *caches)
        mask = labels >= 0
        d_logits = ((probabilities - labels) * mask / max(mask.sum(), 1)).astype(
            states.dtype
        )
        d_skip, *d_states = np.hsplit(d_logits[:, None] @ self.output[:-1].T, 3)
        d_fwd_inputs, d_fwd_weights = _lstm_backward(
            self.forwards, caches[0], d_states[0]
        )
        d_bwd_inputs, d_bwd_weights = _lstm_backward(
            self.backwards, caches[1], d_states[1]
        )
        d_embedding_weights = _affine_gradient(
            features, (d_skip + d_fwd_inputs + d_bwd_inputs) * (1 - embedded**2)
        )
        d_output_weights = _affine_gradient(states, d_logits[:, None])
        return [d_embedding_weights, d_fwd_weights, d_bwd_weights, d_output_weights]

    def _forward(
        self, embedded: np.ndarray, lengths: Sequence[int], *caches: list | None
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.asarray(lengths)
        longest_first = np.argsort(-lengths, kind="stable")
        ends, lengths = lengths.cumsum()[longest_first], lengths[longest_first]
        batch_sizes = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        fwd_steps = [(ends - lengths)[:n] + step for step, n in enumerate(batch_sizes)]
        bwd_steps = [ends[:n] - 1 - step for step, n in enumerate(batch_sizes)]
        states = np.hstack(
            [
                embedded,
                _lstm_forward(self.forwards, embedded, fwd_steps, caches[0]),
                _lstm_forward(self.backwards, embedded, bwd_steps, caches[1]),
            ]
        )
        return _sigmoid(_affine(states, self.output))[:, 0], states


def train(
    examples: Sequence[Example],
    n_features: int,
    hidden_size: int = 24,
    n_steps: int = 300,
    batch_size: int = 24,
    seed: int = 0,
) -> Network:
    """Train with AdamW on sequences of features and labels. The loss ignores labels of -1."""
    rng = np.random.default_rng(seed)
    network = Network.draw(n_features, hidden_size, rng)
    moments = [(np.zeros_like(weights), np.zeros_like(weights)) for weights in network]
    for step in range(1, n_steps + 1 if examples else 0):
        features, labels = zip(
            *(examples[i] for i in rng.choice(len(examples), batch_size))
        )
        batch = np.vstack(features, dtype=np.float32), np.concatenate(labels)
        gradients = network.gradients(*batch, [len(sequence) for sequence in labels])
        learning_rate = 0.02 * min(1, 2 * (1 - step / (n_steps + 1)))
        for weights, gradient, (mean, mean_square) in zip(network, gradients, moments):
            mean += 0.1 * (gradient - mean)
            mean_square += 0.01 * (gradient**2 - mean_square)
            update = (
                mean
                / (1 - 0.9**step)
                / (np.sqrt(mean_square / (1 - 0.99**step)) + 1e-7)
            )
            weights -= learning_rate * (update + 0.05 * weights)
    return network


def _lstm_forward(
    weights: np.ndarray, inputs: np.ndarray, steps: list, cache: list | None
) -> np.ndarray:
    """Compute one direction's hidden states. ``steps`` holds the row indices for each time step."""
    states = np.zeros_like(inputs)
    hidden = cell = np.zeros_like(inputs[: len(steps[0]) if steps else 0])
    hidden_size = inputs.shape[1]
    for rows in steps:
        gate_inputs = np.hstack([inputs[rows], hidden[: len(rows)]])
        prev_cell = cell[: len(rows)]
        gates = _sigmoid(_affine(gate_inputs, weights))
        in_gate, forget_gate, out_gate, cell_gate = (
            gates[:, i * hidden_size : (i + 1) * hidden_size] for i in range(4)
        )
        cell = forget_gate * prev_cell + in_gate * (2 * cell_gate - 1)
        tanh_cell = np.tanh(cell)
        states[rows] = hidden = out_gate * tanh_cell
        if cache is not None:
            cache.append((rows, gate_inputs, gates, prev_cell, tanh_cell))
    return states


def _lstm_backward(
    weights: np.ndarray, cache: list, d_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Backpropagate through ``_lstm_forward`` and return the input and weight gradients."""
    hidden_size = d_states.shape[1]
    d_inputs = np.zeros_like(d_states)
    d_preactivations = []
    d_hidden_next, d_cell_next = np.zeros(
        (2, len(cache[0][0]), hidden_size), d_states.dtype
    )
    for rows, _, gates, prev_cell, tanh_cell in reversed(cache):
        n = len(rows)
        in_gate, forget_gate, out_gate, cell_gate = (
            gates[:, i * hidden_size : (i + 1) * hidden_size] for i in range(4)
        )
        d_hidden = d_states[rows] + d_hidden_next[:n]
        d_cell = d_cell_next[:n] + d_hidden * out_gate * (1 - tanh_cell**2)
        d_gates = [
            d_cell * (2 * cell_gate - 1),
            d_cell * prev_cell,
            d_hidden * tanh_cell,
            2 * d_cell * in_gate,
        ]
        d_preactivations.append(np.hstack(d_gates) * gates * (1 - gates))
        d_gate_inputs = d_preactivations[-1] @ weights[:-1].T
        d_inputs[rows], d_hidden_next[:n] = (
            d_gate_inputs[:, :hidden_size],
            d_gate_inputs[:, hidden_size:],
        )
        d_cell_next[:n] = d_cell * forget_gate
    gate_inputs = np.vstack([entry[1] for entry in reversed(cache)])
    return d_inputs, _affine_gradient(gate_inputs, np.vstack(d_preactivations))


def _affine(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return inputs @ weights[:-1] + weights[-1]


def _affine_gradient(inputs: np.ndarray, d_outputs: np.ndarray) -> np.ndarray:
    return np.vstack([inputs.T @ d_outputs, d_outputs.sum(axis=0)])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
