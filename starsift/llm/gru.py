"""A bidirectional GRU (Cho et al., 2014) that labels every byte of a window.

Each window is a column of a ``(time, batch)`` array of token ids. Both directions are computed together, so hidden
states have shape ``(direction, batch, hidden)``. The update gate, reset gate and candidate stack on a leading axis.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

# Padding token for short windows. Its weights stay zero, so the backward state is zero until it reaches real bytes.
PADDING_ID = 256
VOCAB_SIZE = 257

LEARNING_RATE = 0.03
MOMENT_DECAY = (0.9, 0.99)


class Network(NamedTuple):
    """The GRU weights. Also used to hold their gradients, which have the same shapes."""

    inputs: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @staticmethod
    def initial(hidden_size: int, n_labels: int, rng: np.random.Generator) -> Network:
        """Initialize small random weights, with a negative update gate bias so the hidden state is mostly retained."""
        inputs = rng.normal(0, 0.1, (3, 2 * VOCAB_SIZE, hidden_size))
        inputs[0] -= 1
        inputs[:, PADDING_ID::VOCAB_SIZE] = 0
        recurrent = rng.normal(
            0, 0.5 / np.sqrt(hidden_size), (3, 2, hidden_size, hidden_size)
        )
        weights = (
            inputs,
            recurrent,
            rng.normal(0, 0.3, (2, n_labels, hidden_size)),
            np.zeros((n_labels, 1)),
        )
        return Network(*(param.astype(np.float32) for param in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return the label probabilities at each position, with shape ``(time, label, batch)``."""
        return self._read_out(
            np.stack(
                [state for state, *_ in self._steps(_to_bidirectional_indices(windows))]
            )
        )

    def loss_and_gradient(
        self, windows: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Network]:
        """Return the mean per-byte cross-entropy against each window's label, and its gradient computed by BPTT."""
        input_ids = _to_bidirectional_indices(windows)
        batch_idx = np.arange(len(labels))
        states, gates, candidates, hidden_projs = map(
            np.stack, zip(*self._steps(input_ids))
        )
        prev_states = np.concatenate([np.zeros_like(states[:1]), states[:-1]])
        loss_weights = (
            (windows != PADDING_ID) / np.count_nonzero(windows != PADDING_ID)
        ).astype(states.dtype)

        d_logits = self._read_out(states)
        loss = -float(
            (loss_weights * np.log(d_logits[:, labels, batch_idx] + 1e-30)).sum()
        )
        d_logits[:, labels, batch_idx] -= 1
        d_logits *= loss_weights[:, None]
        d_dir_logits = np.stack([d_logits, d_logits[::-1]], axis=1)
        d_outputs = d_dir_logits.swapaxes(2, 3) @ self.readout

        d_input_proj, d_hidden_proj = np.empty((2, 3, *states.shape), states.dtype)
        d_next = np.zeros_like(states[0])
        recurrent_t = self.recurrent.swapaxes(2, 3).copy()
        for t in reversed(range(len(windows))):
            d_state, (update, reset), candidate = (
                d_next + d_outputs[t],
                gates[t],
                candidates[t],
            )
            d_candidate = d_state * update * (1 - candidate**2)
            d_hidden_proj[0, t] = (
                d_state * (candidate - prev_states[t]) * 2 * update * (1 - update)
            )
            d_hidden_proj[1, t] = (
                d_candidate * hidden_projs[t] * 2 * reset * (1 - reset)
            )
            d_hidden_proj[2, t], d_input_proj[2, t] = d_candidate * reset, d_candidate
            d_next = d_state * (1 - update) + (d_hidden_proj[:, t] @ recurrent_t).sum(
                axis=0
            )
        d_input_proj[:2] = d_hidden_proj[:2]

        d_inputs = np.zeros_like(self.inputs)
        for gate, unit in np.ndindex(3, d_inputs.shape[2]):
            d_inputs[gate, :, unit] = np.bincount(
                input_ids.ravel(), d_input_proj[gate, ..., unit].ravel(), 2 * VOCAB_SIZE
            )
        d_inputs[:, PADDING_ID::VOCAB_SIZE] = 0
        d_recurrent = (prev_states.swapaxes(2, 3) @ d_hidden_proj).sum(axis=1)
        return loss, Network(
            d_inputs,
            d_recurrent,
            (d_dir_logits @ states).sum(axis=0),
            d_logits.sum(axis=(0, 2))[:, None],
        )

    def _steps(self, input_ids: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield each time step's new hidden state, both gates, the candidate and the candidate's hidden projection."""
        state = np.zeros(
            (*input_ids.shape[1:], self.inputs.shape[2]), self.inputs.dtype
        )
        for step_ids in input_ids:
            input_proj = self.inputs.take(step_ids, axis=1)
            hidden_proj = state @ self.recurrent
            gates, candidate = input_proj[:2], input_proj[2]
            gates += hidden_proj[:2]
            # Compute sigmoid(2x) via tanh, which is fastest in NumPy.
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            state = state + gates[0] * (candidate - state)
            yield state, gates, candidate, hidden_proj[2]

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        dir_logits = self.readout @ states.swapaxes(2, 3)
        logits = dir_logits[:, 0] + dir_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def train(
    network: Network, batches: Iterable[tuple[np.ndarray, np.ndarray]], steps: int
) -> Network:
    """Run ``steps`` Adam updates on ``(windows, labels)`` batches, with linear learning rate decay in the second half."""
    (beta1, beta2), weights = MOMENT_DECAY, [param.copy() for param in network]
    first_moments, second_moments = (
        [np.zeros_like(param) for param in weights] for _ in MOMENT_DECAY
    )
    for step, batch in zip(range(1, steps + 1), batches):
        _, gradients = Network(*weights).loss_and_gradient(*batch)
        learning_rate = LEARNING_RATE * min(1, 2 * (steps + 1 - step) / steps)
        for param, grad, m, v in zip(weights, gradients, first_moments, second_moments):
            m += (1 - beta1) * (grad - m)
            v += (1 - beta2) * (grad**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - beta1**step)
                / (np.sqrt(v / (1 - beta2**step)) + 1e-6)
            )
    return Network(*weights)


def _to_bidirectional_indices(windows: np.ndarray) -> np.ndarray:
    """Return ``(time, direction, batch)`` indices into the input weights. The backward direction uses the second half."""
    return np.stack([windows, windows[::-1] + VOCAB_SIZE], axis=1).astype(np.intp)
