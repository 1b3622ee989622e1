"""A bidirectional LSTM for binary sequence labelling, implemented in NumPy.

Sequences are concatenated into one matrix, and each time step processes only the rows of sequences that are still
active. No padding is needed, so memory scales with the number of rows.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

# Adam's decay rates for the first and second moments (beta1, beta2), and the gradient clipping threshold.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99
_MAX_GRAD_NORM = 1.0


class Batch(NamedTuple):
    """Concatenated sequences: one row of `inputs` and one label per step, plus the length of each sequence."""

    inputs: np.ndarray
    lengths: np.ndarray
    labels: np.ndarray


class _StepCache(NamedTuple):
    """One time step's values, cached for the backward pass. The forward direction comes first in each array."""

    rows: np.ndarray
    previous_state: np.ndarray
    previous_cell: np.ndarray
    gates: np.ndarray
    squashed_cell: np.ndarray


@dataclass(frozen=True)
class BiLstm:
    """Network weights, indexed by direction. The gate order is input, forget, output and candidate."""

    input_weights: np.ndarray
    state_weights: np.ndarray
    gate_biases: np.ndarray
    output_weights: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(
        cls,
        input_size: int,
        hidden_size: int,
        rng: np.random.Generator,
        dtype: type = np.float32,
    ) -> Self:
        """Create a network with small random weights and a forget gate bias of 1."""
        biases = np.zeros((2, 1, 4 * hidden_size))
        biases[..., hidden_size : 2 * hidden_size] = 1
        weights = (
            rng.normal(0, 0.02, (2, input_size, 4 * hidden_size)),
            rng.normal(0, 0.1, (2, hidden_size, 4 * hidden_size)),
            biases,
            rng.normal(0, 0.3, (2, hidden_size)),
            np.zeros(1),
        )
        return cls(*(weight.astype(dtype) for weight in weights))

    @property
    def weights(self) -> tuple[np.ndarray, ...]:
        return (
            self.input_weights,
            self.state_weights,
            self.gate_biases,
            self.output_weights,
            self.output_bias,
        )

    def log_odds(self, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the logit of each row, conditioned on its entire sequence."""
        return self._read_out(self._run(inputs, lengths, trace=None))

    def gradients(self, batch: Batch) -> tuple[np.ndarray, ...]:
        """Compute the gradient of the mean cross-entropy for each of the `weights` by backpropagation through time."""
        trace: list[_StepCache] = []
        states = self._run(batch.inputs, batch.lengths, trace)
        d_logits = (_sigmoid(self._read_out(states)) - batch.labels) / len(batch.labels)
        d_states = d_logits[None, :, None] * self.output_weights[:, None, :]

        hidden_size = self.output_weights.shape[1]
        directions = np.arange(2)[:, None]
        d_input_proj = np.zeros((2, len(d_logits), 4 * hidden_size), states.dtype)
        d_state_weights = np.zeros_like(self.state_weights)
        d_state_next, d_cell_next = np.zeros(
            (2, 2, len(batch.lengths), hidden_size), states.dtype
        )
        for step in reversed(trace):
            num_active = step.rows.shape[1]
            input_gate, forget_gate, output_gate, candidate = _split_gates(step.gates)
            d_state = d_states[directions, step.rows] + d_state_next[:, :num_active]
            d_cell = (
                d_state * output_gate * (1 - step.squashed_cell**2)
                + d_cell_next[:, :num_active]
            )
            gate_grads = (
                d_cell * (2 * candidate - 1),
                d_cell * step.previous_cell,
                d_state * step.squashed_cell,
            )
            d_gates = (
                np.concatenate([*gate_grads, 2 * d_cell * input_gate], axis=2)
                * step.gates
                * (1 - step.gates)
            )
            d_input_proj[directions, step.rows] = d_gates
            d_state_weights += step.previous_state.swapaxes(1, 2) @ d_gates
            d_state_next[:, :num_active] = d_gates @ self.state_weights.swapaxes(1, 2)
            d_cell_next[:, :num_active] = d_cell * forget_gate
        d_biases = d_input_proj.sum(axis=1, keepdims=True)
        return (
            batch.inputs.T @ d_input_proj,
            d_state_weights,
            d_biases,
            d_logits @ states,
            d_logits.sum(keepdims=True),
        )

    def _run(
        self, inputs: np.ndarray, lengths: np.ndarray, trace: list[_StepCache] | None
    ) -> np.ndarray:
        """Return both directions' hidden states per row. Sequences run longest first so active ones form a prefix."""
        hidden_size = self.output_weights.shape[1]
        directions = np.arange(2)[:, None]
        order = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths)
        start_rows = np.stack([ends - lengths, ends - 1])[:, order]
        strides = np.array([[1], [-1]])
        active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]

        input_proj = inputs @ self.input_weights + self.gate_biases
        states = np.zeros((2, len(inputs), hidden_size), input_proj.dtype)
        state = cell = np.zeros((2, len(lengths), hidden_size), input_proj.dtype)
        for time_step, num_active in enumerate(active_counts.tolist()):
            rows = start_rows[:, :num_active] + time_step * strides
            previous_state = state[:, :num_active]
            previous_cell = cell[:, :num_active]
            gates = _sigmoid(
                input_proj[directions, rows] + previous_state @ self.state_weights
            )
            input_gate, forget_gate, output_gate, candidate = _split_gates(gates)
            # 2 * sigmoid(x) - 1 equals tanh(x / 2), so one activation serves all four gates.
            cell = forget_gate * previous_cell + input_gate * (2 * candidate - 1)
            tanh_cell = np.tanh(cell)
            states[directions, rows] = state = output_gate * tanh_cell
            if trace is not None:
                trace.append(
                    _StepCache(rows, previous_state, previous_cell, gates, tanh_cell)
                )
        return states

    def _read_out(self, states: np.ndarray) -> np.ndarray:
        return np.einsum("drh,dh->r", states, self.output_weights) + self.output_bias


def train(
    batches: Sequence[Batch],
    input_size: int,
    hidden_size: int,
    num_steps: int,
    learning_rate: float,
    seed: int,
) -> BiLstm:
    """Train a network with Adam, cycling through shuffled batches while the learning rate decays linearly to zero."""
    rng = np.random.default_rng(seed)
    network = BiLstm.initial(input_size, hidden_size, rng)
    first_moments, second_moments = (
        [np.zeros_like(weight) for weight in network.weights] for _ in range(2)
    )
    batch_order = np.resize(rng.permutation(len(batches)), num_steps if batches else 0)
    for step, batch_index in enumerate(batch_order, start=1):
        gradients = network.gradients(batches[batch_index])
        clip_scale = _MAX_GRAD_NORM / max(
            np.sqrt(sum((gradient**2).sum() for gradient in gradients)), _MAX_GRAD_NORM
        )
        bias_correction = (1 - _SQUARE_DECAY**step) ** 0.5 / (1 - _MEAN_DECAY**step)
        step_size = learning_rate * (1 - (step - 1) / num_steps) * bias_correction
        for weight, m, v, gradient in zip(
            network.weights, first_moments, second_moments, gradients, strict=True
        ):
            m += (1 - _MEAN_DECAY) * (clip_scale * gradient - m)
            v += (1 - _SQUARE_DECAY) * ((clip_scale * gradient) ** 2 - v)
            weight -= step_size * m / (np.sqrt(v) + 1e-6)
    return network


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _split_gates(gates: np.ndarray) -> list[np.ndarray]:
    hidden_size = gates.shape[-1] // 4
    return [gates[..., i * hidden_size : (i + 1) * hidden_size] for i in range(4)]
