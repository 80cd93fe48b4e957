"""A bidirectional LSTM in NumPy that outputs one logit per sequence element.

Sequences are packed into the rows of one matrix and delimited by offsets. They are processed as a
batch, sorted by descending length, so no padding is needed.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from townscope.llm.adam import sigmoid


def _iter_time_steps(offsets: np.ndarray, backward: bool) -> Iterator[np.ndarray]:
    """Yield, for each time step, the row indices of the sequences that are still active."""
    order = np.argsort(-np.diff(offsets), kind="stable")
    lengths = np.diff(offsets)[order]
    start_rows, stride = (
        (offsets[order + 1] - 1, -1) if backward else (offsets[order], 1)
    )
    for step, n_active in enumerate(
        np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    ):
        yield start_rows[:n_active] + stride * step


def _forward_pass(
    input_proj: np.ndarray, recurrent: np.ndarray, time_steps: Iterator[np.ndarray]
) -> tuple:
    """Return the hidden state at each row, and the per-step cache for `_backward_pass`."""
    hidden_size = len(recurrent)
    states = np.zeros((len(input_proj), hidden_size), input_proj.dtype)
    hidden = cell = np.zeros_like(states)
    cache = []
    for rows in time_steps:
        prev_hidden = hidden[: len(rows)]
        prev_cell = cell[: len(rows)]
        preactivation = input_proj[rows] + prev_hidden @ recurrent
        gates = sigmoid(preactivation[:, hidden_size:])
        candidate = np.tanh(preactivation[:, :hidden_size])
        cell = (
            gates[:, :hidden_size] * candidate
            + gates[:, hidden_size:-hidden_size] * prev_cell
        )
        tanh_cell = np.tanh(cell)
        hidden = states[rows] = gates[:, -hidden_size:] * tanh_cell
        cache.append((rows, prev_hidden, prev_cell, gates, candidate, tanh_cell))
    return states, cache


def _backward_pass(
    grad_states: np.ndarray, recurrent: np.ndarray, cache: list
) -> tuple:
    """Return the gradients with respect to the input projection and the recurrent weights."""
    hidden_size = len(recurrent)
    grad_input_proj = np.zeros((len(grad_states), 4 * hidden_size), grad_states.dtype)
    grad_recurrent = np.zeros_like(recurrent)
    grad_hidden_next = np.zeros_like(grad_states)
    grad_cell_next = np.zeros_like(grad_states)
    for rows, prev_hidden, prev_cell, gates, candidate, tanh_cell in reversed(cache):
        n_active = len(rows)
        grad_hidden = grad_states[rows] + grad_hidden_next[:n_active]
        grad_cell = (
            grad_hidden * gates[:, -hidden_size:] * (1 - tanh_cell**2)
            + grad_cell_next[:n_active]
        )
        grad_gates = np.hstack(
            [grad_cell * candidate, grad_cell * prev_cell, grad_hidden * tanh_cell]
        )
        grad_candidate = grad_cell * gates[:, :hidden_size] * (1 - candidate**2)
        grad_preactivation = grad_input_proj[rows] = np.hstack(
            [grad_candidate, grad_gates * gates * (1 - gates)]
        )
        grad_recurrent += prev_hidden.T @ grad_preactivation
        grad_hidden_next[:n_active] = grad_preactivation @ recurrent.T
        grad_cell_next[:n_active] = grad_cell * gates[:, hidden_size:-hidden_size]
    return grad_input_proj, grad_recurrent


@dataclass(frozen=True)
class BiLstm:
    """Stacked weights for both directions. Inputs should include a constant feature as the bias."""

    entry: np.ndarray
    recurrent: np.ndarray
    readout: np.ndarray

    @classmethod
    def random(
        cls, input_size: int, hidden_size: int, rng: np.random.Generator
    ) -> "BiLstm":
        """Return a randomly initialised network with `hidden_size` units in each direction."""
        shapes = (
            (2, input_size, 4 * hidden_size),
            (2, hidden_size, 4 * hidden_size),
            (2, hidden_size),
        )
        return cls(*(0.1 * rng.standard_normal(shape, np.float32) for shape in shapes))

    @property
    def parameters(self) -> tuple[np.ndarray, ...]:
        """The trainable weight arrays, which are updated in place."""
        return self.entry, self.recurrent, self.readout

    def _run(self, inputs: np.ndarray, offsets: np.ndarray, direction: int) -> tuple:
        time_steps = _iter_time_steps(offsets, backward=direction == 1)
        return _forward_pass(
            inputs @ self.entry[direction], self.recurrent[direction], time_steps
        )

    def logits(self, inputs: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the logit for each row, conditioned on its entire sequence."""
        return sum(
            self._run(inputs, offsets, direction)[0] @ self.readout[direction]
            for direction in (0, 1)
        )

    def gradients(
        self, inputs: np.ndarray, offsets: np.ndarray, targets: np.ndarray
    ) -> list:
        """Return the gradients of the summed cross-entropy loss. NaN targets are ignored."""
        outputs = [self._run(inputs, offsets, direction) for direction in (0, 1)]
        logits = sum(
            states @ readout for (states, _), readout in zip(outputs, self.readout)
        )
        grad_logits = np.nan_to_num(sigmoid(logits) - targets)
        direction_grads = []
        for (states, cache), recurrent, readout in zip(
            outputs, self.recurrent, self.readout
        ):
            grad_input_proj, grad_recurrent = _backward_pass(
                np.outer(grad_logits, readout), recurrent, cache
            )
            direction_grads.append(
                (inputs.T @ grad_input_proj, grad_recurrent, grad_logits @ states)
            )
        return [np.stack(param_grads) for param_grads in zip(*direction_grads)]
