"""A bidirectional LSTM in NumPy that processes batches of variable-length sequences without padding."""

from collections.abc import Callable

import numpy as np

Weights = dict[str, np.ndarray]


def initial_weights(
    input_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize random weights for both directions. The gate order is input, forget, output, candidate."""
    bias = np.zeros((2, 1, 4 * hidden_size))
    bias[..., hidden_size : 2 * hidden_size] = 1
    return {
        "from_input": rng.normal(0, input_size**-0.5, (2, input_size, 4 * hidden_size)),
        "from_state": rng.normal(
            0, 0.5 * hidden_size**-0.5, (2, hidden_size, 4 * hidden_size)
        ),
        "gate_bias": bias,
    }


def run_bidirectional_lstm(
    weights: Weights, inputs: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, Callable[[np.ndarray], tuple[np.ndarray, Weights]]]:
    """Run the forward pass over `inputs`, which holds concatenated sequences of the given `lengths`.

    Returns the hidden states of both directions for each row, and a backward function that maps the gradient
    of those states to the gradients of the inputs and weights.
    """
    hidden_size = weights["from_state"].shape[1]
    pack_idx, steps = _pack_sequences(lengths)
    packed_inputs = inputs[pack_idx]
    gates = packed_inputs @ weights["from_input"] + weights["gate_bias"]
    i_gate, f_gate, o_gate, candidate = np.split(gates, 4, axis=2)
    states, cells = (
        np.zeros((2, len(inputs), hidden_size), gates.dtype) for _ in range(2)
    )
    for curr, prev in steps:
        if prev:
            gates[:, curr] += states[:, prev] @ weights["from_state"]
        gates[:, curr, : 3 * hidden_size] = sigmoid(gates[:, curr, : 3 * hidden_size])
        candidate[:, curr] = np.tanh(candidate[:, curr])
        cells[:, curr] = i_gate[:, curr] * candidate[:, curr] + (
            f_gate[:, curr] * cells[:, prev] if prev else 0
        )
        states[:, curr] = o_gate[:, curr] * np.tanh(cells[:, curr])
    directions = np.arange(2)[:, None]
    unpack_idx = pack_idx.argsort()

    def backward(d_output: np.ndarray) -> tuple[np.ndarray, Weights]:
        d_states = np.stack(np.split(d_output, 2, axis=1))[directions, pack_idx]
        d_cells, prev_cells, prev_states = (np.zeros_like(cells) for _ in range(3))
        for curr, prev in steps[1:]:
            prev_cells[:, curr], prev_states[:, curr] = cells[:, prev], states[:, prev]
        tanh_cells = np.tanh(cells)
        d_state_d_cell = o_gate * (1 - tanh_cells**2)
        local_grads = [
            candidate * i_gate * (1 - i_gate),
            prev_cells * f_gate * (1 - f_gate),
            tanh_cells * o_gate * (1 - o_gate),
        ]
        d_gates = np.concatenate([*local_grads, i_gate * (1 - candidate**2)], axis=2)
        for curr, prev in reversed(steps):
            d_cell = d_cells[:, curr] + d_states[:, curr] * d_state_d_cell[:, curr]
            d_gates[:, curr] *= np.concatenate(
                [d_cell, d_cell, d_states[:, curr], d_cell], axis=2
            )
            if prev:
                d_cells[:, prev] = d_cell * f_gate[:, curr]
                d_states[:, prev] += d_gates[:, curr] @ weights["from_state"].mT
        return (d_gates @ weights["from_input"].mT)[directions, unpack_idx].sum(
            axis=0
        ), {
            "from_input": packed_inputs.mT @ d_gates,
            "from_state": prev_states.mT @ d_gates,
            "gate_bias": d_gates.sum(axis=1, keepdims=True),
        }

    return np.hstack(states[directions, unpack_idx]), backward


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * values)


class Adam:
    """Adam optimiser (Kingma and Ba). Updates `weights` in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._moments = {
            name: np.zeros((2, *values.shape), values.dtype)
            for name, values in weights.items()
        }

    def step(self, gradients: Weights, learning_rate: float) -> None:
        """Apply one gradient update to the weights."""
        self._steps += 1
        step_size = (
            learning_rate * (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        )
        for name, gradient in gradients.items():
            first_moment, second_moment = self._moments[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            self._weights[name] -= (
                step_size * first_moment / (np.sqrt(second_moment) + 1e-4)
            )


def _pack_sequences(
    lengths: np.ndarray,
) -> tuple[np.ndarray, list[tuple[slice, slice | None]]]:
    """Pack sequences in time-major order, longest sequence first.

    Returns the row indices for each direction and, per time step, the slices of its rows and their predecessors.
    """
    seq_ids = np.repeat(np.arange(len(lengths)), lengths)
    seq_starts = (np.cumsum(lengths) - lengths)[seq_ids]
    time_idx = np.arange(len(seq_ids)) - seq_starts
    forward_idx = np.lexsort((-lengths[seq_ids], time_idx))
    reversed_idx = seq_starts + lengths[seq_ids] - 1 - time_idx
    steps, start, prev_start = [], 0, None
    for size in np.bincount(time_idx).tolist():
        steps.append(
            (
                slice(start, start + size),
                None if prev_start is None else slice(prev_start, prev_start + size),
            )
        )
        prev_start, start = start, start + size
    return np.stack([forward_idx, reversed_idx[forward_idx]]), steps
