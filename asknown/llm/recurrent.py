"""A GRU layer with backpropagation through time, plus training utilities.

Sequences are processed in batches. Hidden states have one column per sequence, so each gate is a
contiguous block and each time step takes only a few vectorized operations.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

Weights = dict[str, np.ndarray]


class GRULayer(NamedTuple):
    """GRU weights (Cho et al., 2014), stacked in the order update gate, reset gate, candidate.

    There are no bias terms, because the inputs are learned embeddings that can absorb a constant.
    """

    from_input: np.ndarray
    from_state: np.ndarray

    def run(
        self,
        inputs: np.ndarray,
        carry_mask: np.ndarray,
        state: np.ndarray | None = None,
        tape: list | None = None,
    ) -> np.ndarray:
        """Compute the hidden states ``[step, unit, batch]`` for ``inputs[step, batch, feature]``.

        A sequence's state is reset wherever ``carry_mask[step, batch]`` is false. If ``tape`` is
        given, the activations needed by ``backpropagate`` are appended to it.
        """
        (n_steps, batch_size), units = carry_mask.shape, self.from_state.shape[1]
        states = np.empty((n_steps, units, batch_size), inputs.dtype)
        state = np.zeros((units, batch_size), inputs.dtype) if state is None else state
        for features, mask, next_state in zip(
            inputs, carry_mask.astype(inputs.dtype), states
        ):
            prev_state = state * mask
            input_proj = self.from_input @ features.T
            state_proj = self.from_state @ prev_state
            gates = input_proj[: 2 * units]
            candidate = input_proj[2 * units :]
            gates += state_proj[: 2 * units]
            # Compute sigmoid(2x) as (tanh(x) + 1) / 2 to avoid overflow.
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate += gates[units:] * state_proj[2 * units :]
            np.tanh(candidate, out=candidate)
            state = np.subtract(prev_state, candidate, out=next_state)
            state *= gates[:units]
            state += candidate
            if tape is not None:
                tape.append(
                    (
                        features,
                        mask,
                        prev_state,
                        gates,
                        candidate,
                        state_proj[2 * units :],
                    )
                )
        return states

    def backpropagate(
        self, tape: list, d_states: np.ndarray
    ) -> tuple[np.ndarray, GRULayer]:
        """Compute the input and weight gradients from the hidden state gradients."""
        n_steps, units, batch_size = d_states.shape
        d_from_input, d_from_state = map(np.zeros_like, self)
        d_inputs = np.empty(
            (n_steps, batch_size, self.from_input.shape[1]), d_states.dtype
        )
        d_preactivations = np.empty((3 * units, batch_size), d_states.dtype)
        d_update, d_reset, d_candidate = np.split(d_preactivations, 3)
        d_state = np.zeros((units, batch_size), d_states.dtype)
        for step in reversed(range(n_steps)):
            features, mask, prev_state, gates, candidate, state_proj = tape[step]
            d_state += d_states[step]
            d_prev_state = d_state * gates[:units]
            np.multiply(
                d_state - d_prev_state, 1 - candidate * candidate, out=d_candidate
            )
            np.multiply(d_state, prev_state - candidate, out=d_update)
            np.multiply(d_candidate, state_proj, out=d_reset)
            d_preactivations[: 2 * units] *= 2 * gates * (1 - gates)
            d_from_input += d_preactivations @ features
            np.matmul(d_preactivations.T, self.from_input, out=d_inputs[step])
            d_candidate *= gates[units:]
            d_from_state += d_preactivations @ prev_state.T
            d_state = (d_prev_state + self.from_state.T @ d_preactivations) * mask
        return d_inputs, GRULayer(d_from_input, d_from_state)


def random_matrix(rng: np.random.Generator, n_rows: int, n_columns: int) -> np.ndarray:
    """Create a weight matrix with LeCun normal initialization, which preserves input variance."""
    return rng.normal(0, n_columns**-0.5, (n_rows, n_columns)).astype(np.float32)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert ``logits[..., class, batch]`` to probabilities in place."""
    logits -= logits.max(axis=-2, keepdims=True)
    np.exp(logits, out=logits)
    logits *= 1 / logits.sum(axis=-2, keepdims=True)
    return logits


def embedding_gradient(
    table: np.ndarray, ids: np.ndarray, d_rows: np.ndarray
) -> np.ndarray:
    """Compute the gradient of the embedding ``table`` from the gradient of ``table[ids]``."""
    ids = ids.ravel().astype(np.intp)
    columns = [
        np.bincount(ids, column, len(table))
        for column in d_rows.reshape(len(ids), -1).T
    ]
    return np.stack(columns, axis=1, dtype=table.dtype)


class Adam:
    """Adam optimizer (Kingma and Ba, 2015). Updates the weights in place."""

    def __init__(self, weights: Weights):
        self._weights, self._steps = weights, 0
        self._means = {name: np.zeros_like(value) for name, value in weights.items()}
        self._squares = {name: np.zeros_like(value) for name, value in weights.items()}

    def step(self, gradients: Weights, learning_rate: float) -> None:
        self._steps += 1
        learning_rate *= (1 - 0.99**self._steps) ** 0.5 / (1 - 0.9**self._steps)
        for name, gradient in gradients.items():
            first_moment = self._means[name]
            second_moment = self._squares[name]
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            self._weights[name] -= (
                learning_rate * first_moment / (np.sqrt(second_moment) + 1e-6)
            )
