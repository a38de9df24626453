"""A GRU language model that predicts the next token with a class-factored softmax.

A token's probability is ``P(class) * P(token | class)`` (Goodman, 2001), so the cost per step is
roughly the square root of the vocabulary size. Classes are contiguous ranges of token ids, with
smaller classes for more frequent tokens.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from asknown.llm.arrays import lengths_to_offsets
from asknown.llm.recurrent import (
    Adam,
    GRULayer,
    Weights,
    embedding_gradient,
    random_matrix,
)

# End-of-text token. As an input it resets the hidden state, so it also starts the next text.
END = 0

# Backpropagation is truncated to this many steps; the hidden state carries over between windows.
WINDOW = 32

_TRAINING_BATCH_SIZE = 256
_MIN_UPDATES = 16
_SCORED_AT_ONCE = 1 << 14


@dataclass(frozen=True)
class WordNetwork:
    """The class boundaries and weights of a GRU language model.

    Class ``c`` covers the token ids from ``class_bounds[c]`` up to ``class_bounds[c + 1]``. The
    output weights have one row per token, followed by one row per class.
    """

    class_bounds: np.ndarray
    weights: Weights

    @classmethod
    def from_counts(cls, counts: np.ndarray, units: int, seed: int) -> WordNetwork:
        """Initialize a network to the unigram distribution of ``counts``, which must be positive."""
        mass = np.sqrt(counts)
        classes = (np.cumsum(mass) - mass) / mass.sum() * np.sqrt(len(counts) / 2) // 1
        starts = np.unique(classes, return_index=True)[1]
        totals = np.concatenate([counts, np.add.reduceat(counts, starts)])
        rng = np.random.default_rng(seed)
        weights = {
            "embedding": random_matrix(rng, len(counts), units),
            "from_input": random_matrix(rng, 3 * units, units),
            "from_state": random_matrix(rng, 3 * units, units),
            "output": np.zeros((len(totals), units), np.float32),
            "bias": np.log(totals, dtype=np.float32)[:, None],
        }
        return cls(np.append(starts, len(counts)), weights)

    def log_likelihoods(self, tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text. Every text must end in ``END``.

        Texts are batched as separate sequences, longest first. The hidden state carries over
        between windows, so each token is conditioned on all preceding tokens in its text.
        """
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[order]
        lengths = np.diff(offsets)[order]
        inputs = np.roll(tokens, 1)
        totals = np.zeros(len(order))
        state = np.zeros((self.weights["from_state"].shape[1], len(order)), np.float32)
        pos = 0
        while n_active := np.count_nonzero(lengths > pos):
            steps = np.arange(
                pos, min(pos + _SCORED_AT_ONCE // n_active + 1, lengths[0])
            )[:, None]
            indices = starts[:n_active] + steps
            is_valid = steps < lengths[:n_active]
            states = self._run(inputs.take(indices, mode="clip"), state[:, :n_active])
            scores = self._predict(
                states.transpose(0, 2, 1)[is_valid], tokens[indices[is_valid]]
            )
            totals[order[:n_active]] += np.bincount(is_valid.nonzero()[1], scores)
            state, pos = states[-1], pos + len(steps)
        return totals

    def train(self, tokens: np.ndarray, optimizer: Adam, learning_rate: float) -> None:
        """Run one epoch of truncated backpropagation. Every text must end in ``END``."""
        batch_size = np.clip(
            len(tokens) // (WINDOW * _MIN_UPDATES), 1, _TRAINING_BATCH_SIZE
        )
        shape = batch_size, -(-len(tokens) // batch_size)
        inputs = np.resize(np.roll(tokens, 1), shape).T
        targets = np.resize(tokens, shape).T
        state = None
        for start in range(0, len(inputs), WINDOW):
            window = slice(start, start + WINDOW)
            gradients, state = self.gradients(inputs[window], targets[window], state)
            optimizer.step(gradients, learning_rate)

    def gradients(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray | None = None
    ) -> tuple[Weights, np.ndarray]:
        """Return the loss gradients and the final hidden state.

        The loss is the cross-entropy summed over ``targets[step, batch]``.
        """
        tape = []
        states = self._run(inputs, state, tape)
        hidden = states.transpose(0, 2, 1).reshape(targets.size, -1)
        gradients = {
            name: np.zeros_like(self.weights[name]) for name in ("output", "bias")
        }
        d_hidden = np.empty_like(hidden)
        self._predict(hidden, targets.ravel(), gradients, d_hidden)

        d_states = np.ascontiguousarray(
            d_hidden.reshape(*targets.shape, -1).transpose(0, 2, 1)
        )
        d_inputs, d_layer = self._layer.backpropagate(tape, d_states)
        gradients["embedding"] = embedding_gradient(
            self.weights["embedding"], inputs, d_inputs
        )
        return gradients | d_layer._asdict(), states[-1]

    def as_vector(self) -> np.ndarray:
        return np.concatenate([matrix.ravel() for matrix in self.weights.values()])

    def with_vector(self, vector: np.ndarray) -> WordNetwork:
        """Return a network of the same shape with weights copied from the flat ``vector``."""
        bounds = lengths_to_offsets([matrix.size for matrix in self.weights.values()])
        parts = zip(
            self.weights.items(), np.split(vector.astype(np.float32), bounds[1:-1])
        )
        weights = {name: part.reshape(matrix.shape) for (name, matrix), part in parts}
        return WordNetwork(self.class_bounds, weights)

    @property
    def _layer(self) -> GRULayer:
        return GRULayer(self.weights["from_input"], self.weights["from_state"])

    def _run(
        self, inputs: np.ndarray, state: np.ndarray | None, tape: list | None = None
    ) -> np.ndarray:
        embeddings = self.weights["embedding"].take(inputs, axis=0)
        return self._layer.run(embeddings, inputs != END, state, tape)

    def _predict(
        self,
        states: np.ndarray,
        targets: np.ndarray,
        gradients: Weights | None = None,
        d_states: np.ndarray | None = None,
    ) -> np.ndarray:
        """Return each target's log probability, filling ``gradients`` and ``d_states`` if given."""
        bounds = self.class_bounds.tolist()
        class_ids = np.arange(len(bounds) - 1, dtype=np.uint16)
        classes = np.repeat(class_ids, np.diff(bounds))[targets]
        order = np.argsort(classes, kind="stable")
        states = states.take(order, axis=0)
        targets = targets[order]
        classes = classes[order]
        target_offsets = lengths_to_offsets(np.bincount(classes)).tolist()

        # Each factor is a softmax over a slice of output rows, applied to a slice of the targets.
        factors = [(slice(bounds[-1], None), slice(None), classes)]
        for low, high, start, end in zip(
            bounds, bounds[1:], target_offsets, target_offsets[1:]
        ):
            if end > start and high - low > 1:
                factors.append(
                    (slice(low, high), slice(start, end), targets[start:end] - low)
                )

        scores = np.zeros(len(targets))
        d_sorted = np.zeros_like(states)
        for output_rows, target_rows, labels in factors:
            weight = self.weights["output"][output_rows]
            label_idx = (labels, np.arange(len(labels)))
            logits = weight @ states[target_rows].T
            logits += self.weights["bias"][output_rows]
            logits -= logits.max(axis=0)
            scores[target_rows] += logits[label_idx]
            sum_exp = np.exp(logits, out=logits).sum(axis=0)
            scores[target_rows] -= np.log(sum_exp)
            if gradients is not None:
                d_logits = np.multiply(logits, 1 / sum_exp, out=logits)
                d_logits[label_idx] -= 1
                gradients["output"][output_rows] = d_logits @ states[target_rows]
                gradients["bias"][output_rows, 0] = d_logits.sum(axis=1)
                d_sorted[target_rows] += d_logits.T @ weight

        if d_states is not None:
            d_states[order] = d_sorted
        log_probs = np.empty_like(scores)
        log_probs[order] = scores
        return log_probs
