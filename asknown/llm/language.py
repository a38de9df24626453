"""Language identification with a bidirectional GRU over UTF-8 bytes.

Each text is split into windows, which the network processes in both directions. It predicts
language probabilities per byte, and these are mean-pooled per document. Windows from many texts are
batched together, so the cost per byte does not depend on text length.

A closed-set classifier would assign every text to one of its training languages. The network
therefore has an extra label for unseen scripts, learned from random words injected into the
training text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from asknown.llm.arrays import (
    byte_view,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from asknown.llm.batches import Columns, map_slices
from asknown.llm.corpus import sample_excerpts, select_texts
from asknown.llm.recurrent import (
    Adam,
    GRULayer,
    Weights,
    embedding_gradient,
    random_matrix,
    softmax,
)
from asknown.llm.words import LOWER_CASE

UNDETERMINED = "und"
WINDOW_BYTES = 64

_INFERENCE_BATCH_SIZE = 1024
_TRAINING_BATCH_SIZE = 128
_LEARNING_RATE = 0.03
_DIRECTIONS = {"forward": 1, "backward": -1}

# A script counts as unseen if its UTF-8 lead byte is at most this fraction of the training text.
_RARE_SCRIPT_THRESHOLD = 1e-4
_AUGMENTED_WINDOWS_PER_BATCH = _TRAINING_BATCH_SIZE // 4

# Lowercase A-Z because all-caps text is too rare to learn separately.
_LOWERCASE_CODES = np.frombuffer(LOWER_CASE, np.uint8)


@dataclass(frozen=True)
class LanguageNetwork:
    """A trained classifier. Its size depends on the hidden units and languages, not the corpus."""

    languages: tuple[str, ...]
    weights: Weights

    @property
    def labels(self) -> np.ndarray:
        """Class labels: the languages, followed by ``und`` for unseen scripts."""
        return np.array([*self.languages, UNDETERMINED], object)

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return ``[text, label]`` probabilities averaged over bytes, or 0 for an empty text."""
        data, offsets = byte_view(texts)
        totals = np.zeros((len(texts), len(self.labels)))
        for rows, mask, byte_probs in self._read(data, offsets):
            np.add.at(totals, rows, (byte_probs * mask[:, None]).sum(axis=0).T)
        return np.minimum(totals / np.maximum(np.diff(offsets), 1)[:, None], 1)

    def byte_labels(self, texts: pa.Array) -> np.ndarray:
        """Return the predicted label index for each byte of the concatenated texts."""
        batches = self._read(*byte_view(texts))
        labels = [
            byte_probs.argmax(axis=1).T[mask.T] for _, mask, byte_probs in batches
        ]
        return np.concatenate([np.zeros(0, np.intp), *labels])

    def gradients(
        self, codes: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> Weights:
        """Compute gradients of the mean cross-entropy over non-padding bytes.

        ``labels`` has shape ``[window]`` or ``[byte, window]``.
        """
        tapes = {direction: [] for direction in _DIRECTIONS}
        states = self._states(codes, mask, tapes)
        d_logits = self._classify(states)
        d_logits -= labels[..., None, :] == np.arange(len(self.labels))[:, None]
        d_logits *= mask[:, None] / mask.sum()
        gradients = {
            "output": np.tensordot(d_logits, states, ([0, 2], [0, 2])),
            "bias": d_logits.sum(axis=(0, 2))[:, None],
        }
        d_inputs = 0
        d_states_by_direction = np.split(self.weights["output"].T @ d_logits, 2, axis=1)
        for (name, step), d_states in zip(_DIRECTIONS.items(), d_states_by_direction):
            d_sequence, d_weights = self._layer(name).backpropagate(
                tapes[name], d_states[::step]
            )
            gradients[f"{name}_input"], gradients[f"{name}_state"] = d_weights
            d_inputs += d_sequence[::step]
        gradients["embedding"] = embedding_gradient(
            self.weights["embedding"], codes, d_inputs
        )
        return gradients

    def window_probabilities(self, codes: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return ``[byte, label, window]`` probabilities for ``codes[byte, window]``."""
        return self._classify(self._states(codes, mask, {}))

    def _read(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield text indices, a validity mask and probabilities per batch of windows, in order."""
        n_windows = -(-np.diff(offsets) // WINDOW_BYTES)
        rows = offsets_to_row_indices(lengths_to_offsets(n_windows))
        starts = offsets[rows] + WINDOW_BYTES * concat_ranges(0, n_windows)
        for batch_start in range(0, len(rows), _INFERENCE_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _INFERENCE_BATCH_SIZE)
            codes, mask = _build_windows(data, starts[batch], offsets[rows[batch] + 1])
            yield rows[batch], mask, self.window_probabilities(codes, mask)

    def _layer(self, direction: str) -> GRULayer:
        return GRULayer(
            self.weights[f"{direction}_input"], self.weights[f"{direction}_state"]
        )

    def _states(
        self, codes: np.ndarray, mask: np.ndarray, tapes: dict[str, list]
    ) -> np.ndarray:
        inputs = self.weights["embedding"].take(codes, axis=0)
        states = []
        for name, step in _DIRECTIONS.items():
            prev_is_valid = np.roll(mask[::step], 1, axis=0)
            hidden = self._layer(name).run(
                inputs[::step], prev_is_valid, tape=tapes.get(name)
            )
            states.append(hidden[::step])
        return np.concatenate(states, axis=1)

    def _classify(self, states: np.ndarray) -> np.ndarray:
        return softmax(self.weights["output"] @ states + self.weights["bias"])


def train_language_network(
    docs: DataFrame,
    *,
    sample_rows: int = 8000,
    excerpt_chars: int = 1000,
    units: int = 8,
    steps: int = 250,
    seed: int = 0,
) -> LanguageNetwork:
    """Train a network to predict ``lang`` from ``text`` using backpropagation through time.

    Training uses at most ``sample_rows`` excerpts of ``excerpt_chars`` characters, with all
    languages weighted equally. Rows with no language or no letters are ignored; if no rows remain,
    the network has no languages. Increase ``units`` and ``steps`` when there are many languages.
    """
    sample = sample_excerpts(docs, sample_rows, excerpt_chars, col("lang"))
    excerpts = sample.where(has_letter()).toArrow().sort_by([("label", "ascending")])
    row_labels = np.array(excerpts["label"].to_pylist(), object)
    languages, first_rows, n_rows = np.unique(
        row_labels, return_index=True, return_counts=True
    )

    rng = np.random.default_rng(seed)
    network = LanguageNetwork(
        tuple(languages), _init_weights(rng, len(languages) + 1, units)
    )
    if not network.languages:
        return network
    data, offsets = byte_view(excerpts["text"].combine_chunks())
    foreign_bytes = _generate_foreign_words(rng, data)
    optimizer = Adam(network.weights)
    for step in range(steps):
        labels = rng.integers(len(languages), size=_TRAINING_BATCH_SIZE)
        rows = first_rows[labels] + rng.integers(n_rows[labels])
        # Include windows that start at the beginning of a text and windows truncated by its end.
        starts = rng.integers(offsets[rows] - WINDOW_BYTES // 2, offsets[rows + 1])
        codes, mask = _build_windows(
            data, np.maximum(starts, offsets[rows]), offsets[rows + 1]
        )
        targets = np.where(
            _inject_foreign_spans(rng, codes, foreign_bytes), len(languages), labels
        )
        gradients = network.gradients(codes, mask, targets)
        optimizer.step(gradients, _LEARNING_RATE * (1 - step / steps))
    return network


def identify_languages(docs: DataFrame, network: LanguageNetwork) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and ``foreign_share`` for every row.

    ``lang_pred`` is the most likely training language, and ``score`` is its probability normalized
    over those languages. ``foreign_share`` is the fraction of the text in unseen scripts.

    Texts are not truncated. The result is ``und`` with both values 0 if the text is null or has no
    letters, or if the network has no languages. Ties go to the language that sorts first. Duplicate
    rows and null ids are processed like any other row. No shuffle is required.
    """
    if not network.languages:
        defaults = (
            f"'{UNDETERMINED}' AS lang_pred",
            "0D AS score",
            "0D AS foreign_share",
        )
        return select_texts(docs).selectExpr("doc_id", *defaults)

    def predict_batch(batch: pa.RecordBatch) -> Columns:
        probs = network.probabilities(batch["text"])
        lang_probs = probs[:, :-1]
        foreign_share = probs[:, -1]
        lang_pred = np.where(
            probs.any(axis=1), network.labels[lang_probs.argmax(axis=1)], UNDETERMINED
        )
        score = lang_probs.max(axis=1) / np.maximum(
            lang_probs.sum(axis=1), np.finfo(float).tiny
        )
        return batch["doc_id"], lang_pred, score, foreign_share

    schema = "doc_id long, lang_pred string, score double, foreign_share double"
    return map_slices(_blank_texts_without_letters(docs), predict_batch, schema)


def find_language_spans(docs: DataFrame, network: LanguageNetwork) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``start`` and ``end`` for each run of bytes with the same label.

    Spans cover the text's UTF-8 bytes without gaps or overlaps, and those in an unseen script are
    labeled ``und``. Texts that ``identify_languages`` labels ``und`` produce no spans.
    """

    def predict_spans(batch: pa.RecordBatch) -> Columns:
        labels, (_, offsets) = network.byte_labels(batch["text"]), byte_view(
            batch["text"]
        )
        bounds = np.union1d(np.flatnonzero(np.diff(labels)) + 1, offsets)
        rows = np.searchsorted(offsets, bounds[:-1], "right") - 1
        languages = network.labels[labels[bounds[:-1]]]
        start = bounds[:-1] - offsets[rows]
        end = bounds[1:] - offsets[rows]
        return batch["doc_id"].take(rows), languages, start, end

    texts = _blank_texts_without_letters(docs).where(lit(bool(network.languages)))
    return map_slices(
        texts, predict_spans, "doc_id long, lang string, start long, end long"
    )


def has_letter() -> Column:
    """Return a predicate that checks whether ``text`` contains a letter in any script."""
    return col("text").rlike(r"\p{L}")


def _blank_texts_without_letters(docs: DataFrame) -> DataFrame:
    """Replace texts that contain no letters with the empty string."""
    return select_texts(docs).withColumn(
        "text", when(has_letter(), col("text")).otherwise("")
    )


def _build_windows(
    data: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return ``codes[byte, window]`` from ``starts`` and a mask of positions before ``ends``."""
    positions = starts + np.arange(WINDOW_BYTES)[:, None]
    return _LOWERCASE_CODES.take(data.take(positions, mode="clip")), positions < ends


def _generate_foreign_words(
    rng: np.random.Generator, train_bytes: np.ndarray
) -> np.ndarray:
    """Generate random UTF-8 words in scripts beyond Latin-1 that are rare in ``train_bytes``.

    Code points are sampled on a log scale because the small alphabets have low code points.
    """
    is_rare = np.bincount(train_bytes, minlength=256) <= _RARE_SCRIPT_THRESHOLD * len(
        train_bytes
    )
    words = ["\N{REPLACEMENT CHARACTER}"]
    for base_code_point in rng.permutation(
        np.geomspace(0x100, 0xD7C0, 4096).astype(int)
    ):
        word = "".join(
            map(chr, base_code_point + rng.integers(64, size=rng.integers(1, 9)))
        )
        if word.isalpha() and all(is_rare[letter.encode()[0]] for letter in word):
            words.append(word)
    return np.frombuffer(" ".join(words).encode(), np.uint8)


def _inject_foreign_spans(
    rng: np.random.Generator, codes: np.ndarray, foreign_bytes: np.ndarray
) -> np.ndarray:
    """Overwrite random spans of ``codes`` in place with ``foreign_bytes`` and return their mask."""
    positions, windows = np.indices(codes.shape, sparse=True)
    start, end = np.sort(
        rng.integers(-WINDOW_BYTES, 2 * WINDOW_BYTES, (2, windows.size)), axis=0
    )
    span_mask = (
        (start <= positions)
        & (positions < end)
        & (windows < _AUGMENTED_WINDOWS_PER_BATCH)
    )
    source_indices = rng.integers(len(foreign_bytes), size=windows.size) + positions
    codes[span_mask] = foreign_bytes.take(source_indices[span_mask], mode="wrap")
    return span_mask


def _init_weights(rng: np.random.Generator, n_labels: int, units: int) -> Weights:
    weights = {
        "embedding": random_matrix(rng, 256, units),
        "output": random_matrix(rng, n_labels, 2 * units),
        "bias": np.zeros((n_labels, 1), np.float32),
    }
    for direction in _DIRECTIONS:
        weights[f"{direction}_input"] = random_matrix(rng, 3 * units, units)
        weights[f"{direction}_state"] = random_matrix(rng, 3 * units, units)
    return weights
