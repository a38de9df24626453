"""Split a batch of texts into words without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from asknown.llm.arrays import (
    GOLDEN,
    binary_array,
    byte_view,
    hash_rows,
    mix,
    lengths_to_offsets,
)

# Separator sets: ASCII whitespace, and all non-alphanumeric ASCII characters.
WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

LOWER_CASE = bytes(range(256)).lower()


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored in flat arrays.

    Word ``i`` is ``data[bounds[i]:bounds[i + 1]]`` and starts at byte ``starts[i]`` of the
    concatenated input. Text ``j`` has the words from ``offsets[j]`` up to ``offsets[j + 1]``.
    """

    data: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    offsets: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def strings(self) -> pa.Array:
        return binary_array(self.data, self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        return hash_rows(self.data, self.bounds)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of every ``width``-word n-gram within a single text."""
        n_windows = max(len(self.starts) - width + 1, 0)
        hashes = np.zeros(n_windows, np.uint64)
        for shift in range(width):
            hashes *= GOLDEN
            hashes += self.hashes[shift : shift + n_windows]
        text_ends = np.repeat(self.offsets[1:], self.counts)[:n_windows]
        window_starts = np.flatnonzero(np.arange(width, width + n_windows) <= text_ends)
        return window_starts, mix(hashes[window_starts])


def is_one_of(data: bytes, characters: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in ``data`` that are in ``characters``."""
    return np.frombuffer(
        data.translate(bytes(code in characters for code in range(256))), bool
    )


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = True
) -> Words:
    """Split texts on ASCII ``separators``, optionally lowercasing A-Z. Nulls yield no words."""
    data, offsets = byte_view(texts)
    text_bytes = data.tobytes()
    in_word = ~is_one_of(text_bytes, separators)
    boundary = np.ones(len(data) + 1, bool)
    np.not_equal(in_word[1:], in_word[:-1], out=boundary[1:-1])
    boundary[offsets] = True
    starts = np.flatnonzero(boundary[:-1] & in_word)
    ends = np.flatnonzero(boundary[1:] & in_word)
    word_bytes = text_bytes.translate(LOWER_CASE if lower else None, separators)
    return Words(
        data=np.frombuffer(word_bytes, np.uint8),
        bounds=lengths_to_offsets(ends + 1 - starts),
        starts=starts,
        offsets=np.searchsorted(starts, offsets),
    )
