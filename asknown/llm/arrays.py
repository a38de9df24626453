"""Utilities for ragged arrays, stored as a flat array of values plus row offsets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN, _MIX_1, _MIX_2 = np.uint64(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB]
)

_LOW_BYTE_MASKS = np.uint64([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def byte_view(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array, treating nulls as empty."""
    binary = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[binary.offset :][: len(binary) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of ``byte_view``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def list_view(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a numeric list array, treating null lists as empty."""
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().fill_null(0).to_numpy()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets. Inverse of ``list_view``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixer with full avalanche, to uint64 values."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_1
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_2
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_rows(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute a uint64 hash of each row, reading it in 8-byte chunks."""
    lengths = np.diff(offsets)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_windows = np.ndarray(len(data) + 1, "<u8", padded, strides=1)

    def hash_chunks(starts: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        chunks = (
            uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return mix(mix(chunks) + remaining_bytes.view(np.uint64) * GOLDEN)

    hashes = hash_chunks(offsets[:-1], lengths)
    long_rows = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_rows] - 1) // 8
    rows = np.repeat(long_rows, n_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_hashes = hash_chunks(
        offsets[rows] + chunk_offsets, lengths[rows] - chunk_offsets
    )
    hashes[long_rows] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
    )
    return hashes
