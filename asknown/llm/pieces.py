"""Token ids for pieces, the pre-tokens (such as words) that a tokenizer first splits a text into.

Ids are packed as little-endian uint32 values, so pieces can be joined by concatenating their bytes.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable, Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from asknown.llm.arrays import binary_array, byte_view, hash_rows

ID_TYPE = np.dtype("<u4")


class PieceCache:
    """Fixed-size, direct-mapped cache from pieces to token ids. It is cleared when full.

    Pieces and their ids are appended to one buffer. Each hash slot points to the latest piece
    stored in it, and lookups compare the whole piece to detect collisions. Pickling preserves the
    capacity but drops the entries.
    """

    def __init__(self, max_pieces: int = 1 << 21, max_bytes: int = 64 << 20):
        self._slots = np.zeros(3 * max_pieces, np.int32)
        self._data = np.empty(max_bytes, np.uint8)
        # Row 2n holds a piece and row 2n + 1 its ids. Unused slots point to an empty sentinel pair.
        self._offsets = np.zeros(2 * max_pieces + 3, np.int64)
        self._n_rows = 2

    def __reduce__(self):
        return PieceCache, (len(self._slots) // 3, len(self._data))

    def encode(
        self, pieces: pa.Array, encode_piece: Callable[[bytes], Iterable[int]]
    ) -> pa.Array:
        """Return packed ids for distinct pieces, calling ``encode_piece`` only on cache misses."""
        slots = (hash_rows(*byte_view(pieces)) % len(self._slots)).view(np.int64)
        entries = binary_array(self._data, self._offsets[: self._n_rows + 1])
        rows = self._slots[slots]
        is_miss = pc.not_equal(entries.take(rows), pieces)
        misses = pieces.filter(is_miss)
        ids = array("I")
        offsets = [0]
        for piece in misses.to_pylist():
            ids.extend(encode_piece(piece))
            offsets.append(len(ids))
        new_ids = pack_ids(np.asarray(ids), np.array(offsets))
        result = pc.replace_with_mask(entries.take(rows + 1), is_miss, new_ids)
        self._remember(misses, new_ids, slots[np.asarray(is_miss)])
        return result

    def _remember(self, pieces: pa.Array, ids: pa.Array, slots: np.ndarray) -> None:
        pair_order = np.arange(2 * len(pieces)).reshape(2, -1).T.ravel()
        data, offsets = byte_view(
            pa.concat_arrays([pieces.cast(ids.type), ids]).take(pair_order)
        )

        def has_capacity() -> bool:
            rows_fit = self._n_rows + len(offsets) <= len(self._offsets)
            return rows_fit and self._offsets[self._n_rows] + len(data) <= len(
                self._data
            )

        if not has_capacity():
            self._slots[:], self._n_rows = 0, 2
        if has_capacity():
            row = self._n_rows
            start = self._offsets[self._n_rows]
            self._data[start : start + len(data)] = data
            self._offsets[row : row + len(offsets)] = start + offsets
            self._slots[slots] = row + 2 * np.arange(len(pieces))
            self._n_rows += 2 * len(pieces)


def join_pieces(pieces: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate the pieces from ``offsets[i]`` up to ``offsets[i + 1]``, for each ``i``."""
    data, byte_offsets = byte_view(pieces)
    return binary_array(data, byte_offsets[offsets])


def unpack_ids(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a binary array into a flat array of token ids and its row offsets."""
    data, offsets = byte_view(packed)
    if (offsets % ID_TYPE.itemsize).any():
        raise ValueError("packed ids must be a whole number of 32-bit integers")
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def pack_ids(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack flat token ids into one binary value per row. The inverse of ``unpack_ids``."""
    data = np.ascontiguousarray(ids, ID_TYPE).view(np.uint8)
    return binary_array(data, offsets * ID_TYPE.itemsize)
