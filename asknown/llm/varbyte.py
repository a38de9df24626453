"""Stream VByte, a byte-aligned integer encoding (Lemire, Kurz and Rupp, 2018).

Each value takes one to four little-endian data bytes. Its length minus one is stored in two bits of
a control byte, least significant bits first. Control bytes are stored separately from the data, so
one vectorized table lookup locates every data byte without looping over values.
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.uint8([0, 2, 4, 6])

# For each control byte, a mask of which of the 16 bytes of its four 32-bit values are stored.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[..., None]
).reshape(256, 16)


def encode(values: np.ndarray) -> tuple[bytes, bytes]:
    """Encode uint32 values as control and data bytes, zero-padding the last group of four."""
    groups = np.zeros((-(-len(values) // 4), 4), "<u4")
    groups.ravel()[: len(values)] = values
    extra_bytes = sum((groups >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = sum(column << shift for column, shift in zip(extra_bytes.T, _SHIFTS))
    return (
        control.tobytes(),
        groups.view(np.uint8)[_STORED_BYTE_MASKS.take(control, axis=0)].tobytes(),
    )


def decode(control: bytes, data: bytes, count: int) -> np.ndarray:
    """Decode ``count`` values, raising ``ValueError`` if the arguments are inconsistent."""
    byte_masks = _STORED_BYTE_MASKS.take(np.frombuffer(control, np.uint8), axis=0)
    if len(byte_masks) != -(-count // 4) or np.count_nonzero(byte_masks) != len(data):
        raise ValueError("the control bytes do not describe this data")
    groups = np.zeros(byte_masks.shape, np.uint8)
    groups[byte_masks] = np.frombuffer(data, np.uint8)
    return groups.view("<u4").ravel()[:count]
