"""Variable-byte integer encoding with separate control and data streams.

Each value takes one to four little-endian data bytes. Each control byte stores the lengths of four
values in two bits each, least significant bits first (Lemire, Kurz and Rupp, "Stream VByte", 2018).
"""

from __future__ import annotations

import numpy as np

_SHIFTS = np.arange(0, 8, 2)
# Lookup table from a control byte to a mask of which of its group's 16 bytes are stored.
_STORED_BYTE_MASKS = (
    np.arange(4) <= (np.arange(256)[:, None] >> _SHIFTS & 3)[:, :, None]
).reshape(256, 16)


def encode(values: np.ndarray) -> bytes:
    """Encode unsigned 32-bit integers as control bytes followed by data bytes.

    The last group of four values is zero-padded.
    """
    groups = np.zeros((-(-len(values) // 4), 4), "<u4")
    groups.ravel()[: len(values)] = values
    codes = (groups > 0xFF).view(np.uint8) + (groups > 0xFFFF) + (groups > 0xFFFFFF)
    control = codes[:, 0] | codes[:, 1] << 2 | codes[:, 2] << 4 | codes[:, 3] << 6
    byte_idx = np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))
    return control.tobytes() + groups.view(np.uint8).take(byte_idx).tobytes()


def decode(encoded: bytes | memoryview, count: int) -> np.ndarray:
    """Decode ``count`` values from a buffer produced by :func:`encode`."""
    control, data = np.split(np.frombuffer(encoded, np.uint8), [-(-count // 4)])
    byte_idx = np.flatnonzero(_STORED_BYTE_MASKS.take(control, axis=0))
    if len(byte_idx) != len(data) or 4 * len(control) < count:
        raise ValueError("the control bytes do not fit the data")
    groups = np.zeros(16 * len(control), np.uint8)
    groups[byte_idx] = data
    return groups.view("<u4")[:count]
