"""Stream VByte codec (Lemire, Kurz and Rupp, 2018): 32-bit integers in one to four bytes each.

Byte lengths are stored separately from the data. Each control byte packs four 2-bit length codes,
starting at the least significant bits, so decoding uses table lookups and is branch-free.
"""

import numpy as np

_SHIFTS = np.arange(0, 8, 2, dtype=np.uint8)

# Lookup tables by control byte: the byte lengths, start offsets and bit masks of its four values.
_LENGTHS = (np.arange(256)[:, None] >> _SHIFTS & 3) + 1
_STARTS = _LENGTHS.cumsum(axis=1) - _LENGTHS
_MASKS = ((1 << 8 * _LENGTHS) - 1).astype(np.uint32)
_GROUP_LENGTHS = _LENGTHS.sum(axis=1)

# For each control byte, a mask selecting which of its four values' 16 bytes are stored.
_STORED_BYTES = (np.arange(4) < _LENGTHS[:, :, None]).reshape(256, 16)


def n_control_bytes(n_values: int) -> int:
    """Return the number of control bytes needed to encode ``n_values`` integers."""
    return (n_values + 3) // 4


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode unsigned integers as control bytes and little-endian data bytes."""
    padded = np.zeros(4 * n_control_bytes(len(values)), "<u4")
    padded[: len(values)] = values
    codes = sum((padded >= 1 << bits).view(np.uint8) for bits in (8, 16, 24))
    control = codes[::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    data = padded.view(np.uint8).compress(_STORED_BYTES.take(control, axis=0).ravel())
    return control, data[: len(data) - (len(padded) - len(values))]


def decode(control: np.ndarray, data: np.ndarray, n_values: int) -> np.ndarray:
    """Decode the output of :func:`encode` back into the original integers.

    Raises:
        ValueError: If the control bytes are inconsistent with the data length or ``n_values``.
    """
    lengths = _GROUP_LENGTHS.take(control)
    n_padding = 4 * len(control) - n_values
    if not 0 <= n_padding < 4 or lengths.sum() != len(data) + n_padding:
        raise ValueError("the control bytes do not fit the data bytes")
    starts = _STARTS.take(control, axis=0)
    starts += (lengths.cumsum() - lengths)[:, None]
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint32_windows = np.ndarray(len(data) + 4, "<u4", padded, strides=(1,))
    return (uint32_windows.take(starts) & _MASKS.take(control, axis=0)).ravel()[
        :n_values
    ]
