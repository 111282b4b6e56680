"""NumPy and Arrow helpers for code that runs on executors.

Columns of short, variable-length sequences use a flat layout: one array of all values, and an
``offsets`` array with each sequence's start index followed by the total length.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.typing import DTypeLike

# Odd multipliers with good bit mixing: the golden ratio and the two SplitMix64 finaliser constants.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)

# Bitmasks that select the first 0 to 8 bytes of a little-endian word.
BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit values."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each value belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def changes(*keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def run_offsets(*keys: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal keys."""
    return np.append(np.flatnonzero(changes(*keys)), len(keys[0]))


def chunk_slices(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Group sequences into chunks of about ``chunk_size`` values, never splitting a sequence."""
    boundaries = run_offsets((offsets[:-1] - offsets[0]) // chunk_size).tolist()
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def text_chunk_slices(
    texts: pa.Array | pa.ChunkedArray, n_bytes: int
) -> Iterator[slice]:
    """Split a text column into chunks of about ``n_bytes`` to bound memory usage."""
    return chunk_slices(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1), n_bytes
    )


def flatten(
    column: pa.Array | pa.ChunkedArray, dtype: DTypeLike = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """Return the values and offsets of a string or binary column, treating nulls as empty."""
    binary = column.cast(pa.large_binary()).fill_null(b"")
    if isinstance(binary, pa.ChunkedArray):
        binary = binary.combine_chunks()
    if not len(binary):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data = binary.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(binary) + 1, 8 * binary.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary column from the raw bytes of each sequence. Inverse of :func:`flatten`."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32())
    data = pa.py_buffer(np.ascontiguousarray(values).view(np.uint8))
    buffers = [None, byte_offsets.buffers()[1], data]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an array column with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def uint64_windows(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return the sliding 8-byte window at each position as a uint64, zero-padded at the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data) + 1, f"{byte_order}u8", padded, strides=(1,))
