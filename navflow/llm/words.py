"""Vectorized word hashing for batches of texts."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from navflow.llm.arrays import (
    BYTE_MASKS,
    GOLDEN_GAMMA,
    flatten,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    uint64_windows,
)


def flatten_terminated(
    texts: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten texts to bytes and offsets, ending each with a newline so no word spans two texts."""
    empty, newline = pa.scalar(b""), pa.scalar(b"\n")
    content = texts.cast(pa.binary()).fill_null(b"")
    return flatten(pc.binary_join_element_wise(content, empty, newline))


def hash_words(
    data: np.ndarray, offsets: np.ndarray, key: np.uint64 = GOLDEN_GAMMA
) -> tuple[np.ndarray, np.ndarray]:
    """Return a 64-bit hash of each word, and per-text offsets into the hashes.

    Words are split on ASCII whitespace, and A-Z are lowercased. Every text must end with
    whitespace. ``offsets`` may cover only a slice of ``data``. Crafting hash collisions requires
    knowing ``key``, which must be odd.
    """
    data = data[offsets[0] : offsets[-1]]
    in_word = np.zeros(len(data) + 1, bool)
    np.logical_and(
        data != ord(" "), data - ord("\t") > ord("\r") - ord("\t"), out=in_word[1:]
    )
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts = boundaries[::2].copy()
    lengths = boundaries[1::2] - boundaries[::2]

    is_upper = (data - ord("A") < 26).view(np.uint8)
    windows = uint64_windows(data + is_upper * np.uint8(ord("a") - ord("A")))
    hashes = _hash_eight_bytes(windows[starts], lengths, lengths, key)
    long_words = np.flatnonzero(lengths > 8)
    n_tail_chunks = (lengths[long_words] - 1) >> 3
    word_indices = np.repeat(long_words, n_tail_chunks)
    chunk_offsets = 8 * concat_ranges(1, n_tail_chunks)
    tail_hashes = _hash_eight_bytes(
        windows[starts[word_indices] + chunk_offsets],
        lengths[word_indices] - chunk_offsets,
        chunk_offsets,
        key,
    )
    hashes[long_words] += np.add.reduceat(
        tail_hashes, lengths_to_offsets(n_tail_chunks)[:-1]
    )
    return hashes, np.searchsorted(starts, offsets - offsets[0])


def _hash_eight_bytes(
    chunks: np.ndarray, n_bytes: np.ndarray, seeds: np.ndarray, key: np.uint64
) -> np.ndarray:
    return mix64(
        (chunks & BYTE_MASKS.take(n_bytes, mode="clip")) + seeds.view(np.uint64) * key
    )
