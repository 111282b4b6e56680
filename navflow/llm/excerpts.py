"""Split a block of texts into excerpts so that identical windows get the same key.

A window is any ``window`` consecutive bytes of one text. Its minimizer (or anchor) is the smallest
hash of its fixed-length substrings, so it depends only on the window's bytes. Adjacent windows
usually share a minimizer, and each such run becomes one excerpt. This keeps the excerpts to a few
times the size of the text, whereas emitting every window would take ``window`` times its size.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from navflow.llm.arrays import (
    GOLDEN_GAMMA,
    as_binary,
    changes,
    flatten,
    mix64,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    uint64_windows,
)
from navflow.llm.blocks import KeyCounts
from navflow.llm.columns import MAX_ID

_WINDOWS_PER_STEP = 1 << 15
_BYTES_PER_BATCH = 1 << 23


@dataclass(frozen=True)
class Excerpts:
    """A dictionary-encoded batch of excerpts from one block.

    Attributes:
        starts: Start offset of each occurrence in the block.
        ids: Document ID of each occurrence.
        codes: Index of each occurrence into the distinct excerpts.
        contents: Bytes of each distinct excerpt.
        keys: Key of each distinct excerpt.
        first_ids: Smallest document ID for each distinct excerpt.
    """

    starts: np.ndarray
    ids: np.ndarray
    codes: np.ndarray
    contents: pa.Array
    keys: np.ndarray
    first_ids: np.ndarray


@dataclass(frozen=True)
class TextBlock:
    """A block's texts, concatenated in an order that is deterministic across passes."""

    row_keys: pa.ChunkedArray
    ids: np.ndarray
    data: np.ndarray
    offsets: np.ndarray
    window: int

    @classmethod
    def of(cls, block: pa.Table, window: int) -> TextBlock:
        """Build a text block from an Arrow table, treating null IDs as ``MAX_ID``."""
        ids = pc.struct_field(block["row_key"], "doc_id").fill_null(MAX_ID).to_numpy()
        order = np.lexsort(
            (pc.struct_field(block["row_key"], "content").to_numpy(), ids)
        )
        data, offsets = flatten(block["text"].take(order))
        return cls(block["row_key"].take(order), ids[order], data, offsets, window)

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each byte position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def runs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each run's start offset, window count (at most ``window``) and minimizer."""
        chunk_starts = range(0, len(self.data) - self.window + 1, _WINDOWS_PER_STEP)
        empty_runs = (
            np.zeros(0, np.int64),
            np.zeros(0, np.int64),
            np.zeros(0, np.uint64),
        )
        run_arrays = zip(empty_runs, *map(self._runs_from, chunk_starts), strict=True)
        starts, lengths, minimizers = (np.concatenate(arrays) for arrays in run_arrays)
        in_one_text = starts + self.window <= self.offsets[self.text_at(starts) + 1]
        n_splits = -(-lengths // self.window) * in_one_text
        split_offsets = self.window * concat_ranges(0, n_splits)
        lengths = np.minimum(np.repeat(lengths, n_splits) - split_offsets, self.window)
        return (
            np.repeat(starts, n_splits) + split_offsets,
            lengths,
            mix64(np.repeat(minimizers, n_splits)),
        )

    def excerpts(
        self, minimizer_counts: KeyCounts, hot_key_threshold: int
    ) -> Iterator[Excerpts]:
        """Yield batches of excerpts with a repeated minimizer; only their windows can repeat.

        Excerpts are keyed by minimizer. If more than ``hot_key_threshold`` runs share a minimizer,
        each of their windows becomes a separate excerpt, keyed by a hash of all its bytes.
        """
        starts, lengths, minimizers = self.runs()
        counts = minimizer_counts.of(minimizers)
        repeated = np.flatnonzero(counts > 1)
        n_splits = np.where(counts[repeated] > hot_key_threshold, lengths[repeated], 1)
        padded = np.concatenate([self.data, np.zeros(2 * self.window, np.uint8)])
        words64 = uint64_windows(self.data)
        for batch in chunk_slices(
            lengths_to_offsets(n_splits), _BYTES_PER_BATCH // self.window
        ):
            run_idx = np.repeat(repeated[batch], n_splits[batch])
            positions = concat_ranges(starts[repeated[batch]], n_splits[batch])
            keys = minimizers[run_idx]
            is_hot = counts[run_idx] > hot_key_threshold
            keys[is_hot] = self._hash_windows(words64, positions[is_hot])
            n_bytes = np.where(is_hot, 1, lengths[run_idx]) + self.window - 1
            yield self._combine(
                positions, _extract_substrings(padded, positions, n_bytes), keys
            )

    def _runs_from(self, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        minimizers = _window_minimizers(
            self.data[start : start + _WINDOWS_PER_STEP + self.window - 1], self.window
        )
        is_run_start = changes(minimizers)
        # Also split runs where windows first cross a text boundary and where the next text starts.
        nearby = slice(
            *np.searchsorted(
                self.offsets, [start, start + len(minimizers) + self.window]
            )
        )
        boundaries = (
            np.concatenate(
                [self.offsets[nearby], self.offsets[nearby] - self.window + 1]
            )
            - start
        )
        is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(minimizers))]] = (
            True
        )
        run_starts = np.flatnonzero(is_run_start)
        return (
            run_starts + start,
            np.diff(run_starts, append=len(minimizers)),
            minimizers[run_starts],
        )

    def _hash_windows(self, words64: np.ndarray, starts: np.ndarray) -> np.ndarray:
        hashes = words64[starts + self.window - 8]
        for offset in range(0, self.window - 8, 8):
            hashes = mix64(hashes) + words64[starts + offset]
        return mix64(hashes)

    def _combine(
        self, starts: np.ndarray, contents: pa.Array, keys: np.ndarray
    ) -> Excerpts:
        ids = self.ids[self.text_at(starts)]
        return Excerpts(starts, ids, *deduplicate_excerpts(contents, keys, ids))


def deduplicate_excerpts(
    contents: pa.Array, keys: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """Return dictionary codes, plus the content, key and smallest ID of each distinct excerpt."""
    encoded = contents.dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    distinct = encoded.dictionary
    distinct_keys = np.empty(len(distinct), keys.dtype)
    min_ids = np.full(len(distinct), MAX_ID)
    distinct_keys[codes] = keys
    np.minimum.at(min_ids, codes, ids)
    return codes, distinct, distinct_keys, min_ids


def _window_minimizers(data: np.ndarray, window: int) -> np.ndarray:
    """Return each window's minimum hash over substrings of about half the window length."""
    n_words = max(1, window // 16)
    word_hashes = uint64_windows(data)[: len(data) - 7] * GOLDEN_GAMMA
    word_hashes ^= word_hashes >> 32
    n_substrings = len(data) - 8 * n_words + 1
    hashes = word_hashes[:n_substrings] * GOLDEN_GAMMA
    for offset in range(8, 8 * n_words, 8):
        hashes += word_hashes[offset : offset + n_substrings]
        hashes *= GOLDEN_GAMMA
    n_covered = 1
    hashes_per_window = window - 8 * n_words + 1
    while n_covered < hashes_per_window:
        step = min(n_covered, hashes_per_window - n_covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        n_covered += step
    return hashes


def _extract_substrings(
    padded: np.ndarray, starts: np.ndarray, n_bytes: np.ndarray
) -> pa.Array:
    width = n_bytes.max()
    byte_mask = np.tri(width + 1, width, -1, dtype=bool)[n_bytes]
    return as_binary(
        sliding_window_view(padded, width)[starts][byte_mask],
        lengths_to_offsets(n_bytes),
    )
