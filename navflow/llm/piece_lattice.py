"""Batch word segmentation using suffix-array matching and Viterbi search over a lattice.

The words are concatenated and indexed by a suffix array. A binary search finds the range of
occurrences of each vocabulary piece, and each occurrence is an edge from its first byte to the
byte after its last. The edges are sorted by position and relaxed from left to right.
"""

from collections.abc import Callable, Mapping
from itertools import pairwise

import numpy as np

from navflow.llm.arrays import (
    changes,
    parent_indices,
    concat_ranges,
    run_offsets,
    uint64_windows,
)

# Word terminator. This byte never occurs in UTF-8, so no piece can match across a word boundary.
SEPARATOR = b"\xfe"

# Maps (previous piece ids, edge piece ids) to edge weights.
WeightFn = Callable[[np.ndarray, np.ndarray], np.ndarray]


class Lattice:
    """Finds the highest-scoring sequence of pieces for each word."""

    def __init__(
        self, ids: Mapping[str, int], unknown_id: int, weight_fn: WeightFn
    ) -> None:
        pieces = sorted((piece.encode(), piece_id) for piece, piece_id in ids.items())
        self._ids = np.array([piece_id for _, piece_id in pieces] + [unknown_id] * 4)
        self._lengths = np.array([len(piece) for piece, _ in pieces] + [1, 2, 3, 4])
        self._depth = int(self._lengths.max()) + 1
        self._lowest = np.array([piece for piece, _ in pieces], f"S{self._depth}")
        self._highest = np.array(
            [piece + b"\xff" for piece, _ in pieces], f"S{self._depth}"
        )
        self._unknown_id = unknown_id
        self._weigh = weight_fn

    def segment(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Segment separator-terminated words and return each piece's start, stop and id."""
        starts, stops, ids = self._edges(data)
        # Positions that no edge crosses split the lattice into independent spans.
        is_head = np.append(True, starts[1:] >= np.maximum.accumulate(stops)[:-1])
        heads = np.flatnonzero(is_head)
        steps = starts - np.repeat(starts[heads], np.diff(heads, append=len(starts)))
        backptrs, best_ids = self._relax(starts, stops, ids, steps)

        is_stop = np.zeros(len(backptrs), bool)
        pos = np.maximum.reduceat(stops, heads)
        span_starts = starts[heads]
        while len(pos):
            is_stop[pos] = True
            pos = backptrs[pos]
            pos, span_starts = pos[pos > span_starts], span_starts[pos > span_starts]
        path_stops = np.flatnonzero(is_stop)
        return backptrs[path_stops], path_stops, best_ids[path_stops]

    def _edges(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Build an edge per piece occurrence, and an unknown edge where no piece starts."""
        suffixes = suffix_array(data, self._depth)
        padded = np.concatenate([data, np.zeros(self._depth, np.uint8)])
        prefixes = np.ndarray(len(data), self._lowest.dtype, padded, strides=(1,))
        lower_bounds = np.searchsorted(prefixes, self._lowest, sorter=suffixes)
        counts = (
            np.searchsorted(prefixes, self._highest, sorter=suffixes) - lower_bounds
        )
        starts = suffixes.take(concat_ranges(lower_bounds, counts))
        pieces = parent_indices(counts)

        is_unknown = (data & 0xC0 != 0x80) & (data != SEPARATOR[0])
        is_unknown[starts] = False
        unknown = np.flatnonzero(is_unknown)
        # Four placeholders follow the vocabulary, for unknown characters of one to four bytes.
        placeholders = len(counts) + np.searchsorted(
            [0xC0, 0xE0, 0xF0], data[unknown], "right"
        )
        edges = np.concatenate([starts << 32 | pieces, unknown << 32 | placeholders])
        edges.sort()
        starts, pieces = edges >> 32, edges & 0xFFFFFFFF
        return starts, starts + self._lengths.take(pieces), self._ids.take(pieces)

    def _relax(
        self, starts: np.ndarray, stops: np.ndarray, ids: np.ndarray, steps: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and id of the best edge into each position, vectorized across spans."""
        n_positions = stops.max() + 1
        totals = np.full(n_positions, -np.inf)
        backptrs = np.zeros(n_positions, np.intp)
        best_ids = np.full(n_positions, self._unknown_id)
        steps = steps.astype(np.min_scalar_type(steps.max()))
        order = np.argsort(steps, kind="stable")
        for lo, hi in pairwise(run_offsets(steps[order]).tolist()):
            edges = order[lo:hi]
            start = starts.take(edges)
            stop = stops.take(edges)
            piece = ids.take(edges)
            scores = self._weigh(best_ids.take(start), piece) + (
                totals.take(start) if lo else 0
            )
            improved = np.flatnonzero(scores > totals.take(stop))
            stop = stop[improved]
            totals[stop] = scores[improved]
            backptrs[stop], best_ids[stop] = start[improved], piece[improved]
        return backptrs, best_ids


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling, sorted on at least the first ``depth`` bytes."""
    keys = uint64_windows(data, ">")[:-1].astype(np.uint64)
    sorted_depth = 8
    while True:
        suffixes = np.argsort(keys)
        is_new_key = changes(keys.take(suffixes))
        if sorted_depth >= depth or is_new_key.all():
            return suffixes
        ranks = np.zeros(len(data) + sorted_depth, np.uint64)
        ranks[suffixes] = np.cumsum(is_new_key, dtype=np.uint64)
        keys = ranks[: len(data)] << 32 | ranks[sorted_depth:]
        sorted_depth *= 2
