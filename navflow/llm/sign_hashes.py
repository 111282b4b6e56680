"""Random-hyperplane LSH (Charikar, 2002) with all hash tables derived from one compact sketch.

A vector's sketch has one sign bit per hyperplane. Each bit differs between two sketches with
probability angle / pi, and each table hashes on a random subset of the bits. The sketches alone
therefore determine the first table in which two vectors collide and whether they can be similar.
Full vectors are needed only for the few candidate pairs that pass both checks.

This module holds the task-local logic; :mod:`navflow.llm.embedding_dedup` distributes the buckets.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from navflow.llm.arrays import (
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    run_offsets,
)

# Within a tile, BOTH rows are compared with later BOTH rows, and LOW rows with HIGH rows.
BOTH, LOW, HIGH = range(3)

_MAX_TABLES = 1 << 16
_PAIRS_PER_BATCH = 1 << 17


@dataclass(frozen=True)
class LshParams:
    """Parameters for random-hyperplane locality-sensitive hashing.

    Attributes:
        n_bits: Number of hyperplanes per hash table.
        n_words: Sketch length in 64-bit words.
        n_tables: Number of hash tables.
        max_distance: Maximum Hamming distance between the sketches of a candidate pair.
        seed: Random seed for the hyperplanes and each table's bit selection.
    """

    n_bits: int
    n_words: int
    n_tables: int
    max_distance: int
    seed: int

    @classmethod
    def design(
        cls,
        n_bits: int,
        min_cosine: float,
        miss_rate: float,
        seed: int,
        n_words: int = 4,
    ) -> LshParams | None:
        """Return parameters with the fewest tables that meet ``miss_rate`` at ``min_cosine``.

        The false negative rate is exact: a pair's Hamming distance is binomial, and the tables are
        independent given that distance. Returns None if no practical number of tables is enough.
        """
        n_planes = 64 * n_words
        distances = np.arange(n_planes + 1)
        (distance_pmf,) = _binomial_pmf(
            n_planes, np.array([math.acos(min_cosine) / math.pi])
        )
        is_near = np.cumsum(distance_pmf[::-1])[::-1] > miss_rate / 2
        n_remaining = n_planes - np.arange(n_bits)
        collision_probs = (
            np.prod(
                np.maximum(n_remaining - distances[:, None], 0) / n_remaining, axis=1
            )
            * is_near
        )

        def meets_miss_rate(n_tables: int) -> bool:
            return distance_pmf @ (1 - collision_probs) ** n_tables <= miss_rate

        n_tables = bisect_left(range(_MAX_TABLES), True, key=meets_miss_rate)
        if n_tables == _MAX_TABLES:
            return None
        return cls(n_bits, n_words, n_tables, int(is_near.sum()) - 1, seed)

    def pass_rates(self, angles: np.ndarray) -> np.ndarray:
        """Return the Hamming filter's pass probability for each angle (as a fraction of pi)."""
        return _binomial_pmf(64 * self.n_words, angles)[:, : self.max_distance + 1].sum(
            axis=1
        )

    def masks(self) -> np.ndarray:
        """Return the mask of sketch bits that each table hashes on, with shape (tables, words)."""
        is_selected = np.tile(
            np.arange(64 * self.n_words) < self.n_bits, (self.n_tables, 1)
        )
        return _pack_bits(
            np.random.default_rng([self.seed, 1]).permuted(is_selected, axis=1)
        )

    def sketch(self, matrix: np.ndarray) -> np.ndarray:
        """Compute the sketch of each row, with shape (rows, words)."""
        shape = matrix.shape[1], 64 * self.n_words
        return _pack_bits(
            matrix @ np.random.default_rng(self.seed).standard_normal(shape) > 0
        )

    def candidates(
        self,
        sketches: np.ndarray,
        tables: np.ndarray,
        tiles: np.ndarray,
        sides: np.ndarray,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the row indices of each tile's candidate pairs in bounded batches.

        A pair qualifies if its sketches are within ``max_distance`` and do not collide in an
        earlier table. Rows must be sorted by table, tile and side.
        """
        words = np.ascontiguousarray(sketches.T)
        masks = self.masks()
        side_ends = _run_ends(tables, tiles, sides)
        tile_ends = _run_ends(tables, tiles)
        starts = np.where(sides == BOTH, np.arange(1, len(sides) + 1), side_ends)
        pairs_per_row = np.where(sides == BOTH, side_ends, tile_ends) - starts
        for batch in chunk_slices(lengths_to_offsets(pairs_per_row), _PAIRS_PER_BATCH):
            counts = pairs_per_row[batch]
            b = concat_ranges(starts[batch], counts)
            distances = np.zeros(len(b), np.uint16)
            for word in words:
                distances += np.bitwise_count(word[batch].repeat(counts) ^ word.take(b))
            near_idx = np.flatnonzero(distances <= self.max_distance)
            a = batch.start + np.searchsorted(counts.cumsum(), near_idx, "right")
            b = b[near_idx]
            is_first = _is_first_collision(tables[a], words[:, a] ^ words[:, b], masks)
            if is_first.any():
                yield a[is_first], b[is_first]


def _binomial_pmf(n_trials: int, probs: np.ndarray) -> np.ndarray:
    """Return the binomial PMF over 0 to ``n_trials`` successes, one row per success probability."""
    counts = np.arange(n_trials + 1)
    log_coeffs = np.append(0, np.log(counts[:0:-1] / counts[1:]).cumsum())
    log_sequence_probs = np.outer(np.log(probs), counts) + np.outer(
        np.log1p(-probs), counts[::-1]
    )
    return np.exp(log_coeffs + log_sequence_probs)


def _is_first_collision(
    tables: np.ndarray, diff_bits: np.ndarray, masks: np.ndarray
) -> np.ndarray:
    """Return whether each pair's table is the first in which its sketches collide."""
    first_tables = np.full(len(tables), -1)
    pending = np.arange(len(tables))
    for table, mask in enumerate(masks[: tables.max(initial=-1) + 1]):
        is_mismatch = np.bitwise_or.reduce(diff_bits & mask[:, None]) != 0
        first_tables[pending[~is_mismatch]] = table
        pending = pending[is_mismatch]
        diff_bits = diff_bits.compress(is_mismatch, axis=1)
        if not len(pending):
            break
    return first_tables == tables


def _run_ends(*keys: np.ndarray) -> np.ndarray:
    offsets = run_offsets(*keys)
    return offsets[1:].repeat(np.diff(offsets))


def _pack_bits(bits: np.ndarray) -> np.ndarray:
    return np.packbits(bits, axis=1).view(np.uint64)
