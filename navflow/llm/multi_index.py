"""An inverted multi-index (Babenko and Lempitsky, 2012) for exact inner-product search.

Vectors are split into two subvectors, each with its own codebook. A vector's cell is the pair of
codewords nearest to its subvectors. A codeword's radius is its distance to the farthest subvector
assigned to it, so ``q . codeword + |q| * radius``, summed over both subspaces, is an upper bound on
every score in a cell. The multi-sequence algorithm visits cells in descending order of that bound,
and a query terminates once the bound falls below the thresholds of all its score windows.

This module holds the per-task logic; :mod:`navflow.llm.hard_negatives` assigns cells to tasks.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from navflow.llm.arrays import lengths_to_offsets, concat_ranges, run_offsets

LOWEST_SCORE, HIGHEST_SCORE = -(2**63), 2**63 - 1

_LLOYD_PASSES = 8
_MATMUL_BATCH_ROWS = 1024
_MAX_PENDING_HITS = 1 << 18

# Relative margin added to the upper bounds, well above any floating-point rounding error.
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Codebooks:
    """The codewords of both subspaces, as an array of shape (2, n_words, width / 2)."""

    words: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_words: int) -> Codebooks:
        """Run k-means on each subspace, using the sample's first rows as initial centroids."""
        codebooks = []
        for points in split_halves(sample):
            words = np.resize(points, (n_words, points.shape[1]))
            for _ in range(_LLOYD_PASSES):
                nearest = _nearest_codewords(points, words)
                sums = np.zeros_like(words)
                counts = np.bincount(nearest, minlength=n_words)
                np.add.at(sums, nearest, points)
                words[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
            codebooks.append(words)
        return cls(np.stack(codebooks))

    @property
    def n_words(self) -> int:
        """The number of codewords per codebook."""
        return self.words.shape[1]

    @property
    def width(self) -> int:
        """The vector dimension after padding to an even length."""
        return 2 * self.words.shape[2]

    def cells(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's cell id: its first codeword id times ``n_words`` plus its second."""
        first, second = map(_nearest_codewords, split_halves(vectors), self.words)
        return first * self.n_words + second

    def distances(self, vectors: np.ndarray, cells: np.ndarray) -> np.ndarray:
        """Return the distance from each subvector to its codeword, with shape (2, n_vectors)."""
        codewords = np.stack(
            list(map(np.take, self.words, np.divmod(cells, self.n_words), (0, 0)))
        )
        return np.linalg.norm(split_halves(vectors) - codewords, axis=2)

    def bounds(self, queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Return the score upper bound within each radius, with shape (2, n_queries, n_words)."""
        halves = split_halves(queries)
        safe_radii = radii + _TOLERANCE * (radii + np.linalg.norm(self.words, axis=2))
        norms = np.linalg.norm(halves, axis=2)
        return (
            halves @ self.words.transpose(0, 2, 1)
            + norms[:, :, None] * safe_radii[:, None, :]
        )


@dataclass(frozen=True)
class Vectors:
    """A batch of indexed or query vectors: integer ``values`` with labels and row numbers."""

    values: np.ndarray
    labels: np.ndarray
    numbers: np.ndarray

    def __getitem__(self, index: np.ndarray | slice) -> Vectors:
        return Vectors(self.values[index], self.labels[index], self.numbers[index])


class Shard:
    """A subset of the index's cells, with their rows and the radii computed from those rows.

    Args:
        codebooks: The codebooks shared by the whole index.
        rows: The vectors to index, in tie-breaking order.
        cells: The cell id of each row.
    """

    def __init__(self, codebooks: Codebooks, rows: Vectors, cells: np.ndarray) -> None:
        self.n_scored = 0
        self._codebooks = codebooks
        self._places = np.argsort(cells, kind="stable")
        self._rows = rows[self._places]
        self._as_floats = self._rows.values.astype(np.float64)
        self._longest = np.linalg.norm(self._as_floats, axis=1).max()

        codes = np.divmod(cells, codebooks.n_words)
        self._radii = np.zeros((2, codebooks.n_words))
        for subspace, distances in enumerate(codebooks.distances(rows.values, cells)):
            np.maximum.at(self._radii[subspace], codes[subspace], distances)
        (self._firsts, first), (self._seconds, second) = map(np.unique_inverse, codes)
        n_cells = len(self._firsts) * len(self._seconds)
        sizes = np.bincount(first * len(self._seconds) + second, minlength=n_cells)
        self._sizes = sizes.tolist()
        self._offsets = lengths_to_offsets(sizes).tolist()

    def search(
        self,
        queries: Vectors,
        lows: np.ndarray,
        highs: np.ndarray,
        k: int,
        same_label: bool,
    ) -> np.ndarray:
        """Find the top ``k`` rows in each score window, excluding self-matches.

        ``same_label`` selects rows with the query's label if true, or any other label if false.
        ``lows`` and ``highs`` are the window limits, with shape (n_queries, n_windows). Queries are
        processed together in rounds of doubling size, so that one matrix product scores a cell for
        all queries that probe it in that round.

        Returns:
            An array of shape (3, n_hits): each hit's flattened window index, score and row index.
        """
        top_k = _WindowTopK(lows, highs, k)
        first, second = self._codebooks.bounds(queries.values, self._radii)
        probes = dict(
            enumerate(map(cell_order, first[:, self._firsts], second[:, self._seconds]))
        )
        next_probes = {query: next(sequence) for query, sequence in probes.items()}
        rows_per_round = 64 * k
        while next_probes:
            thresholds = top_k.needed().tolist()
            queries_by_cell = {}
            for query, (bound, cell) in list(next_probes.items()):
                n_rows = 0
                while bound >= thresholds[query] and n_rows < rows_per_round:
                    if self._sizes[cell]:
                        queries_by_cell.setdefault(cell, []).append(query)
                        n_rows += self._sizes[cell]
                    bound, cell = next_probes[query] = next(
                        probes[query], (-np.inf, None)
                    )
                if bound < thresholds[query]:
                    del next_probes[query]
            for cell, active in queries_by_cell.items():
                self._scan(cell, np.array(active), queries, top_k, same_label)
            rows_per_round *= 2
        return top_k.hits()

    def _scan(
        self,
        cell: int,
        active: np.ndarray,
        queries: Vectors,
        top_k: _WindowTopK,
        same_label: bool,
    ) -> None:
        batch = queries[active]
        # float64 is much faster than int64, and exact as long as no sum can exceed 2**53.
        is_exact = np.linalg.norm(batch.values, axis=1).max() * self._longest < 2**52
        dtype, matrix = (
            (np.float64, self._as_floats) if is_exact else (np.int64, self._rows.values)
        )
        end = self._offsets[cell + 1]
        for start in range(self._offsets[cell], end, _MATMUL_BATCH_ROWS):
            chunk = slice(start, min(start + _MATMUL_BATCH_ROWS, end))
            scores = (batch.values.astype(dtype) @ matrix[chunk].T).astype(np.int64)
            self.n_scored += scores.size
            query, row = np.nonzero(top_k.may_enter(active, scores))
            is_eligible = (
                batch.labels[query] == self._rows.labels[chunk][row]
            ) == same_label
            is_eligible &= batch.numbers[query] != self._rows.numbers[chunk][row]
            query, row = query[is_eligible], row[is_eligible]
            top_k.offer(active[query], scores[query, row], self._places[chunk][row])


class _WindowTopK:
    """Tracks the top k hits per score window. A full window's threshold is its k-th best score."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, k: int) -> None:
        self._floors = np.where(lows <= highs, lows, HIGHEST_SCORE)
        self._highs, self._k = highs, k
        self._lowest = self._floors.min(axis=1)
        self._highest = highs.max(axis=1)
        self._hits = [np.zeros((3, 0), np.int64)]
        self._n_pending = 0

    def needed(self) -> np.ndarray:
        """Return, per query, the minimum score that could still enter one of its windows."""
        self.hits()
        return self._lowest

    def may_enter(self, queries: np.ndarray, scores: np.ndarray) -> np.ndarray:
        return (scores >= self._lowest[queries, None]) & (
            scores <= self._highest[queries, None]
        )

    def offer(self, queries: np.ndarray, scores: np.ndarray, rows: np.ndarray) -> None:
        candidates = scores[:, None]
        mask = (candidates >= self._floors[queries]) & (
            candidates <= self._highs[queries]
        )
        hit, window = np.nonzero(mask)
        self._hits.append(
            np.stack([queries[hit] * mask.shape[1] + window, scores[hit], rows[hit]])
        )
        self._n_pending += len(hit)
        if self._n_pending > _MAX_PENDING_HITS:
            self.hits()

    def hits(self) -> np.ndarray:
        """Merge pending hits, update the thresholds and return the top k hits per window."""
        windows, scores, rows = hits = np.concatenate(self._hits, axis=1)
        hits = hits[:, np.lexsort((rows, -scores, windows))]
        rank = concat_ranges(1, np.diff(run_offsets(hits[0])))
        np.put(self._floors, *hits[:2, rank == self._k])
        self._lowest = self._floors.min(axis=1)
        self._hits, self._n_pending = [hits[:, rank <= self._k]], 0
        return self._hits[0]


def cell_order(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int]]:
    """Yield ``(first[i] + second[j], cell)`` by descending sum (the multi-sequence algorithm).

    The cell id is ``i * len(second) + j``. The heap holds only the frontier of unvisited cells.
    """
    rows = np.argsort(-first)
    columns = np.argsort(-second)
    first = first[rows].tolist()
    second = second[columns].tolist()
    rows = (rows * len(second)).tolist()
    columns = columns.tolist()
    frontier = [(-first[0] - second[0], 0, 0)]
    while frontier:
        neg_sum, i, j = heapq.heappop(frontier)
        yield -neg_sum, rows[i] + columns[j]
        if j + 1 < len(second):
            heapq.heappush(frontier, (-first[i] - second[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(first):
            heapq.heappush(frontier, (-first[i + 1] - second[0], i + 1, 0))


def split_halves(vectors: np.ndarray) -> np.ndarray:
    """Split even-width vectors into float64 subvectors, with shape (2, n_vectors, width / 2)."""
    return np.stack(np.hsplit(vectors.astype(np.float64), 2))


def _nearest_codewords(points: np.ndarray, words: np.ndarray) -> np.ndarray:
    half_sq_norms = (words**2).sum(axis=1) / 2
    batches = np.array_split(points, len(points) // _MATMUL_BATCH_ROWS + 1)
    return np.concatenate(
        [(batch @ words.T - half_sq_norms).argmax(axis=1) for batch in batches]
    )
