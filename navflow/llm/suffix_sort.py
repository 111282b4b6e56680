"""Deep-shallow suffix sorting, based on Manzini and Ferragina (2004).

Suffixes are bucketed by their first two bytes, then sorted to a shallow depth with multikey
quicksort, which resolves most ties. Each remaining group shares a long prefix and is sorted with a
blind trie. Every step is vectorized across all groups and takes only a few array operations.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from navflow.llm.arrays import lengths_to_offsets, run_offsets, uint64_windows

SHALLOW_DEPTH = 16


def rank_suffixes(data: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Return each suffix's rank in the suffix array, comparing only the first ``depth`` bytes.

    Tied suffixes all get the lowest rank of their group. Every suffix must be at least ``depth``
    bytes long, and ``depth`` must be at least 8.
    """
    words = uint64_windows(data, ">")
    buckets = (words[starts] >> 48).astype(np.intp)
    ranks = lengths_to_offsets(np.bincount(buckets))[buckets]
    shallow_depth = min(SHALLOW_DEPTH, depth - depth % 8)
    _multikey_quicksort(words, starts, ranks, shallow_depth)
    tied_idx = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    if len(tied_idx) and depth > shallow_depth:
        tails = sliding_window_view(data, depth - shallow_depth)[
            starts[tied_idx] + shallow_depth
        ]
        _blind_trie_sort(tails, tied_idx, ranks)
    return ranks


def _multikey_quicksort(
    words: np.ndarray, starts: np.ndarray, ranks: np.ndarray, max_depth: int
) -> None:
    """Refine ``ranks`` in place by three-way partitioning of each group around a pivot.

    Suffixes equal to the pivot advance to their next 8-byte word.
    """
    # Permute the suffixes so that the last key written for each group is a random pivot.
    suffix_idx = np.random.default_rng(0).permutation(len(starts))
    keys = words[starts[suffix_idx]].astype(np.uint64)
    is_used = np.bincount(ranks) > 0
    group = (np.cumsum(is_used) - 1)[ranks[suffix_idx]]
    first_ranks = np.flatnonzero(is_used)
    depths = np.zeros(len(first_ranks), np.int64)
    while len(suffix_idx):
        n_groups = len(depths)
        pivots = np.empty(n_groups, np.uint64)
        pivots[group] = keys
        pivot = pivots.take(group)
        side = (keys >= pivot).view(np.int8) + (keys > pivot).view(np.int8)
        partition = side * np.intp(n_groups) + group

        sizes = np.bincount(partition, minlength=3 * n_groups)
        n_less, n_equal, _ = sizes.reshape(3, n_groups)
        first_equal = first_ranks + n_less
        first_ranks = np.concatenate([first_ranks, first_equal, first_equal + n_equal])
        depths = np.concatenate([depths, depths + 8, depths])
        unsorted = np.flatnonzero((sizes > 1) & (depths < max_depth))
        new_groups = np.full(len(sizes), -1)
        new_groups[unsorted] = np.arange(len(unsorted))
        group = new_groups.take(partition)

        done, pending = np.flatnonzero(group < 0), np.flatnonzero(group >= 0)
        ranks[suffix_idx[done]] = first_ranks[partition[done]]
        first_ranks = first_ranks[unsorted]
        depths = depths[unsorted]
        suffix_idx, keys, group, side = (
            a.take(pending) for a in (suffix_idx, keys, group, side)
        )
        equal_idx = np.flatnonzero(side == 1)
        keys[equal_idx] = words[
            starts[suffix_idx[equal_idx]] + depths[group[equal_idx]]
        ]


def _blind_trie_sort(
    tails: np.ndarray, suffix_idx: np.ndarray, ranks: np.ndarray
) -> None:
    """Refine ``ranks`` in place from the leaf order of one blind trie per group of tied suffixes.

    The tries are built level by level. Each node stores only a skip length, found by comparing its
    suffixes with an arbitrary representative, and branches on the byte at that offset. A node is
    identified by the rank of its leftmost leaf.
    """
    width = tails.shape[1]
    representatives = np.empty(len(ranks), np.intp)
    skips = np.empty(len(ranks), np.intp)
    while len(suffix_idx):
        nodes = ranks[suffix_idx]
        rows = np.arange(len(suffix_idx))
        representatives[nodes] = rows
        differs = tails != tails[representatives[nodes]]
        first_mismatch = differs.argmax(axis=1)
        skips[nodes] = width
        np.minimum.at(
            skips, nodes, np.where(differs[rows, first_mismatch], first_mismatch, width)
        )

        rows = np.flatnonzero(skips[nodes] < width)
        children = nodes[rows] << 8 | tails[rows, skips[nodes[rows]]]
        order = np.argsort(children)
        rows, children = rows[order], children[order]
        child_runs = run_offsets(children)
        node_runs = run_offsets(children >> 8)
        child_sizes = np.diff(child_runs)
        child_starts = np.repeat(child_runs[:-1], child_sizes)
        ranks[suffix_idx[rows]] += child_starts - np.repeat(
            node_runs[:-1], np.diff(node_runs)
        )
        rows = rows[np.repeat(child_sizes > 1, child_sizes)]
        suffix_idx, tails = suffix_idx[rows], tails[rows]
