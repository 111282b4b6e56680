"""Prefix index and candidate pair generation for the line similarity join.

A line's words are sorted by rarity, and each word in its prefix produces a posting. A posting holds
the inputs to the length and positional filters, plus a 128-bit bitmap of the words. The Hamming
distance between two bitmaps is a lower bound on the size of the sets' symmetric difference.

A long line would saturate its bitmap, so its words are hash-partitioned into parts that are indexed
separately. No matches are lost, since two similar lines are at least as similar in one of their
parts.

As a corpus grows, even a line's rarest words get long posting lists. Such a word is indexed in
pairs with each later word of the prefix extended by one, since that contains the first two words
that similar lines share. This produces more postings, but keeps the posting lists short.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from navflow.llm.arrays import (
    as_binary,
    changes,
    flatten,
    mix64,
    lengths_to_offsets,
    parent_indices,
    chunk_slices,
    concat_ranges,
    run_offsets,
)
from navflow.llm.blocks import group_by_receiver
from navflow.llm.counters import counter_index
from navflow.llm.similarity import JaccardThreshold
from navflow.session import shuffle_partitions

# A line's position in the corpus. ``content`` is a hash of its document's text.
PLACE = np.dtype([("doc_id", "<i8"), ("content", "<i8"), ("line_no", "<i4")])
PLACE_DDL = "struct<doc_id: long, content: long, line_no: int>"

# ``rest`` is the length of the word set's suffix starting at the indexed word.
POSTING = np.dtype(
    [
        ("word", "<u4"),
        ("size", "<u2"),
        ("rest", "<u2"),
        ("low_bits", "<u8"),
        ("high_bits", "<u8"),
    ]
)

# Role flags for a posting in a scan: PROBES searches for earlier lines, INDEXED can be matched by
# a probe, and PARTIAL is compared against only one shard of its posting list.
PROBES, INDEXED, PARTIAL = 1, 2, 4

# A word's sort key packs its line index, rarity class and high hash bits into one integer.
_RARITY_BITS, _HASH_BITS = 6, 40
MAX_LINES = 1 << 64 - _RARITY_BITS - _HASH_BITS

# Approximate word frequency at which scanning a posting list costs more than indexing word pairs.
PAIRED_WORD_COUNT = 8192

_WORDS_PER_PART = 128
_POSTINGS_PER_BUCKET = 400_000
_PAIRS_PER_STEP = 1 << 17

# Each bucket gets its own task, so task size does not grow with the corpus. Spark's scheduling
# overhead is too high above this limit, so additional buckets share tasks.
_MAX_TASKS = 100_000

# Posting fields included in the shuffle. Each is packed separately, which compresses far better.
_SENT = {
    "list": np.uint32,
    "role": np.uint8,
    **{name: POSTING[name] for name in POSTING.names[1:]},
    **{name: PLACE[name] for name in PLACE.names},
}

_PAIRS = f"place {PLACE_DDL}, other {PLACE_DDL}, is_earlier boolean, distance long, partial boolean"

# Takes a batch of lines, plus the counter index and line index of each posting. Returns the
# posting index, shard and role of every copy to shuffle.
Router = Callable[[pa.RecordBatch, np.ndarray, np.ndarray], tuple[np.ndarray, ...]]


def rarity_classes(counts: np.ndarray) -> np.ndarray:
    """Quantize counts into log-scale classes that fit in the sort key."""
    return np.minimum(1.5 * np.log2(counts + 1), (1 << _RARITY_BITS) - 1).astype(
        np.uint8
    )


def build_postings(
    word_hashes: np.ndarray,
    n_words: np.ndarray,
    rarity: np.ndarray,
    threshold: JaccardThreshold,
) -> pa.Array:
    """Build packed postings for up to ``MAX_LINES`` lines from their word hashes."""
    keys = np.repeat(np.arange(len(n_words), dtype=np.uint64) << _RARITY_BITS, n_words)
    keys |= rarity.take(counter_index(word_hashes))
    keys <<= _HASH_BITS
    keys |= word_hashes >> 64 - _HASH_BITS
    keys.sort()
    keys = keys[changes(keys)]
    sizes = np.diff(run_offsets(keys >> _RARITY_BITS + _HASH_BITS))

    # Pairs are compared at the longer line's level, so index at every level a match could have.
    min_level = _partition_level(sizes)
    max_level = _partition_level(threshold.largest_partner(sizes, sizes))
    level_postings = []
    for level in range(max_level.max(initial=0) + 1):
        is_indexed = (min_level <= level) & (level <= max_level)
        level_postings.append(
            _build_part_postings(keys[is_indexed.repeat(sizes)], level, threshold)
        )
    line_idx, postings = (
        np.concatenate(arrays) for arrays in zip(*level_postings, strict=True)
    )
    by_line = postings.take(np.argsort(line_idx, kind="stable"))
    return as_binary(
        by_line, lengths_to_offsets(np.bincount(line_idx, minlength=len(n_words)))
    )


def scan(
    lines: DataFrame,
    router: Router,
    n_postings: float,
    threshold: JaccardThreshold,
    exhaustive: bool,
) -> DataFrame:
    """Shuffle the ``postings`` of ``lines`` by word and find candidate pairs that pass the filters.

    Returns:
        Pairs of a probe line's ``place`` and a candidate ``other``, with the Hamming ``distance``
        between their bitmaps. An exhaustive scan returns all pairs where ``is_earlier`` is true.
        Otherwise each probe stops at the first window containing earlier candidates and returns
        the closest. If there are none, it returns one later candidate or, failing that, a
        self-pair if its scan was ``partial``.
    """
    n_tasks = shuffle_partitions(lines.sparkSession)
    n_buckets = n_tasks * math.ceil(
        max(n_postings, 1) / (n_tasks * _POSTINGS_PER_BUCKET)
    )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _pack_shuffle_blocks(batch, router, n_buckets)

    def scan_bucket(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _PostingBucket(pa.Table.from_batches(blocks), threshold).scan(
            exhaustive
        )

    blocks = lines.mapInArrow(
        pack_partition, ", ".join(["receiver int", *(f"{f} binary" for f in _SENT)])
    )
    return group_by_receiver(blocks, min(n_buckets, _MAX_TASKS)).applyInArrow(
        scan_bucket, _PAIRS
    )


def _partition_level(sizes: np.ndarray) -> np.ndarray:
    """Return the partition level for each set size. A line is split into ``4**level`` parts."""
    return np.searchsorted(_WORDS_PER_PART * 4 ** np.arange(13), sizes)


def _build_part_postings(
    keys: np.ndarray, level: int, threshold: JaccardThreshold
) -> tuple[np.ndarray, np.ndarray]:
    part_keys = keys >> _RARITY_BITS + _HASH_BITS
    if level:
        part_keys = part_keys << 2 * level | keys & 4**level - 1
        order = np.argsort(part_keys, kind="stable")
        keys, part_keys = keys[order], part_keys[order]
    runs = run_offsets(part_keys)
    starts, sizes = runs[:-1], np.diff(runs)
    bits = np.uint64(1) << (keys >> 32 & 63)
    high_bits = np.bitwise_xor.reduceat(bits * (keys >> 38 & 1), starts)
    low_bits = np.bitwise_xor.reduceat(bits, starts) ^ high_bits

    prefix_lengths = sizes - threshold.least_overlap(sizes) + 1
    part_idx = parent_indices(prefix_lengths)
    position = concat_ranges(0, prefix_lengths)
    word_keys = keys[starts[part_idx] + position] & (1 << _HASH_BITS + _RARITY_BITS) - 1
    is_common = word_keys >> _HASH_BITS >= rarity_classes(np.array(PAIRED_WORD_COUNT))
    # Sets that can meet the threshold with one shared word also need single-word postings.
    is_single = ~is_common | (prefix_lengths == sizes)[part_idx]
    n_pairs = (np.minimum(prefix_lengths, sizes - 1)[part_idx] - position) * is_common
    first = parent_indices(n_pairs)
    second = concat_ranges(position + 1, n_pairs)
    pair_keys = mix64(word_keys[first]) + keys[starts[part_idx[first]] + second]

    n_skipped = np.concatenate([position[is_single], second - 1])
    part_idx = np.concatenate([part_idx[is_single], part_idx[first]])
    postings = np.empty(len(part_idx), POSTING)
    postings["word"] = np.concatenate([word_keys[is_single], pair_keys]) + level
    postings["size"], postings["rest"] = sizes[part_idx], sizes[part_idx] - n_skipped
    postings["low_bits"], postings["high_bits"] = (
        low_bits[part_idx],
        high_bits[part_idx],
    )
    return (part_keys[starts] >> 2 * level).astype(np.intp)[part_idx], postings


def _pack_shuffle_blocks(
    lines: pa.RecordBatch, router: Router, n_buckets: int
) -> pa.RecordBatch:
    postings, offsets = flatten(lines["postings"], POSTING)
    line_idx = parent_indices(np.diff(offsets))
    copies, shards, roles = router(lines, counter_index(postings["word"]), line_idx)
    list_ids = postings["word"][copies] + shards.astype(np.uint32) * np.uint32(
        0x9E3779B1
    )
    buckets = (list_ids.astype(np.int64) * n_buckets >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    runs = run_offsets(buckets[order])
    copies = copies[order]
    postings, line_idx = postings.take(copies), line_idx[copies]
    fields = {
        "list": list_ids[order],
        "role": roles[order].astype(np.uint8),
        **{name: postings[name] for name in POSTING.names[1:]},
        **{
            name: lines["place"].field(name).to_numpy()[line_idx]
            for name in PLACE.names
        },
    }
    packed = {name: as_binary(values, runs) for name, values in fields.items()}
    return pa.record_batch(
        {"receiver": buckets[order[runs[:-1]]].astype(np.int32), **packed}
    )


class _PostingBucket:
    """Posting lists, each sorted by set size so that the length filter is a range lookup."""

    def __init__(self, blocks: pa.Table, threshold: JaccardThreshold) -> None:
        fields = {
            name: flatten(blocks[name], dtype)[0] for name, dtype in _SENT.items()
        }
        keys = fields["list"].astype(np.int64) << 16 | fields["size"]
        order = np.argsort(keys)
        self.keys = keys[order]
        self.roles = fields["role"][order]
        self.sizes, self.rests = (
            fields[name][order].astype(np.int64) for name in ("size", "rest")
        )
        self.low_bits = fields["low_bits"][order]
        self.high_bits = fields["high_bits"][order]
        self.places = {name: fields[name][order] for name in PLACE.names}
        self.threshold = threshold

    def scan(self, exhaustive: bool) -> Iterator[pa.RecordBatch]:
        probes = np.flatnonzero(self.roles & PROBES)
        starts, stops = self._ranges(probes)
        has_earlier, is_emitted = np.zeros((2, len(self.keys)), bool)
        window_size = 64
        while len(probes):
            n_pairs = np.clip(stops - starts, 0, window_size)
            for chunk in chunk_slices(lengths_to_offsets(n_pairs), _PAIRS_PER_STEP):
                probe, other = self._passing(
                    probes[chunk], starts[chunk], n_pairs[chunk]
                )
                is_earlier = self._precedes(other, probe)
                if exhaustive:
                    selected = is_earlier
                else:
                    best_first = np.lexsort(
                        (self._distance(probe, other), ~is_earlier, probe)
                    )
                    selected = best_first[changes(probe)]
                    selected = selected[
                        is_earlier[selected] | ~is_emitted[probe[selected]]
                    ]
                    has_earlier[probe[is_earlier]] = is_emitted[probe] = True
                yield self._pairs(probe[selected], other[selected])
            starts = starts + n_pairs
            is_active = (starts < stops) & ~has_earlier[probes]
            probes = probes[is_active]
            starts = starts[is_active]
            stops = stops[is_active]
            window_size *= 2
        unresolved = np.flatnonzero((self.roles & PARTIAL > 0) & ~is_emitted)
        yield self._pairs(unresolved, unresolved)

    def _ranges(self, probes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each probe's range under the length filter, narrowed by its word position."""
        sizes = self.sizes[probes]
        list_keys = self.keys[probes] - sizes
        max_sizes = np.minimum(
            self.threshold.largest_partner(sizes, self.rests[probes]), 0xFFFF
        )
        starts = np.searchsorted(
            self.keys, list_keys + self.threshold.least_overlap(sizes)
        )
        return starts, np.searchsorted(self.keys, list_keys + max_sizes, "right")

    def _passing(
        self, probes: np.ndarray, starts: np.ndarray, n_pairs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        # Half of the bitmap prunes nearly all pairs, at a fraction of the other filters' cost.
        sizes = self.sizes[probes]
        max_distance = np.minimum(
            self.threshold.largest_partner(sizes, sizes) - sizes, 64
        )
        other = concat_ranges(starts, n_pairs)
        dist = np.bitwise_count(
            self.low_bits.take(other) ^ self.low_bits[probes].repeat(n_pairs)
        )
        within_bound = np.flatnonzero(
            dist <= max_distance.astype(np.uint8).repeat(n_pairs)
        )
        probe = probes.repeat(n_pairs)[within_bound]
        other = other[within_bound]
        probe, other = probe[probe != other], other[probe != other]

        size = self.sizes[probe]
        other_size = self.sizes[other]
        suffix_bound = np.minimum(self.rests[probe], self.rests[other])
        bitmap_bound = (size + other_size - self._distance(probe, other)) // 2
        passes = self.threshold.is_reached(
            np.minimum(suffix_bound, bitmap_bound), size, other_size
        )
        passes &= self.roles[other] & INDEXED > 0
        return probe[passes], other[passes]

    def _distance(self, probe: np.ndarray, other: np.ndarray) -> np.ndarray:
        halves = (self.low_bits, self.high_bits)
        return sum(
            np.bitwise_count(bits[probe] ^ bits[other]).astype(np.int64)
            for bits in halves
        )

    def _precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        precedes = np.zeros(len(left), bool)
        for name in reversed(PLACE.names):
            a = self.places[name][left]
            b = self.places[name][right]
            precedes = (a < b) | (a == b) & precedes
        return precedes

    def _place_column(self, postings: np.ndarray) -> pa.Array:
        return pa.StructArray.from_arrays(
            [f[postings] for f in self.places.values()], PLACE.names
        )

    def _pairs(self, probe: np.ndarray, other: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "place": self._place_column(probe),
                "other": self._place_column(other),
                "is_earlier": self._precedes(other, probe),
                "distance": self._distance(probe, other),
                "partial": self.roles[probe] & PARTIAL > 0,
            }
        )
