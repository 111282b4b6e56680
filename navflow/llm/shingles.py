"""Word shingle sets for prefix filtering, ordered by ascending document frequency.

Shingles are stored as 64-bit hashes, keyed randomly on each run to prevent crafted collisions.
A shingle unique to one document cannot contribute to any overlap, so it counts toward the set size
but is not stored. A document with too many unique shingles cannot be similar to any other.
"""

import secrets
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from navflow.llm.arrays import (
    GOLDEN_GAMMA,
    changes,
    mix64,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    text_chunk_slices,
)
from navflow.llm.blocks import Blocks, KeyCounts
from navflow.llm.similarity import JaccardThreshold
from navflow.llm.words import flatten_terminated, hash_words

_CHUNK_BYTES = 1 << 18

_ROW_KEY = pa.struct({"doc_id": pa.int64(), "content": pa.int64()})
_SHARED_SHINGLES_SCHEMA = pa.schema(
    {
        "set_id": pa.binary(),
        "group": pa.binary(),
        "shared": pa.list_(pa.int64()),
        "prefix": pa.list_(pa.int64()),
        "typicality": pa.float64(),
    }
)
_SHINGLE_SETS_SCHEMA = (
    "row_key struct<doc_id: long, content: long>, size long, set_id binary, group binary, "
    "shared array<long>, prefix array<long>, typicality double"
)


def build_shingle_sets(
    docs_df: DataFrame, n_words: int, threshold: JaccardThreshold
) -> DataFrame:
    """Build the shingle set and its filtering prefix for each document.

    Returns:
        One row per document with its ``row_key`` and set ``size``. The remaining columns are null
        if the document cannot be similar to any other. ``set_id`` identifies identical sets, and
        ``group`` identifies sets with the same size and prefix. ``shared`` lists the shingles that
        also occur in other documents, rarest first. Similar sets always have a ``prefix`` shingle
        in common. ``typicality`` is the mean log document frequency of the shingles; among
        near-duplicates, the original scores highest.
    """
    blocks = Blocks.of(docs_df)
    n_blocks = blocks.n_blocks
    hash_key = np.uint64(secrets.randbits(64) | 1)

    def build_block_sets(block: pa.Table, messages: pa.Table) -> pa.Table:
        shingles, offsets = hash_shingles(block["text"], n_words, hash_key)
        doc_freqs = KeyCounts(messages, n_blocks).of(shingles)
        records = [
            _build_shared_shingles_record(shingles[a:b], doc_freqs[a:b], threshold)
            for a, b in pairwise(offsets)
        ]
        sets = pa.Table.from_pylist(records, _SHARED_SHINGLES_SCHEMA)
        sets_with_size = sets.add_column(0, "size", pa.array(np.diff(offsets)))
        return sets_with_size.add_column(0, "row_key", block["row_key"].cast(_ROW_KEY))

    counts_df = blocks.count_keys(
        lambda block: hash_shingles(block["text"], n_words, hash_key)[0]
    )
    return blocks.apply(counts_df, build_block_sets, _SHINGLE_SETS_SCHEMA)


def hash_shingles(
    texts: pa.ChunkedArray, n_words: int, hash_key: np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text offsets.

    A text with fewer than ``n_words`` words produces a single shingle, or none if it has no words.
    """
    chunks = [
        _hash_chunk(texts[rows], n_words, hash_key)
        for rows in text_chunk_slices(texts, _CHUNK_BYTES)
    ]
    shingles, sizes = (np.concatenate(arrays) for arrays in zip(*chunks, strict=True))
    return shingles, lengths_to_offsets(sizes)


def _hash_chunk(
    texts: pa.ChunkedArray, n_words: int, hash_key: np.uint64
) -> tuple[np.ndarray, np.ndarray]:
    word_hashes, word_offsets = hash_words(*flatten_terminated(texts), hash_key)
    lengths = np.diff(word_offsets)
    # Zero-pad each text so that a short text's shingle does not include words from the next one.
    starts = lengths_to_offsets(lengths + n_words)
    padded = np.zeros(starts[-1] + n_words, np.uint64)
    padded[concat_ranges(starts[:-1], lengths)] = word_hashes
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(n_words):
        rolling_hashes *= GOLDEN_GAMMA
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]

    n_shingles = np.maximum(lengths - n_words + 1, lengths > 0)
    shingles = mix64(rolling_hashes[concat_ranges(starts[:-1], n_shingles)])
    text_idx = parent_indices(n_shingles)
    for start, stop in pairwise(lengths_to_offsets(n_shingles).tolist()):
        shingles[start:stop].sort()
    is_first = changes(shingles, text_idx)
    return shingles[is_first], n_shingles - np.bincount(
        text_idx[~is_first], minlength=len(texts)
    )


def _build_shared_shingles_record(
    shingles: np.ndarray, doc_freqs: np.ndarray, threshold: JaccardThreshold
) -> dict:
    size = len(shingles)
    n_shared = np.count_nonzero(doc_freqs > 1)
    prefix_length = n_shared - threshold.least_overlap(size) + 1
    if not size or prefix_length < 1:
        return {}
    shared = shingles[np.argsort(doc_freqs, kind="stable")[-n_shared:]].view(np.int64)
    return {
        "set_id": xxh3_128_digest(shingles),
        "group": xxh3_128_digest(shared[:prefix_length], seed=size),
        "shared": shared,
        "prefix": shared[:prefix_length],
        "typicality": np.log(doc_freqs).mean(),
    }
