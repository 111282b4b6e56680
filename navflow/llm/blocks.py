"""Count high-cardinality keys, roughly one per word in the corpus.

One Spark row per key would be many times larger than the text itself. Instead, documents are
hash-partitioned into blocks of a few megabytes, and keys into the same number of buckets. Each
block sends each bucket one message: a row holding its distinct keys and their partial counts as
packed arrays. The bucket sums the counts and replies only for keys that occur more than once. This
pre-aggregation avoids skew, since even a hot key reaches its bucket at most once per block.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, octet_length, pmod, xxhash64
from pyspark.sql.group import GroupedData

from navflow.llm.arrays import as_binary, flatten, run_offsets
from navflow.llm.columns import row_key
from navflow.session import shuffle_partitions

BLOCK_BYTES = 8 << 20
PARCELS = "receiver int, sender int, keys binary, values binary"

# Estimated per-row overhead, so that empty texts also count toward the block size.
_ROW_BYTES = 64


@dataclass(frozen=True)
class Blocks:
    """A corpus partitioned into blocks.

    Attributes:
        rows: Each document's ``row_key`` and binary ``text``, with its block id as ``receiver``.
        n_blocks: The number of blocks, which is also the number of buckets.
    """

    rows: DataFrame
    n_blocks: int

    @classmethod
    def of(cls, docs: DataFrame) -> Blocks:
        """Hash-partition documents by both id and text, which spreads duplicates across blocks."""
        row_bytes = coalesce(octet_length("text"), lit(0)) + _ROW_BYTES
        n_bytes = docs.agg(F.sum(row_bytes)).first()[0] or 1
        n_tasks = shuffle_partitions(docs.sparkSession)
        n_blocks = n_tasks * math.ceil(n_bytes / (n_tasks * BLOCK_BYTES))
        rows = docs.select(row_key(), col("text").cast("binary").alias("text"))
        block_id = pmod(xxhash64("row_key"), lit(n_blocks)).cast("int")
        return cls(rows.withColumn("receiver", block_id), n_blocks)

    def count_keys(self, extract_keys: Callable[[pa.Table], np.ndarray]) -> DataFrame:
        """Count 64-bit keys across all blocks, returning messages for :class:`KeyCounts`."""
        n_blocks = self.n_blocks

        def count_block_keys(block: pa.Table) -> pa.Table:
            bucketed_keys = np.sort(to_bucketed_keys(extract_keys(block), n_blocks))
            offsets = run_offsets(bucketed_keys)
            distinct_keys = bucketed_keys[offsets[:-1]]
            return pack(block, distinct_keys >> 32, distinct_keys, np.diff(offsets))

        partial_counts = group_by_receiver(self.rows).applyInArrow(
            count_block_keys, PARCELS
        )
        return group_by_receiver(partial_counts).applyInArrow(_sum_key_counts, PARCELS)

    def apply(
        self,
        parcels: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup each block's rows with its incoming messages and apply ``func``."""
        return (
            group_by_receiver(self.rows)
            .cogroup(group_by_receiver(parcels))
            .applyInArrow(func, schema)
        )


class KeyCounts:
    """Corpus-wide occurrence counts for the keys of one block.

    Keys are truncated to 32 bits within a bucket, so about one in a thousand collides with another.
    Counts may therefore be overestimated but never underestimated, and are the same in every block.
    """

    def __init__(self, parcels: pa.Table, n_blocks: int) -> None:
        bucket_ids, keys, counts = unpack_messages(parcels)
        self._cells = pd.Index(bucket_ids.astype(np.uint64) << 32 | keys)
        self._counts = np.append(counts, np.uint32(1))
        self._n_blocks = n_blocks

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the count of each key."""
        return self._counts[
            self._cells.get_indexer(to_bucketed_keys(keys, self._n_blocks))
        ]


def to_bucketed_keys(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Reduce each key to a bucket id in the high bits and a 32-bit key in the low bits."""
    return keys // np.uint64((1 << 32) // n_buckets + 1)


def group_by_receiver(df: DataFrame, min_tasks: int = 1) -> GroupedData:
    """Group rows by ``receiver``, distributing receivers evenly across partitions."""
    n_tasks = max(shuffle_partitions(df.sparkSession), min_tasks)
    return df.repartitionById(n_tasks, "receiver").groupBy("receiver")


def build_messages(
    inbox: pa.Table, receivers: np.ndarray, keys: pa.Array, values: pa.Array
) -> pa.Table:
    """Build outgoing messages, using the receiver of ``inbox`` as the sender."""
    sender = pa.repeat(inbox["receiver"][0], len(receivers))
    return pa.table(
        {
            "receiver": receivers.astype(np.int32),
            "sender": sender,
            "keys": keys,
            "values": values,
        }
    )


def pack(
    inbox: pa.Table, receivers: np.ndarray, keys: np.ndarray, values: np.ndarray
) -> pa.Table:
    """Pack 32-bit keys and values into one message per run of equal receivers."""
    offsets = run_offsets(receivers)
    packed = (as_binary(array.astype(np.uint32), offsets) for array in (keys, values))
    return build_messages(inbox, receivers[offsets[:-1]], *packed)


def unpack_messages(parcels: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Unpack messages built by :func:`pack` into parallel sender, key and value arrays."""
    keys, offsets = flatten(parcels["keys"], np.uint32)
    values, _ = flatten(parcels["values"], np.uint32)
    return np.repeat(parcels["sender"].to_numpy(), np.diff(offsets)), keys, values


def _sum_key_counts(parcels: pa.Table) -> pa.Table:
    block_ids, keys, counts = unpack_messages(parcels)
    indexed_keys = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    order = indexed_keys.astype(np.uint32).astype(np.intp)
    offsets = run_offsets(indexed_keys >> 32)
    sums = np.diff(np.cumsum(counts[order], dtype=np.int64)[offsets[1:] - 1], prepend=0)
    totals = np.empty(len(keys), np.uint32)
    totals[order] = np.repeat(
        np.minimum(sums, np.iinfo(np.uint32).max), np.diff(offsets)
    )
    repeated = np.flatnonzero(totals > 1)
    return pack(parcels, block_ids[repeated], keys[repeated], totals[repeated])
