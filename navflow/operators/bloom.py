"""A Bloom filter built from native Spark expressions, to prune a large table before a shuffle.

Each key sets five bits in one 64-bit word. The words form a small table that is built by an
aggregation and probed through a broadcast join, so no key passes through Python.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

# Session config key for the maximum filter size in words. The default uses about 80 MB per executor.
MAX_WORDS_SETTING = "spark.navflow.bloomFilterMaxWords"
MAX_WORDS = 1 << 21

# The false positive rate is about 1% at the target load and 25% at the maximum load.
_KEYS_PER_WORD = 5
_MAX_KEYS_PER_WORD = 17

_BITS_PER_KEY = 5


def apply_bloom_filter(
    df: DataFrame, key_cols: Sequence[str], keys: DataFrame, n_keys: int
) -> DataFrame:
    """Keep rows whose ``key_cols`` are in ``keys``, plus false positives, without shuffling ``df``.

    If there are too many keys for a filter of the maximum size to be selective, all rows are kept.

    Args:
        df: The large table to filter.
        key_cols: The key columns of ``df``.
        keys: The keys to match, with the same column types and order. Duplicates are allowed.
        n_keys: The approximate number of distinct keys.
    """
    marked = mark_candidates(df, key_cols, keys, n_keys)
    return marked.filter("is_candidate").drop("is_candidate")


def mark_candidates(
    df: DataFrame, key_cols: Sequence[str], keys: DataFrame, n_keys: int
) -> DataFrame:
    """Add ``is_candidate``, which is true for the rows that :func:`apply_bloom_filter` keeps."""
    max_words = int(df.sparkSession.conf.get(MAX_WORDS_SETTING, str(MAX_WORDS)))
    if n_keys > max_words * _MAX_KEYS_PER_WORD:
        return df.withColumn("is_candidate", lit(True))
    n_words = max(min(n_keys // _KEYS_PER_WORD, max_words), 1)
    key_hash = col("key_hash")
    word_index = shiftrightunsigned(key_hash, 32) % n_words
    mask = _bit_mask(key_hash)
    words = (
        keys.select(xxhash64(*keys.columns).alias("key_hash"))
        .groupBy(word_index.alias("word"))
        .agg(bit_or(mask).alias("word_bits"))
    )
    return (
        df.withColumn("key_hash", xxhash64(*key_cols))
        .join(broadcast(words), word_index == col("word"), "left")
        .withColumn("is_candidate", col("word_bits").bitwiseAND(mask) == mask)
        .drop("key_hash", "word", "word_bits")
    )


def _bit_mask(key_hash: Column) -> Column:
    """Build a key's 64-bit mask, using six bits of its hash for each bit position."""
    one = lit(1).cast("long")
    positions = [
        shiftright(key_hash, 6 * i).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    ]
    bits = [
        call_function("shiftleft", one, position.cast("int")) for position in positions
    ]
    return reduce(Column.bitwiseOR, bits)
