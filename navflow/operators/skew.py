"""Skew-aware joins that distribute hot keys across tasks.

Adaptive query execution (AQE) splits skewed partitions when both sides of a join come directly
from a shuffle, and plain lookups rely on that. These joins cover the remaining cases: keys that
are always hot, a side aggregated on the join key, a side that is bucketed or preserves its
partitioning across iterations, and joins whose output is much larger than their input.

Salts are derived from a hash of the row, so partitioning is deterministic across task retries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from navflow.session import shuffle_partitions
from navflow.sources.small_tables import (
    broadcast_if_small,
    broadcast_unless_empty,
    reads_little,
)

# Session config key and default for the maximum rows per key in a single task.
ROWS_PER_SHARD_SETTING = "spark.navflow.rowsPerShard"
ROWS_PER_SHARD = 50_000

# Fewer rows than this are never worth splitting.
MIN_ROWS_PER_SHARD = 64

# Shrink shards by this factor in many-to-many joins, where each row has many matches.
MANY_TO_MANY_COST = 50

# Expected number of sampled rows for the smallest key that qualifies as hot.
_SAMPLED_ROWS_PER_KEY = 50

_SALT = "salt"
_SHARDS = "n_shards"


def rows_per_shard(spark: SparkSession) -> int:
    """Return the configured maximum rows per key in a single task."""
    return int(spark.conf.get(ROWS_PER_SHARD_SETTING, str(ROWS_PER_SHARD)))


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    is_hot: Column,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting known hot keys to distribute them across all tasks.

    ``is_hot`` is a predicate on the key columns. Hot rows in ``lookup`` are replicated once per
    shard.
    """
    n_shards = when(is_hot, _max_shards(rows)).otherwise(1)
    salted = _add_salt(rows, n_shards, _SALT)
    replicated = _replicate_per_salt(lookup, n_shards, _SALT)
    return salted.join(replicated, [*keys, _SALT], how).drop(_SALT)


def skew_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left join, detecting and salting the hot keys in ``rows``.

    ``rows`` is read twice, so checkpoint it if it is expensive to compute.
    """
    hot_keys = HotKeys.find(rows, keys)
    return (
        hot_keys.spread(rows)
        .join(hot_keys.copy(lookup), hot_keys.join_keys, how)
        .drop(hot_keys.salt)
    )


def balanced_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Join like :func:`skew_join`, but also salt keys that exceed the average partition size.

    This balances the load when there are many small tasks. ``rows`` is read twice, plus once more
    for a count unless ``n_rows`` provides an estimate.
    """
    spark = rows.sparkSession
    n_rows = rows.count() if n_rows is None else n_rows
    rows_per_task = max(n_rows // shuffle_partitions(spark), MIN_ROWS_PER_SHARD)
    hot_keys = HotKeys.find(
        rows, keys, row_cost=max(rows_per_shard(spark) // rows_per_task, 1)
    )
    return (
        hot_keys.spread(rows)
        .join(hot_keys.copy(lookup), hot_keys.join_keys)
        .drop(hot_keys.salt)
    )


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    measured: DataFrame | None = None,
    hashes: Sequence[int] | None = None,
) -> DataFrame:
    """Run an inner, left or anti join without shuffling rows that have hot keys.

    Those rows are joined in place against a broadcast of the few matching lookup rows. The lookup
    side is not salted, so it may be bucketed, and no session config is required.

    Args:
        rows: Left side. Read up to three times, so materialize it if it is expensive to compute.
        lookup: Right side, with roughly one row per key and the same key types as ``rows``.
        keys: Join key columns.
        how: Join type.
        measured: A cheaper DataFrame to scan for hot keys instead of ``rows``.
        hashes: Precomputed hot key hashes from :func:`find_hot_key_hashes`.
    """
    if hashes is None:
        measured = rows if measured is None else measured
        # Spark uses a broadcast join for two small tables, so key skew is not a concern.
        is_small = reads_little(measured) and reads_little(lookup)
        hashes = [] if is_small else find_hot_key_hashes(measured, keys)[0]
    if not hashes:
        return rows.join(lookup, [*keys], how)
    is_hot = expr(
        f"xxhash64({', '.join(keys)}) IN ({', '.join(f'{h}L' for h in hashes)})"
    )
    hot_joined = rows.filter(is_hot).join(
        broadcast_if_small(lookup.filter(is_hot)), [*keys], how
    )
    return rows.filter(~is_hot).join(lookup, [*keys], how).union(hot_joined)


def find_hot_key_hashes(rows: DataFrame, *key_sets: Sequence[str]) -> list[list[int]]:
    """Return hashes of keys estimated by sampling to exceed half the average partition size.

    A single scan produces one list per set of key columns. Each list has at most twice as many
    hashes as there are shuffle partitions. Keys with few rows are excluded.
    """
    spark = rows.sparkSession
    max_hot_keys = 2 * shuffle_partitions(spark)
    min_rows = rows_per_shard(spark) // 10 + 1
    fraction = min(_SAMPLED_ROWS_PER_KEY / min_rows, 1.0)
    # Emit an extra null hash per row; its count gives the sample size.
    hashes = posexplode(array(*[xxhash64(*keys) for keys in key_sets], lit(None)))
    sampled = rows.sample(fraction, seed=0).select(hashes.alias("set_no", "hash"))
    counts = sampled.groupBy("set_no", "hash").count()
    top_counts = (
        counts.orderBy(desc("count")).limit(len(key_sets) * max_hot_keys + 1).collect()
    )
    n_sampled = sum(n_rows for _, key_hash, n_rows in top_counts if key_hash is None)
    threshold = max(n_sampled / max_hot_keys, min_rows * fraction)
    hot_hashes = [
        (set_no, key_hash)
        for set_no, key_hash, n_rows in top_counts
        if n_rows > threshold
    ]
    return [
        sorted(key_hash for set_no, key_hash in hot_hashes if set_no == i)
        for i in range(len(key_sets))
    ]


def grid_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Run a many-to-many inner join, salting both sides to split hot keys into small grid cells.

    Both sides are read twice, so checkpoint them if they are expensive to compute. If ``n_rows``
    provides a row count estimate, cells are also capped at the average partition size.
    """
    spark = left.sparkSession
    row_cost = MANY_TO_MANY_COST
    if n_rows is not None:
        rows_per_side = max(
            n_rows // (2 * shuffle_partitions(spark)), MIN_ROWS_PER_SHARD
        )
        row_cost = max(row_cost, rows_per_shard(spark) // rows_per_side)
    hot_left = HotKeys.find(left, keys, row_cost, "left_salt")
    hot_right = HotKeys.find(right, keys, row_cost, "right_salt")
    join_keys = list(dict.fromkeys(hot_left.join_keys + hot_right.join_keys))
    if join_keys == [*keys]:
        return left.join(right, join_keys)
    # Use a fixed partition count, since input size is a poor predictor of output size.
    n_partitions = shuffle_partitions(spark)
    salted_left = hot_right.copy(hot_left.spread(left)).repartition(
        n_partitions, *join_keys
    )
    salted_right = hot_left.copy(hot_right.spread(right)).repartition(
        n_partitions, *join_keys
    )
    return salted_left.join(salted_right, join_keys).drop(hot_left.salt, hot_right.salt)


@dataclass(frozen=True)
class HotKeys:
    """Keys with too many rows for a single task, along with their shard counts.

    Attributes:
        keys: Key columns.
        shards: Shard count per hot key, broadcast only if small. None if there are no hot keys,
            in which case salting is skipped.
        salt: Name of the salt column, which holds the shard index within a key.
    """

    keys: Sequence[str]
    shards: DataFrame | None
    salt: str

    @classmethod
    def find(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        row_cost: int = 1,
        salt_col: str = _SALT,
    ) -> HotKeys:
        """Detect hot keys by counting rows per key, weighting each row by ``row_cost``."""
        spark = rows.sparkSession
        shard_size = max(rows_per_shard(spark) // row_cost, 1)
        n_shards = least(ceil(col("n_rows") / shard_size), lit(_max_shards(rows)))
        shard_counts = (
            rows.groupBy(*keys)
            .agg(count("*").alias("n_rows"))
            .filter(col("n_rows") > shard_size)
            .select(*keys, n_shards.alias(_SHARDS))
        )
        return cls(keys, broadcast_unless_empty(shard_counts), salt_col)

    @property
    def join_keys(self) -> list[str]:
        """Join keys for the outputs of :meth:`spread` and :meth:`copy`."""
        return [*self.keys] if self.shards is None else [*self.keys, self.salt]

    def spread(self, rows: DataFrame) -> DataFrame:
        """Salt each hot-key row, assigning it to one of the key's shards."""
        if self.shards is None:
            return rows
        return _add_salt(self._with_shards(rows), col(_SHARDS), self.salt).drop(_SHARDS)

    def copy(self, rows: DataFrame) -> DataFrame:
        """Replicate each hot-key row to all of the key's shards."""
        if self.shards is None:
            return rows
        return _replicate_per_salt(
            self._with_shards(rows), col(_SHARDS), self.salt
        ).drop(_SHARDS)

    def _with_shards(self, rows: DataFrame) -> DataFrame:
        return rows.join(self.shards, [*self.keys], "left").fillna(1, [_SHARDS])


def _max_shards(rows: DataFrame) -> int:
    """Return the shard limit, set above the partition count so that shards hash evenly."""
    return 4 * shuffle_partitions(rows.sparkSession)


def _add_salt(rows: DataFrame, n_shards: Column, salt_col: str) -> DataFrame:
    return rows.withColumn(
        salt_col, pmod(xxhash64(*rows.columns), n_shards).cast("int")
    )


def _replicate_per_salt(rows: DataFrame, n_shards: Column, salt_col: str) -> DataFrame:
    return rows.withColumn(
        salt_col, explode(sequence(lit(0), n_shards.cast("int") - 1))
    )
