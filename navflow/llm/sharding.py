"""Sharding by consistent hashing with virtual nodes and bounded loads.

Each shard owns many virtual nodes on a hash ring. A key maps to the next virtual node clockwise
from its hash, and overflows clockwise until it finds a shard with free capacity. This bounds the
load per shard, and adding a shard moves little more than that shard's share of the rows.

All keys in an arc (the hash range preceding a virtual node) probe the same shards in the same
order. Overflow is therefore computed from per-arc row counts, and each row is assigned by its rank
within its arc.
"""

import math
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64
from xxhash import xxh64_intdigest

from navflow.arguments import ArgumentError
from navflow.llm.columns import row_hash, row_struct
from navflow.llm.running_totals import with_total_before
from navflow.sources.small_tables import create_small_dataframe

# Cap the ring size because the ring and its routing table are sent to every executor.
MAX_RING_POINTS = 1 << 20

_ROUTES_SCHEMA = (
    "route_arc int, first_rank long, n_rows long, shard int, first_slot long, hops int"
)


def assign_shards(
    df: DataFrame,
    n_shards: int,
    key_cols: Sequence[str] = ("doc_id",),
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Assign each row to a shard, adding ``shard``, ``slot`` and ``hops`` columns.

    ``slot`` is a contiguous zero-based index within the shard, and ``hops`` is the number of
    virtual nodes skipped because their shards were full.

    Rows with null or duplicate keys hash to the same position and overflow like any other rows, so
    the load bound still holds. Input columns of any size pass through unchanged, except that those
    named like the three new columns are overwritten. Empty input returns no rows.

    Args:
        df: Input DataFrame with any schema.
        n_shards: Number of shards, numbered from 0.
        key_cols: Columns hashed to position a row on the ring.
        slack: Extra capacity per shard, as a fraction of the mean load. At 0, shard sizes differ
            by at most one row. Higher values reduce overflow.
        virtual_nodes: Number of ring points per shard.
    """
    if (
        min(n_shards, virtual_nodes) < 1
        or n_shards * virtual_nodes > MAX_RING_POINTS
        or slack < 0
    ):
        raise ArgumentError(
            f"a ring needs 1 to {MAX_RING_POINTS} points and no negative slack"
        )
    points, point_shards = build_hash_ring(n_shards, virtual_nodes)

    @arrow_udf("int")
    def find_arc(position: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(points, position.to_numpy()) % len(points), pa.int32()
        )

    hashed_df = df.select(
        row_struct(df), xxhash64(*key_cols).alias("position"), row_hash(df).alias("tie")
    ).withColumn("arc", find_arc("position"))
    arc_sizes = dict(hashed_df.groupBy("arc").count().collect())
    capacities = _shard_capacities(sum(arc_sizes.values()), n_shards, slack)
    routes_df = create_small_dataframe(
        df.sparkSession,
        _route_arcs(arc_sizes, point_shards, capacities),
        _ROUTES_SCHEMA,
    )

    offset = col("total_before") - col("first_rank")
    join_cond = (
        (col("arc") == col("route_arc")) & (offset >= 0) & (offset < col("n_rows"))
    )
    sharded_row = (
        col("row")
        .withField("shard", col("shard"))
        .withField("slot", col("first_slot") + offset)
        .withField("hops", col("hops"))
    )
    return (
        with_total_before(hashed_df, "arc", ["position", "tie"], lit(1))
        .join(broadcast(routes_df), join_cond)
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` to ``<path>/shard=<n>``, sorted by slot.

    A large shard is written by multiple tasks, as Parquet files whose names sort in slot order.
    ``path`` must not already exist.
    """
    sharded_df.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)


def build_hash_ring(n_shards: int, virtual_nodes: int) -> tuple[np.ndarray, list[int]]:
    """Return the sorted ring points and their shards. Adding shards preserves existing points."""
    ring = sorted(
        (xxh64_intdigest(f"{shard}/{node}".encode()) - (1 << 63), shard)
        for shard in range(n_shards)
        for node in range(virtual_nodes)
    )
    return np.array([point for point, _ in ring], np.int64), [
        shard for _, shard in ring
    ]


def _shard_capacities(n_rows: int, n_shards: int, slack: float) -> list[int]:
    base_capacity, remainder = divmod(n_rows + math.ceil(n_rows * slack), n_shards)
    return [base_capacity + (shard < remainder) for shard in range(n_shards)]


def _route_arcs(
    arc_sizes: Mapping[int, int], point_shards: Sequence[int], capacities: Sequence[int]
) -> Iterator[tuple[int, ...]]:
    """Yield the routes that assign each arc's rows to shards.

    All arcs advance clockwise one hop per round, so a shard takes its own keys before any overflow.
    Each route exhausts an arc or fills a shard, so the ring size bounds the number of routes.
    """
    loads = [0] * len(capacities)
    pending = dict(sorted(arc_sizes.items()))
    hops = 0
    while pending:
        for arc, n_pending in pending.items():
            shard = point_shards[(arc + hops) % len(point_shards)]
            if n_assigned := min(n_pending, capacities[shard] - loads[shard]):
                yield arc, arc_sizes[arc] - n_pending, n_assigned, shard, loads[
                    shard
                ], hops
                loads[shard] += n_assigned
                pending[arc] -= n_assigned
        pending = {arc: n_pending for arc, n_pending in pending.items() if n_pending}
        hops += 1
