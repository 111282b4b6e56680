"""Vectorized message passing over a block-partitioned graph.

A block is a range of node ids, and a tile holds the edges from one block to another. Edges in a
tile with the same higher-degree endpoint share a lane: a message slot holding one value per step.
The sending block stores the node-to-lane mapping and the receiving block the lane-to-node mapping.
A step therefore shuffles no edges or routing data, and a hub's edges are distributed across the
blocks of its neighbours.
"""

import math
import sys
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr

from navflow.graph.structure import Graph
from navflow.operators.skew import rows_per_shard
from navflow.sources.scratch import cached

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate memory budget for a block's tiles and incoming messages, assuming one lane per edge.
BLOCK_BYTES = 256 * 2**20

_BYTES_PER_EDGE = 32
_SAMPLED_IDS_PER_BLOCK = 500

# Each side of a tile is a routing table that maps nodes in ``block`` to lanes to or from ``other``.
_SIDE = (
    "block int, other int, is_source boolean, n_lanes int,"
    " nodes binary, lanes binary, weights binary"
)
_SIDE_TYPES = (pa.int32(), pa.int32(), pa.bool_(), pa.int32(), *[pa.binary()] * 3)

# A message holds one column: a tile's lane values, or node state if a block sends it to itself.
_MAIL = "block int, other int, name string, payload binary"
_MAIL_TYPES = (pa.int32(), pa.int32(), pa.string(), pa.binary())

Arrays = dict[str, np.ndarray]

# Takes a block's nodes and their aggregated messages, and returns the updated columns.
Update = Callable[[pa.Table, Arrays], Arrays]


@dataclass(frozen=True)
class MessageSpec:
    """The columns that nodes send in each step, and how they are aggregated.

    Attributes:
        forward: Columns sent from source to destination.
        backward: Columns sent from destination to source.
        combine: Commutative, associative function that merges two values for the same node.
        nothing: Identity element of ``combine``, received by nodes with no incoming messages.
    """

    forward: Sequence[str]
    backward: Sequence[str] = ()
    combine: np.ufunc = np.add
    nothing: float = 0

    def sent_from(self, is_source: bool) -> Sequence[str]:
        """Return the columns sent by source nodes if ``is_source``, else by destination nodes."""
        return self.forward if is_source else self.backward


@contextmanager
def in_blocks(
    graph: Graph, messages: MessageSpec
) -> Iterator[Callable[[DataFrame, Sequence[Update]], DataFrame]]:
    """Yield a function that advances the node state by one message-passing step per update.

    The state must have exactly one row per node ``id``, and its schema is preserved. If the edges
    have a ``weight``, messages are multiplied by it. Edges with a missing endpoint are ignored.

    The graph is read three times, and again if an executor is lost, so materialize it if it is
    expensive to compute. Materialize the state before exiting the ``with`` block.
    """
    bounds = _compute_block_bounds(
        graph, len(messages.forward) + len(messages.backward)
    )

    def partition_by_block(df: DataFrame) -> DataFrame:
        return df.repartitionById(len(bounds) + 1, "block")

    def with_block(nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("block", _block_id("id", bounds))

    tiles = graph.edges.withColumns(
        {f"{e}_block": _block_id(e, bounds) for e in ("src", "dst")}
    )
    global_sides = tiles.groupBy("src_block", "dst_block").applyInArrow(
        _split_tile, _SIDE
    )
    nodes = partition_by_block(with_block(graph.nodes.select("id"))).groupBy("block")
    local_sides = (
        partition_by_block(global_sides)
        .groupBy("block")
        .cogroup(nodes)
        .applyInArrow(_to_local_indices, _SIDE)
    )
    with cached(partition_by_block(local_sides).sortWithinPartitions("block")) as sides:
        # Populate the cache: the planner only sees its partitioning once it is materialized.
        sides.write.format("noop").mode("append").save()

        def advance(state: DataFrame, updates: Sequence[Update]) -> DataFrame:
            df = with_block(state)
            for step, update in enumerate([None, *updates]):
                is_last = step == len(updates)
                task = _make_block_task(messages, state.columns, update, is_last)
                blocks = sides.groupBy("block").cogroup(
                    partition_by_block(df).groupBy("block")
                )
                df = blocks.applyInArrow(task, state.schema if is_last else _MAIL)
            return df

        yield advance


def _compute_block_bounds(graph: Graph, n_columns: int) -> list[int]:
    """Compute id range boundaries that roughly balance nodes and edge endpoints across blocks.

    An edition's ids are clustered, so its edges span only a few blocks.
    """
    spark = graph.edges.sparkSession
    n_nodes = graph.nodes.count()
    n_edges = graph.edges.count()
    n_blocks = max(
        math.ceil(
            (n_nodes + n_edges) * (_BYTES_PER_EDGE + 8 * n_columns) / BLOCK_BYTES
        ),
        min(
            math.ceil(n_edges / rows_per_shard(spark)),
            spark.sparkContext.defaultParallelism,
        ),
    )
    if n_blocks <= 1:
        return []
    ids = graph.nodes.select("id").union(
        graph.edges.select(explode(array("src", "dst")))
    )
    fraction = min(_SAMPLED_IDS_PER_BLOCK * n_blocks / (n_nodes + 2 * n_edges), 1.0)
    sample = np.sort(ids.sample(fraction, seed=0).toArrow()["id"].to_numpy())
    return np.unique(sample[np.arange(1, n_blocks) * len(sample) // n_blocks]).tolist()


def _block_id(name: str, bounds: Sequence[int]) -> Column:
    def bisect_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"if({name} < {bounds[mid]}L, {bisect_sql(low, mid)}, {bisect_sql(mid + 1, high)})"

    return expr(bisect_sql(0, len(bounds)))


def _split_tile(tile: pa.Table) -> pa.Table:
    """Split a tile into its source and destination routing tables.

    Each edge is stored at its lower-degree endpoint, and its lane at the higher-degree one.
    """
    src_block = tile["src_block"][0].as_py()
    dst_block = tile["dst_block"][0].as_py()
    src = tile["src"].to_numpy()
    dst = tile["dst"].to_numpy()
    sources, src_idx, out_degree = np.unique(
        src, return_inverse=True, return_counts=True
    )
    targets, dst_idx, in_degree = np.unique(
        dst, return_inverse=True, return_counts=True
    )
    is_fan_out = out_degree[src_idx] > in_degree[dst_idx]
    hub_idx, lanes = np.unique(
        np.where(is_fan_out, src_idx, len(sources) + dst_idx), return_inverse=True
    )
    hub_ids = np.concatenate([sources, targets])[hub_idx]

    def build_side(
        block: int, peer: int, is_source: bool, endpoints: np.ndarray
    ) -> tuple:
        edge_mask = is_fan_out != is_source
        hub_lanes = np.flatnonzero((hub_idx < len(sources)) == is_source)
        ids = np.concatenate([endpoints[edge_mask], hub_ids[hub_lanes]]).astype(
            np.int64
        )
        lane_idx = np.concatenate([lanes[edge_mask], hub_lanes]).astype(np.int32)
        weights = None
        if "weight" in tile.column_names:
            edge_weights = tile["weight"].to_numpy()[edge_mask]
            weights = np.concatenate([edge_weights, np.ones(len(hub_lanes))]).tobytes()
        return (
            block,
            peer,
            is_source,
            len(hub_idx),
            ids.tobytes(),
            lane_idx.tobytes(),
            weights,
        )

    sides = [
        build_side(src_block, dst_block, True, src),
        build_side(dst_block, src_block, False, dst),
    ]
    return _table(sides, _SIDE, _SIDE_TYPES)


def _to_local_indices(sides: pa.Table, nodes: pa.Table) -> pa.Table:
    """Replace the node ids in a block's routing tables with indices into its sorted nodes."""
    ids = np.sort(nodes["id"].to_numpy())
    local_sides = []
    for *metadata, lookup_ids, lanes, weights in _rows(sides) if len(ids) else ():
        lookup_ids = np.frombuffer(lookup_ids, np.int64)
        indices = (
            np.searchsorted(ids, lookup_ids).clip(max=len(ids) - 1).astype(np.int32)
        )
        is_node = ids[indices] == lookup_ids
        lanes = np.frombuffer(lanes, np.int32)[is_node].tobytes()
        weights = None if weights is None else np.frombuffer(weights)[is_node].tobytes()
        local_sides.append((*metadata, indices[is_node].tobytes(), lanes, weights))
    return _table(local_sides, _SIDE, _SIDE_TYPES)


def _make_block_task(
    messages: MessageSpec, columns: list[str], update: Update | None, is_last: bool
) -> Callable[[tuple, pa.Table, pa.Table], pa.Table]:
    """Build the function that processes one block between two shuffles.

    If ``update`` is None, its input is node state rows rather than messages.
    """

    def process_block(key: tuple, sides: pa.Table, incoming: pa.Table) -> pa.Table:
        block = key[0].as_py()
        if update is None:
            state = incoming.select(columns).sort_by("id")
        else:
            payloads = {
                (peer, name): payload for _, peer, name, payload in _rows(incoming)
            }
            if (block, "id") not in payloads:
                return pa.table({})
            state = pa.table(
                {name: _deserialize_array(payloads[block, name]) for name in columns}
            )
            updated = update(state, _receive_messages(messages, sides, state, payloads))
            state = pa.table({name: updated.get(name, state[name]) for name in columns})
        if is_last:
            return state
        state_messages = [
            (block, block, name, _serialize_array(state[name])) for name in columns
        ]
        return _table(
            [*state_messages, *_send_messages(messages, sides, state)],
            _MAIL,
            _MAIL_TYPES,
        )

    return process_block


def _send_messages(
    messages: MessageSpec, sides: pa.Table, state: pa.Table, within_block: bool = False
) -> Iterator[tuple]:
    """Yield messages for other blocks, or only intra-block messages if ``within_block`` is set."""
    for block, peer, is_source, n_lanes, nodes, lanes, weights in _rows(sides):
        if (peer == block) == within_block:
            for name in messages.sent_from(is_source):
                values = state[name].to_numpy()
                outgoing = np.full(n_lanes, messages.nothing, values.dtype)
                _scatter_reduce(
                    messages.combine, values, nodes, weights, outgoing, lanes
                )
                yield peer, block, name, outgoing.tobytes()


def _receive_messages(
    messages: MessageSpec, sides: pa.Table, state: pa.Table, payloads: dict
) -> Arrays:
    local_messages = _send_messages(messages, sides, state, within_block=True)
    payloads = payloads | {
        (peer, name): payload for _, peer, name, payload in local_messages
    }
    received = {
        name: np.full_like(state[name].to_numpy(), messages.nothing)
        for name in (*messages.forward, *messages.backward)
    }
    for _, peer, is_source, _, nodes, lanes, weights in _rows(sides):
        for name in messages.sent_from(not is_source):
            if (peer, name) in payloads:
                values = np.frombuffer(payloads[peer, name], received[name].dtype)
                _scatter_reduce(
                    messages.combine, values, lanes, weights, received[name], nodes
                )
    return received


def _scatter_reduce(
    combine: np.ufunc,
    values: np.ndarray,
    src_indices: pa.Buffer,
    weights: pa.Buffer | None,
    totals: np.ndarray,
    dst_indices: pa.Buffer,
) -> None:
    """Reduce ``values[src_indices]``, optionally weighted, into ``totals[dst_indices]`` in place."""
    gathered = values[np.frombuffer(src_indices, np.int32)]
    if weights is not None:
        gathered *= np.frombuffer(weights)
    combine.at(totals, np.frombuffer(dst_indices, np.int32), gathered)


def _serialize_array(column: pa.ChunkedArray) -> bytes:
    table = pa.table([column], ["values"])
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def _deserialize_array(payload: pa.Buffer) -> pa.Array:
    return pa.ipc.open_stream(payload.to_pybytes()).read_all()[0].combine_chunks()


def _rows(table: pa.Table) -> Iterator[list]:
    """Yield rows without copying binary values. Intended for tables with a few large rows."""
    for row in zip(*table.columns, strict=True):
        yield [c.as_buffer() if pa.types.is_binary(c.type) else c.as_py() for c in row]


def _table(
    rows: Sequence[tuple], schema: str, types: Sequence[pa.DataType]
) -> pa.Table:
    columns = [
        pa.array([row[i] for row in rows], dtype) for i, dtype in enumerate(types)
    ]
    return pa.table(columns, [field.split()[0] for field in schema.split(",")])
