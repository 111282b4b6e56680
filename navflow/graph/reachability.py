"""Reachability and strongly connected components of directed graphs, with no path length limit.

Each edge has a subgraph id, ``part``. No edge crosses subgraphs, so they are processed in parallel.
"""

from collections import defaultdict
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    lit,
    log2,
    max_by,
    monotonically_increasing_id,
    shiftleft,
    struct,
    when,
    xxhash64,
)

from navflow.graph.blocks import Arrays, MessageSpec, in_blocks
from navflow.graph.structure import Graph
from navflow.operators.skew import HotKeys, lookup_join, rows_per_shard
from navflow.sources.scratch import IterationState, materialize, scratch_scope
from navflow.sources.small_tables import create_small_dataframe

# The minimum possible label, so a node that has it has converged.
LOWEST_LABEL = -(2**63)

STEPS_PER_PASS = 2

# The row limit for task-local propagation doubles each pass, up to this multiple of the shard size.
MAX_TASK_GROWTH = 32

# Hop limit for the leader search. It affects only how much a graph contracts, never reachability.
LEADER_STEPS = 10


def find_leaders(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Map each ``id`` to a ``leader`` in its strongly connected component, defaulting to itself.

    A node's leader is the best-connected node within ``LEADER_STEPS`` hops, provided the forward
    and backward searches agree. Most nodes of a dense component thus share one leader, at the cost
    of a few steps that do not shuffle the edges.

    Args:
        nodes: One row per ``id``.
        edges: ``part``, ``src`` and ``dst``. Scanned four times, so materialize if expensive.
    """
    message_spec = MessageSpec(
        ["upstream"], ["downstream"], np.minimum, np.iinfo(np.int64).max
    )

    def keep_min_labels(current: pa.Table, messages: Arrays) -> Arrays:
        return {
            name: np.minimum(current[name].to_numpy(), messages[name])
            for name in messages
        }

    # The high bits rank a node by its path count, and the low bits make its label unique.
    rank = floor(8 * log2(1 + coalesce("n_paths", lit(0.0))))
    label = monotonically_increasing_id() - shiftleft(rank, 53)
    path_counts = _find_candidate_nodes(edges, round_no=0).select("id", "n_paths")
    labels = materialize(
        nodes.join(path_counts, "id", "left").select("id", label.alias("label"))
    )
    with in_blocks(Graph(labels, edges.select("src", "dst")), message_spec) as advance:
        state = labels.select("id", "label", "label").toDF(
            "id", "upstream", "downstream"
        )
        state = materialize(advance(state, [keep_min_labels] * LEADER_STEPS))
    matched = state.filter(col("upstream") == col("downstream"))
    with_leader = lookup_join(matched, labels.toDF("leader", "upstream"), ["upstream"])
    unmatched = state.filter(col("upstream") != col("downstream"))
    return with_leader.select("id", "leader").union(unmatched.select("id", "id"))


def contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    """Replace edge endpoints with their leaders, then drop duplicate edges and self-loops."""
    for endpoint in ("src", "dst"):
        joined = lookup_join(
            edges, leaders.toDF(endpoint, "leader"), [endpoint], "left"
        )
        remapped = joined.withColumn(endpoint, coalesce("leader", endpoint)).select(
            "part", "src", "dst"
        )
        edges = materialize(remapped.distinct())
    return edges.filter(col("src") != col("dst"))


def strong_components(edges: DataFrame) -> DataFrame:
    """Return the ``id`` and ``component`` of every node on a cycle, plus some singletons.

    Each round assigns random labels, with the minimum going to each subgraph's pivot, its
    best-connected node. A node whose minimum upstream and downstream labels match belongs to that
    label's strongly connected component. The nodes of any other component also share a label pair,
    so edges between nodes with different pairs are dropped, leaving much smaller subgraphs. A giant
    component is thus resolved in the first round, and a chain of n small ones in about log(n).

    Args:
        edges: ``part``, ``src`` and ``dst``, without self-loops.
    """
    schema = "id long, component struct<round: int, part: long, label: long>"
    components = create_small_dataframe(edges.sparkSession, [], schema)
    component_state = IterationState()
    edge_state = IterationState()
    for round_no in count():
        with scratch_scope():
            nodes = materialize(_find_candidate_nodes(edges, round_no))
            pivot_id = max_by("id", struct("n_paths", "label")).alias("id")
            pivots = nodes.groupBy("part").agg(pivot_id).select("id", lit(LOWEST_LABEL))
            reached = spread_labels(edges, nodes.select("id", "label").union(pivots))
            labelled = materialize(nodes.select("id", "part").join(reached, "id"))

            is_assigned = col("upstream") == col("downstream")
            component = struct(lit(round_no), "part", "upstream").cast(
                components.schema[1].dataType
            )
            assigned = labelled.filter(is_assigned).select("id", component)
            components = component_state.advance(components.union(assigned))
            remaining = _filter_intra_class_edges(edges, labelled.filter(~is_assigned))
            edges, n_edges = edge_state.advance_measuring(remaining, F.count("*"))
        if not n_edges:
            return components


def spread_labels(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Propagate the labels of ``seeds`` (``id``, ``label``) forward and backward along the edges.

    Only nodes whose label just decreased send messages, and edges into converged nodes are pruned
    after each pass. Once every remaining subgraph fits in a task, propagation finishes locally, so
    long chains do not cost one pass per hop.

    Returns:
        Each reached ``id``, with the minimum label that reaches it as ``upstream`` and the minimum
        label reachable from it as ``downstream``. A seed is reachable from itself.
    """
    bidirectional = F.stack(lit(2), lit(True), "src", "dst", lit(False), "dst", "src")
    arcs = edges.select("part", bidirectional.alias("is_forward", "src", "dst"))
    directions = explode(array(lit(True), lit(False))).alias("is_forward")
    labels = seeds.select(directions, "id", "label", lit(True).alias("is_new"))
    arc_state = IterationState()
    label_state = IterationState()
    hubs = None
    for pass_no in count():
        converged = labels.filter(col("label") == LOWEST_LABEL).withColumnRenamed(
            "id", "dst"
        )
        arcs = arc_state.advance(
            lookup_join(arcs, converged, ["is_forward", "dst"], "anti")
        )
        arc_counts = arcs.groupBy("is_forward", "part").count()
        max_arcs = rows_per_shard(edges.sparkSession) * min(2**pass_no, MAX_TASK_GROWTH)
        if arc_counts.filter(col("count") > max_arcs).isEmpty():
            labels = labels.drop("is_new").union(
                _propagate_labels_locally(arcs, labels)
            )
            break
        hubs = hubs or HotKeys.find(arcs, ["is_forward", "src"])
        for _ in range(STEPS_PER_PASS):
            labels = _propagate_labels(arcs, labels, hubs)
        labels, n_updated = label_state.advance_measuring(labels, count_if("is_new"))
        if not n_updated:
            break
    return labels.groupBy("id").agg(
        F.min(when(col("is_forward"), col("label"))).alias("upstream"),
        F.min(when(~col("is_forward"), col("label"))).alias("downstream"),
    )


def _find_candidate_nodes(edges: DataFrame, round_no: int) -> DataFrame:
    """Return nodes with both in- and out-edges, with a label and their two-hop path count."""
    endpoints = F.stack(lit(2), "src", lit(True), "dst", lit(False)).alias(
        "id", "leaves"
    )
    n_paths = count_if("leaves").cast("double") * count_if(~col("leaves"))
    return (
        edges.select("part", endpoints)
        .groupBy("part", "id")
        .agg(n_paths.alias("n_paths"))
        .filter(col("n_paths") > 0)
        # This hash is collision-free for distinct numeric ids.
        .withColumn("label", xxhash64(lit(round_no), "id"))
    )


def _filter_intra_class_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keep edges whose endpoints share a ``part`` and labels; each class gets a new ``part``."""
    classes = nodes.select("id", xxhash64("part", "upstream", "downstream"))
    with_src_part = lookup_join(
        edges.drop("part"), classes.toDF("src", "part"), ["src"]
    )
    joined = lookup_join(
        with_src_part, classes.toDF("dst", "dst_part"), ["dst"], measured=edges
    )
    return joined.filter(col("part") == col("dst_part")).select("part", "src", "dst")


def _propagate_labels(arcs: DataFrame, labels: DataFrame, hubs: HotKeys) -> DataFrame:
    frontier = hubs.copy(labels.filter("is_new").withColumnRenamed("id", "src"))
    messages = hubs.spread(arcs).join(frontier, hubs.join_keys)
    return (
        labels.withColumn("is_new", lit(False))
        .union(messages.select("is_forward", "dst", "label", "is_new"))
        .groupBy("is_forward", "id")
        .agg(
            F.min("label").alias("label"),
            F.min(when(~col("is_new"), col("label"))).alias("held"),
        )
        .withColumn("is_new", ~col("label").eqNullSafe(col("held")))
        .drop("held")
    )


def _propagate_labels_locally(arcs: DataFrame, labels: DataFrame) -> DataFrame:
    """Find the minimum label reaching each node via ``arcs``. Each subgraph must fit in a task."""

    def flood_fill(subgraph: pa.Table) -> pa.Table:
        sorted_arcs = (
            subgraph.sort_by("label").select(["label", "src", "dst"]).to_pydict()
        )
        successors, min_labels = defaultdict(list), {}
        for src, dst in zip(sorted_arcs["src"], sorted_arcs["dst"], strict=True):
            successors[src].append(dst)
        for label, start in zip(sorted_arcs["label"], sorted_arcs["src"], strict=True):
            stack = [] if label is None else [start]
            while stack:
                if (node := stack.pop()) not in min_labels:
                    min_labels[node] = label
                    stack += successors[node]
        columns = [
            pa.array(values, pa.int64())
            for values in (min_labels.keys(), min_labels.values())
        ]
        direction = pa.repeat(subgraph["is_forward"][0], len(min_labels))
        return pa.table([direction, *columns], ["is_forward", "id", "label"])

    labelled_arcs = arcs.join(
        labels.withColumnRenamed("id", "src"), ["is_forward", "src"], "left"
    )
    schema = "is_forward boolean, id long, label long"
    return labelled_arcs.groupBy("is_forward", "part").applyInArrow(flood_fill, schema)
