"""PageRank on the navigation and link graphs."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit

from navflow.graph.blocks import Arrays, MessageSpec, Update, in_blocks
from navflow.graph.structure import Graph
from navflow.operators.flows import filter_positive_counts
from navflow.operators.pages import Snapshot
from navflow.sources.scratch import IterationState, temporary
from navflow.sources.small_tables import broadcast_if_small

DAMPING = 0.85
TOLERANCE = 0.01
STEPS_PER_PASS = 6


def pagerank(
    graph: Graph, damping: float = DAMPING, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return the nodes with their PageRank ``score``, normalized per edition.

    With probability ``damping``, the random walk follows an edge chosen by weight. Otherwise, and
    at dangling nodes, it teleports to a random node. Each score's relative error is at most
    ``tolerance``.

    Teleportation is uniform, so scores are proportional to the expected visits when one walk starts
    at each node and stops instead of teleporting. This requires only one normalization at the end
    rather than one per step.
    """
    if not 0 < damping < 1:
        raise ValueError(f"damping must lie between 0 and 1, not {damping}")
    # Visits are never overestimated, so this slightly tighter bound covers the normalization error.
    visits = _count_visits(graph, damping, tolerance / (1 + tolerance))
    node_visits = graph.nodes.join(visits, "id")
    totals = broadcast_if_small(
        node_visits.groupBy("lang").agg(F.sum("visits").alias("all_visits"))
    )
    score = (col("visits") / col("all_visits")).alias("score")
    return node_visits.join(totals, "lang").select(*graph.nodes.columns, score)


def traffic_pagerank(releases: DataFrame) -> DataFrame:
    """Compute each title's PageRank in the graph of observed reader navigation."""
    return pagerank(Graph.of_movement(releases)).drop("id")


def link_pagerank(snapshot: Snapshot, releases: DataFrame) -> DataFrame:
    """Compute each article's link-graph PageRank and its total ``traffic`` across the archive."""
    traffic = (
        filter_positive_counts(releases)
        .groupBy("lang", col("curr").alias("page_title"))
        .agg(F.sum("n").alias("traffic"))
    )
    return (
        pagerank(Graph.of_links(snapshot))
        .withColumnRenamed("title", "page_title")
        .join(traffic, ["lang", "page_title"], "left")
        .fillna(0, ["traffic"])
        .select("lang", "page_id", "page_title", "score", "traffic")
    )


def _count_visits(graph: Graph, damping: float, max_error: float) -> DataFrame:
    """Estimate each node's ``visits``, iterating until the relative error is within ``max_error``."""
    n_nodes = graph.nodes.count()
    initial_values = {"visits": lit(1.0), "walk_length": lit(0.0), "growth": lit(0.0)}
    initial_state = (
        graph.nodes.select("id").dropna().distinct().withColumns(initial_values)
    )
    if not n_nodes:
        return initial_state
    metrics = array(F.max("growth"), F.max(col("walk_length") / col("visits")))
    checkpoints = IterationState()
    with (
        temporary(initial_state) as state,
        temporary(graph.as_probabilities().edges) as edges,
        in_blocks(Graph(state, edges), MessageSpec(["visits"])) as advance,
    ):
        n_steps, error_bound = 0, math.inf
        while error_bound > max_error:
            updates = [
                _make_walk_update(n_steps + i + 1, damping)
                for i in range(STEPS_PER_PASS)
            ]
            n_steps += STEPS_PER_PASS
            state, (growth, mean_length) = checkpoints.advance_measuring(
                advance(state, updates), metrics
            )
            error_bound = _relative_error_bound(
                growth, mean_length, n_steps, n_nodes, damping
            )
    return state


def _make_walk_update(length: int, damping: float) -> Update:
    """Build the update that adds the visits from walks of the given ``length``.

    ``growth`` is the maximum relative increase in visits within a node's block.
    """

    def update(nodes: pa.Table, received: Arrays) -> Arrays:
        visits = 1 + damping * received["visits"]
        # All visits added in a step come from walks of the same length, so lengths are not sent.
        delta = visits - nodes["visits"].to_numpy()
        return {
            "visits": visits,
            "walk_length": nodes["walk_length"].to_numpy() + length * delta,
            "growth": np.full_like(visits, np.max(delta / visits)),
        }

    return update


def _relative_error_bound(
    growth: float, mean_length: float, n_steps: int, n_nodes: int, damping: float
) -> float:
    """Return an upper bound on the relative error of any node's visit count.

    The error is at most the last step's relative ``growth`` times the mean length of all walks to
    the node. Walks counted so far average ``mean_length``, and the rest at most ``tail_length``, so
    ``error <= growth * (mean_length + error * tail_length)``.
    """
    # A node's mean walk length is bounded by the length at which all walks total under one visit.
    horizon = 1 + math.log(n_nodes / (1 - damping) ** 2) / -math.log(damping)
    tail_length = n_steps + 1 + horizon
    return (
        growth * mean_length / (1 - growth * tail_length)
        if growth * tail_length < 1
        else math.inf
    )
