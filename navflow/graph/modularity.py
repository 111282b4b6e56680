"""Parallel modularity optimization by merging communities and moving individual nodes.

A node's ``strength`` is its weighted degree, and an edition's ``volume`` is the total strength of
its nodes. The gain from merging two nodes is the weight of the edge between them, minus the
product of their strengths divided by the volume.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from navflow.functions.aggregates import sum_if
from navflow.graph.chains import follow_chains
from navflow.graph.structure import Graph, add_reverse_edges
from navflow.operators.skew import skew_join
from navflow.sources.scratch import IterationState, materialize, scratch_scope
from navflow.sources.small_tables import broadcast_if_small

# Only this fraction of nodes may move per pass, so that neighbours rarely just swap communities.
MOVE_PROBABILITY = 0.6

# Stop iterating when no edition's modularity improves by this fraction in a pass.
MIN_IMPROVEMENT = 0.005


def compute_node_weights(graph: Graph) -> DataFrame:
    """Return the nodes with their ``strength`` and their edition's ``volume``."""
    nodes = materialize(graph.nodes.join(_compute_strengths(graph.edges), "id"))
    volumes = nodes.groupBy("lang").agg(F.sum("strength").alias("volume"))
    return nodes.join(broadcast_if_small(volumes), "lang")


def pick_merges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Propose each node's best merge if its gain is positive and the target has higher strength.

    The strength requirement prevents cycles.
    """
    strengths = materialize(
        _compute_strengths(edges).join(nodes.select("id", "volume"), "id")
    )
    gain = col("weight") - col("strength") * col("dst_strength") / col("volume")
    is_stronger = (col("dst_strength") > col("strength")) | (
        (col("dst_strength") == col("strength")) & (xxhash64("dst") > xxhash64("src"))
    )
    # Break ties by edge hash. Breaking them by id would chain an entire uniform region together.
    tie_break = xxhash64(least("src", "dst"), greatest("src", "dst"))
    merge = struct(
        gain.alias("gain"), tie_break, col("dst"), is_stronger.alias("is_stronger")
    )
    return (
        add_reverse_edges(edges.filter(col("src") != col("dst")))
        .join(strengths.toDF("src", "strength", "volume"), "src")
        .join(strengths.drop("volume").toDF("dst", "dst_strength"), "dst")
        .filter(gain > 0)
        .groupBy(col("src").alias("id"), "strength", "volume")
        .agg(F.max(merge).alias("best"))
        .filter("best.is_stronger")
        .select("id", col("best.dst").alias("next"), "best.gain", "strength", "volume")
    )


def accept_merges(picks: DataFrame) -> DataFrame:
    """Return the merges whose gain stays positive when applied together, as ``id`` and ``end``.

    A merge's gain is valid only if its target does not move, so every other node in a chain stays
    fixed. Nodes merging into the same target also reduce each other's gain. They are ordered by
    hash, and each is accepted if its gain exceeds the expected penalty from those preceding it.
    The best candidate for each target is always accepted.
    """
    movable = follow_chains(picks).filter(col("hops") % 2 == 1)
    candidates = materialize(picks.join(movable, "id", "semi"))
    target_stats = candidates.groupBy("next").agg(
        F.sum("strength").alias("queued"),
        F.max(struct("gain", "id"))["id"].alias("best"),
    )
    preceding_strength = _uniform_hash("id", "next") * (col("queued") - col("strength"))
    has_net_gain = col("gain") > col("strength") * preceding_strength / col("volume")
    return (
        skew_join(candidates, target_stats, ["next"])
        .filter(has_net_gain | (col("id") == col("best")))
        .select("id", col("next").alias("end"))
    )


def move_nodes(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Move nodes to their best neighbouring ``group`` and return each edition's best assignment."""
    score = col("score")
    best_score = col("best_score")
    has_improved = score > best_score + MIN_IMPROVEMENT * greatest(
        F.abs(score), lit(1e-6)
    )
    members = members.withColumns({"best_group": col("group"), "best_score": lit(-1.0)})
    state = IterationState()
    iteration = 0
    n_improved = 1
    while n_improved:
        can_move = _uniform_hash("id", lit(iteration)) < MOVE_PROBABILITY
        updates = {
            "group": when(can_move, col("wish")).otherwise(col("group")),
            "best_group": when(score > best_score, col("group")).otherwise(
                col("best_group")
            ),
            "best_score": greatest(score, best_score),
            "has_improved": has_improved,
        }
        with scratch_scope():
            proposals = materialize(_with_preferred_groups(members, edges))
            scored = proposals.join(broadcast_if_small(_modularity(proposals)), "lang")
            updated = scored.withColumns(updates).drop("wish", "inside", "score")
            members, n_improved = state.advance_measuring(
                updated, count_if("has_improved")
            )
        iteration += 1
    return members.withColumn("group", col("best_group"))


def _compute_strengths(edges: DataFrame) -> DataFrame:
    edges_by_node = add_reverse_edges(edges).groupBy(col("src").alias("id"))
    return edges_by_node.agg(F.sum("weight").alias("strength"))


def _uniform_hash(*columns: Column | str) -> Column:
    return xxhash64(*columns) / float(2**64) + 0.5


def _with_preferred_groups(members: DataFrame, edges: DataFrame) -> DataFrame:
    """Add each node's highest-gain community (``wish``) and intra-community weight (``inside``)."""
    group_strengths = materialize(
        members.groupBy("group").agg(F.sum("strength")).toDF("other", "held")
    )
    is_current_group = col("other") == col("group")
    strength_without_node = col("held") - when(
        is_current_group, col("strength")
    ).otherwise(0)
    gain = col("weight") - col("strength") * strength_without_node / col("volume")
    proposals = (
        add_reverse_edges(edges)
        .join(members.select("id", "group").toDF("dst", "other"), "dst")
        .groupBy(col("src").alias("id"), "other")
        .agg(F.sum("weight").alias("weight"))
        .join(members.select("id", "group", "strength", "volume"), "id")
        .join(group_strengths, "other")
        .groupBy("id")
        .agg(
            F.max(struct(gain, is_current_group, "other"))["other"].alias("wish"),
            sum_if(is_current_group, "weight").alias("inside"),
        )
    )
    return members.join(proposals, "id")


def _modularity(members: DataFrame) -> DataFrame:
    """Compute each edition's modularity as ``score``."""
    internal_frac, volume_frac = (
        F.sum(col(name) / col("volume")) for name in ("inside", "strength")
    )
    groups = members.groupBy("lang", "group").agg(
        (internal_frac - volume_frac * volume_frac).alias("score")
    )
    return groups.groupBy("lang").agg(F.sum("score").alias("score"))
