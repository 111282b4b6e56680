"""Tests for block-partitioned message passing, checked against plain loops over the edges."""

import random

import numpy as np
import pytest

from navflow.graph import blocks
from navflow.graph.blocks import MessageSpec, in_blocks
from navflow.graph.structure import Graph
from navflow.sources.small_tables import create_small_dataframe
from tests.support import sum_plan_metric, rows

EDGES_SCHEMA = "src long, dst long, weight double"


def steps(n):
    return [lambda _, received: received] * n


@pytest.mark.parametrize(
    ("n_random_edges", "block_bytes"), [(300, 2**28), (300, 5000), (0, 5000)]
)
def test_messages_traverse_each_edge_once_per_direction(
    spark, monkeypatch, n_random_edges, block_bytes
):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", block_bytes)
    rng = random.Random(0)
    ids = [-(2**63), *range(-30, 30), 2**63 - 1]
    edges = [
        (*rng.sample(ids[:50], 2), float(rng.randint(1, 5)))
        for _ in range(n_random_edges)
    ]
    # Add two hubs, and enough endpoints missing from the node table to fill entire blocks.
    edges += [(ids[0], b, 2.0) for b in ids[1:40]] + [
        (a, ids[-1], 3.0) for a in ids[10:50]
    ]
    edges += [edge for i in range(100, 200) for edge in [(0, i, 1.0), (i, 1, 1.0)]]
    forward = backward = {node: float(i) for i, node in enumerate(ids)}
    schema = "id long, name string, along double, against double"
    nodes = create_small_dataframe(
        spark, [(n, str(n), forward[n], backward[n]) for n in ids], schema
    )
    for _ in range(2):
        forward = {
            n: sum(w * forward.get(a, 0) for a, b, w in edges if b == n) for n in ids
        }
        backward = {
            n: sum(w * backward.get(b, 0) for a, b, w in edges if a == n) for n in ids
        }

    graph = Graph(nodes, create_small_dataframe(spark, edges, EDGES_SCHEMA))
    with in_blocks(graph, MessageSpec(["along"], ["against"])) as advance:
        assert rows(advance(nodes, steps(2))) == [
            (n, str(n), forward[n], backward[n]) for n in ids
        ]


@pytest.mark.parametrize("ids", [[], [1, 2]])
def test_isolated_nodes_receive_default_value(spark, ids):
    nodes = create_small_dataframe(
        spark, [(node, 0) for node in ids], "id long, label long"
    )
    graph = Graph(nodes, create_small_dataframe(spark, [], "src long, dst long"))
    with in_blocks(
        graph, MessageSpec(["label"], combine=np.minimum, nothing=9)
    ) as advance:
        assert rows(advance(nodes, steps(1))) == [(node, 9) for node in ids]


def test_dense_graph_step_shuffles_less_than_one_byte_per_edge(spark, monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BYTES", 2**20)
    nodes = spark.range(300).selectExpr("id", "1D AS value")
    edges = spark.range(300).toDF("src").crossJoin(spark.range(300).toDF("dst"))
    with in_blocks(Graph(nodes, edges), MessageSpec(["value"])) as advance:
        assert (
            sum_plan_metric(advance(nodes, steps(3)), "Exchange", "dataSize")
            < 3 * 300**2
        )
