"""Graphs represented as node and edge DataFrames, with message passing along the edges."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    stack,
)

from navflow.operators.flows import filter_internal_transitions, sum_flows
from navflow.operators.pages import Snapshot, across_editions, select_articles
from navflow.operators.skew import HotKeys, rows_per_shard, skew_join
from navflow.session import shuffle_partitions
from navflow.sources.scratch import cached, checkpoint, checkpoint_with_metric


@dataclass(frozen=True)
class Graph:
    """The disjoint union of all editions' graphs; no edge crosses editions.

    Attributes:
        nodes: ``lang``, ``title`` and a numeric ``id`` that is unique across editions.
        edges: ``src``, ``dst`` and ``weight``, without self-loops.
    """

    nodes: DataFrame
    edges: DataFrame

    @classmethod
    def of_movement(cls, releases: DataFrame) -> Graph:
        """Build the navigation graph of title transitions, weighted by requests over all months."""
        flows = checkpoint(sum_flows(filter_internal_transitions(releases)))
        endpoints = flows.select("lang", explode(array("prev", "curr")).alias("title"))
        nodes = assign_node_ids(endpoints.distinct())
        edges = (
            flows.join(nodes.toDF("lang", "prev", "src"), ["lang", "prev"])
            .join(nodes.toDF("lang", "curr", "dst"), ["lang", "curr"])
            .select("src", "dst", col("n").cast("double").alias("weight"))
        )
        return cls(nodes, checkpoint(edges))

    @classmethod
    def of_links(cls, snapshot: Snapshot) -> Graph:
        """Build the link graph of all articles, with unit weights and ``page_id`` on each node."""
        nodes = select_articles(snapshot.pages).toDF("lang", "page_id", "title")
        endpoints = map(across_editions, ("from_id", "to_id"))
        edges = (
            snapshot.article_links()
            .select(*endpoints, lit(1.0))
            .toDF("src", "dst", "weight")
        )
        return cls(
            nodes.withColumn("id", across_editions("page_id")), checkpoint(edges)
        )

    def as_probabilities(self) -> Graph:
        """Normalize each edge weight by the total outgoing weight of its source node."""
        out_weights = self.edges.groupBy("src").agg(F.sum("weight").alias("leaving"))
        edges = skew_join(self.edges, out_weights, ["src"]).select(
            "src", "dst", (col("weight") / col("leaving")).alias("weight")
        )
        return Graph(self.nodes, edges)


def assign_node_ids(titles: DataFrame) -> DataFrame:
    """Add an ``id`` ordered by ``lang`` and ``title``, for cluster-independent tie-breaking."""
    sorted_titles = titles.orderBy("lang", "title")
    return checkpoint(sorted_titles.withColumn("id", monotonically_increasing_id()))


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    endpoints = stack(lit(2), "src", "dst", "dst", "src").alias("src", "dst")
    return edges.select(endpoints, "weight")


@contextmanager
def along_edges(
    graph: Graph, to_self: bool = True
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that sends each node's state to its successors and to itself.

    The function takes one row per node ``id`` and returns one message per outgoing edge, with
    ``src``, ``dst``, ``weight`` and the state columns. Self-messages have ``is_own`` set and
    weight 0, so grouping messages by ``dst`` produces the next state without another join.
    Set ``to_self=False`` to omit them, which is useful when only a few nodes send.

    Hub edges are salted across tasks to avoid skew. Materialize the state before the context exits.
    """
    self_loops = graph.nodes.select("id", "id", lit(0.0)).toDF("src", "dst", "weight")
    edges = graph.edges.unionByName(self_loops) if to_self else graph.edges
    hubs = HotKeys.find(graph.edges, ["src"])
    with _prepartition_edges(hubs.spread(edges), hubs.join_keys) as partitioned_edges:

        def send_messages(state: DataFrame) -> DataFrame:
            senders = hubs.copy(state.withColumnRenamed("id", "src")).hint(
                "shuffle_hash"
            )
            messages = partitioned_edges.join(senders, hubs.join_keys)
            return messages.withColumn("is_own", col("src") == col("dst"))

        yield send_messages


@contextmanager
def _prepartition_edges(edges: DataFrame, keys: list[str]) -> Iterator[DataFrame]:
    """Partition the edges once, so each step shuffles only its partially aggregated messages.

    A graph too small to fill the shuffle partitions is left to adaptive query execution instead,
    which runs it with fewer tasks.
    """
    spark = edges.sparkSession
    checkpointed, n_edges = checkpoint_with_metric(edges, count("*"))
    if n_edges < shuffle_partitions(spark) * rows_per_shard(spark):
        yield checkpointed
        return
    with cached(
        checkpointed.repartition(shuffle_partitions(spark), *keys)
    ) as partitioned_edges:
        # The planner only sees a cached table's partitioning once the cache is materialized.
        partitioned_edges.write.format("noop").mode("append").save()
        yield partitioned_edges
