"""Shortest and most probable paths from the front page, with no limit on path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, exp, lit, ln, struct

from navflow.graph.structure import Graph, along_edges
from navflow.operators.pages import Snapshot
from navflow.sources.scratch import IterationState
from navflow.vocabulary import FRONT_PAGE

STEPS_PER_PASS = 2


def click_distance(snapshot: Snapshot, start: str = FRONT_PAGE) -> DataFrame:
    """Return each article with its minimum ``clicks`` from ``start``, or null if unreachable.

    Uses breadth-first search: only the current frontier sends messages along its links.
    """
    graph = Graph.of_links(snapshot)
    visited = graph.nodes.filter(col("title") == start).select(
        "id", lit(0).alias("clicks")
    )
    state = IterationState()
    with along_edges(graph, to_self=False) as send:
        depth = max_distance = 0
        while max_distance == depth:
            for _ in range(STEPS_PER_PASS):
                frontier = visited.filter(col("clicks") == depth)
                candidates = send(frontier).select("dst", col("clicks") + 1)
                visited = (
                    visited.union(candidates)
                    .groupBy("id")
                    .agg(F.min("clicks").alias("clicks"))
                )
                depth += 1
            visited, max_distance = state.advance_measuring(visited, F.max("clicks"))
    return graph.nodes.join(visited, "id", "left").select(
        "lang", "page_id", col("title").alias("page_title"), "clicks"
    )


def likeliest_paths(releases: DataFrame, start: str = FRONT_PAGE) -> DataFrame:
    """Return each title reachable from ``start`` with the ``probability`` of its likeliest path.

    ``via`` is the title's predecessor on that path. Uses the Bellman-Ford algorithm on negative
    log probabilities to avoid underflow on long paths. Only titles whose path improved in the last
    step relax their outgoing edges. A path is replaced only by a strictly better one, so ``via``
    never forms a cycle.
    """
    graph = Graph.of_movement(releases)
    best_paths = graph.nodes.filter(col("title") == start).select(
        "id",
        lit(0.0).alias("cost"),
        lit(True).alias("is_new"),
        lit(None).cast("bigint").alias("via"),
    )
    min_cost_path = F.min(struct("cost", "is_new", "via")).alias("route")
    state = IterationState()
    with along_edges(graph.as_probabilities(), to_self=False) as send:
        n_improved = 1
        while n_improved:
            for _ in range(STEPS_PER_PASS):
                candidates = send(best_paths.filter("is_new")).select(
                    "dst", col("cost") - ln("weight"), lit(True), "src"
                )
                prev_paths = best_paths.withColumn("is_new", lit(False))
                best_paths = (
                    prev_paths.union(candidates)
                    .groupBy("id")
                    .agg(min_cost_path)
                    .select("id", "route.*")
                )
            best_paths, n_improved = state.advance_measuring(
                best_paths, count_if("is_new")
            )
    via_titles = graph.nodes.select(
        col("id").alias("via"), col("title").alias("via_title")
    )
    return (
        graph.nodes.join(best_paths, "id")
        .join(via_titles, "via")
        .select("lang", "title", exp(-col("cost")), "via_title")
        .toDF("lang", "title", "probability", "via")
    )
