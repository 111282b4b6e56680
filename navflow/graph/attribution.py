"""Attribution of traffic to external sources by tracing click paths backwards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from navflow.graph.structure import Graph, along_edges, assign_node_ids
from navflow.operators.flows import arrivals, sum_flows
from navflow.operators.pairs import join_on_prev
from navflow.sources.scratch import IterationState, checkpoint
from navflow.sources.small_tables import create_small_dataframe
from navflow.vocabulary import SOURCE_COLUMNS, SOURCE_IDS

STEPS_PER_PASS = 5


def source_attribution(releases: DataFrame, max_steps: int = 10) -> DataFrame:
    """Compute, per title, the probability that a visit began at each source within ``max_steps``.

    A visit is traced backwards by choosing one of the title's referrers in proportion to its
    request count. The five probabilities sum to less than 1 if a path exceeds ``max_steps`` or
    ends before reaching a source.
    """
    graph = _build_arrival_graph(releases)
    columns = list(SOURCE_COLUMNS.values())
    probabilities = create_small_dataframe(
        releases.sparkSession,
        [
            (SOURCE_IDS[source], *[float(source == s) for s in SOURCE_COLUMNS])
            for source in SOURCE_COLUMNS
        ],
        ", ".join(["id bigint", *[f"{name} double" for name in columns]]),
    )
    # Only source nodes have self-loops, and a weight of 1 preserves their values.
    weight = when(col("is_own"), 1.0).otherwise(col("weight"))
    weighted_sums = [F.sum(weight * col(name)).alias(name) for name in columns]
    state = IterationState()
    with along_edges(Graph(probabilities, graph.edges)) as send:
        for step in range(1, max_steps + 1):
            probabilities = (
                send(probabilities).groupBy(col("dst").alias("id")).agg(*weighted_sums)
            )
            if step % STEPS_PER_PASS == 0 or step == max_steps:
                probabilities = state.advance(probabilities)
    attributed = graph.nodes.join(probabilities, "id", "left").fillna(0.0, columns)
    return attributed.select("lang", "title", *columns)


def _build_arrival_graph(releases: DataFrame) -> Graph:
    """Build the graph of titles with arrivals, normalizing edge weights by destination inflow."""
    flows = checkpoint(sum_flows(arrivals(releases)))
    titles = assign_node_ids(
        flows.groupBy("lang", col("curr").alias("title")).agg(
            F.sum("n").alias("inflow")
        )
    )
    source_ids = [when(col("prev") == label, id_) for label, id_ in SOURCE_IDS.items()]
    edges = (
        join_on_prev(flows, titles.drop("inflow").toDF("lang", "prev", "src"), "left")
        .withColumn("src", coalesce(*source_ids, "src"))
        .filter(col("src").isNotNull())
        .join(titles.toDF("lang", "curr", "inflow", "dst"), ["lang", "curr"])
        .select("src", "dst", (col("n") / col("inflow")).alias("weight"))
    )
    return Graph(titles.drop("inflow"), checkpoint(edges))
