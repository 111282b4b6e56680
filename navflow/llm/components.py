"""Compute connected components of an edge list without collecting it to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from navflow.graph.chains import follow_chains
from navflow.sources.scratch import IterationState, scratch_scope


def with_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the ``nodes.component`` labels connected by ``edges`` (``src``, ``dst``).

    Each label is replaced with the smallest reachable label. Every iteration points each node to
    its smallest neighbour and contracts the resulting trees to their roots. The iteration count is
    logarithmic in component size. Edges of high-degree nodes are combined map-side before the
    shuffle, and adaptive query execution can split skewed partitions in every join.
    """
    endpoints = [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]
    result_state = IterationState()
    with scratch_scope():
        edge_state = IterationState()
        while True:
            distinct_edges = (
                edges.filter(col("src") != col("dst")).select(*endpoints).distinct()
            )
            edges, n_edges = edge_state.advance_measuring(distinct_edges, count("*"))
            if not n_edges:
                return result_state.advance(nodes)
            pointers = edges.groupBy(col("dst").alias("id")).agg(
                F.min("src").alias("next")
            )
            roots = follow_chains(pointers).select("id", "end")
            nodes = _replace_with_root(nodes, roots, "component")
            edges = _replace_with_root(
                _replace_with_root(edges, roots, "src"), roots, "dst"
            )


def _replace_with_root(df: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    joined = df.join(roots.toDF(column, "root"), column, "left")
    return joined.withColumn(column, coalesce("root", column)).drop("root")
