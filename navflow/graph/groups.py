"""Connected components and communities of the navigation graph, found by multilevel coarsening.

At each level, a node may select one neighbour to merge with. Merged nodes are contracted into a
single node, and the weights of parallel edges are summed. The graph shrinks quickly, so later
levels are cheap, and the number of levels needed for a chain is logarithmic in its length.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from navflow.graph import modularity
from navflow.graph.chains import follow_chains
from navflow.graph.structure import Graph
from navflow.operators.skew import skew_join
from navflow.sources.scratch import IterationState, materialize_measuring, scratch_scope

Step = Callable[[DataFrame], DataFrame]


def navigation_components(releases: DataFrame) -> DataFrame:
    """Return each title's connected component, labelled by its smallest title, and its size."""
    members = _coarsen(Graph.of_movement(releases), _pick_min_neighbor, follow_chains)
    return _label_groups(members, "component")


def navigation_communities(releases: DataFrame) -> DataFrame:
    """Return each title's community in the navigation graph, and the community's size.

    Communities are merged greedily until no merge of two neighbours increases modularity.
    Individual titles then move to neighbouring communities while modularity improves. Both phases
    only follow edges, so no community spans two connected components.
    """
    graph = Graph.of_movement(releases)
    nodes = modularity.compute_node_weights(graph)
    merged = _coarsen(
        Graph(nodes, graph.edges),
        lambda edges: modularity.pick_merges(edges, nodes),
        modularity.accept_merges,
    )
    return _label_groups(modularity.move_nodes(merged, graph.edges), "community")


def _coarsen(graph: Graph, propose_merges: Step, resolve_merges: Step) -> DataFrame:
    """Merge nodes until no more merges are proposed, and return each node with its ``group``.

    ``propose_merges`` maps undirected edges to pointers from ``id`` to ``next``.
    ``resolve_merges`` maps those pointers to the root, ``end``, that each ``id`` merges into.
    """
    edges = graph.edges
    members = graph.nodes.withColumn("group", col("id"))
    edge_state = IterationState()
    member_state = IterationState()
    edges = edge_state.advance(_undirected(edges))
    while True:
        with scratch_scope():
            proposals, n_proposals = materialize_measuring(
                propose_merges(edges), count("*")
            )
            if not n_proposals:
                return members
            roots = resolve_merges(proposals).select("id", "end")
            members = member_state.advance(_replace_with_root(members, roots, "group"))
            contracted = _replace_with_root(
                _replace_with_root(edges, roots, "src"), roots, "dst"
            )
            edges = edge_state.advance(_undirected(contracted))


def _undirected(edges: DataFrame) -> DataFrame:
    """Sum edge weights per unordered node pair, with the smaller id as ``src``.

    A self-loop holds the internal weight of a merged node.
    """
    endpoints = [least("src", "dst").alias("src"), greatest("src", "dst").alias("dst")]
    return edges.groupBy(*endpoints).agg(F.sum("weight").alias("weight"))


def _replace_with_root(df: DataFrame, roots: DataFrame, column: str) -> DataFrame:
    joined = df.join(roots.withColumnRenamed("id", column), column, "left")
    return joined.withColumn(column, coalesce("end", column)).drop("end")


def _pick_min_neighbor(edges: DataFrame) -> DataFrame:
    non_loop_edges = edges.filter(col("src") != col("dst"))
    return non_loop_edges.groupBy(col("dst").alias("id")).agg(
        F.min("src").alias("next")
    )


def _label_groups(members: DataFrame, label_col: str) -> DataFrame:
    titles = members.select("lang", "title", "group")
    groups = titles.groupBy("group").agg(
        F.min("title").alias(label_col), count("*").alias(f"{label_col}_size")
    )
    return skew_join(titles, groups, ["group"]).select(
        "lang", "title", label_col, f"{label_col}_size"
    )
