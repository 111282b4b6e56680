"""Bow-tie decomposition of each edition's link graph into its core, in and out components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    min_by,
    struct,
    when,
    xxhash64,
)

from navflow.graph.reachability import (
    LOWEST_LABEL,
    contract_edges,
    find_leaders,
    spread_labels,
    strong_components,
)
from navflow.operators.pages import Snapshot, across_editions, select_articles
from navflow.operators.skew import lookup_join
from navflow.sources.scratch import IterationState, materialize, scratch_scope
from navflow.sources.small_tables import broadcast_if_small


def link_bowtie(snapshot: Snapshot) -> DataFrame:
    """Return each article with its strongly connected component and bow-tie zone.

    ``group_id`` is the smallest page id in the component. An edition's core is its largest
    component, with ties broken by smallest id. An article's ``zone`` is ``core`` if it is in the
    core, ``in`` if it can reach the core, ``out`` if it is reachable from the core, and ``apart``
    otherwise. Links are resolved through one redirect.
    """
    result = IterationState()
    with scratch_scope():
        endpoints = map(across_editions, ("from_id", "to_id"))
        links = snapshot.article_links().select(xxhash64("lang"), *endpoints)
        edges = materialize(links.toDF("part", "src", "dst"))
        nodes = select_articles(snapshot.pages).withColumn(
            "id", across_editions("page_id")
        )
        # Articles with the same leader share a component and zone, so contract them into one node.
        leaders = materialize(
            find_leaders(nodes.select("id").dropna().distinct(), edges)
        )
        edges = contract_edges(edges, leaders)
        articles = (
            nodes.join(leaders, "id", "left")
            .drop("id")
            .withColumnRenamed("leader", "id")
        )
        articles = materialize(articles)
        members = materialize(
            _with_groups(
                materialize(_collapse_by_id(articles)), strong_components(edges)
            )
        )

        largest_group = min_by("group_id", struct(-col("group_size"), "group_id"))
        cores = broadcast_if_small(
            members.groupBy("lang").agg(largest_group.alias("core_id"))
        )
        in_core = col("group_id") == col("core_id")
        with_core_id = members.join(cores, "lang")
        seeds = with_core_id.filter(in_core).select(
            "id", lit(LOWEST_LABEL).alias("label")
        )
        zone = (
            when(in_core, "core")
            .when(col("downstream").isNotNull(), "in")
            .when(col("upstream").isNotNull(), "out")
            .otherwise("apart")
        )
        node_zones = with_core_id.join(
            spread_labels(edges, seeds), "id", "left"
        ).withColumn("zone", zone)
        article_zones = lookup_join(
            articles, materialize(node_zones.drop("page_id")), ["lang", "id"], "left"
        )
        return result.advance(
            article_zones.dropna(subset="lang")
            .fillna({"group_size": 1, "zone": "apart"})
            .select("lang", "page_id", "page_title", "group_id", "group_size", "zone")
        )


def _collapse_by_id(nodes: DataFrame) -> DataFrame:
    """Aggregate articles to one row per ``id``.

    Articles with a null id are dropped: they have no links, so they cannot share a component.
    """
    return (
        nodes.dropna(subset="id")
        .groupBy("lang", "id")
        .agg(F.min("page_id").alias("page_id"), count("*").alias("n_articles"))
    )


def _with_groups(nodes: DataFrame, components: DataFrame) -> DataFrame:
    members = materialize(nodes.drop("lang").join(components, "id"))
    groups = members.groupBy("component").agg(
        F.min("page_id").alias("group_id"), F.sum("n_articles").alias("group_size")
    )
    node_groups = lookup_join(members.select("id", "component"), groups, ["component"])
    return (
        nodes.join(node_groups.drop("component"), "id", "left")
        .withColumn("group_id", coalesce("group_id", "page_id"))
        .withColumn("group_size", coalesce("group_size", "n_articles"))
    )
