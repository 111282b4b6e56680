"""Graph analysis queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from navflow.graph import attribution, bowtie, chains, groups, pagerank, paths, walks
from navflow.operators.pages import Snapshot
from navflow.operators.pageviews import page_views
from navflow.sources.inputs import Inputs


def resolve_redirect_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each redirect to its final page, or flag it as cyclic or broken."""
    inputs = Inputs(spark, data_dir)
    return chains.resolve_redirect_chains(inputs.redirects, inputs.pages)


def redirect_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List multi-hop redirects to repoint at their final article, with the affected page views."""
    inputs = Inputs(spark, data_dir)
    return chains.redirect_repairs(
        inputs.redirects, inputs.pages, page_views(inputs.requests)
    )


def traffic_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute article PageRank on the traffic-weighted navigation graph."""
    return pagerank.traffic_pagerank(Inputs(spark, data_dir).releases)


def link_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute article PageRank on the link graph and report it alongside observed traffic."""
    inputs = Inputs(spark, data_dir)
    return pagerank.link_pagerank(Snapshot.from_dumps(inputs.dumps), inputs.releases)


def click_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shortest-path distance, in clicks, from the front page to each article."""
    return paths.click_distance(Snapshot.from_dumps(Inputs(spark, data_dir).dumps))


def link_bowtie(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each edition's bow-tie structure: the strongly connected core and its in/out sets."""
    return bowtie.link_bowtie(Snapshot.from_dumps(Inputs(spark, data_dir).dumps))


def likeliest_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most probable click path from the front page to each article."""
    return paths.likeliest_paths(Inputs(spark, data_dir).releases)


def source_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each article's traffic to its original source, looking back up to ten clicks."""
    return attribution.source_attribution(Inputs(spark, data_dir).releases)


def navigation_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the navigation graph."""
    return groups.navigation_components(Inputs(spark, data_dir).releases)


def navigation_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of articles that readers mostly navigate within."""
    return groups.navigation_communities(Inputs(spark, data_dir).releases)


def simulate_reader_journeys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate one reading session per (source, title) pair in the latest releases."""
    return walks.simulate_reader_journeys(Inputs(spark, data_dir).releases)
