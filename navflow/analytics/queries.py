"""Predefined report queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from navflow.analytics import articles, journeys, links, referrers, similarity
from navflow.operators.pages import Snapshot, denormalize_redirects
from navflow.operators.pageviews import page_views
from navflow.sources.inputs import Inputs


def top_external_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edition's top 20 search engines and top 20 external sites by referral traffic."""
    return referrers.top_external_hosts(page_views(Inputs(spark, data_dir).requests))


def mobile_desktop_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count frequent page-to-page transitions, split by mobile and desktop site."""
    return referrers.mobile_desktop_transitions(
        page_views(Inputs(spark, data_dir).requests)
    )


def cross_edition_referrals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count referrals from one edition's pages to another edition."""
    return referrers.cross_edition_referrals(
        page_views(Inputs(spark, data_dir).requests)
    )


def article_traffic_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each article's monthly traffic by origin and its onward click rate."""
    return articles.article_traffic_profile(Inputs(spark, data_dir).releases)


def transition_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ranked outbound transition probabilities for each article."""
    return articles.transition_probabilities(Inputs(spark, data_dir).releases)


def top_referrers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five referring pages or sources by traffic per article and release."""
    return articles.top_referrers(Inputs(spark, data_dir).releases)


def traffic_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each release's traffic is across articles."""
    return articles.traffic_concentration(Inputs(spark, data_dir).releases)


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each release's pair counts with the previous release."""
    return journeys.release_diff(Inputs(spark, data_dir).releases)


def reciprocal_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article pairs with two-way traffic and the balance between directions."""
    return journeys.reciprocal_flows(Inputs(spark, data_dir).releases)


def two_step_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return two-hop paths with more than ten expected readers."""
    return journeys.two_step_paths(Inputs(spark, data_dir).releases)


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return article pairs with similar sets of referring pages."""
    return similarity.related_articles(Inputs(spark, data_dir).releases)


def link_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many of each article's links are clicked."""
    inputs = Inputs(spark, data_dir)
    return links.link_usage(inputs.releases, Snapshot.from_dumps(inputs.dumps))


def missing_link_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest links for unlinked article pairs that have traffic between them."""
    inputs = Inputs(spark, data_dir)
    return links.missing_link_candidates(
        inputs.releases, Snapshot.from_dumps(inputs.dumps)
    )


def link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return published pairs whose link has since been added or removed."""
    inputs = Inputs(spark, data_dir)
    return links.link_changes(inputs.releases, Snapshot.from_dumps(inputs.dumps))


def orphan_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return articles that no other article links to, with their view counts."""
    inputs = Inputs(spark, data_dir)
    return links.orphan_articles(
        Snapshot.from_dumps(inputs.dumps), page_views(inputs.requests)
    )
