"""Entry points that run each model on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from navflow.models import (
    automation,
    embeddings,
    forecast,
    link_use,
    next_article,
    source_profiles,
)
from navflow.operators.pages import Snapshot
from navflow.operators.pageviews import page_views
from navflow.sources.inputs import Inputs


def next_article_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a next-article model on earlier releases and evaluate it on the latest one."""
    return next_article.next_article_model(Inputs(spark, data_dir).releases)


def recommend_next_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend the top five next articles for each article."""
    return next_article.recommend_next_articles(Inputs(spark, data_dir).releases)


def predict_link_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every link between articles with its predicted probability of being followed."""
    inputs = Inputs(spark, data_dir)
    return link_use.predict_link_use(inputs.releases, Snapshot.from_dumps(inputs.dumps))


def forecast_pair_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each pair's count in the latest release from the earlier releases."""
    return forecast.forecast_pair_traffic(Inputs(spark, data_dir).releases)


def cluster_source_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group articles into five clusters by their traffic source distribution."""
    return source_profiles.cluster_source_profiles(Inputs(spark, data_dir).releases)


def article_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 16-dimensional embeddings in which articles that are read together are close."""
    return embeddings.article_embeddings(Inputs(spark, data_dir).releases)


def flag_automated_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transitions per edition and month, flagging those whose timing looks automated."""
    inputs = Inputs(spark, data_dir)
    views = page_views(inputs.requests)
    return automation.flag_automated_traffic(views, Snapshot.from_dumps(inputs.dumps))
