"""Queries that backfill each streaming job from the request log in an input directory.

The log is processed in several micro-batches, with a stop and restart after the first. Output
tables are written to a new directory under ``spark.checkpoint.dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from navflow.operators.pages import Snapshot
from navflow.sources.inputs import Inputs
from navflow.sources.scratch import output_folder
from navflow.streaming.monitors import HourlySources, TrendingTitles
from navflow.streaming.pairs import (
    MonthToDateTransitions,
    PairCounts,
    ThresholdCrossings,
)
from navflow.streaming.replay import replay
from navflow.streaming.requests import UniqueRequests


def stream_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute daily counts of (origin, title) pairs."""
    return replay(_log(data_dir), PairCounts(spark, output_folder(spark)))


def stream_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each edition's month-to-date transitions."""
    snapshot = Snapshot.from_dumps(Inputs(spark, data_dir).dumps)
    return replay(
        _log(data_dir), MonthToDateTransitions(spark, output_folder(spark), snapshot)
    )


def stream_unique_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest human page views exactly once."""
    return replay(_log(data_dir), UniqueRequests(spark, output_folder(spark)))


def stream_hourly_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per traffic source, edition and event-time hour."""
    return replay(_log(data_dir), HourlySources(spark, output_folder(spark)))


def stream_trending_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each edition's ten most viewed titles over a 24-hour sliding window."""
    return replay(_log(data_dir), TrendingTitles(spark, output_folder(spark)))


def stream_threshold_crossings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each (origin, title) pair first exceeded the publication threshold."""
    return replay(_log(data_dir), ThresholdCrossings(spark, output_folder(spark)))


def _log(data_dir: str) -> str:
    return f"{data_dir}/webrequest.parquet"
