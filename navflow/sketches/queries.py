"""Built-in approximate queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from navflow.operators.pageviews import page_views
from navflow.sketches import distinct, frequencies, sampling
from navflow.sources.inputs import Inputs
from navflow.sources.scratch import output_folder


def approx_distinct_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per edition and day, then estimate the distinct pairs per period."""
    path = output_folder(spark)
    distinct.write_pair_sketches(page_views(Inputs(spark, data_dir).requests), path)
    return distinct.approx_distinct_pairs(distinct.read_pair_sketches(spark, path))


def approx_distinct_referers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct referrer URLs for each title."""
    return distinct.approx_distinct_referers(
        page_views(Inputs(spark, data_dir).requests)
    )


def approx_count_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of pair counts per release and type."""
    return frequencies.approx_count_quantiles(Inputs(spark, data_dir).releases)


def approx_heavy_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which (origin, title) pairs account for at least 0.1% of all views."""
    return frequencies.approx_heavy_pairs(page_views(Inputs(spark, data_dir).requests))


def sampled_source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each edition's traffic by source from a 10% sample of requests."""
    return sampling.sampled_source_totals(Inputs(spark, data_dir).requests)
