"""Preliminary estimates from a sample of the request log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, pmod, xxhash64

from navflow.functions.labels import source_or_page
from navflow.operators.pageviews import page_views
from navflow.vocabulary import DEFAULT_SITE, Site


def sample_requests(
    requests: DataFrame, sampling_factor: int = 10, seed: int = 0
) -> DataFrame:
    """Sample each row of a Parquet log with probability ``1 / sampling_factor``.

    Rows are selected by a hash of the request ID, file name and row index, so the sample is
    deterministic regardless of cluster size and duplicate requests are sampled independently.
    """
    metadata = requests.metadataColumn("_metadata")
    row_hash = xxhash64(
        "request_id", metadata["file_name"], metadata["row_index"], lit(seed)
    )
    return requests.filter(pmod(row_hash, lit(sampling_factor)) == 0)


def sampled_source_totals(
    requests: DataFrame, sampling_factor: int = 10, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Estimate each edition's views by traffic source, classifying only the sampled rows."""
    return (
        page_views(sample_requests(requests, sampling_factor), site=site)
        .groupBy("lang", source_or_page("prev").alias("source"))
        .agg(count("*").alias("n_sampled"))
        .withColumn("approx_requests", col("n_sampled") * sampling_factor)
    )
