"""Cluster articles by their traffic source distribution."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, transform

from navflow.operators.flows import arrivals, inflow_by_origin
from navflow.sources.scratch import checkpoint_with_metric


def cluster_source_profiles(
    releases: DataFrame, k: int = 5, seed: int = 0
) -> DataFrame:
    """Group the titles of all editions into ``k`` clusters using k-means on their ``shares``.

    ``shares`` splits a title's inbound traffic across the five traffic sources and all pages
    combined, so the clusters separate, for example, search-driven from link-driven articles.
    """
    inflows = (
        arrivals(releases)
        .groupBy("lang", col("curr").alias("title"))
        .agg(array(*inflow_by_origin()).alias("by_origin"), F.sum("n").alias("inflow"))
    )
    shares = transform("by_origin", lambda n: n / col("inflow")).alias("shares")
    profiles, has_distinct_profiles = checkpoint_with_metric(
        inflows.select("lang", "title", shares), F.min("shares") < F.max("shares")
    )
    if not has_distinct_profiles:
        return profiles.withColumn("cluster", lit(0))
    features_df = profiles.withColumn("features", array_to_vector(col("shares")))
    model = KMeans(k=k, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster").fit(
        features_df
    )
    return model.transform(features_df).drop("features")
