"""Helpers for writing partitioned tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import collect_set


def repartition_to_cores(df: DataFrame, *cols: str) -> DataFrame:
    """Repartition a scan to the cluster's core count if it has fewer partitions than cores."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= n_cores:
        return df
    return df.repartition(n_cores, *cols)


def overwrite_partitions(
    df: DataFrame, path: str, column: str, values: Collection[str | date] = ()
) -> None:
    """Overwrite only the ``<path>/<column>=<value>`` partitions present in ``df``.

    Spark commits the new partitions after all tasks succeed, so existing data survives a failed
    job. Dynamic overwrite skips partitions that receive no rows; list in ``values`` any that
    should be truncated in that case. These values must be valid in a path without escaping.
    """
    observation = Observation()
    observed_df = (
        df.observe(observation, collect_set(column).alias("values")) if values else df
    )
    (
        observed_df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(column)
        .parquet(path)
    )
    if values:
        empty_df = df.drop(column).limit(0)
        for value in set(values) - set(observation.get["values"]):
            empty_df.write.mode("overwrite").parquet(f"{path}/{column}={value}")
