"""Approximate distinct counts using compact, mergeable HyperLogLog sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_format,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    lit,
    when,
    xxhash64,
)

from navflow.functions.dates import DAY_PARTITION_COLUMNS, filed_date
from navflow.sources.partitions import overwrite_partitions

DAILY_SKETCHES = "lang string, n_requests bigint, sketch binary, filed_date date"

# Base-2 logarithms of the bucket counts; the standard errors are 0.8% and 1.6%.
PAIR_PRECISION = 14
REFERER_PRECISION = 12

# Placeholder values logged for requests without a referrer.
BLANK_REFERERS = ("", "-")


def write_pair_sketches(views: DataFrame, path: str) -> None:
    """Write a distinct-pair sketch per edition and partition date, overwriting those dates."""
    pair_hash = xxhash64("prev", "curr", isnull("curr"))
    daily_sketches = views.groupBy("lang", *DAY_PARTITION_COLUMNS).agg(
        count("*").alias("n_requests"),
        hll_sketch_agg(pair_hash, PAIR_PRECISION).alias("sketch"),
    )
    with_date = daily_sketches.withColumn("filed_date", filed_date()).drop(
        *DAY_PARTITION_COLUMNS
    )
    overwrite_partitions(with_date, path, "filed_date")


def read_pair_sketches(spark: SparkSession, path: str) -> DataFrame:
    """Read the table written by :func:`write_pair_sketches`."""
    return spark.read.schema(DAILY_SKETCHES).parquet(path)


def approx_distinct_pairs(daily_sketches: DataFrame) -> DataFrame:
    """Roll up each edition's requests and estimated distinct pairs by day, month and ``all``."""
    periods = [
        date_format("filed_date", pattern) for pattern in ("yyyy-MM-dd", "yyyy-MM")
    ]
    return (
        daily_sketches.withColumn("period", explode(array(*periods, lit("all"))))
        .groupBy("lang", "period")
        .agg(
            F.sum("n_requests").alias("n_requests"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_pairs"),
        )
    )


def approx_distinct_referers(views: DataFrame) -> DataFrame:
    """Count views and estimate the number of distinct referrer URLs for each title."""
    referer_hash = when(~col("referer").isin(*BLANK_REFERERS), xxhash64("referer"))
    sketch = hll_sketch_agg("referer", REFERER_PRECISION)
    return (
        views.filter(col("curr").isNotNull())
        .select("lang", col("curr").alias("page_title"), referer_hash.alias("referer"))
        .groupBy("lang", "page_title")
        .agg(
            count("*").alias("n_views"),
            hll_sketch_estimate(sketch).alias("approx_referers"),
        )
    )
