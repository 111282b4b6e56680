"""Join any number of narrow derived rows to wide rows without shuffling the wide side.

Each task writes its partition as one bucket of a table and tags the rows with the bucket key,
``home``. Derived rows keep that key, so a join shuffles them to the matching bucket.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, lit, pmod, spark_partition_id

from navflow.session import with_settings
from navflow.sources.buckets import BucketSpec
from navflow.sources.scratch import scoped_folder

BUCKET_COLUMN = "home"

# Allow a bucketed join when the table is bucketed by only one of the join keys.
_BUCKETED_JOIN_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.sources.bucketing.enabled": "true",
}


@dataclass(frozen=True)
class ColocatedTable:
    """Materialized ``rows``, bucketed by their ``home`` column."""

    rows: DataFrame
    folder: str
    buckets: BucketSpec

    @classmethod
    def store(cls, df: DataFrame) -> ColocatedTable:
        """Materialize ``df`` once in the shared scratch folder, without shuffling it."""
        spark = df.sparkSession
        max_buckets = int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
        buckets = BucketSpec(
            [BUCKET_COLUMN], min(max(df.rdd.getNumPartitions(), 1), max_buckets)
        )
        keyed = df.withColumn(BUCKET_COLUMN, _task_bucket_key(spark, buckets.n_buckets))
        folder = scoped_folder(spark).path
        buckets.write_in_place(keyed, folder, compression="zstd")
        return cls(spark.read.schema(keyed.schema).parquet(folder), folder, buckets)

    def with_facts(self, derived: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Left join ``derived`` on ``home`` and ``keys``; a task holds only its bucket's share."""
        session = with_settings(self.rows.sparkSession, _BUCKETED_JOIN_CONF)
        bucketed = self.buckets.read(
            session, self.folder, self.rows.schema.toNullable().toDDL()
        )
        return bucketed.join(
            derived.hint("shuffle_hash"), [BUCKET_COLUMN, *keys], "left"
        )


def _task_bucket_key(spark: SparkSession, n_buckets: int) -> Column:
    """Return a per-task key, chosen so that different tasks hash to different buckets."""
    candidates = spark.range(0, 20 * n_buckets, numPartitions=1)
    min_ids = candidates.groupBy(pmod(F.hash("id"), lit(n_buckets))).agg(
        F.min("id").alias(BUCKET_COLUMN)
    )
    keys = sorted(min_ids.toArrow()[BUCKET_COLUMN].to_pylist())
    return from_json(lit(json.dumps(keys)), "array<long>")[
        spark_partition_id() % len(keys)
    ]
