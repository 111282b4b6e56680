"""Parquet directories bucketed and sorted by a join key, so joins can skip the shuffle and sort.

Spark tracks bucketing only through its catalog. The entries created here exist just long enough
to write or open the files, so no persistent metastore is required.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from navflow.sources import catalog, files


@dataclass(frozen=True)
class BucketSpec:
    """A layout of ``n_buckets`` files, hash-bucketed and sorted by ``columns``."""

    columns: Sequence[str]
    n_buckets: int

    @property
    def clause(self) -> str:
        """The DDL clause for this bucketing layout."""
        cols_sql = ", ".join(f"`{name}`" for name in self.columns)
        return f"CLUSTERED BY ({cols_sql}) SORTED BY ({cols_sql}) INTO {self.n_buckets} BUCKETS"

    def write(self, df: DataFrame, folder: str, *partition_by: str) -> None:
        """Write to an empty directory, with one file per bucket in each partition."""
        self.write_in_place(
            df.repartition(self.n_buckets, *self.columns), folder, *partition_by
        )

    def write_in_place(
        self, df: DataFrame, folder: str, *partition_by: str, **options: str
    ) -> None:
        """Like :meth:`write`, without a shuffle: each task writes one file per bucket it holds."""
        writer = df.write.options(**options)
        writer.bucketBy(self.n_buckets, *self.columns).sortBy(*self.columns)
        path = files.qualify_path(df.sparkSession, folder)
        with _temporary_table_name(df.sparkSession) as name:
            writer.saveAsTable(name, "parquet", partitionBy=partition_by, path=path)

    def read(self, spark: SparkSession, folder: str, schema: str) -> DataFrame:
        """Read a directory, or one of its partitions, exposing the bucketing to the planner."""
        with _temporary_table_name(spark) as name:
            catalog.create_external_table(spark, name, folder, schema, self.clause)
            return spark.table(name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, preserving its files."""
    name = f"buckets_{uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
