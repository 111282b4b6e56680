"""Idempotent, recoverable upserts into a plain partitioned Parquet table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct

from navflow.sources import files
from navflow.sources.partitions import overwrite_partitions
from navflow.sources.small_tables import collect_bounded

_PENDING_PREFIX = "_pending-"

# Each task writes one file per table partition. Above this many partitions, rebalance first.
_MAX_FILES_PER_TASK = 4


class UnfinishedMergeError(RuntimeError):
    """Raised when an interrupted merge must be retried before a new merge can start."""


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key, where a merge rewrites only the affected partitions.

    A merge first backs up the affected partitions, then computes the new rows from that backup.
    A retry after an interruption reuses the same backup, so no rows are lost or double-counted.
    Completed merges are recorded by ID and skipped on later runs. Concurrent writers are not
    supported.

    Attributes:
        spark: The session used for reads and writes.
        path: The table directory.
        schema: The table schema as a DDL string.
        key: The columns that uniquely identify a row. Null is treated as a regular key value.
        partition: The partition column. Must be a low-cardinality key column, such as a date.
    """

    spark: SparkSession
    path: str
    schema: str
    key: Sequence[str]
    partition: str

    def read(self, partitions: Sequence | None = None) -> DataFrame:
        """Read the current rows, optionally restricted to the given partitions."""
        files.make_folder(self.spark, self.path)
        df = self.spark.read.schema(self.schema).parquet(self.path)
        return (
            df
            if partitions is None
            else df.filter(col(self.partition).isin(*partitions))
        )

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in ``df``."""
        overwrite_partitions(df, self.path, self.partition)

    def add(self, changes: DataFrame, merge_id: str) -> list:
        """Increment the stored values by those in ``changes``; see :meth:`merge`."""
        sums = [F.sum(name).alias(name) for name in self._values(changes)]
        return self.merge(changes, merge_id, sums)

    def merge(
        self, changes: DataFrame, merge_id: str, aggregates: Sequence[Column]
    ) -> list:
        """Merge existing and incoming rows by key using ``aggregates``.

        ``changes`` is evaluated twice, so materialize it first if it is expensive to compute.

        Returns:
            The partition values present in ``changes``.
        """
        return self._rewrite(
            changes, merge_id, lambda df: df.groupBy(*self.key).agg(*aggregates)
        )

    def upsert(self, changes: DataFrame, merge_id: str) -> list:
        """Update existing rows and insert new ones from ``changes``; see :meth:`merge`."""
        latest_values = max_by(struct(*self._values(changes)), "is_change").alias(
            "newest"
        )
        return self._rewrite(
            changes,
            merge_id,
            lambda df: df.groupBy(*self.key)
            .agg(latest_values)
            .select(*self.key, "newest.*"),
        )

    def insert_missing(self, df: DataFrame) -> None:
        """Append rows whose key is not yet in the table. Retries do not need a merge ID."""
        partitions = self._partitions_of(df)
        missing_df = df.join(self.read(partitions), [*self.key], "anti")
        self._for_writing(missing_df, partitions).write.parquet(
            self.path, "append", self.partition
        )

    def has_merged(self, merge_id: str) -> bool:
        """Return whether the merge with this ID has completed."""
        return files.exists(self.spark, self._receipt(merge_id))

    def _rewrite(
        self,
        changes: DataFrame,
        merge_id: str,
        merge_fn: Callable[[DataFrame], DataFrame],
    ) -> list:
        partitions = self._partitions_of(changes)
        if partitions and not self.has_merged(merge_id):
            old_df = self._save_old_rows(partitions, merge_id).withColumn(
                "is_change", lit(False)
            )
            new_df = changes.withColumn("is_change", lit(True))
            self.replace(
                self._for_writing(merge_fn(old_df.unionByName(new_df)), partitions)
            )
            files.touch(self.spark, self._receipt(merge_id))
        return partitions

    def _save_old_rows(self, partitions: Sequence, merge_id: str) -> DataFrame:
        backup_dir = f"{self.path}.merges/old_rows"
        pending_ids = [
            name.removeprefix(_PENDING_PREFIX)
            for name in files.list_names(self.spark, backup_dir)
            if name.startswith(_PENDING_PREFIX)
            and not self.has_merged(name.removeprefix(_PENDING_PREFIX))
        ]
        if not pending_ids:
            self.read(partitions).write.mode("overwrite").parquet(backup_dir)
            files.touch(self.spark, f"{backup_dir}/{_PENDING_PREFIX}{merge_id}")
        elif pending_ids != [merge_id]:
            raise UnfinishedMergeError(
                f"{self.path}: run merge {pending_ids[0]} again first"
            )
        return self.spark.read.schema(self.schema).parquet(backup_dir)

    def _for_writing(self, df: DataFrame, partitions: Sequence) -> DataFrame:
        if len(partitions) <= _MAX_FILES_PER_TASK:
            return df
        return df.hint("rebalance", self.partition)

    def _partitions_of(self, df: DataFrame) -> list:
        return [
            row[0]
            for row in collect_bounded(
                df.select(self.partition).distinct(), "partitions"
            )
        ]

    def _values(self, changes: DataFrame) -> list[str]:
        return [name for name in changes.columns if name not in self.key]

    def _receipt(self, merge_id: str) -> str:
        return f"{self.path}.merges/finished/{merge_id}"
