"""Prefix sums within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from navflow.sources.scratch import materialize
from navflow.sources.small_tables import broadcast_if_small


def with_total_before(
    df: DataFrame, group: str, order_by: Sequence[str], value: Column
) -> DataFrame:
    """Add ``total_before``, the exclusive prefix sum of ``value`` within each group.

    Rows are range-partitioned evenly, so a large group spans many tasks. Each partition computes
    a local prefix sum and adds the totals of preceding partitions. ``group`` must not be null.
    """
    partitioned = materialize(
        df.repartitionByRange(group, *order_by).withColumn(
            "slice", spark_partition_id()
        )
    )
    partition_offsets = (
        partitioned.groupBy(group, "slice")
        .agg(F.sum(value).alias("total"))
        .select(
            group,
            "slice",
            _sum_before(col("total"), [group], ["slice"]).alias("carried"),
        )
    )
    total_before = col("carried") + _sum_before(value, [group, "slice"], order_by)
    return partitioned.join(
        broadcast_if_small(partition_offsets), [group, "slice"]
    ).select(*df.columns, total_before.alias("total_before"))


def _sum_before(value: Column, keys: Sequence[str], order_by: Sequence[str]) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum(value).over(window) - value
