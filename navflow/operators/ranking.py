"""Ranking within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from navflow.sources.scratch import checkpoint


def top_k(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group with a 1-based ``rank``.

    Spark also applies the window group limit before the shuffle, so a task receives at most ``k``
    rows per group from each input partition, regardless of group size. Falls back to
    :func:`rank_all` when ``k`` exceeds the threshold for that optimization.
    """
    threshold = int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    )
    if k > threshold:
        ranked = rank_all(df, group_cols, order_by).drop("group_size")
    else:
        row_number = F.row_number().over(
            Window.partitionBy(*group_cols).orderBy(*order_by)
        )
        ranked = df.withColumn("rank", row_number)
    return ranked.filter(col("rank") <= k)


def rank_all(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight: str | None = None,
) -> DataFrame:
    """Assign 1-based ranks within each group without shuffling a whole group to a single task.

    A global sort splits large groups across evenly sized partitions. A row's rank is its position
    within its group in that partition plus the group's row count in preceding partitions. The
    group columns must not be null.

    Adds ``rank``, ``group_size`` and, if ``weight`` is given, its group sum as ``group_weight``.
    """
    sorted_df = checkpoint(
        df.orderBy(*group_cols, *order_by).withColumns(
            {"slice": spark_partition_id(), "place": monotonically_increasing_id()}
        )
    )
    group_window = Window.partitionBy(*group_cols)
    n_preceding = F.sum("size").over(group_window.orderBy("slice")) - col("size")
    partition_stats = (
        sorted_df.groupBy(*group_cols, "slice")
        .agg(
            F.min("place").alias("first_place"),
            count("*").alias("size"),
            F.sum(weight or lit(1)).alias("slice_weight"),
        )
        .select(
            *group_cols,
            "slice",
            (col("first_place") - n_preceding).alias("place_of_first_rank"),
            F.sum("size").over(group_window).alias("group_size"),
            F.sum("slice_weight").over(group_window).alias("group_weight"),
        )
    )
    rank = (col("place") - col("place_of_first_rank") + 1).cast("int").alias("rank")
    total_cols = ["group_size", "group_weight"] if weight else ["group_size"]
    return sorted_df.join(partition_stats, [*group_cols, "slice"]).select(
        *df.columns, rank, *total_cols
    )
