"""Range join optimized with logarithmic binning."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, floor, log2, sequence

from navflow.operators.skew import grid_join


def range_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    low: str,
    high: str,
    value: str,
) -> DataFrame:
    """Inner join on ``keys`` and ``low <= value <= high``, for positive integers.

    Values are binned by powers of two, and each left row is joined only to the bins its range
    overlaps. It is therefore never compared with a right row that falls outside the range by more
    than a factor of two, regardless of how many rows share the join key.
    """
    bins = sequence(_log2_bin(low), _log2_bin(high))
    binned_left = left.filter(col(low) <= col(high)).withColumn("band", explode(bins))
    candidates = grid_join(
        binned_left, right.withColumn("band", _log2_bin(value)), [*keys, "band"]
    )
    return candidates.filter(col(value).between(col(low), col(high))).drop("band")


def _log2_bin(column: str) -> Column:
    return floor(log2(column))
