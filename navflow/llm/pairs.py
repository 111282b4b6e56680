"""Join candidate pairs to the item data needed to verify them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from navflow.operators.skew import HotKeys, rows_per_shard
from navflow.sources.scratch import materialize_measuring


def join_pair_items(pairs: DataFrame, items: DataFrame) -> DataFrame:
    """Join ``items`` to both sides of ``pairs``, adding ``<side>_<column>`` columns.

    The first column of ``items`` is the join key. Hot keys are salted across several tasks.
    """
    pairs, n_pairs = materialize_measuring(pairs, count("*"))
    joined = pairs
    for side in reversed(pairs.columns):
        lookup = items.toDF(side, *(f"{side}_{name}" for name in items.columns[1:]))
        if n_pairs <= rows_per_shard(pairs.sparkSession):
            joined = joined.join(lookup, side)
        else:
            hot = HotKeys.find(pairs, [side])
            joined = (
                hot.spread(joined).join(hot.copy(lookup), hot.join_keys).drop(hot.salt)
            )
    return joined
