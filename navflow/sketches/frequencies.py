"""Approximate quantiles and heavy hitters of the pair count distribution."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    ceil,
    col,
    count,
    explode,
    from_json,
    greatest,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    to_json,
)

from navflow.operators.flows import RELEASE_KEY
from navflow.operators.ranking import rank_all
from navflow.sources.small_tables import broadcast_unless_empty
from navflow.vocabulary import TYPES

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Partial sketches are merged in this many groups first, so no single task merges them all.
MERGE_GROUPS = 256

_GROUP_KEYS = [*RELEASE_KEY, "type"]
_MAX_EXACT_DOUBLE_INT = 2**53
_PAIR_SCHEMA = "array<string>"


def approx_count_quantiles(
    releases: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of ``n`` per release and type; each result is an observed count.

    Spark's sketch stores doubles, so groups with counts that could lose precision use exact ranks.
    """
    counts = releases.filter(col("n").isNotNull() & col("type").isin(*TYPES)).select(
        *_GROUP_KEYS, "n"
    )
    out_of_range = counts.filter(
        ~col("n").between(-_MAX_EXACT_DOUBLE_INT, _MAX_EXACT_DOUBLE_INT)
    )
    exact_groups = broadcast_unless_empty(out_of_range.select(*_GROUP_KEYS).distinct())
    if exact_groups is None:
        return _sketched_quantiles(counts, percentiles)
    estimates = _sketched_quantiles(
        counts.join(exact_groups, _GROUP_KEYS, "anti"), percentiles
    )
    return estimates.union(
        _exact_quantiles(counts.join(exact_groups, _GROUP_KEYS, "semi"), percentiles)
    )


def _sketched_quantiles(counts: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    values = percentile_approx("n", [p / 100 for p in percentiles], QUANTILE_ACCURACY)
    by_percentile = map_from_arrays(lit(list(percentiles)), "values")
    return (
        counts.groupBy(*_GROUP_KEYS)
        .agg(count("*").alias("n_pairs"), values.alias("values"))
        .select("*", explode(by_percentile).alias("percentile", "approx_n"))
        .select(*_GROUP_KEYS, "percentile", "n_pairs", "approx_n")
    )


def _exact_quantiles(counts: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    target_rank = greatest(ceil(col("group_size") * col("percentile") / 100), lit(1))
    return (
        rank_all(counts, _GROUP_KEYS, ["n"])
        .withColumn("percentile", explode(lit(list(percentiles))))
        .filter(col("rank") == target_rank)
        .select(*_GROUP_KEYS, "percentile", "group_size", "n")
    )


def approx_heavy_pairs(views: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find pairs with at least ``min_share`` of all views, in one pass with bounded memory.

    There are no false negatives, and no pair below half that share is returned. The error in
    ``approx_n`` is less than a quarter of ``min_share * n_total``.
    """
    # A frequent-items sketch that tracks m items has an error below 3 / m of the total.
    max_items_tracked = lit(math.ceil(12 / min_share))
    top_k = lit(math.ceil(2 / min_share))
    pair_json = to_json(array("lang", "prev", "curr"))
    merged = (
        views.filter(col("curr").isNotNull())
        .select(
            pair_json.alias("pair"),
            (spark_partition_id() % MERGE_GROUPS).alias("merge_group"),
        )
        .groupBy("merge_group")
        .agg(
            call_function(
                "approx_top_k_accumulate", col("pair"), max_items_tracked
            ).alias("sketch"),
            count("*").alias("n"),
        )
        .groupBy(lit(True).alias("has_views"))
        .agg(
            call_function(
                "approx_top_k_combine", col("sketch"), max_items_tracked
            ).alias("sketch"),
            F.sum("n").alias("n_total"),
        )
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), top_k)
    pair_fields = from_json("item", _PAIR_SCHEMA)
    return (
        merged.select(inline(top_items), "n_total")
        .filter(col("count") >= 0.75 * min_share * col("n_total"))
        .select(pair_fields[0], pair_fields[1], pair_fields[2], "count", "n_total")
        .toDF("lang", "prev", "curr", "approx_n", "n_total")
    )
