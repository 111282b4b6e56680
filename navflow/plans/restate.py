"""Restate historical releases using current titles and link types."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from navflow.operators.flows import RELEASE_KEY, filter_positive_counts
from navflow.operators.pages import Snapshot
from navflow.operators.pairs import (
    annotate_link_type,
    drop_self_loops,
    join_on_prev,
    merge_pairs,
)
from navflow.operators.skew import HotKeys
from navflow.plans.transitions import SnapshotLookups
from navflow.sources.scratch import checkpoint

_COUNT_COLUMNS = ("n", "n_rows")


def restate_releases(releases: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Resolve both titles of each pair to current articles, re-aggregate, and recompute link types.

    Renaming an article leaves a redirect, so resolving it keeps counts comparable across months.
    Pairs whose pages no longer exist are dropped, and no new threshold is applied. ``n_rows`` is
    the number of source rows merged into each output row.
    """
    lookups = SnapshotLookups.of(snapshot)
    targets = checkpoint(lookups.targets)
    origins = targets.withColumnsRenamed(
        {"curr": "prev", "curr_id": "prev_id", "target": "origin"}
    )
    pairs = filter_positive_counts(releases).select(
        "prev", "curr", *RELEASE_KEY, "n", lit(1).alias("n_rows")
    )
    # AQE cannot split a skewed title's partition when a join shares its shuffle with an aggregation.
    hot_keys = HotKeys.find(pairs, ["curr", "lang"])
    curr_resolved = (
        merge_pairs(
            hot_keys.spread(pairs), _COUNT_COLUMNS, next_join=hot_keys.join_keys
        )
        .join(hot_keys.copy(targets.filter(col("curr_id") >= 0)), hot_keys.join_keys)
        .select(
            *_COUNT_COLUMNS,
            *RELEASE_KEY,
            "prev",
            "curr_id",
            col("target").alias("curr")
        )
    )
    resolved = (
        join_on_prev(curr_resolved, origins)
        .drop("prev")
        .withColumnRenamed("origin", "prev")
    )
    merged = merge_pairs(
        drop_self_loops(resolved),
        _COUNT_COLUMNS,
        next_join=["lang", "prev_id", "curr_id"],
    )
    annotated = annotate_link_type(merged, snapshot.links_for_lookup())
    return annotated.select(*RELEASE_KEY, "prev", "curr", "type", *_COUNT_COLUMNS)
