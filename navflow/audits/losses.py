"""Audits of the traffic that is filtered out of a release."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from navflow.functions.aggregates import total, sum_if
from navflow.functions.labels import is_article
from navflow.operators.pages import (
    Snapshot,
    add_sentinel_pages,
    editions,
    filter_main_namespace,
    landing_pages,
)
from navflow.operators.pairs import count_pairs, join_on_prev, merge_pairs
from navflow.plans.stages import PipelineStages
from navflow.plans.transitions import to_transitions
from navflow.vocabulary import DEFAULT_MIN_COUNT

THRESHOLDS = (0, 1, 2, 5, 10, 20, 50, 100)


def stage_totals(stages: PipelineStages) -> DataFrame:
    """Return row and request counts for each pipeline stage, numbered from 1."""
    totals = [
        stage.select(
            lit(stage_no).alias("stage_no"),
            lit(name).alias("stage"),
            count("*").alias("n_rows"),
            total("n").alias("n_requests"),
        )
        for stage_no, (name, stage) in enumerate(stages._asdict().items(), start=1)
    ]
    return reduce(DataFrame.unionByName, totals)


def dropped_traffic_reasons(
    views: DataFrame,
    pages: DataFrame,
    redirects: DataFrame,
    min_count: int = DEFAULT_MIN_COUNT,
) -> DataFrame:
    """Count each edition's views by ``outcome``: the first matching drop reason, or ``published``.

    Reasons in order of precedence: ``no_snapshot``, ``unknown_curr``, ``unknown_prev``,
    ``rare_pair``, ``self_loop``, ``redirect_prev`` and ``bad_target`` (the target is not an
    article after one redirect hop).
    """
    targets = landing_pages(pages, redirects).select(
        "lang",
        "curr",
        col("page_id").alias("curr_id"),
        is_article().alias("to_article"),
    )
    origins = filter_main_namespace(add_sentinel_pages(pages)).select(
        "lang",
        col("page_title").alias("prev"),
        col("page_id").alias("prev_id"),
        col("page_is_redirect").alias("from_redirect"),
    )
    resolved_pairs = merge_pairs(
        count_pairs(views).join(targets, ["lang", "curr"], "left").drop("curr")
    )
    outcome = (
        when(isnull("curr_id"), "unknown_curr")
        .when(isnull("prev_id"), "unknown_prev")
        .when(col("n") <= min_count, "rare_pair")
        .when(col("prev_id") == col("curr_id"), "self_loop")
        .when(col("from_redirect"), "redirect_prev")
        .when(~col("to_article"), "bad_target")
        .otherwise("published")
    )
    # An edition without pages matches no titles, so it has only one outcome row to relabel
    # as no_snapshot.
    return (
        join_on_prev(resolved_pairs, origins, "left")
        .groupBy("lang", outcome.alias("outcome"))
        .agg(F.sum("n").alias("n_requests"))
        .join(editions(pages).withColumn("has_pages", lit(True)), "lang", "left")
        .select(
            "lang",
            when(col("has_pages"), col("outcome"))
            .otherwise("no_snapshot")
            .alias("outcome"),
            "n_requests",
            (
                col("n_requests") / F.sum("n_requests").over(Window.partitionBy("lang"))
            ).alias("share"),
        )
    )


def threshold_sensitivity(
    views: DataFrame, snapshot: Snapshot, thresholds: Sequence[int] = THRESHOLDS
) -> DataFrame:
    """Count the pairs and requests retained at each ``min_count``, per edition and type."""
    threshold_aggs = [
        struct(
            lit(min_count).alias("min_count"),
            count_if(col("n") > min_count).alias("n_pairs"),
            sum_if(col("n") > min_count).alias("n_requests"),
        )
        for min_count in thresholds
    ]
    return (
        to_transitions(count_pairs(views), snapshot, min_count=0)
        .groupBy("lang", "type")
        .agg(array(*threshold_aggs).alias("kept"), F.sum("n").alias("all_requests"))
        .select("lang", "type", inline("kept"), "all_requests")
        .withColumn("kept_share", col("n_requests") / col("all_requests"))
        .drop("all_requests")
    )
