"""Detect published pairs whose request timing suggests automated traffic.

The log has no client identifiers, so detection relies on request timestamps. There are three
signals, each with a threshold strict enough that almost no pair in a release is flagged by chance:

* ``clockwork``: requests are concentrated in too few distinct seconds of the minute or minutes of
  the hour, as is typical of a scheduled job or a tight loop.
* ``sleepless``: over many days, requests fit a uniform hourly distribution better than the
  edition's daily traffic profile.
* ``lone_surge``: the pair spikes in an hour when the article's other referrers do not. A news
  event would increase traffic from all referrers.

A flag marks a pair for review and is not proof: a link on a busy external page can also spike.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    concat_ws,
    day,
    greatest,
    hour,
    least,
    lit,
    ln,
    make_timestamp_ntz,
    minute,
    month,
    second,
    when,
    year,
)

from navflow.functions.aggregates import total, sum_if
from navflow.functions.dates import MONTH_PARTITION_COLUMNS
from navflow.operators.pages import Snapshot
from navflow.operators.pairs import apply_min_count
from navflow.plans.transitions import SnapshotLookups, classify_transitions
from navflow.sources.scratch import checkpoint
from navflow.sources.small_tables import broadcast_if_small
from navflow.vocabulary import DEFAULT_MIN_COUNT

# Flagging threshold, in log odds against human timing: about a billion to one.
MIN_EVIDENCE = 21.0

# Cap on each day's contribution to ``sleepless``, so overnight news cannot trigger the flag.
MAX_FLATNESS_PER_DAY = 3.0

# Minimum ratio of observed to expected hourly requests for a spike.
SPIKE_FACTOR = 10

_ARTICLE_KEY = ["lang", *MONTH_PARTITION_COLUMNS, "curr_id"]
_PAIR_KEY = [*_ARTICLE_KEY, "prev", "curr"]


def flag_automated_traffic(
    views: DataFrame, snapshot: Snapshot, min_count: int = DEFAULT_MIN_COUNT
) -> DataFrame:
    """Score the transitions in each month partition of ``views`` for automated traffic.

    Returns:
        The month and transition, the log odds of each signal, ``n_suspect`` (requests implicated by
        the triggered signals), ``reasons`` (the triggered signals), and ``flagged``.
    """
    lookups = SnapshotLookups.of(snapshot)
    hourly = checkpoint(_aggregate_hourly_pairs(views, lookups))
    scores = _compute_signal_log_odds(_with_traffic_baseline(hourly, min_count))
    return _flag_suspect_pairs(classify_transitions(scores, lookups))


def _aggregate_hourly_pairs(views: DataFrame, lookups: SnapshotLookups) -> DataFrame:
    """Aggregate request counts and minute/second bitmasks by resolved pair and ``served`` hour."""
    one = lit(1).cast("bigint")
    hour_start = make_timestamp_ntz(
        year("ts"), month("ts"), day("ts"), hour("ts"), lit(0), lit(0)
    )
    aggregations = [
        F.sum("in_hour").alias("in_hour"),
        bit_or("minutes").alias("minutes"),
        bit_or("seconds").alias("seconds"),
    ]
    return (
        views.select(
            "lang",
            *MONTH_PARTITION_COLUMNS,
            "prev",
            "curr",
            hour_start.alias("served"),
            one.alias("in_hour"),
            call_function("shiftleft", one, minute("ts")).alias("minutes"),
            call_function("shiftleft", one, second("ts")).alias("seconds"),
        )
        .groupBy("lang", *MONTH_PARTITION_COLUMNS, "prev", "curr", "served")
        .agg(*aggregations)
        .join(lookups.targets, ["lang", "curr"])
        .withColumn("curr", col("target"))
        .groupBy(*_PAIR_KEY, "served")
        .agg(*aggregations)
    )


def _with_traffic_baseline(hourly: DataFrame, min_count: int) -> DataFrame:
    """Keep frequent pairs; add ``expected`` requests and relative hourly traffic (``busyness``)."""
    pair_total = F.sum("in_hour").over(Window.partitionBy(*_PAIR_KEY))
    in_hour, n = col("in_hour"), col("n")
    # The article's other referrers provide the baseline. Add-one smoothing avoids an expected
    # count of zero in hours when they sent no traffic.
    others_in_hour = col("article_in_hour") - in_hour
    others_outside_hour = col("article_n") - n - others_in_hour
    return (
        apply_min_count(hourly.withColumn("n", pair_total), min_count)
        .join(
            checkpoint(_aggregate_article_hours(hourly)),
            [*_ARTICLE_KEY, "served"],
            "left",
        )
        .withColumn("hour_of_day", hour("served"))
        .join(_hour_of_day_profile(hourly), ["lang", "hour_of_day"], "left")
        .withColumn(
            "expected",
            (others_in_hour + 1) / (others_outside_hour + 1) * (n - in_hour + 1),
        )
    )


def _compute_signal_log_odds(hourly: DataFrame) -> DataFrame:
    """Compute each pair's log odds for every signal, and its request count during spikes."""
    spike_score = _poisson_evidence(col("in_hour"), SPIKE_FACTOR * col("expected"))
    daily = hourly.groupBy(*_PAIR_KEY, "n", col("served").cast("date")).agg(
        sum_if(col("served").isNotNull(), "in_hour").alias("n_timed"),
        bit_or("minutes").alias("minutes"),
        bit_or("seconds").alias("seconds"),
        total(-col("in_hour") * ln("busyness")).alias("flatness"),
        F.max(spike_score).alias("surge"),
        sum_if(spike_score > MIN_EVIDENCE, "in_hour").alias("n_in_surges"),
    )
    concentration_scores = [
        _time_concentration_evidence(bit_or(c), F.sum("n_timed"))
        for c in ("minutes", "seconds")
    ]
    flatness_score = F.sum(least("flatness", lit(MAX_FLATNESS_PER_DAY)))
    return daily.groupBy(*_PAIR_KEY, "n").agg(
        greatest(*concentration_scores, lit(0.0)).alias("clockwork"),
        greatest(flatness_score, lit(0.0)).alias("sleepless"),
        F.max("surge").alias("lone_surge"),
        F.sum("n_in_surges").alias("n_in_surges"),
    )


def _aggregate_article_hours(hourly: DataFrame) -> DataFrame:
    article_total = F.sum("article_in_hour").over(Window.partitionBy(*_ARTICLE_KEY))
    article_hourly = hourly.groupBy(*_ARTICLE_KEY, "served").agg(
        F.sum("in_hour").alias("article_in_hour")
    )
    return article_hourly.withColumn("article_n", article_total)


def _hour_of_day_profile(hourly: DataFrame) -> DataFrame:
    """Compute each edition's activity by hour of day, relative to a uniform distribution.

    Counts active pairs rather than requests, so a single bot cannot skew the profile.
    """
    hourly_mean = F.sum("count").over(Window.partitionBy("lang")) / 24
    return broadcast_if_small(
        hourly.dropna(subset="served")
        .groupBy("lang", hour("served").alias("hour_of_day"))
        .count()
        .select("lang", "hour_of_day", (col("count") / hourly_mean).alias("busyness"))
    )


def _time_concentration_evidence(slot_mask: Column, n: Column) -> Column:
    """Return -log of a bound on the probability that ``n`` requests hit so few of 60 time slots."""
    n_slots = bit_count(slot_mask)
    return (n_slots - n) * ln(n_slots / 60) - n_slots


def _poisson_evidence(n: Column, mean: Column) -> Column:
    """Return -log of the Chernoff bound on the Poisson tail P(X >= n), or 0 if ``n <= mean``."""
    return when(n > mean, n * ln(n / mean) - n + mean).otherwise(0.0)


def _flag_suspect_pairs(scores: DataFrame) -> DataFrame:
    signals = ("clockwork", "sleepless", "lone_surge")
    triggered = [when(col(signal) > MIN_EVIDENCE, signal) for signal in signals]
    all_suspect = greatest("clockwork", "sleepless") > MIN_EVIDENCE
    return scores.select(
        "lang",
        *MONTH_PARTITION_COLUMNS,
        "prev",
        "curr",
        "type",
        "n",
        *signals,
        when(all_suspect, col("n")).otherwise(col("n_in_surges")).alias("n_suspect"),
        concat_ws(",", *triggered).alias("reasons"),
        (greatest(*signals) > MIN_EVIDENCE).alias("flagged"),
    )
