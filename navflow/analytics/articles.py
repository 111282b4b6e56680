"""Inbound and outbound article traffic reports built from the release archive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    desc,
    least,
    lit,
    shiftright,
    stack,
    try_divide,
    when,
)

from navflow.functions.labels import is_source
from navflow.operators.flows import (
    RELEASE_KEY,
    arrivals,
    filter_positive_counts,
    inflow_by_origin,
    filter_internal_transitions,
    sum_flows,
)
from navflow.operators.ranking import rank_all, top_k


def article_traffic_profile(releases: DataFrame) -> DataFrame:
    """Aggregate inbound traffic by origin and total outbound traffic per title and release.

    ``onward_rate`` is outbound / inbound. It can exceed 1 because a reader may open several links.
    """
    zero = lit(0).cast("bigint")
    endpoints = stack(lit(2), "curr", "n", zero, "prev", zero, "n").alias(
        "title", "n_in", "n_out"
    )
    return (
        arrivals(releases)
        .select(*RELEASE_KEY, "prev", endpoints)
        .groupBy(*RELEASE_KEY, "title")
        .agg(
            F.sum("n_in").alias("in_n"),
            *inflow_by_origin("n_in"),
            F.sum("n_out").alias("out_n")
        )
        .filter((col("in_n") > 0) | ~is_source("title"))
        .withColumn("onward_rate", try_divide("out_n", "in_n"))
    )


def transition_probabilities(releases: DataFrame) -> DataFrame:
    """Compute the probability and rank of each article's outbound transitions across all months."""
    ranked = rank_all(
        sum_flows(filter_internal_transitions(releases)),
        ["lang", "prev"],
        [desc("n"), "curr"],
        "n",
    )
    probability = (col("n") / col("group_weight")).alias("probability")
    return ranked.select("lang", "prev", "curr", "n", probability, "rank")


def top_referrers(releases: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` referring pages or sources by traffic per article and release."""
    article_key = [*RELEASE_KEY, "curr"]
    flows = sum_flows(arrivals(releases), "release_month")
    inflow = flows.groupBy(*article_key).agg(F.sum("n").alias("inflow"))
    return (
        top_k(flows, article_key, [desc("n"), "prev"], k)
        .join(inflow, article_key)
        .select(
            *article_key, "rank", "prev", "n", (col("n") / col("inflow")).alias("share")
        )
    )


def traffic_concentration(releases: DataFrame) -> DataFrame:
    """Compute each release's Gini coefficient and the fewest titles covering half its traffic.

    Both metrics use a histogram of traffic per title. For total traffic T there are fewer than
    sqrt(2T) distinct positive counts, so the histogram is small enough to sort in a single task
    regardless of the number of titles.
    """
    histogram = (
        filter_positive_counts(releases)
        .filter(col("curr").isNotNull())
        .groupBy(*RELEASE_KEY, "curr")
        .agg(F.sum("n").alias("traffic"))
        .groupBy(*RELEASE_KEY, "traffic")
        .agg(count("*").alias("titles"), F.sum("traffic").alias("requests"))
    )
    release_window = Window.partitionBy(*RELEASE_KEY)
    cumulative_window = release_window.orderBy(desc("traffic"))
    titles = col("titles")
    requests = col("requests")
    traffic = col("traffic")
    cumulative_histogram = histogram.withColumns(
        {
            "n_titles": F.sum(titles).over(release_window),
            "n_requests": F.sum(requests).over(release_window),
            "titles_above": F.sum(titles).over(cumulative_window) - titles,
            "requests_above": F.sum(requests).over(cumulative_window) - requests,
        }
    )
    requests_needed = shiftright(col("n_requests") + 1, 1) - col("requests_above")
    titles_needed = call_function("div", requests_needed - 1, traffic) + 1
    titles_from_bin = when(requests_needed > 0, least(titles, titles_needed))
    # In the sum of pairwise differences, a title's traffic is added once per lower-traffic title
    # and subtracted once per higher-traffic title.
    rank_weight = col("n_titles") - titles - 2 * col("titles_above")
    pairwise_diff_sum = F.sum(requests.cast("decimal(19,0)") * rank_weight).cast(
        "double"
    )
    return cumulative_histogram.groupBy(*RELEASE_KEY, "n_titles", "n_requests").agg(
        F.sum(titles_from_bin).alias("titles_for_half"),
        (pairwise_diff_sum / col("n_titles") / col("n_requests")).alias("gini"),
    )
