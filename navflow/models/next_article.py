"""Next-article prediction and recommendation. Each edition's latest release is held out."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    lit,
    ln,
    struct,
    try_divide,
    when,
)

from navflow.functions.aggregates import sum_if
from navflow.operators.flows import (
    filter_internal_transitions,
    sum_flows,
    with_release_age,
)
from navflow.operators.range_join import range_join
from navflow.operators.ranking import rank_all, top_k
from navflow.operators.skew import skew_join
from navflow.sources.scratch import checkpoint
from navflow.sources.small_tables import broadcast_if_small

_PREV_KEY = ["lang", "prev"]
_CURR_KEY = ["lang", "curr"]


def next_article_model(releases: DataFrame, smoothing: float = 0.1) -> DataFrame:
    """Fit a first-order Markov model and evaluate it per ``prev`` on the latest release.

    The model interpolates each observed transition probability with the target's add-one smoothed
    popularity. Popularity has weight ``smoothing``, or 1 for a ``prev`` unseen in training.

    Returns:
        The test request count ``n_test``, the most likely next article ``predicted``, the number
        of correctly predicted test requests ``n_hits``, and the mean ``log_loss`` per request.
    """
    is_test = col("age") == 0
    flows = checkpoint(
        with_release_age(filter_internal_transitions(releases))
        .groupBy("lang", "prev", "curr")
        .agg(sum_if(~is_test).alias("n_train"), sum_if(is_test).alias("n"))
    )
    n_train = col("n_train")
    outflows = flows.groupBy(*_PREV_KEY).agg(
        F.sum(n_train).alias("n_out"),
        F.min(when(n_train > 0, struct(-n_train, "curr")))["curr"].alias("predicted"),
    )
    inflows = flows.groupBy(*_CURR_KEY).agg(F.sum(n_train).alias("n_in"))
    smoothed_total = F.sum("n_in") + count_if(col("n_in") > 0) + 1
    edition_totals = broadcast_if_small(
        inflows.groupBy("lang").agg(smoothed_total.alias("n_all"))
    )

    popularity = (col("n_in") + 1) / col("n_all")
    observed_share = try_divide(n_train, col("n_out"))
    probability = coalesce(
        (1 - smoothing) * observed_share + smoothing * popularity, popularity
    )
    test_flows = checkpoint(skew_join(flows.filter(col("n") > 0), inflows, _CURR_KEY))
    return (
        skew_join(test_flows, outflows, _PREV_KEY)
        .join(edition_totals, "lang")
        .groupBy(*_PREV_KEY, "predicted")
        .agg(
            F.sum("n").alias("n_test"),
            sum_if(col("curr") == col("predicted")).alias("n_hits"),
            (F.sum(-col("n") * ln(probability)) / F.sum("n")).alias("log_loss"),
        )
        .select(*_PREV_KEY, "n_test", "predicted", "n_hits", "log_loss")
    )


def recommend_next_articles(releases: DataFrame, k: int = 5) -> DataFrame:
    """Recommend the top ``k`` next articles per article, excluding transitions seen in training.

    A candidate's score is the probability of the most likely two-hop path to it, or the share
    of the edition's articles that lead to it if that is higher.

    Each score comes from a ranked list: a neighbour's destinations, or the edition's most
    popular titles. An article with out-degree d excludes at most d + 1 entries of a list, so
    reading only the first k + d + 1 still gives the exact top ``k``.
    """
    train_flows = sum_flows(
        with_release_age(filter_internal_transitions(releases)).filter(col("age") > 0)
    )
    transitions = checkpoint(
        rank_all(train_flows, _PREV_KEY, [desc("n"), "curr"], "n").select(
            *_PREV_KEY,
            "curr",
            "rank",
            (col("n") / col("group_weight")).alias("chance"),
            (col("group_size") + k + 1).alias("depth"),
        )
    )
    origins = transitions.filter(col("rank") == 1)
    # An article's list is keyed by ">" plus its title, and the popularity list by the empty string.
    list_lookups = transitions.select(
        *_PREV_KEY, concat(lit(">"), "curr"), "chance", "depth"
    ).union(origins.select(*_PREV_KEY, lit(""), lit(1.0), "depth"))
    ranked_lists = transitions.select(
        "lang", concat(lit(">"), "prev"), "rank", "curr", "chance"
    ).union(
        _rank_titles_by_popularity(transitions, origins).select(
            "lang", lit(""), "rank", "curr", "chance"
        )
    )
    candidates = (
        range_join(
            list_lookups.toDF(*_PREV_KEY, "list", "trust", "depth").withColumn(
                "first", lit(1)
            ),
            ranked_lists.toDF("lang", "list", "rank", "curr", "chance"),
            ["lang", "list"],
            low="first",
            high="depth",
            value="rank",
        )
        .filter(col("curr") != col("prev"))
        .groupBy(*_PREV_KEY, "curr")
        .agg(F.max(col("trust") * col("chance")).alias("score"))
        .join(transitions, [*_PREV_KEY, "curr"], "anti")
    )
    top_candidates = top_k(candidates, _PREV_KEY, [desc("score"), "curr"], k)
    return top_candidates.select(
        *_PREV_KEY, "rank", col("curr").alias("recommended"), "score"
    )


def _rank_titles_by_popularity(transitions: DataFrame, origins: DataFrame) -> DataFrame:
    origin_counts = broadcast_if_small(
        origins.groupBy("lang").agg(count("*").alias("n_readers"))
    )
    shares = (
        transitions.groupBy(*_CURR_KEY)
        .count()
        .join(origin_counts, "lang")
        .select(*_CURR_KEY, (col("count") / col("n_readers")).alias("chance"))
    )
    return rank_all(shares, ["lang"], [desc("chance"), "curr"])
