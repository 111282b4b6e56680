"""Compare current links with observed traffic: link usage, missing links and orphan articles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    bool_or,
    col,
    count,
    count_distinct,
    lit,
    struct,
    try_divide,
    when,
)

from navflow.operators.flows import (
    RELEASE_KEY,
    arrivals,
    filter_internal_transitions,
    sum_flows,
)
from navflow.operators.pages import Snapshot, select_articles, as_pair_endpoint
from navflow.operators.pageviews import count_title_views
from navflow.operators.pairs import annotate_link_type
from navflow.vocabulary import FRONT_PAGE, LINK, OTHER


def link_usage(releases: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Count each article's links to other articles, clicked links and total clicks."""
    usage = (
        snapshot.article_links(with_titles=True)
        .join(sum_flows(arrivals(releases)), ["lang", "prev", "curr"], "left")
        .groupBy("lang", col("from_id").alias("page_id"))
        .agg(
            count("*").alias("n_links"),
            count("n").alias("n_used"),
            F.sum("n").alias("n_clicks"),
        )
    )
    return (
        select_articles(snapshot.pages)
        .join(usage, ["lang", "page_id"], "left")
        .fillna(0, ["n_links", "n_used", "n_clicks"])
        .withColumn("used_share", try_divide("n_used", "n_links"))
    )


def missing_link_candidates(
    releases: DataFrame, snapshot: Snapshot, front_page: str = FRONT_PAGE
) -> DataFrame:
    """Return article pairs that had traffic without a link and are still unlinked.

    The front page is excluded because its links change daily and every page links to it.
    """
    endpoints = array("prev", "curr")
    unlinked_transitions = (
        arrivals(releases)
        .filter((col("type") == OTHER) & ~array_contains(endpoints, front_page))
        .groupBy("lang", "prev", "curr")
        .agg(F.sum("n").alias("n"), count_distinct("release_month").alias("n_months"))
    )
    links = snapshot.article_links()
    forward = links.toDF("lang", "prev_id", "curr_id")
    reverse = links.toDF("lang", "curr_id", "prev_id").withColumn(
        "has_reverse_link", lit(True)
    )
    return (
        _filter_article_pairs(unlinked_transitions, snapshot)
        .join(forward, ["lang", "prev_id", "curr_id"], "anti")
        .join(reverse, ["lang", "curr_id", "prev_id"], "left")
        .fillna(False, ["has_reverse_link"])
        .select("lang", "prev", "curr", "n", "n_months", "has_reverse_link")
    )


def link_changes(releases: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Return article pairs whose link was ``added`` or ``removed`` since they were last published.

    ``n`` is the traffic in ``last_month``; a high value on a removed link means it was popular.
    """
    latest_record = F.max(struct("release_month", "was_link", "n"))
    last_seen = (
        filter_internal_transitions(releases)
        .groupBy(*RELEASE_KEY, "prev", "curr")
        .agg(bool_or(col("type") == LINK).alias("was_link"), F.sum("n").alias("n"))
        .groupBy("lang", "prev", "curr")
        .agg(latest_record.alias("last"))
    )
    is_link = col("type") == LINK
    return (
        annotate_link_type(
            _filter_article_pairs(last_seen, snapshot), snapshot.links_for_lookup()
        )
        .filter(is_link != col("last.was_link"))
        .select(
            "lang",
            "prev",
            "curr",
            when(is_link, "added").otherwise("removed").alias("change"),
            col("last.release_month").alias("last_month"),
            "last.n",
        )
    )


def orphan_articles(snapshot: Snapshot, views: DataFrame) -> DataFrame:
    """Return view counts for articles that no other article links to, even via a redirect."""
    link_targets = (
        snapshot.article_links()
        .select("lang", col("to_id").alias("page_id"))
        .distinct()
    )
    return (
        select_articles(snapshot.pages)
        .join(link_targets, ["lang", "page_id"], "anti")
        .join(count_title_views(views), ["lang", "page_title"], "left")
        .fillna(0, ["n_views"])
        .select("lang", "page_id", "page_title", "n_views")
    )


def _filter_article_pairs(pairs: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Keep pairs where both titles are articles in the snapshot, and add their page ids."""
    for endpoint in ("prev", "curr"):
        pairs = pairs.join(
            as_pair_endpoint(select_articles(snapshot.pages), endpoint),
            ["lang", endpoint],
        )
    return pairs
