"""Count origin-target pairs and transform them into transitions.

A pair has a ``lang``, two endpoints as titles (``prev``, ``curr``) or as page ids (``prev_id``,
``curr_id``), and a request count ``n``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, when

from navflow.functions.labels import is_source
from navflow.operators.pages import (
    add_sentinel_pages,
    select_articles,
    as_pair_endpoint,
    filter_main_namespace,
)
from navflow.operators.skew import salted_join
from navflow.vocabulary import DEFAULT_MIN_COUNT, EXTERNAL, LINK, OTHER, SOURCE_IDS


def count_pairs(views: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Count classified views by edition, ``group_cols``, origin and title."""
    return views.groupBy("lang", *group_cols, "prev", "curr").agg(count("*").alias("n"))


def join_on_prev(pairs: DataFrame, origins: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``prev``, salting the five source labels because they cover about 40% of pairs."""
    return salted_join(pairs, origins, ["lang", "prev"], is_source("prev"), how)


def join_on_prev_bucketed(pairs: DataFrame, origins: DataFrame) -> DataFrame:
    """Like :func:`join_on_prev`, but for bucketed ``origins``, which salting would reshuffle.

    Source labels need no id lookup, so their pairs are partitioned by ``curr`` to avoid skew.
    """
    origin_lookup = origins.select("lang", "prev", "prev_id").toDF(
        "origin_lang", "origin", "origin_id"
    )
    join_key = when(is_source("prev"), col("curr")).otherwise(col("prev"))
    join_condition = (col("lang") == col("origin_lang")) & (join_key == col("origin"))
    label_ids = [
        when(col("prev") == label, source_id) for label, source_id in SOURCE_IDS.items()
    ]
    return (
        pairs.join(origin_lookup, join_condition & ~is_source("prev"), "left")
        .select(*pairs.columns, coalesce("origin_id", *label_ids).alias("prev_id"))
        .filter(col("prev_id").isNotNull())
    )


def titles_to_ids(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """Replace both titles with main-namespace page ids, and source labels with negative ids.

    Titles must match exactly. Pairs with an unmatched title are dropped; redirect pages are kept.
    """
    page_lookup = filter_main_namespace(add_sentinel_pages(pages))
    return (
        join_on_prev(pairs, as_pair_endpoint(page_lookup, "prev"))
        .join(as_pair_endpoint(page_lookup, "curr"), ["lang", "curr"])
        .select("lang", "prev_id", "curr_id", "n")
    )


def resolve_curr_redirects(pairs: DataFrame, redirects: DataFrame) -> DataFrame:
    """Replace ``curr_id`` with its redirect target (one hop). Pairs are not merged."""
    targets = redirects.select(
        "lang", col("rd_from_page_id").alias("curr_id"), "rd_to_page_id"
    )
    return (
        pairs.join(targets, ["lang", "curr_id"], "left")
        .withColumn("curr_id", coalesce("rd_to_page_id", "curr_id"))
        .select(*pairs.columns)
    )


def merge_pairs(
    pairs: DataFrame, count_cols: Sequence[str] = ("n",), next_join: Sequence[str] = ()
) -> DataFrame:
    """Sum ``count_cols``, grouping by all other columns.

    If few rows merge and a join follows, pass its join keys as ``next_join``. The aggregation then
    reuses the shuffle and sort that the join needs anyway, and avoids building a hash table.
    """
    group_cols = [name for name in pairs.columns if name not in count_cols]
    if not next_join:
        return pairs.groupBy(*group_cols).agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )
    sort_cols = [*next_join, *(name for name in group_cols if name not in next_join)]
    pair_window = Window.partitionBy(*sort_cols).orderBy(sort_cols[0])
    unbounded_window = pair_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = [F.sum(name).over(unbounded_window).alias(name) for name in count_cols]
    return (
        pairs.repartition(*next_join)
        .select(*group_cols, *sums, row_number().over(pair_window).alias("row_no"))
        .filter(col("row_no") == 1)
        .drop("row_no")
    )


def apply_min_count(
    pairs: DataFrame, min_count: int | Column = DEFAULT_MIN_COUNT
) -> DataFrame:
    """Keep the pairs with strictly more than ``min_count`` requests."""
    return pairs.filter(col("n") > min_count)


def drop_self_loops(pairs: DataFrame) -> DataFrame:
    """Drop the pairs that start and end on the same page."""
    return pairs.filter(col("prev_id") != col("curr_id"))


def annotate_link_type(pairs: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``type``: ``external`` from a traffic source, ``link`` if in ``links``, else ``other``.

    ``links`` must be distinct.
    """
    link_lookup = links.select(
        "lang",
        col("pl_from_page_id").alias("prev_id"),
        col("pl_to_page_id").alias("curr_id"),
        lit(True).alias("linked"),
    )
    link_type = (
        when(col("prev_id") < 0, EXTERNAL).when(col("linked"), LINK).otherwise(OTHER)
    )
    joined = pairs.join(link_lookup, ["lang", "prev_id", "curr_id"], "left")
    return joined.select(*pairs.columns, link_type.alias("type"))


def ids_to_titles(pairs: DataFrame, pages: DataFrame) -> DataFrame:
    """Replace both ids with titles, keeping the pairs whose endpoints are articles or sources."""
    articles = select_articles(add_sentinel_pages(pages))
    extra_cols = [
        name for name in pairs.columns if name not in ("lang", "prev_id", "curr_id")
    ]
    return (
        salted_join(
            pairs,
            as_pair_endpoint(articles, "prev"),
            ["lang", "prev_id"],
            col("prev_id") < 0,
        )
        .join(as_pair_endpoint(articles, "curr"), ["lang", "curr_id"])
        .select("lang", "prev", "curr", *extra_cols)
    )
