"""Pointer jumping and redirect chain resolution."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from navflow.operators.pages import (
    across_editions,
    select_articles,
    denormalize_redirects,
    filter_main_namespace,
)
from navflow.operators.pageviews import count_title_views
from navflow.sources.scratch import IterationState

JUMPS_PER_PASS = 3


def follow_chains(pointers: DataFrame) -> DataFrame:
    """Follow the ``next`` pointers from each ``id`` until reaching an id without a pointer.

    Each pass applies pointer jumping to the result of the previous pass, so the number of passes
    is logarithmic in the length of the longest chain.

    Returns:
        Each ``id`` with its terminal node ``end`` and the number of ``hops`` to it. A chain that
        enters a cycle has no terminal node, and its ``is_open`` remains true.
    """
    count_open = count_if("is_open")
    first_hops = pointers.select("id", "next", lit(1).cast("bigint"), lit(True))
    state = IterationState()
    chains, n_open = state.advance_measuring(
        first_hops.toDF("id", "end", "hops", "is_open"), count_open
    )
    prev_n_open = None
    # Each pass resolves at least one open acyclic chain. If none is resolved, only cycles remain.
    while n_open not in (0, prev_n_open):
        prev_n_open = n_open
        extended = chains
        for _ in range(JUMPS_PER_PASS):
            extended = _jump_pointers(extended, chains)
        chains, n_open = state.advance_measuring(extended, count_open)
    return chains


def resolve_redirect_chains(raw_redirects: DataFrame, pages: DataFrame) -> DataFrame:
    """Return each redirect page with its ``status``: ``resolved``, ``broken`` or ``cycle``.

    Resolved redirects also include the final page and the hop count.
    """
    redirects = denormalize_redirects(raw_redirects, pages, "left").filter(
        col("rd_from_page_is_redirect").isNotNull()
    )
    # Give each missing target a unique placeholder id that cannot collide with a page id.
    target = coalesce("rd_to_page_id", -1 - col("rd_from_page_id"))
    pointers = redirects.select(
        across_editions("rd_from_page_id"), across_editions(target)
    )
    chains = follow_chains(pointers.toDF("id", "next"))
    final_pages = pages.select(across_editions("page_id"), "page_id", "page_title")
    is_resolved = ~col("is_open") & col("final_title").isNotNull()
    status = (
        when(col("is_open"), "cycle").when(is_resolved, "resolved").otherwise("broken")
    )
    return (
        pages.select("lang", "page_id", across_editions("page_id").alias("id"))
        .join(chains, "id")
        .join(final_pages.toDF("end", "final_id", "final_title"), "end", "left")
        .select(
            "lang",
            "page_id",
            status.alias("status"),
            when(is_resolved, col("final_id")).alias("final_id"),
            when(is_resolved, col("final_title")).alias("final_title"),
            when(is_resolved, col("hops").cast("int")).alias("hops"),
        )
    )


def redirect_repairs(
    raw_redirects: DataFrame, pages: DataFrame, views: DataFrame
) -> DataFrame:
    """Find main-namespace redirects that take two or more hops to reach an article.

    The main job follows only one hop, so their ``n_views`` are not attributed to that article
    until they are updated to point directly to it.
    """
    final_pages = select_articles(pages).select(
        "lang", col("page_id").alias("final_id")
    )
    titles = filter_main_namespace(pages).select("lang", "page_id", "page_title")
    return (
        resolve_redirect_chains(raw_redirects, pages)
        .filter(col("hops") > 1)
        .join(final_pages, ["lang", "final_id"])
        .join(titles, ["lang", "page_id"])
        .join(count_title_views(views), ["lang", "page_title"], "left")
        .fillna(0, ["n_views"])
        .select(
            "lang",
            "page_id",
            "page_title",
            "final_id",
            "final_title",
            "hops",
            "n_views",
        )
    )


def _jump_pointers(chains: DataFrame, prev_chains: DataFrame) -> DataFrame:
    successors = prev_chains.toDF("at", "ahead_end", "ahead_hops", "ahead_is_open")
    can_advance = col("is_open") & col("ahead_end").isNotNull()
    # Resolved chains join on their own id to avoid skew when many share the same terminal node.
    join_key = when(col("is_open"), col("end")).otherwise(col("id"))
    return (
        chains.withColumn("at", join_key)
        .join(successors, "at", "left")
        .select(
            "id",
            when(can_advance, col("ahead_end")).otherwise(col("end")).alias("end"),
            (col("hops") + when(can_advance, col("ahead_hops")).otherwise(0)).alias(
                "hops"
            ),
            (can_advance & col("ahead_is_open")).alias("is_open"),
        )
    )
