"""Referrer breakdowns of classified page views by host, platform and edition."""

import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    isnull,
    length,
    lit,
    regexp_extract,
    when,
)

from navflow.functions.labels import source_from_referer_class
from navflow.functions.text import ascii_lower, text_after
from navflow.functions.urls import url_path
from navflow.operators.ranking import top_k
from navflow.vocabulary import (
    DEFAULT_MIN_COUNT,
    DEFAULT_SITE,
    FROM_EXTERNAL,
    FROM_SEARCH,
    Site,
)


def top_external_hosts(views: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest hosts behind ``other-search`` and ``other-external`` in each edition."""
    external_sources = (FROM_SEARCH, FROM_EXTERNAL)
    is_external = isnull("referer_title") & col("prev").isin(*external_sources)
    # Check the parsed referrer inside the aggregate so Spark doesn't parse it twice.
    hosts = (
        views.filter(
            source_from_referer_class(col("referer_class")).isin(*external_sources)
        )
        .groupBy("lang", "prev", ascii_lower(col("referer_host")).alias("host"), "curr")
        .agg(count_if(is_external).alias("n"))
        .filter(col("n") > 0)
        .groupBy("lang", col("prev").alias("source"), "host")
        .agg(F.sum("n").alias("n_requests"), count("curr").alias("n_titles"))
    )
    ranked = top_k(hosts, ["lang", "source"], [desc("n_requests"), "host"], k)
    return ranked.select("lang", "source", "rank", "host", "n_requests", "n_titles")


def mobile_desktop_transitions(
    views: DataFrame, min_count: int = DEFAULT_MIN_COUNT, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Count mobile and desktop referrals for each frequent pair of logged titles."""
    has_page_referrer = col("referer_title").isNotNull()
    _, mobile_suffix = site.host_endings
    is_mobile = col("referer_host") == concat("lang", lit(mobile_suffix))
    n_total = col("n_desktop") + col("n_mobile")
    return (
        views.filter(col("referer").contains(site.article_path))
        .select(
            "lang",
            "prev",
            "curr",
            when(has_page_referrer, is_mobile).alias("on_mobile"),
        )
        .groupBy("lang", "prev", "curr")
        .agg(
            count_if(~col("on_mobile")).alias("n_desktop"),
            count_if(col("on_mobile")).alias("n_mobile"),
        )
        .filter(col("curr").isNotNull() & (n_total > min_count))
        .withColumn("mobile_share", col("n_mobile") / n_total)
    )


def cross_edition_referrals(views: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Count the views and distinct titles referred to each edition by each other edition's pages.

    Releases group these cross-language referrals under ``other-internal``.
    """
    suffix_pattern = "|".join(map(re.escape, site.host_endings))
    edition = regexp_extract("referer_host", rf"\A([^.]+)(?:{suffix_pattern})\z", 1)
    has_title = length(text_after(url_path(col("referer")), site.article_path)) > 0
    is_cross_edition = ~col("edition").isin(lit(""), col("lang")) & has_title
    return (
        views.filter(col("referer").contains(site.article_path))
        .withColumn("edition", edition)
        .groupBy("lang", col("edition").alias("from_lang"), "curr")
        .agg(count_if(is_cross_edition).alias("n"))
        .filter(col("n") > 0)
        .groupBy("lang", "from_lang")
        .agg(F.sum("n").alias("n_requests"), count("curr").alias("n_titles"))
    )
