"""Extract human page views from request logs, each with its requested title and origin."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    length,
    lit,
    substr,
    when,
)

from navflow.functions.labels import source_from_referer_class
from navflow.functions.text import text_after
from navflow.functions.urls import is_url, url_host, url_path
from navflow.vocabulary import DEFAULT_SITE, FROM_EMPTY, Site


def page_views(
    requests: DataFrame, langs: Sequence[str] | None = None, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Return the classified human page views for the given editions (all by default).

    The original log columns are preserved. Spark prunes the referrer parsing if the caller does
    not use its results.
    """
    return classify_referer(
        extract_page_title(filter_pageviews(requests, langs, site)), site
    )


def filter_pageviews(
    requests: DataFrame, langs: Sequence[str] | None = None, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Keep the human page views on ``site``, and add their edition as ``lang``."""
    lang = col("normalized_host.project")
    return requests.filter(
        (col("webrequest_source") == "text")
        & (col("normalized_host.project_class") == site.family)
        & (lang.isNotNull() if langs is None else lang.isin(*langs))
        & col("is_pageview")
        & (col("agent_type") == "user")
    ).withColumn("lang", lang)


def extract_page_title(requests: DataFrame) -> DataFrame:
    """Add the requested title as ``curr``, or null if the log has none."""
    return requests.withColumn("curr", col("pageview_info")["page_title"])


def classify_referer(views: DataFrame, site: Site = DEFAULT_SITE) -> DataFrame:
    """Add each view's origin as ``prev``: a title of the same edition, or a source label.

    A missing or non-URL referrer maps to ``other-empty``. A referrer on the edition's own hosts
    maps to the raw title in its path, if that has at least two characters. All others are
    classified by the logged ``referer_class``. Also adds ``referer_host``, and ``referer_title``,
    which is null unless ``prev`` came from the path.
    """
    referer = col("referer")
    url_suffix = col("usual_tail")
    path_title = col("path_title")
    is_bare_title = ~url_suffix.contains("?") & ~url_suffix.contains("#")
    source = when(
        is_url(referer), source_from_referer_class(col("referer_class"))
    ).otherwise(FROM_EMPTY)
    return (
        views.withColumns(
            {
                "referer_host": url_host(referer),
                "usual_tail": _strip_wiki_url_prefix(site),
            }
        )
        .withColumn(
            "path_title",
            when(is_bare_title, url_suffix).otherwise(_parse_referer_title(site)),
        )
        .withColumn("referer_title", when(length(path_title) > 1, path_title))
        .withColumn("prev", coalesce("referer_title", source))
        .drop("usual_tail", "path_title")
    )


def count_title_views(views: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Count views as ``n_views`` by ``lang``, non-null ``page_title`` and ``group_cols``."""
    return (
        views.filter(col("curr").isNotNull())
        .groupBy("lang", col("curr").alias("page_title"), *group_cols)
        .agg(count("*").alias("n_views"))
    )


def _parse_referer_title(site: Site) -> Column:
    """Parse the page title from any referrer on the edition's own hosts."""
    referer = col("referer")
    edition_hosts = [
        concat("lang", lit(host_suffix)) for host_suffix in site.host_endings
    ]
    is_edition_page = referer.contains(site.article_path) & url_host(referer).isin(
        edition_hosts
    )
    return when(is_edition_page, text_after(url_path(referer), site.article_path))


def _strip_wiki_url_prefix(site: Site) -> Column:
    """Strip the exact prefix ``https://<edition host>/wiki/`` from the referrer; null if absent.

    This fast path covers nearly all clicks within an edition, and skipping the URL regex for them
    halves the cost of classifying a log.
    """
    referer = col("referer")
    url_suffixes = []
    for host_suffix in site.host_endings:
        before_lang = "https://"
        after_lang = host_suffix + site.article_path
        prefix = concat(lit(before_lang), "lang", lit(after_lang))
        url_suffix = substr(
            referer, length("lang") + (len(before_lang + after_lang) + 1)
        )
        url_suffixes.append(when(referer.startswith(prefix), url_suffix))
    return coalesce(*url_suffixes)
