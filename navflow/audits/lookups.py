"""Spot checks that look up individual pages, redirects and links."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from navflow.operators.pages import filter_main_namespace
from navflow.sources.small_tables import create_small_dataframe
from navflow.vocabulary import MAIN_NAMESPACE


def preview(stage: DataFrame, num_rows: int = 10) -> DataFrame:
    """Return up to ``num_rows`` arbitrary rows of a stage's output."""
    return stage.limit(num_rows)


def lookup_transitions(
    pairs: DataFrame, prev: str | int | None = None, curr: str | int | None = None
) -> DataFrame:
    """Filter transitions by ``prev``, ``curr`` or both, each given as a page title or id."""
    for column, page in (("prev", prev), ("curr", curr)):
        if page is not None:
            pairs = pairs.filter(
                col(column if isinstance(page, str) else f"{column}_id") == page
            )
    return pairs


def lookup_redirect(
    redirects: DataFrame, titles: Sequence[str], namespace: int = MAIN_NAMESPACE
) -> DataFrame:
    """Return the single-hop redirect target of each title in each edition."""
    return redirects.filter(
        (col("rd_from_page_namespace") == namespace)
        & col("rd_from_page_title").isin(*titles)
    ).select(
        "lang",
        col("rd_from_page_title").alias("title"),
        col("rd_from_page_id").alias("from_id"),
        col("rd_to_page_id").alias("to_id"),
        col("rd_to_page_namespace").alias("to_namespace"),
        col("rd_to_page_title").alias("to_title"),
        col("rd_to_page_is_redirect").alias("to_is_redirect"),
    )


def lookup_link(
    raw_pagelinks: DataFrame, pages: DataFrame, title_pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Count the direct links for each pair of titles, in each edition that has both pages."""
    requested_pairs = create_small_dataframe(
        pages.sparkSession, set(title_pairs), "from_title string, to_title string"
    )
    titles = sorted({title for pair in title_pairs for title in pair})
    matched_pages = filter_main_namespace(pages).filter(col("page_title").isin(*titles))

    def build_page_lookup(prefix: str) -> DataFrame:
        return matched_pages.select("lang", "page_title", "page_id").toDF(
            "lang", f"{prefix}_title", f"{prefix}_id"
        )

    link_counts = (
        raw_pagelinks.filter(col("pl_namespace") == MAIN_NAMESPACE)
        .filter(col("pl_title").isin(*titles))
        .groupBy(
            "lang", col("pl_from").alias("from_id"), col("pl_title").alias("to_title")
        )
        .agg(count("*").alias("n_links"))
    )
    return (
        requested_pairs.join(build_page_lookup("from"), "from_title")
        .join(build_page_lookup("to"), ["lang", "to_title"])
        .join(link_counts, ["lang", "from_id", "to_title"], "left")
        .fillna(0, ["n_links"])
        .select("lang", "from_title", "to_title", "from_id", "to_id", "n_links")
    )


def clicks_on_redirect_links(id_pairs: DataFrame, pagelinks: DataFrame) -> DataFrame:
    """Join unresolved pairs to links from non-redirect pages to redirects, once per link row."""
    redirect_links = pagelinks.filter(
        ~col("pl_from_page_is_redirect") & col("pl_to_page_is_redirect")
    ).select(
        "lang",
        col("pl_from_page_id").alias("prev_id"),
        col("pl_to_page_id").alias("curr_id"),
        col("pl_from_page_title").alias("prev"),
        col("pl_to_page_title").alias("curr"),
    )
    return redirect_links.join(id_pairs, ["lang", "prev_id", "curr_id"])
