"""Join the page, redirect and link dumps, and resolve redirects.

Every table has a ``lang`` column, and rows are never joined across editions.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from navflow.functions.labels import is_article
from navflow.operators.bloom import apply_bloom_filter
from navflow.operators.skew import find_hot_key_hashes, lookup_join
from navflow.schemas import PAGE
from navflow.session import shuffle_partitions
from navflow.sources.buckets import BucketSpec
from navflow.sources.inputs import Dumps
from navflow.sources.scratch import scratch_folder
from navflow.sources.small_tables import reads_little
from navflow.vocabulary import MAIN_NAMESPACE, SOURCE_IDS

PAGE_COLUMNS = tuple(PAGE.fieldNames())
TITLE_KEY = ("lang", "title")
LINK_KEY = ("lang", "pl_from_page_id", "pl_to_page_id")

# Join keys for a raw link's target page and source page, in that order.
_RAW_LINK_JOIN_KEYS = (("lang", "pl_namespace", "pl_title"), ("lang", "pl_from"))


@dataclass(frozen=True)
class SnapshotIndex:
    """A snapshot's lookup tables for the main job, bucketed by their join keys.

    Attributes:
        titles: The rows of :meth:`Snapshot.titles`, bucketed by ``TITLE_KEY``.
        links: The rows of :meth:`Snapshot.links`, bucketed by ``LINK_KEY``.
    """

    titles: DataFrame
    links: DataFrame


@dataclass(frozen=True)
class Snapshot:
    """The site at a point in time: its pages, and the redirects and links whose endpoints exist.

    Links come from either ``stored_pagelinks`` or ``raw_pagelinks``, which are only denormalized
    on demand. A snapshot that has been loaded into a warehouse also has an ``index``.
    """

    pages: DataFrame
    redirects: DataFrame
    stored_pagelinks: DataFrame | None = None
    raw_pagelinks: DataFrame | None = None
    index: SnapshotIndex | None = None

    @classmethod
    def from_dumps(cls, dumps: Dumps) -> Snapshot:
        """Build a snapshot from raw dumps without persisting anything."""
        redirects = denormalize_redirects(dumps.redirects, dumps.pages)
        return cls(dumps.pages, redirects, raw_pagelinks=dumps.pagelinks)

    @cached_property
    def pagelinks(self) -> DataFrame:
        """The links joined to their source and target pages."""
        if self.raw_pagelinks is None:
            return self.stored_pagelinks
        return denormalize_pagelinks(self.raw_pagelinks, self.pages)

    def indexed(self) -> Snapshot:
        """Return the snapshot with an index, building an application-scoped one if it has none."""
        if self.index:
            return self
        spark = self.pages.sparkSession

        def persist_bucketed(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
            bucket_spec = BucketSpec(key_cols, shuffle_partitions(spark))
            path = scratch_folder(spark).path
            bucket_spec.write(df, path)
            return bucket_spec.read(spark, path, df.schema.toNullable().toDDL())

        index = SnapshotIndex(
            persist_bucketed(self.titles(), TITLE_KEY),
            persist_bucketed(self.links(), LINK_KEY),
        )
        return replace(self, index=index)

    def titles(self) -> DataFrame:
        """Map each main-namespace ``title`` or source label to its ids as a pair endpoint.

        ``prev_id`` is its own id if it is a valid origin. ``curr_id`` is the id of the page it
        resolves to after redirects, if that is an article, and ``target`` is that page's title.
        """
        if self.index:
            return self.index.titles
        article_id = when(is_article(), col("page_id"))
        requested_pages = filter_main_namespace(
            add_sentinel_pages(self.pages)
        ).withColumns({"title": col("page_title"), "prev_id": article_id})
        return follow_redirects(requested_pages, self.redirects).select(
            *TITLE_KEY,
            "prev_id",
            article_id.alias("curr_id"),
            col("page_title").alias("target"),
        )

    def links(self) -> DataFrame:
        """Return the distinct links as page id pairs, with redirects resolved."""
        return (
            self.index.links if self.index else distinct_links(self._resolved_links())
        )

    def links_for_lookup(self) -> DataFrame:
        """Return :meth:`links`, possibly with extra links whose unknown source matches nothing.

        Skipping source validation means that a raw link dump needs only one join.
        """
        if self.index or self.raw_pagelinks is None:
            return self.links()
        return distinct_links(self._resolve_targets(self.raw_pagelinks))

    def links_among(self, pairs: DataFrame, n_pairs: int, n_sources: int) -> DataFrame:
        """Return the rows of :meth:`links` that are in ``pairs``, plus some false positives.

        Only a small share of links is clicked often, so one Bloom filter on the pairs' sources
        prunes links at scan time, and another on the pairs prunes again after resolving redirects.

        Args:
            pairs: The edition, source id and target id columns, in this order.
            n_pairs: The approximate number of pairs.
            n_sources: The approximate number of distinct sources in ``pairs``.
        """
        sources = pairs.select(*pairs.columns[:2])
        if self.raw_pagelinks is None:
            outbound_links = apply_bloom_filter(
                self.pagelinks, LINK_KEY[:2], sources, n_sources
            )
            resolved = resolve_link_redirects(
                outbound_links, self.redirects, self.pagelinks
            )
        else:
            outbound_links = apply_bloom_filter(
                self.raw_pagelinks, ["lang", "pl_from"], sources, n_sources
            )
            resolved = self._resolve_targets(outbound_links)
        return distinct_links(apply_bloom_filter(resolved, LINK_KEY, pairs, n_pairs))

    def article_links(self, with_titles: bool = False) -> DataFrame:
        """Return the rows of :meth:`links` that connect two different articles.

        Columns: ``lang``, ``from_id`` and ``to_id``, plus ``prev`` and ``curr`` if ``with_titles``.
        """
        renames = {"pl_from_page_id": "from_id", "pl_to_page_id": "to_id"}
        if with_titles:
            renames |= {"pl_from_page_title": "prev", "pl_to_page_title": "curr"}
        return (
            self._resolved_links()
            .filter(is_article("pl_from_") & is_article("pl_to_"))
            .withColumnsRenamed(renames)
            .filter(col("from_id") != col("to_id"))
            .select("lang", *renames.values())
            .distinct()
        )

    def _resolved_links(self) -> DataFrame:
        """Return the rows of :attr:`pagelinks` with redirects resolved."""
        if self.raw_pagelinks is None:
            return resolve_link_redirects(self.pagelinks, self.redirects)
        raw_links = self.raw_pagelinks
        hot_targets = None
        hot_sources = None
        if not reads_little(raw_links):
            hot_targets, hot_sources = find_hot_key_hashes(
                raw_links, *_RAW_LINK_JOIN_KEYS
            )
        resolved = self._resolve_targets(raw_links, hot_targets)
        return _join_source_pages(resolved, raw_links, self.pages, hot_sources)

    def _resolve_targets(
        self, raw_links: DataFrame, hot_key_hashes: Sequence[int] | None = None
    ) -> DataFrame:
        """Join raw links to their target pages, resolving redirects on the pages side first."""
        link_key_cols = {
            "pl_namespace": col("page_namespace"),
            "pl_title": col("page_title"),
        }
        targets = follow_redirects(
            self.pages.withColumns(link_key_cols), self.redirects
        )
        target_lookup = _prefix_page_columns("pl_to", targets, *link_key_cols)
        join_keys = ["lang", *link_key_cols]
        resolved = lookup_join(
            raw_links,
            target_lookup,
            join_keys,
            measured=self.raw_pagelinks,
            hashes=hot_key_hashes,
        )
        return resolved.withColumnRenamed("pl_from", "pl_from_page_id")


def editions(pages: DataFrame) -> DataFrame:
    """Return the distinct editions in ``pages``."""
    return pages.select("lang").distinct()


def across_editions(page_id: Column | str) -> Column:
    """Make a page id unique across editions, whose id ranges may overlap.

    The id is XORed with a hash of ``lang``. Two editions whose ids are below 2**32 can
    collide only if the upper 32 bits of their hashes are equal.
    """
    return xxhash64("lang").bitwiseXOR(
        col(page_id) if isinstance(page_id, str) else page_id
    )


def filter_main_namespace(pages: DataFrame) -> DataFrame:
    """Keep the pages of the main namespace, redirects included."""
    return pages.filter(col("page_namespace") == MAIN_NAMESPACE)


def filter_non_redirects(pages: DataFrame) -> DataFrame:
    """Drop the pages that are flagged as redirects."""
    return pages.filter(~col("page_is_redirect"))


def select_articles(pages: DataFrame) -> DataFrame:
    """Return non-redirect main-namespace pages as ``lang``, ``page_id`` and ``page_title``."""
    articles = filter_non_redirects(filter_main_namespace(pages))
    return articles.select("lang", "page_id", "page_title")


def add_sentinel_pages(pages: DataFrame) -> DataFrame:
    """Add five sentinel articles per edition, with negative ids, to represent traffic sources."""
    sentinels = [
        struct(
            lit(page_id).cast("bigint").alias("page_id"),
            lit(MAIN_NAMESPACE).alias("page_namespace"),
            lit(False).alias("page_is_redirect"),
            lit(label).alias("page_title"),
        )
        for label, page_id in SOURCE_IDS.items()
    ]
    sentinel_pages = editions(pages).select("lang", inline(array(*sentinels)))
    return pages.select("lang", *PAGE_COLUMNS).unionByName(sentinel_pages)


def as_pair_endpoint(pages: DataFrame, side: str) -> DataFrame:
    """Alias pages as a pair endpoint: ``lang``, ``<side>`` (the title) and ``<side>_id``."""
    return pages.select(
        "lang", col("page_title").alias(side), col("page_id").alias(f"{side}_id")
    )


def denormalize_redirects(
    raw_redirects: DataFrame, pages: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each raw redirect to both its pages, as ``rd_from_page_*`` and ``rd_to_page_*``.

    A redirect with an unmatched endpoint is dropped. With ``how="left"`` it is kept, and that
    endpoint has a null ``page_is_redirect``.
    """
    edges = _join_target_pages(raw_redirects, pages, "rd", how)
    joined = edges.join(
        _prefix_page_columns("rd_from", pages), ["lang", "rd_from_page_id"], how
    )
    return joined.select("lang", *_endpoint_columns("rd"))


def denormalize_pagelinks(raw_links: DataFrame, pages: DataFrame) -> DataFrame:
    """Join each raw link to both its pages, as ``pl_from_page_*`` and ``pl_to_page_*``.

    Links with an unmatched endpoint are dropped, and duplicates are preserved. Both joins handle
    skew, so the links of a hot source or target page do not end up in a single task.
    """
    links = _join_source_pages(
        _join_target_pages(raw_links, pages, "pl", "inner"), raw_links, pages
    )
    return links.select("lang", *_endpoint_columns("pl"))


def follow_redirects(
    df: DataFrame,
    redirects: DataFrame,
    prefix: str = "",
    join_fn: Callable[
        [DataFrame, DataFrame, list[str], str], DataFrame
    ] = DataFrame.join,
) -> DataFrame:
    """Replace the page in the ``<prefix>page_*`` columns with its redirect target (one hop).

    The redirect table takes precedence over the page's redirect flag, since the two can disagree.
    """
    targets = redirects.select(
        "lang",
        col("rd_from_page_id").alias(f"{prefix}page_id"),
        *[f"rd_to_{name}" for name in PAGE_COLUMNS],
    )
    resolved_cols = {
        prefix + name: coalesce(f"rd_to_{name}", prefix + name) for name in PAGE_COLUMNS
    }
    joined = join_fn(df, targets, ["lang", f"{prefix}page_id"], "left")
    return joined.withColumns(resolved_cols).select(*df.columns)


def landing_pages(pages: DataFrame, redirects: DataFrame) -> DataFrame:
    """Resolve each main-namespace title or source label to its landing page.

    Columns: ``lang``, the requested title as ``curr``, and the landing page's columns.
    """
    requested_pages = filter_main_namespace(add_sentinel_pages(pages)).withColumn(
        "curr", col("page_title")
    )
    return follow_redirects(requested_pages, redirects)


def resolve_link_redirects(
    pagelinks: DataFrame, redirects: DataFrame, measured: DataFrame | None = None
) -> DataFrame:
    """Replace each link target that is a redirect with the redirect's target (one hop).

    Hot target keys are detected in ``measured`` if given, otherwise in ``pagelinks``.
    """
    return follow_redirects(
        pagelinks, redirects, "pl_to_", partial(lookup_join, measured=measured)
    )


def distinct_links(pagelinks: DataFrame) -> DataFrame:
    """Deduplicate links to distinct id pairs to prevent join fan-out."""
    return pagelinks.select(*LINK_KEY).distinct()


def _prefix_page_columns(prefix: str, pages: DataFrame, *extra_cols: str) -> DataFrame:
    return pages.select(
        "lang", *extra_cols, *(col(c).alias(f"{prefix}_{c}") for c in PAGE_COLUMNS)
    )


def _endpoint_columns(prefix: str) -> list[str]:
    return [
        f"{prefix}_{side}_{name}" for side in ("from", "to") for name in PAGE_COLUMNS
    ]


def _join_target_pages(
    raw_edges: DataFrame, pages: DataFrame, prefix: str, how: str
) -> DataFrame:
    join_keys = ["lang", f"{prefix}_to_page_namespace", f"{prefix}_to_page_title"]
    edges = raw_edges.select(
        "lang", f"{prefix}_namespace", f"{prefix}_title", f"{prefix}_from"
    )
    renamed_edges = edges.toDF(*join_keys, f"{prefix}_from_page_id")
    return lookup_join(
        renamed_edges, _prefix_page_columns(f"{prefix}_to", pages), join_keys, how
    )


def _join_source_pages(
    links: DataFrame,
    raw_links: DataFrame,
    pages: DataFrame,
    hot_key_hashes: Sequence[int] | None = None,
) -> DataFrame:
    measured = raw_links.withColumnRenamed("pl_from", "pl_from_page_id")
    sources = _prefix_page_columns("pl_from", pages)
    return lookup_join(
        links, sources, LINK_KEY[:2], measured=measured, hashes=hot_key_hashes
    )
