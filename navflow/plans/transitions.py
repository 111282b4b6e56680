"""The main pipeline: build the transitions table from the request log.

The log is scanned once and aggregated before any join. Titles, redirects and flags are resolved
on the much smaller page tables, so the full set of pairs goes through a single lookup join. The
minimum count then filters out the long tail before origins and links are joined.

The links table is the largest after the log. A stored snapshot buckets its links and titles, so
only the pairs side of each join is shuffled. With raw dumps, links are pre-filtered with Bloom
filters built from the frequent pairs, and only those that pass are shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    struct,
    when,
    xxhash64,
)

from navflow.functions.urls import percent_decode
from navflow.operators.pages import (
    Snapshot,
    add_sentinel_pages,
    select_articles,
    as_pair_endpoint,
)
from navflow.operators.pageviews import page_views
from navflow.operators.pairs import (
    annotate_link_type,
    apply_min_count,
    count_pairs,
    drop_self_loops,
    join_on_prev,
    join_on_prev_bucketed,
    merge_pairs,
)
from navflow.operators.skew import lookup_join
from navflow.sources.request_log import scan_requests
from navflow.sources.scratch import materialize, materialize_measuring
from navflow.vocabulary import DEFAULT_MIN_COUNT, DEFAULT_SITE, Site


@dataclass(frozen=True)
class SnapshotLookups:
    """Lookup tables derived from a snapshot.

    Attributes:
        targets: Maps each requested title (``curr``) that resolves to an article to that
            article's ``curr_id`` and title (``target``).
        origins: The articles and traffic sources valid as origins, as ``prev`` and ``prev_id``.
        snapshot: Provides the links and indicates whether the lookups come from its index.
    """

    targets: DataFrame
    origins: DataFrame
    snapshot: Snapshot

    @classmethod
    def of(cls, snapshot: Snapshot) -> SnapshotLookups:
        """Derive the lookups from a snapshot without materializing them."""
        titles = snapshot.titles()
        targets = titles.select("lang", col("title").alias("curr"), "curr_id", "target")
        if snapshot.index:
            candidates = titles.select("lang", col("title").alias("prev"), "prev_id")
            origins = candidates.filter(col("prev_id").isNotNull())
        else:
            origins = as_pair_endpoint(
                select_articles(add_sentinel_pages(snapshot.pages)), "prev"
            )
        return cls(targets.filter(col("curr_id").isNotNull()), origins, snapshot)


def build_transitions(
    requests: DataFrame,
    snapshot: Snapshot,
    lang: str,
    start: date | str,
    stop: date | str,
    min_count: int = DEFAULT_MIN_COUNT,
    site: Site = DEFAULT_SITE,
) -> DataFrame:
    """Count one edition's transitions to each article from each article or traffic source.

    Args:
        requests: The request log.
        snapshot: The pages, redirects and links; one snapshot is used for the whole period.
        lang: The language edition.
        start: The first partition date.
        stop: The last partition date, inclusive.
        min_count: A pair needs strictly more requests than this over the whole period.
        site: The site configuration that identifies the encyclopedia in the log.

    Returns:
        One row per pair: ``prev``, ``curr``, ``type`` and ``n``.
    """
    views = page_views(scan_requests(requests, start, stop), [lang], site)
    return to_transitions(count_pairs(views), snapshot, min_count).drop("lang")


def to_transitions(
    pairs: DataFrame,
    snapshot: Snapshot,
    min_count: int | Column = DEFAULT_MIN_COUNT,
    counts: Sequence[str] = ("n",),
) -> DataFrame:
    """Convert title pair counts into transitions classified by type.

    The ``counts`` columns are summed. Any extra column, such as a month, acts as a grouping
    key, so several editions and periods can be processed in one pass.
    """
    lookups = SnapshotLookups.of(snapshot)
    frequent_pairs = apply_min_count(
        resolve_target_articles(pairs, lookups, counts), min_count
    )
    keys = [name for name in pairs.columns if name not in counts]
    return classify_transitions(frequent_pairs, lookups).select(*keys, "type", *counts)


def resolve_target_articles(
    pairs: DataFrame, lookups: SnapshotLookups, counts: Sequence[str] = ("n",)
) -> DataFrame:
    """Resolve ``curr`` to its target article, add ``curr_id`` and re-aggregate the counts.

    Pairs are dropped if the title is unknown or resolves to no article within one redirect.
    """
    if lookups.snapshot.index:
        # Adaptive query execution cannot split a skewed title's partition in a bucketed join.
        resolved = lookup_join(materialize(pairs), lookups.targets, ["lang", "curr"])
    else:
        resolved = pairs.join(lookups.targets, ["lang", "curr"])
    return merge_pairs(
        resolved.withColumn("curr", col("target")).drop("target"), counts
    )


def classify_transitions(
    resolved_pairs: DataFrame, lookups: SnapshotLookups
) -> DataFrame:
    """Keep resolved pairs whose origin is a traffic source or another article; add ``type``."""
    snapshot = lookups.snapshot
    if snapshot.index:
        valid_pairs = drop_self_loops(
            join_on_prev_bucketed(resolved_pairs, lookups.origins)
        )
        return annotate_link_type(valid_pairs, snapshot.links())
    is_from_article = col("prev_id") >= 0
    origin_hash = when(is_from_article, xxhash64("lang", "prev_id"))
    valid_pairs, cardinalities = materialize_measuring(
        drop_self_loops(join_on_prev(resolved_pairs, lookups.origins)),
        struct(count(origin_hash), approx_count_distinct(origin_hash, 0.2)),
    )
    link_keys = valid_pairs.filter(is_from_article).select("lang", "prev_id", "curr_id")
    return annotate_link_type(
        valid_pairs, snapshot.links_among(link_keys, *cardinalities)
    )


def decoded_transitions(
    views: DataFrame, snapshot: Snapshot, min_count: int = DEFAULT_MIN_COUNT
) -> DataFrame:
    """Build transitions with percent-decoded referrer titles.

    Browsers encode non-ASCII titles, which then match no page in the main job. ``n_recovered``
    counts the requests that needed decoding. Only distinct pairs are decoded, not each request.
    """
    decoded = (
        count_pairs(views)
        .withColumnRenamed("prev", "as_sent")
        .withColumn("prev", percent_decode(col("as_sent")))
    )
    n_recovered = when(col("prev") != col("as_sent"), col("n")).otherwise(0)
    pairs = decoded.select(
        "lang", "prev", "curr", "n", n_recovered.alias("n_recovered")
    )
    return to_transitions(pairs, snapshot, min_count, ("n", "n_recovered"))
