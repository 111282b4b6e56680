"""An exact self-join of documents on the Jaccard similarity of their word shingles.

This is a grouped prefix join. Identical shingle sets are deduplicated, and sets with the same size
and prefix are grouped. The prefix, length and positional filters run on pairs of groups. Pairs that
pass are expanded into candidate pairs of sets, which are then verified against the full sets.

A large cluster of near duplicates has a quadratic number of edges, but few are needed to connect
it. :func:`find_near_duplicates` therefore first compares each group with one leader per prefix
shingle. It then joins only sets that are not yet connected, so it misses no edge that would change
the connected components.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_sort,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from navflow.arguments import ArgumentError
from navflow.functions.aggregates import total
from navflow.llm.columns import row_key, take_rows
from navflow.llm.components import with_components
from navflow.llm.pairs import join_pair_items
from navflow.llm.shingles import build_shingle_sets
from navflow.llm.similarity import JaccardThreshold
from navflow.operators.skew import (
    MANY_TO_MANY_COST,
    balanced_join,
    grid_join,
    rows_per_shard,
)
from navflow.sources.scratch import materialize, materialize_measuring

# Retry leader matching while the full join would produce more than this many pairs per posting.
PAIRS_PER_POSTING = 100


def find_near_duplicates(
    docs: DataFrame, n_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Cluster documents into connected components by the Jaccard similarity of their shingles.

    Text is split on ASCII whitespace, and ASCII letters are lowercased. A text with fewer than
    ``n_words`` words becomes a single shingle. Null or blank text matches nothing. The threshold is
    inclusive. Each row is a separate document regardless of its ID; rows with null IDs can match,
    but are ignored when choosing the component ID. Other columns are ignored, and empty input
    returns no rows.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns. Text can be any length.
        n_words: Number of words per shingle.
        similarity: Minimum Jaccard similarity (intersection over union).

    Returns:
        One row per input row, with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ID in
        the component), ``kept`` (true for that document and any duplicates of its row) and
        ``row_key``.
    """
    join = _GroupJoin.of(docs, n_words, similarity)
    members = join.connect()
    representatives = members.groupBy("component").agg(F.min("first").alias("first"))
    assignments = balanced_join(
        members.select("set_id", "component"), representatives, ["component"]
    )
    rows = join.rows.select("row_key", "size", "set_id")
    singletons = rows.filter(col("set_id").isNull()).select(
        "row_key", "size", "row_key"
    )
    matchable = balanced_join(
        rows.filter(col("set_id").isNotNull()), assignments, ["set_id"]
    )
    return (
        matchable.select("row_key", "size", col("first.row_key").alias("keeper"))
        .union(singletons)
        .select(
            "row_key.doc_id",
            col("size").alias("n_shingles"),
            col("keeper.doc_id").alias("component_id"),
            (col("row_key") == col("keeper")).alias("kept"),
            "row_key",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, n_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Keep one unchanged row, with the smallest ID, per :func:`find_near_duplicates` component."""
    kept_rows = find_near_duplicates(docs, n_words, similarity).filter("kept")
    return take_rows(
        docs, row_key(), kept_rows.select("row_key", lit(1).alias("copies")).distinct()
    )


def find_similar_pairs(
    docs: DataFrame, n_words: int = 5, similarity: float = 0.8
) -> tuple[DataFrame, DataFrame]:
    """Find all similar pairs, using one representative document per distinct shingle set.

    Matching follows the same rules as :func:`find_near_duplicates`.

    Returns:
        Two DataFrames: the pairs, with ``doc_id``, ``other_id`` (in sorted order) and
        ``similarity``; and a mapping from each row's ``doc_id`` to its set's ``representative_id``.
    """
    join = _GroupJoin.of(docs, n_words, similarity)
    representatives = join.sets.select(
        "set_id", col("first.row_key.doc_id").alias("first_id")
    )
    sorted_ids = array_sort(array("src_id", "dst_id"))
    pairs = (
        join.all_links()
        .join(representatives.toDF("src", "src_id"), "src")
        .join(representatives.toDF("dst", "dst_id"), "dst")
        .select(
            sorted_ids[0].alias("doc_id"), sorted_ids[1].alias("other_id"), "similarity"
        )
    )
    rows = join.rows.select("row_key.doc_id", "set_id")
    singletons = rows.filter(col("set_id").isNull()).select("doc_id", "doc_id")
    matchable = balanced_join(
        rows.filter(col("set_id").isNotNull()), representatives, ["set_id"]
    )
    membership = matchable.select("doc_id", "first_id").union(singletons)
    return pairs, membership.toDF("doc_id", "representative_id")


@dataclass(frozen=True)
class _GroupJoin:
    """The stages of the grouped prefix join.

    A posting is a group's entry in the inverted index for one of its prefix shingles. Members are
    the shingle sets, each labelled with its current connected ``component``.

    Attributes:
        rows: One row per document, as returned by :func:`build_shingle_sets`.
        sets: One row per distinct set that may have a match, with its ``first`` document.
        n_postings: Total number of prefix shingles across those sets.
        threshold: Jaccard similarity threshold.
    """

    rows: DataFrame
    sets: DataFrame
    n_postings: int
    threshold: JaccardThreshold

    @classmethod
    def of(cls, docs: DataFrame, n_words: int, similarity: float) -> _GroupJoin:
        if n_words < 1:
            raise ArgumentError("a shingle needs at least one word")
        threshold = JaccardThreshold.of(similarity)
        rows = materialize(build_shingle_sets(docs, n_words, threshold))
        nulls_last = struct(
            col("row_key.doc_id").isNull().alias("has_no_id"), "row_key"
        )
        set_attrs = [
            first(c).alias(c)
            for c in ("group", "size", "shared", "prefix", "typicality")
        ]
        sets = (
            rows.filter(col("set_id").isNotNull())
            .groupBy("set_id")
            .agg(F.min(nulls_last).alias("first"), *set_attrs)
            .withColumn("n_shared", size("shared").cast("long"))
        )
        return cls(rows, *materialize_measuring(sets, total(size("prefix"))), threshold)

    def all_links(self) -> DataFrame:
        """Return every pair of sets that meets the similarity threshold."""
        members = self._unconnected()
        postings = materialize(_build_postings(members, col("typicality")))
        return self._verify(
            _expand_group_pairs(self._filter(postings, postings), members)
        )

    def connect(self) -> DataFrame:
        """Label every set with its connected ``component``."""
        members = self._unconnected()
        typicality = col("typicality")
        group_heads = _summarize_groups(members, typicality).select("group", "head")
        head_pairs = self._to_leaders(_build_postings(members, typicality)).union(
            group_heads
        )
        members = with_components(
            members, self._verify(_expand_head_pairs(head_pairs, members))
        )

        postings, n_pairs = self._open_postings(members, attempt=0)
        for attempt in count(1):
            if n_pairs <= PAIRS_PER_POSTING * self.n_postings:
                break
            merged = self._merge(
                members, _expand_head_pairs(self._to_leaders(postings), members)
            )
            if merged is members:
                break
            members, prev_n_pairs = merged, n_pairs
            postings, n_pairs = self._open_postings(members, attempt)
            if 2 * n_pairs > prev_n_pairs:
                break
        if not n_pairs:
            return members
        group_pairs = self._filter(postings.filter("is_outside"), postings)
        return self._merge(members, _expand_group_pairs(group_pairs, members))

    def _unconnected(self) -> DataFrame:
        return self.sets.drop("shared").withColumn("component", col("set_id"))

    def _may_link(self) -> Column:
        """Check whether postings ``own`` and ``other`` could have similar, unconnected sets.

        This is the positional filter, which implies the length filter.
        """
        max_overlap = least("own.rest", "other.rest")
        sizes = (col("own.size"), col("other.size"))
        is_unconnected = coalesce(
            col("own.component") != col("other.component"), lit(True)
        )
        return is_unconnected & self.threshold.is_reached(max_overlap, *sizes)

    def _is_early(self) -> Column:
        """Check whether a posting has enough shingles remaining to match a set of the same size.

        At least one posting in each matching pair must satisfy this.
        """
        return self.threshold.is_reached(col("rest"), col("size"), col("size"))

    def _to_leaders(self, postings: DataFrame) -> DataFrame:
        """Pair each ``group`` with the top-priority ``head`` in each of its posting lists."""
        top_posting = F.max(struct("priority", _posting_struct("other"))).alias("top")
        leaders = (
            postings.groupBy("shingle")
            .agg(top_posting, F.count("*").alias("n"))
            .filter(col("n") > 1)
            .select("shingle", "top.other")
        )
        probes = postings.select("shingle", _posting_struct("own"))
        pairs = balanced_join(probes, leaders, ["shingle"], self.n_postings).filter(
            self._may_link()
        )
        return pairs.select("own.group", "other.head")

    def _open_postings(
        self, members: DataFrame, attempt: int
    ) -> tuple[DataFrame, float]:
        """Return postings that could still merge components and an upper bound on their set pairs.

        For any two sets in different components, at least one is in a group that ``is_outside`` the
        posting list's largest component. ``attempt`` seeds the choice of group heads.
        """
        postings = _build_postings(members, xxhash64(lit(attempt), "set_id"))
        n_sets = col("n_sets").cast("double")
        n_early = total(when(self._is_early(), n_sets))
        sized_component = when(
            col("component").isNotNull(), struct("length", "component")
        )
        list_stats = (
            postings.groupBy("shingle", "component")
            .agg(F.sum(n_sets).alias("length"), n_early.alias("early"))
            .groupBy("shingle")
            .agg(
                F.max(sized_component).alias("largest"),
                *(F.sum(c).alias(c) for c in ("length", "early")),
            )
            .filter(
                ~col("length").eqNullSafe(col("largest.length")) & (col("early") > 0)
            )
        )
        is_outside = coalesce(col("component") != col("largest.component"), lit(True))
        active_postings = balanced_join(
            postings, list_stats, ["shingle"], self.n_postings
        )
        n_candidates = when(self._is_early(), col("length")).otherwise(col("early"))
        return materialize_measuring(
            active_postings.withColumn("is_outside", is_outside).drop("largest"),
            total(when(col("is_outside"), n_sets * n_candidates)),
        )

    def _filter(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Return the distinct group pairs that share a prefix shingle and pass the filters."""
        group_cols = ("own.group", "other.group")
        return (
            self._meetings(left, right)
            .filter(self._may_link())
            .select(
                least(*group_cols).alias("group"),
                greatest(*group_cols).alias("other_group"),
                (col("own.n_sets").cast("double") * col("other.n_sets")).alias(
                    "n_pairs"
                ),
            )
            .distinct()
        )

    def _meetings(self, left: DataFrame, right: DataFrame) -> DataFrame:
        """Join postings on shingle, never generating pairs where both fail :meth:`_is_early`."""
        join_flags = when(self._is_early(), lit([True, False])).otherwise(lit([True]))
        return grid_join(
            left.select(
                "shingle", self._is_early().alias("is_early"), _posting_struct("own")
            ),
            right.select(
                "shingle",
                explode(join_flags).alias("is_early"),
                _posting_struct("other"),
            ),
            ["shingle", "is_early"],
            right.count(),
        )

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Return the pairs (``src``, ``dst``) that meet the threshold, with ``similarity``."""
        with_shingles = join_pair_items(
            candidates, self.sets.select("set_id", "size", "shared")
        )
        overlap = col("overlap")
        sizes = (col("src_size"), col("dst_size"))
        return (
            with_shingles.withColumn(
                "overlap",
                size(array_intersect("src_shared", "dst_shared")).cast("long"),
            )
            .filter(self.threshold.is_reached(overlap, *sizes))
            .select(
                "src", "dst", (overlap / (sum(sizes) - overlap)).alias("similarity")
            )
        )

    def _merge(self, members: DataFrame, candidates: DataFrame) -> DataFrame:
        """Merge the components of matching candidates; return ``members`` itself if none match."""
        edges = self._verify(candidates).select("src", "dst")
        edges, n_edges = materialize_measuring(edges, F.count("*"))
        if not n_edges:
            return members
        components = members.select("set_id", "component")
        component_edges = (
            edges.join(components.toDF("src", "src_component"), "src")
            .join(components.toDF("dst", "dst_component"), "dst")
            .select(
                col("src_component").alias("src"), col("dst_component").alias("dst")
            )
        )
        return with_components(members, component_edges)


def _posting_struct(name: str) -> Column:
    return struct("group", "component", "head", "n_sets", "size", "rest").alias(name)


def _summarize_groups(members: DataFrame, priority: Column) -> DataFrame:
    """Aggregate members into one row per group, with the top-priority member as ``head``.

    ``component`` is null if the group spans more than one component.
    """
    min_component = F.min("component")
    max_component = F.max("component")
    ranked = struct(
        priority.alias("priority"), struct("set_id", "component").alias("head")
    )
    groups = members.groupBy("group").agg(
        F.max(ranked).alias("top"),
        when(min_component == max_component, min_component).alias("component"),
        F.count("*").alias("n_sets"),
        *(first(name).alias(name) for name in ("size", "n_shared", "prefix")),
    )
    return groups.select("*", "top.*").drop("top")


def _build_postings(members: DataFrame, priority: Column) -> DataFrame:
    """Build an inverted index with one row per group and prefix ``shingle``.

    ``rest`` is the number of shingles remaining, including the current one.
    """
    return (
        _summarize_groups(members, priority)
        .select("*", posexplode("prefix").alias("place", "shingle"))
        .withColumn("rest", col("n_shared") - col("place"))
        .drop("prefix", "place", "n_shared")
    )


def _expand_head_pairs(head_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand (``group``, ``head``) pairs into set pairs, skipping sets in the head's component."""
    return (
        balanced_join(
            members.select("group", "set_id", "component"),
            head_pairs.distinct(),
            ["group"],
        )
        .filter(col("component") != col("head.component"))
        .select(col("set_id").alias("src"), col("head.set_id").alias("dst"))
    )


def _expand_group_pairs(group_pairs: DataFrame, members: DataFrame) -> DataFrame:
    """Expand group pairs into pairs of different components, then into candidate set pairs."""
    pairs, n_pairs = materialize_measuring(group_pairs, total("n_pairs"))
    is_small = n_pairs * MANY_TO_MANY_COST <= rows_per_shard(pairs.sparkSession)

    def fan_out(df: DataFrame, lookup: DataFrame, *columns: str) -> DataFrame:
        renamed = lookup.toDF(*columns)
        keys = [*columns[:-1]]
        return (
            df.join(renamed, keys)
            if is_small
            else grid_join(materialize(df), renamed, keys)
        )

    sets = members.select("group", "component", "set_id")
    components = sets.drop("set_id").distinct()
    src_cols = ("group", "component")
    dst_cols = ("other_group", "other_component")
    pairs = fan_out(fan_out(pairs, components, *src_cols), components, *dst_cols)
    unconnected = pairs.filter(
        (col("component") != col("other_component"))
        & (array(*src_cols) < array(*dst_cols))
    )
    return fan_out(
        fan_out(unconnected, sets, *src_cols, "src"), sets, *dst_cols, "dst"
    ).select("src", "dst")
