"""Find articles with similar referrer sets using an exact set-similarity join.

Uses the prefix and positional filters from Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (WWW 2008). Each article's referrers are sorted by ascending frequency. Similar
articles must share a referrer in the prefixes of both lists, so only prefix entries generate
candidate pairs. A hub (a high fan-out referrer) appears in a prefix only when the list is dominated
by hubs, and is then combined with a second referrer to form a signature. A bitmap filter prunes
most of the candidates, and the remainder are verified against their full lists.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_xor,
    call_function,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    xxhash64,
)

from navflow.operators.flows import filter_internal_transitions
from navflow.operators.ranking import rank_all
from navflow.operators.skew import HotKeys, grid_join, skew_join
from navflow.sources.scratch import checkpoint

_REFERRER_KEY = ["lang", "prev"]
_TITLE_KEY = ["lang", "title"]
_PAIR_KEY = ["lang", "small", "large", "small_size", "large_size"]

# Use pair signatures when a referrer's fan-out is at least FANOUT_PER_ENTRY times the list size.
# Lists longer than MAX_PAIRED_LIST_SIZE are not paired, as they would produce too many signatures.
FANOUT_PER_ENTRY = 2
MAX_PAIRED_LIST_SIZE = 256


def related_articles(
    releases: DataFrame, min_shared: int = 3, min_jaccard: Fraction = Fraction(1, 2)
) -> DataFrame:
    """Return title pairs whose referrer sets meet both ``min_shared`` and ``min_jaccard``."""
    entries = build_referrer_lists(releases, min_shared)
    candidates = checkpoint(generate_candidate_pairs(entries, min_shared, min_jaccard))
    small_entries = entries.select(*_REFERRER_KEY, col("title").alias("small"))
    large_entries = entries.select(*_REFERRER_KEY, col("title").alias("large"))
    n_shared = col("n_shared")
    n_union = col("small_size") + col("large_size") - n_shared
    return (
        grid_join(candidates, small_entries, ["lang", "small"])
        .join(large_entries, [*_REFERRER_KEY, "large"], "semi")
        .groupBy(*_PAIR_KEY)
        .agg(count("*").alias("n_shared"))
        .filter(n_shared >= min_shared)
        .filter(n_shared * min_jaccard.denominator >= n_union * min_jaccard.numerator)
        .select(
            "lang",
            least("small", "large").alias("title_a"),
            greatest("small", "large").alias("title_b"),
            n_shared,
            (n_shared / n_union).alias("jaccard"),
        )
    )


def generate_candidate_pairs(
    entries: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Return the distinct pairs that share a signature and pass the bitmap filter."""
    p = min_jaccard.numerator
    q = min_jaccard.denominator
    # The bitmaps' Hamming distance is a lower bound on the size of the sets' symmetric difference.
    hamming_dist = bit_count(col("small_bitmap").bitwiseXOR(col("large_bitmap")))
    bitmap_filter = hamming_dist * (p + q) <= (
        col("small_size") + col("large_size")
    ) * (q - p)
    return (
        find_signature_matches(entries, min_shared, min_jaccard)
        .filter(bitmap_filter)
        .select(*_PAIR_KEY)
        .distinct()
    )


def find_signature_matches(
    entries: DataFrame, min_shared: int, min_jaccard: Fraction
) -> DataFrame:
    """Return one row per signature shared by two lists that passes the positional filter.

    The larger list's size determines whether a referrer uses single or pair signatures. That size
    is unknown when processing the smaller list, so lists near the size limit emit both kinds.
    """
    p = min_jaccard.numerator
    q = min_jaccard.denominator
    size, suffix_size = col("size"), col("rest")
    max_paired_size = lit(MAX_PAIRED_LIST_SIZE if min_shared > 1 else 0)
    size_limit = least(floor(col("reach") / FANOUT_PER_ENTRY), max_paired_size)

    def build_signatures(
        side: str, in_prefix: Column, needs_single: Column
    ) -> DataFrame:
        in_prefix &= suffix_size >= min_shared
        prefix_entries = entries.filter(in_prefix)
        single_sigs = prefix_entries.filter(needs_single).withColumn(
            "signature", xxhash64("prev")
        )
        pair_sigs = _build_pair_signatures(
            prefix_entries.filter(size <= size_limit),
            entries.filter(size <= max_paired_size),
        )
        renames = {
            "title": side,
            **{c: f"{side}_{c}" for c in ("size", "rest", "bitmap")},
        }
        signatures = single_sigs.unionByName(pair_sigs.filter(in_prefix)).select(
            "lang", "signature", *renames
        )
        return checkpoint(signatures.withColumnsRenamed(renames))

    # A Jaccard similarity of p/q requires an overlap of p/(p+q) times the sum of the list sizes.
    # That is at least p/q of the larger list and at least 2p/(p+q) of the smaller.
    large = build_signatures("large", suffix_size * q >= size * p, size > size_limit)
    small = build_signatures(
        "small", suffix_size * (p + q) >= size * 2 * p, size * q > size_limit * p
    )
    small_size = col("small_size")
    large_size = col("large_size")
    is_ordered = (small_size < large_size) | (
        (small_size == large_size) & (col("small") < col("large"))
    )
    positional_filter = (
        least("small_rest", "large_rest") * (p + q) >= (small_size + large_size) * p
    )
    return grid_join(small, large, ["lang", "signature"]).filter(
        is_ordered & positional_filter
    )


def build_referrer_lists(releases: DataFrame, min_size: int) -> DataFrame:
    """Return one row per title and referrer, for referrers with a fan-out (``reach``) above 1.

    Rows include the list's ``size`` and ``bitmap``, and the suffix size from this entry (``rest``).
    """
    edges = checkpoint(
        filter_internal_transitions(releases)
        .select(*_REFERRER_KEY, col("curr").alias("title"))
        .distinct()
    )
    fanout = edges.groupBy(*_REFERRER_KEY).agg(count("*").alias("reach"))
    ranked = rank_all(
        skew_join(edges, fanout, _REFERRER_KEY), _TITLE_KEY, ["reach", "prev"]
    )
    bit = call_function("shiftleft", lit(1).cast("bigint"), F.hash("prev"))
    bitmaps = edges.groupBy(*_TITLE_KEY).agg(bit_xor(bit).alias("bitmap"))
    size = col("group_size")
    entries = ranked.filter((size >= min_size) & (col("reach") > 1)).select(
        *_REFERRER_KEY,
        "title",
        "reach",
        size.alias("size"),
        (size - col("rank") + 1).alias("rest"),
    )
    hot_keys = HotKeys.find(edges, _TITLE_KEY)
    with_bitmaps = hot_keys.spread(entries).join(
        hot_keys.copy(bitmaps), hot_keys.join_keys
    )
    return checkpoint(with_bitmaps.drop(hot_keys.salt))


def _build_pair_signatures(prefix_entries: DataFrame, entries: DataFrame) -> DataFrame:
    """Hash each prefix entry with each later entry; ``rest`` excludes entries between the two."""
    second_entries = entries.select(*_TITLE_KEY, "prev", "rest").toDF(
        *_TITLE_KEY, "second", "second_rest"
    )
    return (
        prefix_entries.join(second_entries, _TITLE_KEY)
        .filter(col("second_rest") < col("rest"))
        .withColumns(
            {"signature": xxhash64("prev", "second"), "rest": col("second_rest") + 1}
        )
        .drop("second", "second_rest")
    )
