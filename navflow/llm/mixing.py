"""Source mixing to target weights using systematic sampling.

Within each source, a cumulative sum of expected copy counts assigns every document an interval. All
intervals are shifted by the same random offset, and a document is sampled once for each integer in
its interval. Its copy count is therefore the expected count rounded up or down. Documents are
sorted by size, which keeps the sampled word count within one document of the source's target.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, floor, lit, pmod, when, xxhash64

from navflow.arguments import ArgumentError
from navflow.llm.columns import row_fingerprint, row_key, take_rows, word_count
from navflow.llm.running_totals import with_total_before
from navflow.sources.scratch import materialize
from navflow.sources.small_tables import MAX_BROADCAST_ROWS, create_small_dataframe

Source = str | None
Weights = Mapping[Source, float] | Sequence[float]

# Copy counts use fixed-point integers so that their sums do not depend on summation order.
_COPY_SCALE = 1 << 24


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix.

    A null source is treated as a distinct source. Documents without words are never sampled. Rows
    with null or duplicate ids, and duplicate rows, count as separate documents. Other columns are
    ignored, and empty input returns no rows. The plan is deterministic for the same rows and seed,
    regardless of partitioning.

    Args:
        docs: Documents with ``doc_id``, ``text`` and ``source``.
        weights: The weight of each source; unlisted sources get zero. A sequence is assigned to
            the sources in code point order, nulls last, and cycled as needed.
        share: The word count of the mix, as a multiple of the corpus word count.
        max_repeats: Caps each source's contribution at this multiple of its size. The excess is
            redistributed to the other sources by weight.
        seed: Random seed for the offsets and for ordering documents of equal size.

    Returns:
        For every row: ``doc_id``, its ``size`` in words, the ``source_size`` and ``target`` of its
        source, the sampled word count ``taken``, ``copies``, ``source`` and ``row_key``.

    Raises:
        ArgumentError: If ``weights`` is empty, a weight, ``share`` or ``max_repeats`` is negative,
            or there are more than ``MAX_BROADCAST_ROWS`` sources.
    """
    return _build_mix_plan(docs, row_key("source"), weights, share, max_repeats, seed)


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_repeats: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Sample documents as planned by :func:`plan_mix`, emitting each row unchanged once per copy."""
    key = row_key("source").withField("identity", row_fingerprint(docs))
    plan = _build_mix_plan(docs, key, weights, share, max_repeats, seed)
    counts = (
        plan.filter(col("copies") > 0)
        .groupBy("row_key")
        .agg(F.sum("copies").alias("copies"))
    )
    return take_rows(docs, key, materialize(counts))


def allocate_by_weight(
    total: Fraction, weights: Mapping[Source, float], limits: Mapping[Source, int]
) -> dict[Source, float]:
    """Allocate ``total`` by weight, redistributing any excess over a source's limit."""
    weighted = {
        source: Fraction(weights[source]) for source in limits if weights.get(source)
    }
    remaining_weight = sum(weighted.values())
    allocations = dict.fromkeys(limits, 0.0)
    # Process sources in the order they reach their limits, so a single pass is enough.
    for source in sorted(
        weighted, key=lambda source: limits[source] / weighted[source]
    ):
        allocation = min(limits[source], total * weighted[source] / remaining_weight)
        allocations[source] = float(allocation)
        total -= allocation
        remaining_weight -= weighted[source]
    return allocations


def _build_mix_plan(
    docs: DataFrame,
    key: Column,
    weights: Weights,
    share: float,
    max_repeats: int,
    seed: int,
) -> DataFrame:
    weight_values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not weight_values or min(*weight_values, share, max_repeats) < 0:
        raise ArgumentError(
            "a mix needs weights, and none of its numbers may be negative"
        )
    sizes = materialize(
        docs.select(
            key.alias("row_key"), "source", word_count(col("text")).alias("size")
        )
    )
    targets = broadcast(_build_source_targets(sizes, weights, share, max_repeats))
    sampling_rate = F.round(col("target") / col("source_size") * _COPY_SCALE).cast(
        "long"
    )
    doc_rates = sizes.join(targets, col("source").eqNullSafe(col("name"))).withColumns(
        {
            "expected": when(col("size") > 0, sampling_rate).otherwise(0),
            "shuffled": xxhash64(lit(seed), "row_key.doc_id", "row_key.content"),
        }
    )
    sort_cols = ["size", "shuffled", "row_key"]
    running_totals = with_total_before(
        doc_rates, "source_no", sort_cols, col("expected")
    )
    offset = pmod(xxhash64(lit(seed), "source"), lit(_COPY_SCALE))
    start_fraction = (col("total_before") + offset) % _COPY_SCALE
    copies = floor((start_fraction + col("expected")) / _COPY_SCALE)
    return running_totals.select(
        "row_key.doc_id",
        "size",
        "source_size",
        "target",
        (copies * col("size")).alias("taken"),
        copies.alias("copies"),
        "source",
        "row_key",
    )


def _build_source_targets(
    sizes: DataFrame, weights: Weights, share: float, max_repeats: int
) -> DataFrame:
    totals = dict(
        sizes.groupBy("source").agg(F.sum("size")).head(MAX_BROADCAST_ROWS + 1)
    )
    if len(totals) > MAX_BROADCAST_ROWS:
        raise ArgumentError(f"a mix can weigh {MAX_BROADCAST_ROWS} sources at most")
    names = sorted(totals, key=lambda name: (name is None, name))
    if not isinstance(weights, Mapping):
        weights = dict(zip(names, cycle(weights)))
    limits = {name: max_repeats * totals[name] for name in names}
    targets = allocate_by_weight(
        Fraction(share) * sum(totals.values()), weights, limits
    )
    return create_small_dataframe(
        sizes.sparkSession,
        [
            (name, source_idx, totals[name], targets[name])
            for source_idx, name in enumerate(names)
        ],
        "name string, source_no int, source_size long, target double",
    )
