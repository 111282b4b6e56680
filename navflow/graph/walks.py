"""Synthetic reading sessions: random walks over the published flows.

A title's outgoing transitions map to adjacent sampling intervals in [0, 1), and the remainder is
the stop probability. That range is split into equal-width cells, one per flow of the title, and
each transition is replicated to the cells it overlaps. A random draw selects a cell, so a click is
one join that matches at most two transitions on average, and readers on a hub spread across tasks.

Nearly all journeys end within a few clicks. The rest cycle among titles with a low stop
probability, so a size-limited transition table for those titles is broadcast. Walks then advance
locally, without a join, until they leave that table.
"""

from bisect import bisect_right
from collections import defaultdict
from functools import reduce
from itertools import count

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    flatten,
    floor,
    greatest,
    least,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    stack,
    struct,
    transform,
    udf,
    when,
    xxhash64,
)

from navflow.functions.labels import is_source
from navflow.operators.flows import arrivals, sum_flows, with_release_age
from navflow.operators.skew import rows_per_shard, skew_join
from navflow.sources.scratch import IterationState, materialize, materialize_measuring

# Row limit of the broadcast transition table, and the number of passes between refreshes.
MOVES_PER_MAP = 100_000
PASSES_PER_MAP = 8

# Limits on a journey's growth between joins: as a multiple of its length, and in clicks.
GROWTH_PER_PASS = 16
CLICKS_PER_PASS = 1 << 16

_JOURNEY = ("lang", "source", "first_title", "weight")


def simulate_reader_journeys(releases: DataFrame, seed: int = 0) -> DataFrame:
    """Simulate one journey per (traffic source, title) pair in each edition's latest release.

    A reader moves from title a to b with probability n(a, b) / max(inflow(a), outflow(a)), and
    otherwise stops. Titles may repeat, and journeys are never truncated. Each draw depends only on
    ``seed``, the journey and the click index, so paths are reproducible on any cluster.

    Returns:
        ``lang``, ``source``, ``first_title``, the pair's request count as ``weight``, the titles
        visited as ``path``, and ``n_clicks``.
    """
    latest = with_release_age(releases).filter(col("age") == 0)
    flows = materialize(sum_flows(arrivals(latest).filter(~is_source("curr"))))
    title_totals = materialize(_title_totals(flows))
    destinations = title_totals.select("lang", col("title").alias("curr"), "n_cells")
    flows = skew_join(flows, destinations, ["lang", "curr"])
    choices = materialize(
        _build_sampling_intervals(flows.filter(~is_source("prev")), title_totals)
    )

    readers = flows.filter(is_source("prev")).select(
        "lang",
        col("prev").alias("source"),
        col("curr").alias("first_title"),
        col("n").alias("weight"),
        xxhash64(lit(seed), "lang", "prev", "curr").alias("seed"),
        "n_cells",
        lit(0).alias("n_clicks"),
        array("curr").alias("leg"),
    )
    segments = []
    transitions_bc = None
    segment_state = IterationState()
    for pass_no in count(1):
        readers, n_readers = materialize_measuring(readers, F.count("*"))
        segments.append(readers.select(*_JOURNEY, "leg", "n_clicks"))
        if not n_readers:
            return _concat_segments(reduce(DataFrame.union, segments))
        if pass_no % PASSES_PER_MAP == 0:
            segments = [segment_state.advance(reduce(DataFrame.union, segments))]
            transitions_bc = _broadcast_transitions(
                choices, segments[0].join(readers, [*_JOURNEY], "semi")
            )
        readers = _click(readers, choices)
        if transitions_bc:
            readers = _extend_walks_locally(readers, transitions_bc)


def _title_totals(flows: DataFrame) -> DataFrame:
    """Compute each title's cell count, ``traffic`` (max of in and out) and ``onward`` share."""
    endpoints = stack(lit(2), "prev", lit(False), "curr", lit(True)).alias(
        "title", "is_arrival"
    )
    inflow, outflow = (
        F.sum(when(col("is_arrival") == is_arrival, _decimal_count()))
        for is_arrival in (True, False)
    )
    return (
        flows.select("lang", "n", endpoints)
        .filter(~is_source("title"))
        .groupBy("lang", "title")
        .agg(
            F.count("*").alias("n_cells"),
            greatest(inflow, outflow).alias("traffic"),
            (outflow.cast("double") / greatest(inflow, outflow)).alias("onward"),
        )
    )


def _build_sampling_intervals(
    transitions: DataFrame, title_totals: DataFrame
) -> DataFrame:
    """Return each transition's interval [``low``, ``high``), once per overlapping ``cell``."""
    transitions = skew_join(
        transitions.withColumnRenamed("n_cells", "next_n_cells"),
        title_totals.withColumnRenamed("title", "prev"),
        ["lang", "prev"],
    )
    traffic = col("traffic").cast("double")
    intervals = _with_running_total(transitions).withColumns(
        {
            "low": (col("running_total") - _decimal_count()).cast("double") / traffic,
            "high": col("running_total").cast("double") / traffic,
        }
    )
    cells = explode(sequence(_cell_index("low"), _cell_index("high"))).alias("cell")
    return intervals.select(
        "lang", "prev", cells, "curr", "low", "high", "next_n_cells", "onward"
    )


def _with_running_total(transitions: DataFrame) -> DataFrame:
    """Add a running total of ``n`` per title in hash order, slicing hubs to avoid window skew."""
    sort_key = _uniform_hash(col("curr"))
    n_slices = ceil(col("n_cells") / rows_per_shard(transitions.sparkSession))
    sliced = materialize(transitions.withColumn("slice", floor(sort_key * n_slices)))
    slice_key = ["lang", "prev", "slice"]
    title_window = Window.partitionBy("lang", "prev").orderBy("slice")
    slice_offsets = (
        sliced.filter(n_slices > 1)
        .groupBy(*slice_key)
        .agg(F.sum(_decimal_count()).alias("size"))
        .select(
            *slice_key,
            (F.sum("size").over(title_window) - col("size")).alias("earlier"),
        )
    )
    slice_cumsum = F.sum(_decimal_count()).over(
        Window.partitionBy(*slice_key).orderBy(sort_key, "curr")
    )
    return sliced.join(slice_offsets, slice_key, "left").withColumn(
        "running_total", coalesce("earlier", lit(0)) + slice_cumsum
    )


def _click(readers: DataFrame, choices: DataFrame) -> DataFrame:
    """Advance readers one click, starting a new ``leg`` at the destination; drop any that stop."""
    with_draw = readers.withColumns(
        {
            "prev": element_at("leg", -1),
            "draw": _uniform_hash(col("seed"), col("n_clicks")),
        }
    ).withColumn("cell", _cell_index("draw"))
    return (
        with_draw.join(choices, ["lang", "prev", "cell"])
        .filter((col("low") <= col("draw")) & (col("draw") < col("high")))
        .select(
            *_JOURNEY,
            "seed",
            col("next_n_cells").alias("n_cells"),
            (col("n_clicks") + 1).alias("n_clicks"),
            array("curr").alias("leg"),
        )
    )


def _broadcast_transitions(choices: DataFrame, segments: DataFrame) -> Broadcast:
    """Broadcast transitions, prioritizing titles in ``segments``, then low stop probability."""
    visited = segments.select(
        "lang", explode("leg").alias("prev"), lit(True).alias("is_visited")
    )
    top_transitions = (
        choices.join(visited.distinct(), ["lang", "prev"], "left")
        .orderBy(desc("is_visited"), desc("onward"), "lang", "prev", "low")
        .limit(MOVES_PER_MAP)
        .select("lang", "prev", "low", "high", "curr", "next_n_cells")
    )
    transitions = defaultdict(list)
    for lang, prev, *transition in top_transitions.collect():
        transitions[lang, prev].append(tuple(transition))
    return choices.sparkSession.sparkContext.broadcast(
        {k: sorted(v) for k, v in transitions.items()}
    )


def _extend_walks_locally(readers: DataFrame, transitions_bc: Broadcast) -> DataFrame:
    """Extend each segment while its draws hit broadcast transitions, matching the join results."""

    @udf("struct<leg: array<string>, n_cells: long>", useArrow=True)
    def walk(
        lang: str, title: str, n_cells: int, draws: list[float]
    ) -> tuple[list[str], int]:
        segment = [title]
        for draw in draws:
            transitions = transitions_bc.value.get((lang, segment[-1]), ())
            index = (
                bisect_right(transitions, draw, key=lambda transition: transition[0])
                - 1
            )
            if index < 0 or draw >= transitions[index][1]:
                break
            _, _, title, n_cells = transitions[index]
            segment.append(title)
        return segment, n_cells

    prior_clicks = col("n_clicks")
    n_draws = (
        least(prior_clicks, lit(CLICKS_PER_PASS // GROWTH_PER_PASS)) * GROWTH_PER_PASS
    )
    draws = transform(
        sequence(prior_clicks, prior_clicks + n_draws),
        lambda i: _uniform_hash(col("seed"), i),
    )
    extended = readers.withColumn(
        "walked", walk("lang", col("leg")[0], "n_cells", draws)
    )
    n_clicks = (prior_clicks + size("walked.leg") - 1).alias("n_clicks")
    return extended.select(*_JOURNEY, "seed", "walked.n_cells", n_clicks, "walked.leg")


def _concat_segments(segments: DataFrame) -> DataFrame:
    sorted_segments = sort_array(collect_list(struct("n_clicks", "leg")))
    return segments.groupBy(*_JOURNEY).agg(
        flatten(sorted_segments.leg).alias("path"), F.max("n_clicks").alias("n_clicks")
    )


def _decimal_count() -> Column:
    """Cast ``n`` to decimal so that sums are exact and do not overflow."""
    return col("n").cast("decimal(19, 0)")


def _uniform_hash(*values: Column) -> Column:
    """Hash ``values`` to a uniformly distributed number in [0, 1)."""
    return shiftrightunsigned(xxhash64(*values), 11) / 2.0**53


def _cell_index(position_col: str) -> Column:
    return floor(col(position_col) * col("n_cells"))
