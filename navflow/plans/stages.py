"""The main pipeline split into one stage per rule, for tracing how each rule affects traffic.

It produces the same result as :mod:`navflow.plans.transitions`, which uses fewer joins but does
not expose an intermediate DataFrame for each rule.
"""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from navflow.operators.pages import Snapshot
from navflow.operators.pairs import (
    annotate_link_type,
    apply_min_count,
    count_pairs,
    drop_self_loops,
    ids_to_titles,
    merge_pairs,
    resolve_curr_redirects,
    titles_to_ids,
)
from navflow.vocabulary import DEFAULT_MIN_COUNT


class PipelineStages(NamedTuple):
    """The output of each pipeline stage, in order. Each row represents ``n`` requests.

    Attributes:
        raw_pairs: One row per classified view.
        title_pairs: Request counts per distinct title pair.
        id_pairs: Pairs where both titles are known, mapped to IDs.
        resolved: ID pairs after resolving one redirect hop, before re-aggregation.
        frequent: Re-aggregated pairs above the count threshold.
        typed: Frequent pairs annotated with their link type.
        result: Pairs of articles or sources with self-loops removed, mapped back to titles.
    """

    raw_pairs: DataFrame
    title_pairs: DataFrame
    id_pairs: DataFrame
    resolved: DataFrame
    frequent: DataFrame
    typed: DataFrame
    result: DataFrame


def build_stages(
    views: DataFrame,
    snapshot: Snapshot,
    min_count: int = DEFAULT_MIN_COUNT,
    keep: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> PipelineStages:
    """Build all stages from classified views.

    Stages are lazy by default. To inspect several, pass a ``keep`` function that materializes each
    stage, so that the log aggregation and each lookup run only once.
    """
    title_pairs = keep(count_pairs(views))
    id_pairs = keep(titles_to_ids(title_pairs, snapshot.pages))
    resolved = keep(resolve_curr_redirects(id_pairs, snapshot.redirects))
    frequent = keep(apply_min_count(merge_pairs(resolved), min_count))
    typed = keep(annotate_link_type(frequent, snapshot.links()))
    result = ids_to_titles(drop_self_loops(typed), snapshot.pages)
    return PipelineStages(
        raw_pairs=views.select(
            "lang", "prev", "curr", lit(1).cast("bigint").alias("n")
        ),
        title_pairs=title_pairs,
        id_pairs=id_pairs,
        resolved=resolved,
        frequent=frequent,
        typed=typed,
        result=result.select("lang", "prev", "curr", "type", "n"),
    )
