"""Reissue a published month with duplicate log records removed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when

from navflow.arguments import ArgumentError, Period, Run
from navflow.functions.dates import partition_in_period
from navflow.operators.pages import Snapshot
from navflow.operators.pageviews import page_views
from navflow.operators.pairs import apply_min_count
from navflow.operators.repeats import count_pairs_with_dedup
from navflow.plans.publish import read_month, result_tables
from navflow.plans.snapshots import has_snapshot, read_snapshot
from navflow.plans.transitions import to_transitions
from navflow.sources.exports import refresh_exports
from navflow.sources.inputs import Inputs
from navflow.sources.scratch import materialize, scratch_scope
from navflow.sources.small_tables import create_small_dataframe
from navflow.sources.text_tables import write_tsv_tables
from navflow.sources.warehouse import TABLE_NAME, Warehouse
from navflow.vocabulary import DEFAULT_MIN_COUNT

# Version note that identifies the corrected table versions written by this job.
CORRECTION = "repeated log lines removed"


def reissue_month(
    inputs: Inputs,
    warehouse: Warehouse,
    month: str,
    langs: Sequence[str],
    min_count: int = DEFAULT_MIN_COUNT,
) -> DataFrame:
    """Rebuild a month from deduplicated requests and commit all its editions atomically.

    Each result table, such as ``2017_01_en``, gets a new version. Earlier versions are retained
    for :func:`roll_back_results`. An unpublished edition is first published uncorrected, as in the
    monthly pipeline, reusing the same aggregation of the log. Editions that are already corrected
    are skipped, so an interrupted run can be recovered by rerunning it. The stored snapshots are
    used if every edition has one; otherwise the job falls back to the dumps. Existing exports are
    refreshed in the same commit.

    Args:
        inputs: The request log, and the dumps if they are needed.
        warehouse: The warehouse containing the result tables.
        month: The partition month, formatted as ``YYYY-MM``.
        langs: The editions to reissue.
        min_count: Exclusive lower bound on a pair's request count.

    Returns:
        The :func:`compare_versions` diff of the last uncorrected version and the current one.
    """
    period = Period.month(month)
    lang_by_table = result_tables(month, langs)
    table_names = [
        Run(name, lang, period, min_count).table for name, lang in lang_by_table.items()
    ]
    if not table_names:
        raise ArgumentError("need one or more editions")
    tables = warehouse.current()
    unpublished = [name for name in table_names if not tables.has_table(name, "text")]
    pending = {
        name: lang_by_table[name]
        for name in table_names
        if name in unpublished or tables.version(name, "text").note != CORRECTION
    }
    if pending:
        with scratch_scope():
            counts = _count_raw_and_deduplicated(
                inputs, warehouse, period, pending, min_count
            )
            if unpublished:
                raw_counts = counts.filter(col(TABLE_NAME).isin(unpublished))
                write_tsv_tables(raw_counts, warehouse, unpublished)
            deduplicated = apply_min_count(
                counts.withColumn("n", col("n_once")), min_count
            )
            with warehouse.draft() as draft:
                write_tsv_tables(deduplicated, draft, list(pending), CORRECTION)
                refresh_exports(draft, list(pending))

    uncorrected_versions = {
        name: max(
            v.number for v in warehouse.versions(name, "text") if v.note != CORRECTION
        )
        for name in table_names
    }
    before = warehouse.as_of(uncorrected_versions, "text")
    after = warehouse.current()
    return compare_versions(
        read_month(before, month, langs), read_month(after, month, langs)
    )


def compare_versions(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return every pair in either version with its latest ``type``, ``n_before`` and ``n_after``.

    The ``change`` column is ``withdrawn``, ``lowered`` or ``same``. It can be ``added`` or
    ``raised`` only if the versions were built from different logs, snapshots or thresholds.
    """
    join_keys = ["lang", "prev", "curr"]
    n_before = col("n_before")
    n_after = col("n_after")
    change_type = (
        when(n_after.isNull(), "withdrawn")
        .when(n_before.isNull(), "added")
        .when(n_after < n_before, "lowered")
        .when(n_after > n_before, "raised")
        .otherwise("same")
    )
    return (
        before.withColumnsRenamed({"type": "type_before", "n": "n_before"})
        .join(after.withColumnRenamed("n", "n_after"), join_keys, "full")
        .withColumns({"type": coalesce("type", "type_before"), "change": change_type})
        .select(*join_keys, "type", "n_before", "n_after", "change")
    )


def _count_raw_and_deduplicated(
    inputs: Inputs,
    warehouse: Warehouse,
    period: Period,
    lang_by_table: dict[str, str],
    min_count: int,
) -> DataFrame:
    """Return raw transitions with ``table_name`` and the deduplicated count ``n_once`` <= ``n``."""
    langs = list(lang_by_table.values())
    if all(has_snapshot(warehouse, lang) for lang in langs):
        snapshot = read_snapshot(warehouse, langs)
    else:
        snapshot = Snapshot.from_dumps(inputs.dumps.only(langs))
    views = page_views(
        inputs.requests.filter(partition_in_period(period)), langs, inputs.site
    )
    counts = to_transitions(
        count_pairs_with_dedup(views), snapshot, min_count, ("n", "n_once")
    )
    table_lookup = create_small_dataframe(
        warehouse.spark, lang_by_table.items(), f"{TABLE_NAME} string, lang string"
    )
    return materialize(counts.join(table_lookup, "lang"))
