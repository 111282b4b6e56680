"""Main job: optionally refresh the snapshots, then build and write transitions."""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, when

from navflow.arguments import ArgumentError, Period, Run, check_edition
from navflow.functions.dates import partition_in_period
from navflow.operators.pageviews import page_views
from navflow.operators.pairs import count_pairs
from navflow.plans.snapshots import load_snapshots, read_snapshot
from navflow.plans.transitions import to_transitions
from navflow.sources.inputs import Inputs
from navflow.sources.scratch import scratch_scope
from navflow.sources.text_tables import read_tsv_tables, write_tsv_tables
from navflow.sources.warehouse import TABLE_NAME, Warehouse
from navflow.vocabulary import DEFAULT_MIN_COUNT


def run_job(
    inputs: Inputs,
    warehouse: Warehouse,
    table: str,
    lang: str,
    start: date | str,
    stop: date | str,
    min_count: int = DEFAULT_MIN_COUNT,
    refresh_etl: bool = False,
) -> DataFrame:
    """Build one edition's transitions and overwrite the text table ``table`` with them.

    Readers see the previous version until the new one is fully written. To recover from an
    interrupted run, rerun it.

    Args:
        inputs: The request log, plus the dumps if snapshots are being refreshed.
        warehouse: Stores the snapshots and the output table.
        table: Output table name.
        lang: Edition language code.
        start: First partition date.
        stop: Last partition date, inclusive.
        min_count: Exclusive lower bound on a pair's request count.
        refresh_etl: Reload the edition's snapshots first instead of using the stored ones.

    Returns:
        The stored table, with columns ``prev``, ``curr``, ``type`` and ``n``.

    Raises:
        ArgumentError: If an argument is missing or malformed. Raised before anything is written.
    """
    run = Run(
        table, check_edition(lang), Period.of(start, stop), min_count, refresh_etl
    )
    execute_runs(inputs, warehouse, [run])
    return read_tsv_tables(warehouse, [table]).drop(TABLE_NAME)


def execute_runs(inputs: Inputs, warehouse: Warehouse, runs: Sequence[Run]) -> None:
    """Execute runs for distinct output tables in a single scan of the relevant log partitions."""
    table_names = [run.table for run in runs]
    if not table_names or len(set(table_names)) < len(table_names):
        raise ArgumentError(
            f"need one or more runs for different tables, not {table_names}"
        )
    requests = inputs.requests.filter(
        reduce(or_, [partition_in_period(run.period) for run in runs])
    )
    stale_langs = sorted({run.lang for run in runs if run.refresh_etl})
    if stale_langs:
        load_snapshots(inputs.dumps, warehouse, stale_langs)

    langs = sorted({run.lang for run in runs})
    target_tables = [
        when((col("lang") == run.lang) & partition_in_period(run.period), run.table)
        for run in runs
    ]
    views = (
        page_views(requests, langs, inputs.site)
        .withColumn(TABLE_NAME, explode(array(*target_tables)))
        .filter(col(TABLE_NAME).isNotNull())
    )
    min_count = coalesce(
        *[when(col(TABLE_NAME) == run.table, run.min_count) for run in runs]
    )
    pairs = count_pairs(views, TABLE_NAME)
    with scratch_scope():
        transitions = to_transitions(pairs, read_snapshot(warehouse, langs), min_count)
        write_tsv_tables(transitions, warehouse, table_names)
