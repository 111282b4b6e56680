"""Process a queue of manually entered job runs."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, when

from navflow.arguments import ArgumentError, Period, Run
from navflow.audits.releases import result_totals
from navflow.operators.pages import editions
from navflow.plans.job import execute_runs
from navflow.plans.snapshots import has_snapshot, load_snapshots
from navflow.sources import files
from navflow.sources.inputs import Inputs
from navflow.sources.small_tables import collect_bounded, create_small_dataframe
from navflow.sources.text_tables import read_tsv_tables
from navflow.sources.warehouse import TABLE_NAME, Warehouse
from navflow.vocabulary import DEFAULT_MIN_COUNT

log = logging.getLogger(__name__)

RUNS_PER_PASS = 16


def run_backlog(
    inputs: Inputs, warehouse: Warehouse, runs_per_pass: int = RUNS_PER_PASS
) -> DataFrame:
    """Execute the runs queued in ``inputs.job_runs``, skipping those already completed.

    Runs with invalid arguments are ``rejected``. A run is marked ``replaced`` and skipped if a
    later valid run targets the same table. All others are ``stored``. An edition's snapshots are
    loaded if they are missing or if one of its runs requests a refresh.

    Args:
        inputs: The run queue, request log and dumps.
        warehouse: Stores the results and the run completion markers.
        runs_per_pass: Runs batched into one log scan; an interruption loses at most one batch.

    Returns:
        Each run's ``status``, plus the output table's pair and request counts for stored runs.
    """
    known_editions = editions(inputs.pages).withColumn("has_pages", lit(True))
    queue = collect_bounded(
        inputs.job_runs.join(known_editions, "lang", "left"), "queued runs"
    )
    queue.sort(key=lambda row: row.run_id)
    valid_runs = {row.run_id: run for row in queue if (run := _parse_run(row))}
    latest_id_by_table = {run.table: run_id for run_id, run in valid_runs.items()}
    latest_runs = {
        run_id: valid_runs[run_id] for run_id in sorted(latest_id_by_table.values())
    }
    _execute_pending_runs(inputs, warehouse, latest_runs, runs_per_pass)

    statuses = {
        **dict.fromkeys(valid_runs, "replaced"),
        **dict.fromkeys(latest_runs, "stored"),
    }
    report = create_small_dataframe(
        warehouse.spark,
        [
            (row.run_id, row.table_name, statuses.get(row.run_id, "rejected"))
            for row in queue
        ],
        f"run_id bigint, {TABLE_NAME} string, status string",
    )
    totals = result_totals(
        read_tsv_tables(warehouse, list(latest_id_by_table)), [TABLE_NAME]
    )
    stored_totals = [
        when(col("status") == "stored", coalesce(name, lit(0))).alias(name)
        for name in ("n_pairs", "n_requests")
    ]
    return report.join(totals, TABLE_NAME, "left").select(
        *report.columns, *stored_totals
    )


def _parse_run(row: Row) -> Run | None:
    # Every pair has at least one request, so a negative threshold is equivalent to 0.
    min_count = DEFAULT_MIN_COUNT if row.min_count is None else max(row.min_count, 0)
    try:
        if not row.has_pages:
            raise ArgumentError(f"edition {row.lang!r} has no pages")
        period = Period.of(row.start_day, row.stop_day)
        return Run(row.table_name, row.lang, period, min_count, bool(row.refresh_etl))
    except ArgumentError as error:
        log.warning("run %d is rejected: %s", row.run_id, error)
        return None


def _execute_pending_runs(
    inputs: Inputs, warehouse: Warehouse, runs: dict[int, Run], runs_per_pass: int
) -> None:
    pending = [
        (run_id, run)
        for run_id, run in sorted(runs.items(), key=lambda entry: entry[1].period.start)
        if not warehouse.has_table(run.table, "text")
        or not files.exists(warehouse.spark, _receipt(warehouse, run_id, run))
    ]
    stale_langs = {
        r.lang
        for _, r in pending
        if r.refresh_etl or not has_snapshot(warehouse, r.lang)
    }
    if stale_langs:
        load_snapshots(inputs.dumps, warehouse, sorted(stale_langs))

    for offset in range(0, len(pending), runs_per_pass):
        batch = pending[offset : offset + runs_per_pass]
        execute_runs(
            inputs, warehouse, [replace(run, refresh_etl=False) for _, run in batch]
        )
        for run_id, run in batch:
            files.touch(warehouse.spark, _receipt(warehouse, run_id, run))


def _receipt(warehouse: Warehouse, run_id: int, run: Run) -> str:
    """Return the path of a run's completion marker, stored with the table version it wrote."""
    return f"{warehouse.location(run.table, 'text')}/_run_{run_id}"
