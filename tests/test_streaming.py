"""Tests that streaming results are independent of arrival order, batch boundaries and restarts."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrameWriter

from navflow.operators.pages import Snapshot
from navflow.operators.pageviews import page_views
from navflow.sources import layered_table
from navflow.sources.layered_table import LayeredTable
from navflow.sources.request_log import store_requests
from navflow.streaming import pairs, sql
from navflow.streaming.monitors import HourlySources, TrendingTitles
from navflow.streaming.pairs import (
    MonthToDateTransitions,
    PairCounts,
    ThresholdCrossings,
)
from navflow.streaming.replay import replay
from navflow.streaming.requests import UniqueRequests
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    Stopped,
    assert_same_rows,
    sum_plan_metric,
    make_request,
    requests,
    rows,
    run_sql,
    settings,
    site,
    stages_run,
    fail_on_nth_call,
    url,
    write_table,
)

SQL_BY_JOB = {
    PairCounts: sql.STREAM_PAIR_COUNTS,
    MonthToDateTransitions: sql.STREAM_TRANSITIONS,
    UniqueRequests: sql.STREAM_UNIQUE_REQUESTS,
    HourlySources: sql.STREAM_HOURLY_SOURCES,
    TrendingTitles: sql.STREAM_TRENDING_TITLES,
    ThresholdCrossings: sql.STREAM_THRESHOLD_CROSSINGS,
}


def make_job(job_class, inputs, base_dir):
    extra_args = (
        [Snapshot.from_dumps(inputs.dumps)]
        if job_class is MonthToDateTransitions
        else []
    )
    return job_class(inputs.spark, str(base_dir / "job"), *extra_args)


@pytest.fixture
def deliver(tmp_path):
    """Provide a function that writes a log file to the input directory and returns that directory."""
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()

    def write_log_file(log):
        write_table(
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet", "webrequest", log
        )
        return str(input_dir)

    return write_log_file


@pytest.mark.parametrize("job_class", SQL_BY_JOB)
def test_handles_out_of_order_arrival_and_replayed_batch(
    make_inputs, deliver, tmp_path, monkeypatch, job_class
):
    tables = make_edge_case_tables()
    inputs = make_inputs(**tables)
    job = make_job(job_class, inputs, tmp_path)
    deliver(tables["webrequest"][::2])
    input_dir = deliver(tables["webrequest"][1::2])

    def store_then_fail(batch_df, batch_id):
        job_class.store(job, batch_df, batch_id)
        if batch_id == 1:
            raise Stopped

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        patch.setattr(job, "store", store_then_fail)
        job.catch_up(input_dir, max_files_per_batch=1)
    job.catch_up(deliver([make_request("Ash", agent_type="spider")]))
    assert_same_rows(
        rows(job.result()), run_sql(inputs.folder, SQL_BY_JOB[job_class])[1]
    )


def test_publishes_transition_only_above_threshold(
    spark, make_inputs, deliver, tmp_path, monkeypatch
):
    snapshot = Snapshot.from_dumps(
        make_inputs(**site(["Ash"], {"Ash_tree": "Ash"})).dumps
    )
    job = MonthToDateTransitions(spark, str(tmp_path / "job"), snapshot)
    job.catch_up(deliver(requests(10, "Ash") + requests(10, "Ash", ts="2017-02-01")))
    assert rows(job.result()) == []

    # Inject a failure after the counts are stored but before the pair is published.
    fail_on_nth_call(monkeypatch, LayeredTable, "append", call_no=2)
    input_dir = deliver([make_request("Ash_tree")])
    with pytest.raises(StreamingQueryException, match="Stopped"):
        job.catch_up(input_dir)
    restarted_job = MonthToDateTransitions(spark, job.root, snapshot)
    restarted_job.catch_up(input_dir)
    assert rows(restarted_job.result()) == [
        ("en", 2017, 1, "other-empty", "Ash", "external", 11)
    ]


def test_single_row_batch_avoids_full_scan_of_monthly_counts(
    spark, make_inputs, tmp_path, monkeypatch
):
    titles = [f"Title_{i}" for i in range(4000)]
    inputs = make_inputs(
        **site(titles), webrequest=[make_request(title) for title in titles]
    )
    job = make_job(MonthToDateTransitions, inputs, tmp_path)
    rows_scanned = []
    batch_df = job.transform(page_views(inputs.requests))
    with settings(spark, {"parquet.page.row.count.limit": "100"}):
        job.store(batch_df, 0)

    def record_rows_scanned(totals_df, min_count):
        rows_scanned.append(sum_plan_metric(totals_df, "Scan", "numOutputRows"))
        return totals_df

    monkeypatch.setattr(pairs, "apply_min_count", record_rows_scanned)
    job.store(batch_df.filter("curr = 'Title_77'"), 1)
    assert rows(job.result()) == [
        ("en", 2017, 1, "other-empty", "Title_77", "external", 2)
    ]
    assert rows_scanned[0] < len(titles) / 4


def test_large_batch_limits_repeated_scans_of_pairs(
    spark, make_inputs, tmp_path, monkeypatch
):
    monkeypatch.setattr(pairs, "_MAX_NAMED_ARTICLES", 5)
    titles = [f"Title_{i}" for i in range(20)]
    log = [make_request(curr, url(prev)) for prev in titles for curr in titles]
    inputs = make_inputs(**site(titles), webrequest=log)
    job = make_job(MonthToDateTransitions, inputs, tmp_path)
    with stages_run(spark) as stages:
        job.store(job.transform(page_views(inputs.requests)), 0)
    # Expected scans: the log, the pairs to resolve, the monthly counts, and their lookup keys.
    assert sum(stage.inputRecords() for stage in stages) < 5 * len(log)


def test_batch_too_large_to_broadcast_scans_counts_once(
    make_inputs, tmp_path, monkeypatch, as_if_large
):
    titles = [f"Title_{i}" for i in range(20)]
    inputs = make_inputs(
        **site(titles), webrequest=[make_request(title) for title in titles]
    )
    job = make_job(MonthToDateTransitions, inputs, tmp_path)
    rows_scanned = []

    def record_rows_scanned(totals_df, min_count):
        rows_scanned.append(sum_plan_metric(totals_df, "Scan", "numOutputRows"))
        return totals_df

    monkeypatch.setattr(pairs, "apply_min_count", record_rows_scanned)
    job.store(job.transform(page_views(inputs.requests)), 0)
    assert rows_scanned == [len(titles)]


@pytest.mark.parametrize("is_small", [True, False])
def test_publishes_edge_case_batches_across_compactions_and_retries(
    spark, make_inputs, tmp_path, monkeypatch, is_small
):
    monkeypatch.setattr(pairs, "reads_little", lambda keys: is_small)
    monkeypatch.setattr(layered_table, "LAYERS_PER_MERGE", 2)
    snapshot = Snapshot.from_dumps(make_inputs(**site(["Ash", "Oak"])).dumps)
    job = MonthToDateTransitions(spark, str(tmp_path / "job"), snapshot, min_count=1)
    batches = [
        [
            make_request("Ash"),
            *requests(2, "Oak"),
            make_request(None),
            *requests(2, "Ash", year=None),
        ],
        [make_request("Ash")] * 2,
        [],
        [make_request("Unknown"), make_request(None)],
    ]
    for batch_id, log in enumerate(batches):
        batch_df = job.transform(page_views(make_inputs(webrequest=log).requests))
        job.store(batch_df, batch_id)
        job.store(batch_df, batch_id)
    assert rows(job.result().select("curr", "n")) == [("Ash", 3), ("Oak", 2)]
    second_batch_df = spark.read.parquet(f"{job.published.path}/batches-1-1")
    assert rows(second_batch_df.select("curr")) == [("Ash",)]


def test_threshold_crossing_is_emitted_immediately_and_updated_by_late_data(
    spark, deliver, tmp_path
):
    job = ThresholdCrossings(spark, str(tmp_path / "job"), min_count=2)
    ts_by_day = {day: datetime(2017, 1, day) for day in range(1, 6)}
    pair = ("en", "other-empty", "Ash")

    job.catch_up(
        deliver(
            [make_request("Ash", ts=ts_by_day[3]), make_request("Ash", ts=ts_by_day[4])]
        )
    )
    assert rows(job.result()) == []
    job.catch_up(deliver([make_request("Ash", ts=ts_by_day[5])]))
    assert rows(job.result()) == [(*pair, 3, ts_by_day[3], ts_by_day[5])]
    job.catch_up(deliver(requests(2, "Ash", ts=ts_by_day[1], filed="2017-06-01")))
    assert rows(job.result()) == [(*pair, 5, ts_by_day[1], ts_by_day[3])]


def test_reads_date_partitioned_log_in_place(spark, make_inputs, tmp_path):
    job = PairCounts(spark, str(tmp_path / "job"))
    log_dir = str(tmp_path / "log")
    for day in (1, 2):
        log = requests(day, "Ash", ts=f"2017-01-0{day}")
        store_requests(make_inputs(webrequest=log).requests, log_dir)
        job.catch_up(log_dir)
    assert rows(job.result()) == [
        ("en", 2017, 1, day, "other-empty", "Ash", day) for day in (1, 2)
    ]


@pytest.mark.parametrize("job_class", SQL_BY_JOB)
def test_reads_batch_only_once(make_inputs, deliver, tmp_path, job_class):
    job = make_job(job_class, make_inputs(**site(["Ash"])), tmp_path)
    query = job.start(deliver(requests(11, "Ash")))
    query.awaitTermination()
    assert sum(progress.numInputRows for progress in query.recentProgress) == 11


@pytest.mark.parametrize("job_class", SQL_BY_JOB)
def test_single_row_batch_has_low_write_amplification(
    make_inputs, deliver, tmp_path, job_class
):
    titles = [f"Title_{i}" for i in range(300)]
    job = make_job(job_class, make_inputs(**site(titles)), tmp_path)
    job.catch_up(
        deliver([record for title in titles for record in requests(11, title)])
    )
    existing_files = set(tmp_path.glob("job/**/*.parquet"))
    job.catch_up(deliver([make_request("Title_7")]))
    new_files = set(tmp_path.glob("job/**/*.parquet")) - existing_files
    assert 1 <= sum(pq.read_metadata(path).num_rows for path in new_files) <= 4


@pytest.mark.parametrize(("n_files", "n_copies"), [(5, 0), (1, 1)])
def test_backfill_copies_only_single_file_input_and_only_once(
    spark, deliver, tmp_path, monkeypatch, n_files, n_copies
):
    for _ in range(n_files):
        input_dir = deliver(requests(20, "Ash"))
    job = PairCounts(spark, str(tmp_path / "job"))
    written_paths = []
    original_write = DataFrameWriter.parquet

    def record_path_and_write(writer, path, *args):
        written_paths.append(path)
        original_write(writer, path, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_path_and_write)
    assert rows(replay(input_dir, job)) == [
        ("en", 2017, 1, 10, "other-empty", "Ash", 20 * n_files)
    ]
    assert len(job.counts.layers()) == 3
    assert sum(not path.startswith(job.root) for path in written_paths) == n_copies
