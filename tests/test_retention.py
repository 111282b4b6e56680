"""Tests for request log retention. All search queries and paths are synthetic."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from navflow.arguments import ArgumentError
from navflow.operators.pageviews import page_views
from navflow.plans import retention
from navflow.plans.retention import expire_request_log
from navflow.sources import files
from navflow.sources.request_log import read_requests, store_requests
from tests.odd_tables import make_edge_case_tables
from tests.support import (
    SEARCH_REFERER_CLASS,
    Stopped,
    make_request,
    rows,
    settings,
    stages_run,
    fail_on_nth_call,
    url,
)

DAYS = [date(2016, 12, 31), date(2017, 1, 1), date(2017, 1, 2)]


def make_daily_requests(day):
    common_fields = {"ts": f"{day} 12:00", "uri_path": "/private"}
    duplicate_request = make_request("Oak", url("Ash?private"), **common_fields)
    return [
        duplicate_request,
        duplicate_request,
        make_request(
            "Oak",
            "https://search.example/?q=private",
            referer_class=SEARCH_REFERER_CLASS,
            **common_fields,
        ),
        make_request("private", agent_type="spider", **common_fields),
        make_request("private", webrequest_source="upload", **common_fields),
    ]


@pytest.fixture(scope="module")
def log(make_inputs):
    """Return a three-day log with a site-specific column. The middle day has no human page views."""
    records = (
        make_daily_requests(DAYS[0])
        + make_daily_requests(DAYS[1])[3:]
        + make_daily_requests(DAYS[2])
    )
    return make_inputs(webrequest=records).requests.withColumn(
        "lang", lit("own column")
    )


@pytest.fixture
def store(log, tmp_path):
    store_requests(log, str(tmp_path), by_source=False)
    return tmp_path


def assert_first_two_days_expired(spark, store_path):
    stored_df = spark.read.parquet(str(store_path))
    assert rows(
        stored_df.filter("day <> 2").select("day", "ts", "referer", "uri_path", "lang")
    ) == [
        *[(31, None, url("Ash"), None, "own column")] * 2,
        (31, None, "https://search.example/", None, "own column"),
    ]
    assert stored_df.filter("day = 2 AND uri_path = '/private'").count() == 5
    for file in store_path.rglob("part-*"):
        assert ("private" in str(pq.read_table(file).to_pylist())) == (
            file.parent.name == "day=2"
        )


def test_rewrites_only_newly_expired_partitions(spark, store):
    def list_partition_files(*days):
        return [sorted(store.glob(f"year=*/month=*/day={day}/part-*")) for day in days]

    unexpired_files = list_partition_files(1, 2)
    assert expire_request_log(spark, str(store), DAYS[1]) == DAYS[:1]
    assert list_partition_files(1, 2) == unexpired_files
    unaffected_files = list_partition_files(31, 2)
    assert expire_request_log(spark, str(store), "2017-01-02") == DAYS[1:2]
    assert expire_request_log(spark, str(store), "2017-01-02") == []
    assert list_partition_files(31, 2) == unaffected_files and not any(
        (store / "_expiry").iterdir()
    )
    assert_first_two_days_expired(spark, store)


@pytest.mark.parametrize("call_no", [2, 3, 4, 5])
def test_recovers_from_failure_before_each_marker_write(
    spark, store, monkeypatch, call_no
):
    fail_on_nth_call(monkeypatch, files, "touch", call_no)
    with pytest.raises(Stopped):
        expire_request_log(spark, str(store), DAYS[2])
    expire_request_log(spark, str(store), DAYS[2], days_per_pass=1)
    assert_first_two_days_expired(spark, store)


def test_restores_partition_left_empty_by_failure(spark, store, monkeypatch):
    fail_on_nth_call(monkeypatch, retention, "store_requests")
    with pytest.raises(Stopped):
        expire_request_log(spark, str(store), DAYS[2])
    for file in store.glob("year=2016/*/*/part-*"):
        file.unlink()
    assert expire_request_log(spark, str(store), DAYS[2]) == DAYS[:2]
    assert_first_two_days_expired(spark, store)


@pytest.fixture
def busy_store(make_inputs, tmp_path):
    """Write three daily partitions: 400 duplicate and edge-case views, one view, and no human views."""
    high_volume = [
        make_request("Oak", url("Ash")),
        make_request(None),
        make_request("", ""),
        make_request("Oak", "-"),
    ] * 100
    low_volume = [
        make_request("Elm", ts="2017-01-11"),
        make_request("Elm", ts="2017-01-12", agent_type="spider"),
    ]
    store_requests(
        make_inputs(webrequest=high_volume + low_volume).requests,
        str(tmp_path),
        by_source=False,
    )
    return str(tmp_path)


def assert_large_log_expired(spark, path):
    stored_df = read_requests(spark, path, date.min, date.max)
    assert rows(
        stored_df.groupBy("day", "pageview_info.page_title", "referer", "ts").count()
    ) == [
        (10, "", None, None, 100),
        (10, "Oak", url("Ash"), None, 100),
        (10, "Oak", None, None, 100),
        (10, None, None, None, 100),
        (11, "Elm", None, None, 1),
    ]
    assert set(spark.read.parquet(path, mergeSchema=True).columns) == set(
        stored_df.columns
    )


def test_reads_and_writes_nearly_all_retained_rows_once(spark, busy_store):
    with stages_run(spark) as stages:
        expire_request_log(spark, busy_store, date.max)
    assert sum(stage.inputRecords() for stage in stages) < 420
    assert sum(stage.outputRecords() for stage in stages) < 420
    assert_large_log_expired(spark, busy_store)


@pytest.mark.parametrize(
    ("step", "call_no"),
    [("rename", 1), ("rename", 2), ("touch", 3), ("touch", 5), ("touch", 7)],
)
def test_failure_around_file_moves_does_not_lose_or_duplicate_rows(
    spark, busy_store, monkeypatch, step, call_no
):
    fail_on_nth_call(monkeypatch, files, step, call_no)
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "150"}), pytest.raises(
        Stopped
    ):
        expire_request_log(spark, busy_store, date.max)
    expire_request_log(spark, busy_store, date.max)
    assert_large_log_expired(spark, busy_store)


def test_expiry_preserves_edge_case_referrer_classification(
    spark, make_inputs, tmp_path
):
    def collect_classified_views(requests_df):
        return rows(
            page_views(requests_df).select("request_id", "lang", "day", "prev", "curr")
        )

    edge_case_df = make_inputs(**make_edge_case_tables()).requests
    store_requests(edge_case_df, str(tmp_path), by_source=False)
    expire_request_log(spark, str(tmp_path), date.max)
    assert collect_classified_views(
        read_requests(spark, str(tmp_path), date.min, date.max)
    ) == collect_classified_views(edge_case_df)


def test_rejects_invalid_date_or_store(spark, log, tmp_path):
    store_requests(log, str(tmp_path))
    for path, cutoff in [
        (tmp_path, DAYS[2]),
        (tmp_path / "none", DAYS[2]),
        (tmp_path, "2017-02-30"),
    ]:
        with pytest.raises(ArgumentError):
            expire_request_log(spark, str(path), cutoff)
