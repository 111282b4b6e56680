"""End-to-end tests for batch jobs: arguments, output tables, reruns and failure recovery."""

from pathlib import Path

import pytest

from navflow.arguments import ArgumentError
from navflow.operators.pages import Snapshot
from navflow.operators.pageviews import page_views
from navflow.plans import backlog, incremental, job, publish, queries
from navflow.plans.snapshots import build_load_report, load_snapshots
from navflow.sources.warehouse import Warehouse
from tests.support import (
    Stopped,
    read_data_files,
    make_request,
    requests,
    rows,
    site,
    union_tables,
    fail_on_nth_call,
    url,
)

JANUARY_JOB_ARGS = {
    "table": "jan",
    "lang": "en",
    "start": "2017-01-01",
    "stop": "2017-01-31",
}
LOG = requests(11, "Oak", url("Ash")) + requests(12, "Small_Talk:_A_Guide", lang="ar")
DUMPS = union_tables(
    site(["Ash", "Oak"], links=[("Ash", "Oak"), ("Ash", "Elm")]),
    site(["Small_Talk:_A_Guide"], lang="ar", first_id=10),
)


@pytest.fixture(scope="module")
def inputs(make_inputs):
    return make_inputs(**DUMPS, webrequest=LOG)


@pytest.mark.parametrize(
    "fault",
    [
        {"table": "bad name;"},
        {"table": None},
        {"lang": "en'"},
        {"lang": None},
        {"start": "2017-02-01"},
        {"stop": "2017-01-32"},
        {"min_count": "10"},
        {"min_count": -1},
        {"refresh_etl": "no"},
    ],
    ids=str,
)
def test_invalid_arguments_are_rejected_before_any_write(inputs, warehouse, fault):
    with pytest.raises(ArgumentError):
        job.run_job(
            inputs, warehouse, **{**JANUARY_JOB_ARGS, "refresh_etl": True, **fault}
        )
    assert not Path(warehouse.root).exists()


def test_snapshots_are_reloaded_only_on_request(inputs, make_inputs, warehouse):
    with pytest.raises(ArgumentError, match="refresh_etl"):
        job.run_job(inputs, warehouse, **JANUARY_JOB_ARGS)
    load_snapshots(inputs.dumps, warehouse, ["en"])
    unlinked_inputs = make_inputs(**site(["Ash", "Oak"]), webrequest=LOG)
    assert rows(job.run_job(unlinked_inputs, warehouse, **JANUARY_JOB_ARGS)) == [
        ("Ash", "Oak", "link", 11)
    ]
    refreshed_df = job.run_job(
        unlinked_inputs, warehouse, **JANUARY_JOB_ARGS, refresh_etl=True
    )
    assert rows(refreshed_df) == [("Ash", "Oak", "other", 11)]


def test_output_table_with_snapshot_name_does_not_overwrite_snapshot(inputs, warehouse):
    job.run_job(
        inputs, warehouse, **{**JANUARY_JOB_ARGS, "table": "en_page"}, refresh_etl=True
    )
    assert rows(job.run_job(inputs, warehouse, **JANUARY_JOB_ARGS)) == [
        ("Ash", "Oak", "link", 11)
    ]


def test_loads_only_selected_editions_and_tables(spark, inputs, warehouse):
    for _ in range(2):
        load_snapshots(inputs.dumps, warehouse, ["en", "fa"], ["pagelinks"])
    report_df = build_load_report(inputs.dumps, warehouse, ["en", "fa"], ["pagelinks"])
    assert rows(report_df) == [("en_pagelinks", 2, 1, 1), ("fa_pagelinks", 0, 0, 0)]
    assert rows(spark.table("en_pagelinks")) == [
        (1, 0, False, "Ash", 2, 0, False, "Oak")
    ]
    assert not warehouse.has_table("en_page") and not warehouse.has_table(
        "ar_pagelinks"
    )
    with pytest.raises(ArgumentError, match="categories"):
        load_snapshots(inputs.dumps, warehouse, ["en"], ["categories"])


def test_build_transitions_adds_only_output_table_to_catalog(spark, inputs):
    before = {row.tableName for row in spark.sql("SHOW TABLES").collect()}
    queries.build_transitions(spark, inputs.folder)
    after = {row.tableName for row in spark.sql("SHOW TABLES").collect()}
    assert after == before | {"2017_01_en"}
    assert rows(spark.table("2017_01_en")) == [("Ash", "Oak", "link", 11)]


def test_publish_retry_after_failure_writes_tables_reports_and_exports(
    spark, inputs, warehouse, monkeypatch
):
    fail_on_nth_call(monkeypatch, Warehouse, "replace_table")
    with pytest.raises(Stopped):
        publish.publish_month(inputs, warehouse, "2017-01", ["ar", "fa", "en"])
    published_df = publish.publish_month(
        inputs, warehouse, "2017-01", ["ar", "fa", "en"]
    )

    arabic_row = ("other-empty", "Small_Talk:_A_Guide", "external", 12)
    assert rows(published_df) == [("ar", *arabic_row), ("en", "Ash", "Oak", "link", 11)]
    assert rows(spark.table("2017_01_ar")) == [arabic_row]
    assert rows(spark.table("totals_2017_01")) == [
        ("ar", "external", 1, 12),
        ("en", "link", 1, 11),
    ]
    assert rows(spark.table("leaks_2017_01")) == [("Talk:", *arabic_row, "ar")]
    assert rows(spark.table("sources_2017_01")) == [("ar", "other-empty", 12)]
    assert rows(spark.table("top_other_2017_01")) == []
    assert ("en", "page_raw", True) in rows(
        spark.table("keys_2017_01").drop("n_rows", "n_keys")
    )
    header = "prev\tcurr\ttype\tn\n"
    export_dir = Path(warehouse.location("2017_01_en", "export")).parent
    assert read_data_files(export_dir / "table_name=2017_01_en") == [
        header + "Ash\tOak\tlink\t11\n"
    ]
    assert read_data_files(export_dir / "table_name=2017_01_fa") == [header]


def test_publish_preserves_byte_order_mark_in_title(spark, make_inputs, warehouse):
    log = requests(11, "Oak", url("\ufeffAsh"))
    inputs = make_inputs(**site(["\ufeffAsh", "Ash", "Oak"]), webrequest=log)
    pair = ("\ufeffAsh", "Oak")
    assert rows(publish.publish_month(inputs, warehouse, "2017-01", ["en"])) == [
        ("en", *pair, "other", 11)
    ]
    assert rows(spark.table("top_other_2017_01")) == [("en", 1, *pair, 11)]
    rerun_df = job.run_job(inputs, warehouse, "again", "en", "2017-01-01", "2017-01-31")
    assert rows(rerun_df) == [(*pair, "other", 11)]


def test_backlog_resumes_only_unfinished_runs(make_inputs, warehouse, monkeypatch):
    queue = [
        (1, "first", "en", "2017-01-01", "2017-01-05", None, False),
        (2, "first", "en", "2017-01-01", "2017-01-31", None, True),
        (3, "wrong", "de", "2017-01-01", "2017-01-31", None, False),
        (4, "second", "en", "2017-01-02", "2017-01-31", 11, False),
    ]
    inputs = make_inputs(**DUMPS, webrequest=LOG, job_runs=queue)
    fail_on_nth_call(monkeypatch, job, "write_tsv_tables", call_no=2)
    with pytest.raises(Stopped):
        backlog.run_backlog(inputs, warehouse, runs_per_pass=1)
    committed_files = sorted(Path(warehouse.location("first", "text")).iterdir())

    assert rows(backlog.run_backlog(inputs, warehouse, runs_per_pass=1)) == [
        (1, "first", "replaced", None, None),
        (2, "first", "stored", 1, 11),
        (3, "wrong", "rejected", None, None),
        (4, "second", "stored", 0, 0),
    ]
    assert (
        sorted(Path(warehouse.location("first", "text")).iterdir()) == committed_files
    )
    assert warehouse.has_table("second", "text") and not warehouse.has_table(
        "wrong", "text"
    )


def test_reingested_day_overwrites_daily_counts(spark, inputs, make_inputs, tmp_path):
    def ingest(*batches):
        incremental.overwrite_daily_counts(
            make_inputs(webrequest=sum(batches, [])).requests, str(tmp_path)
        )

    ingest(*[requests(9, "Oak", ts=f"2017-01-0{day}") for day in (1, 2, 3)])
    ingest(
        requests(2, "Oak", ts="2017-01-02"),
        requests(9, "Oak", ts="2017-01-03", agent_type="spider"),
        requests(10, "Oak", ts="2017-02-01"),
    )
    daily_counts = incremental.read_daily_counts(spark, str(tmp_path))
    monthly_df = incremental.monthly_transitions(
        daily_counts, Snapshot.from_dumps(inputs.dumps)
    )
    assert rows(monthly_df) == [("en", 2017, 1, "other-empty", "Oak", "external", 11)]


def test_merging_late_views_is_idempotent(spark, make_inputs, tmp_path):
    late = [
        make_request(title, ts="2017-01-01 23:59", filed="2017-01-02")
        for title in ("Ash", "Elm")
    ]
    on_time = [
        make_request(t, ts="2017-01-01", filed="2017-01-01 23:00")
        for t in ("Ash", "Oak")
    ]
    views = page_views(make_inputs(webrequest=late + late + on_time).requests)
    table = incremental.daily_views_table(spark, str(tmp_path / "views"))
    for _ in range(2):
        incremental.store_on_time_views(views, table, "week-1")
        incremental.merge_late_views(views, table, "week-1")
    assert [row[2:] for row in rows(incremental.with_change_type(table.read()))] == [
        ("Ash", 2, 1, "updated"),
        ("Elm", 1, 1, "inserted"),
        ("Oak", 1, 0, "unchanged"),
    ]
