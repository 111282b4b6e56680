"""Tests for reading input tables and for the shared directory that holds intermediate results."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import col, lit

from navflow import schemas
from navflow.arguments import ArgumentError, Period
from navflow.schemas import SchemaError
from navflow.session import shuffle_partitions, with_settings
from navflow.sources.inputs import Inputs, read_csv, read_jdbc, read_parquet
from navflow.sources.request_log import read_requests, scan_requests, store_requests
from navflow.sources.scratch import shared_folder, temporary
from tests.support import make_request, rows, settings, site


def test_missing_column_raises_instead_of_reading_nulls(spark, make_inputs, tmp_path):
    path = str(tmp_path / "pages")
    make_inputs(**site(["Ash"])).pages.drop("page_title").write.parquet(path)
    with pytest.raises(SchemaError, match="column page_title is missing"):
        read_parquet(spark, path, schemas.PAGE_DUMP)


def test_missing_table_error_reports_table_name(spark, tmp_path):
    with pytest.raises(ArgumentError, match="page_raw"):
        Inputs(spark, str(tmp_path)).pages.count()


def test_schema_error_reports_all_type_mismatches_and_missing_fields(
    spark, make_inputs
):
    log_df = make_inputs().requests.withColumns(
        {
            "day": col("day").cast("string"),
            "normalized_host": col("normalized_host").dropFields("project"),
        }
    )
    with pytest.raises(
        SchemaError, match="normalized_host.project is missing.*day is string"
    ):
        Inputs(spark, tables={"webrequest": log_df}).requests.count()


def test_extra_columns_and_fields_are_ignored(spark, make_inputs):
    log_df = make_inputs(webrequest=[make_request("Ash")]).requests
    host = col("normalized_host").withField("tld", lit("example"))
    extended_df = log_df.withColumns({"normalized_host": host, "bytes": lit(1)})
    assert (
        Inputs(spark, tables={"webrequest": extended_df}).requests.columns
        == log_df.columns
    )


def test_csv_columns_are_resolved_by_name(spark, tmp_path):
    csv_path = tmp_path / "redirects.csv"
    csv_path.write_text(
        'lang,note,rd_title,rd_namespace,rd_from\nen,x,"Ash,_""the""_tree",0,7\n'
    )
    redirects = read_csv(spark, str(csv_path), schemas.REDIRECT_DUMP)
    assert rows(redirects) == [(7, 0, 'Ash,_"the"_tree', "en")]
    with pytest.raises(SchemaError, match="pl_from is missing"):
        read_csv(spark, str(csv_path), schemas.PAGELINKS_DUMP)


def test_jdbc_read_partitions_by_id_and_casts_columns(spark, monkeypatch):
    source_sql = (
        "SELECT 7 page_id, 0 page_namespace, 1Y page_is_redirect, X'C3A9' page_title"
    )
    captured_args = []

    def fake_jdbc(reader, url, table, *partition_args, properties):
        captured_args.extend(partition_args)
        return spark.sql(f"WITH page AS ({source_sql}) SELECT * FROM {table}")

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    pages = read_jdbc(
        spark, "jdbc:none", "page", schemas.PAGE_DUMP, "fa", n_connections=4
    )
    assert rows(pages) == [(7, 0, True, "é", "fa")]
    assert captured_args == ["page_id", 7, 8, 4]
    with pytest.raises(SchemaError, match="rd_from is missing"):
        read_jdbc(spark, "jdbc:none", "page", schemas.REDIRECT_DUMP, "fa")


def test_scan_prunes_partitions_outside_date_range(spark, make_inputs, tmp_path):
    days = ["2016-12-30", "2016-12-31", "2017-01-01", "2017-01-02"]
    log_df = make_inputs(
        webrequest=[make_request("Ash", "", ts=day) for day in days]
    ).requests
    store_requests(log_df, str(tmp_path))
    for excluded_partition in ("year=2016/month=12/day=30", "year=2017/month=1/day=2"):
        (part_file,) = (tmp_path / "webrequest_source=text" / excluded_partition).glob(
            "part-*"
        )
        # Deliberately corrupt the file so that reading this partition would fail.
        part_file.write_bytes(b"not parquet")

    full_df = (
        spark.read.schema(schemas.REQUESTS)
        .parquet(str(tmp_path))
        .select(*log_df.columns)
    )
    pruned_df = scan_requests(full_df, days[1], days[2])
    direct_read_df = read_requests(spark, str(tmp_path), days[1], days[2])
    expected = log_df.filter(col("day").isin(31, 1)).sort("ts").collect()
    assert (
        pruned_df.sort("ts").collect()
        == direct_read_df.sort("ts").collect()
        == expected
    )
    assert len(direct_read_df.inputFiles()) == 2
    assert (
        read_requests(spark, str(tmp_path), "2018-01-01", "2018-12-31").collect() == []
    )


def test_task_starts_writing_before_consuming_all_input(spark, make_inputs, tmp_path):
    days = ["2016-12-31", "2017-01-01"]
    log_df = make_inputs(
        webrequest=[make_request("Ash", ts=day) for day in days * 500]
    ).requests
    arrow_table, max_repeats = log_df.toArrow(), 300

    def yield_until_output_exists(batches):
        for _ in range(max_repeats * sum(map(len, batches))):
            if any(tmp_path.rglob("part-*")):
                return
            yield from arrow_table.to_batches()

    single_row_df = spark.range(
        0, 1, numPartitions=spark.sparkContext.defaultParallelism
    )
    generated_df = single_row_df.mapInArrow(yield_until_output_exists, log_df.schema)
    store_requests(generated_df, str(tmp_path))
    assert (
        0
        < read_requests(spark, str(tmp_path), *days).count()
        < max_repeats * len(arrow_table)
    )


def test_unsorted_log_is_written_without_data_loss(spark, make_inputs, tmp_path):
    days = [f"2017-{month:02}-{day:02}" for day in range(1, 29) for month in (3, 1, 2)]
    log_df = make_inputs(
        webrequest=[make_request("Ash", ts=day) for day in days * 2]
    ).requests
    single_task_df = log_df.repartition(
        spark.sparkContext.defaultParallelism, "webrequest_source"
    )
    store_requests(single_task_df, str(tmp_path))
    stored_df = read_requests(spark, str(tmp_path), "2017-01-01", "2017-03-31")
    assert stored_df.sort("request_id").collect() == log_df.sort("request_id").collect()


@pytest.mark.parametrize(
    ("start", "stop"),
    [
        ("2017-01-02", "2017-01-01"),
        ("2017-02-30", "2017-03-01"),
        ("2017-1-1", "2017-01-02"),
    ],
)
def test_scan_rejects_invalid_date_range(make_inputs, start, stop):
    with pytest.raises(ArgumentError):
        scan_requests(make_inputs().requests, start, stop)


def test_month_period_ends_on_last_day_of_month():
    assert Period.month("2016-02") == Period(date(2016, 2, 1), date(2016, 2, 29))


def test_temporary_table_uses_shared_dir_and_is_deleted_on_exit(spark):
    with temporary(spark.range(3)) as temp_df:
        paths = [Path(urlparse(uri).path) for uri in temp_df.inputFiles()]
        assert temp_df.count() == 3
    shared_dir = Path(urlparse(shared_folder(spark)).path)
    assert all(
        path.is_relative_to(shared_dir) and not path.parent.exists() for path in paths
    )


def test_derived_session_inherits_config_without_modifying_parent(spark):
    with settings(spark, {"spark.navflow.inherited": "yes"}):
        derived_session = with_settings(spark, {"spark.sql.shuffle.partitions": "3"})
    assert derived_session.conf.get("spark.navflow.inherited") == "yes"
    assert (shuffle_partitions(derived_session), shuffle_partitions(spark)) == (3, 8)


def make_stub_session(master, conf):
    """Return a stub session whose context has no checkpoint directory set yet."""
    dirs = [None]
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: dirs[-1], setCheckpointDir=dirs.append
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_dir_uses_configured_checkpoint_dir():
    session = make_stub_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert shared_folder(session) == "hdfs:///shared"


def test_cluster_does_not_fall_back_to_local_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(make_stub_session("yarn", {}))
