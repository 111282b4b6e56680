"""Tests for table versioning: atomic writes, snapshot isolation and rollback."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import array, col, explode, lit, raise_error, when

from navflow.arguments import ArgumentError
from navflow.sources import catalog, files, text_tables
from navflow.sources.text_tables import (
    read_tsv_tables,
    write_tsv_table,
    write_tsv_tables,
)
from navflow.sources.warehouse import Warehouse, save_relation
from tests.support import Stopped, rows, fail_on_nth_call


def result(spark, n, n_rows=8, prev="Ash"):
    """Build a multi-partition transitions DataFrame with every count set to ``n``."""
    columns = lit(prev), col("id").cast("string"), lit("link"), lit(n).cast("long")
    return (
        spark.range(0, n_rows, 1, 4).select(*columns).toDF("prev", "curr", "type", "n")
    )


def counts(frame):
    return rows(frame.groupBy("n").count())


def list_part_files(warehouse):
    return sorted(Path(warehouse.root).rglob("part-*"))


@pytest.fixture(params=["parquet", "text"])
def kind(request, warehouse):
    """Return a file format and the functions that write and read tables in that format."""
    if request.param == "parquet":
        return (
            "parquet",
            warehouse.replace_table,
            lambda snapshot, name: snapshot.read_table(name),
        )
    return (
        "text",
        lambda name, df: write_tsv_table(df, warehouse, name),
        lambda snapshot, name: read_tsv_tables(snapshot, [name]),
    )


def test_failed_write_leaves_previous_version_intact(spark, warehouse, kind):
    file_format, write, read = kind
    write("sturdy", result(spark, 11))
    files_before = list_part_files(warehouse)
    fail_on_last_row = when(col("curr") == "7", raise_error("planted fault")).otherwise(
        col("n")
    )
    with pytest.raises(Exception, match="planted fault"):
        write("sturdy", result(spark, 12).withColumn("n", fail_on_last_row))

    assert (
        counts(read(warehouse.current(), "sturdy"))
        == counts(spark.table("sturdy"))
        == [(11, 8)]
    )
    assert set(files_before) <= set(list_part_files(warehouse))
    write("sturdy", result(spark, 13))
    assert [
        version.number for version in warehouse.versions("sturdy", file_format)
    ] == [1, 2]


def test_readers_see_consistent_snapshot_during_writes(
    spark, warehouse, kind, monkeypatch
):
    _, write, read = kind
    write("busy", result(spark, 1, 100))
    initial_snapshot = read(warehouse.current(), "busy")
    monkeypatch.setattr(catalog, "_drop", None)
    with ThreadPoolExecutor(1) as pool:
        futures = [
            pool.submit(write, "busy", result(spark, n, 100 * n)) for n in range(2, 6)
        ]
        while not futures[-1].done():
            reader_snapshot = Warehouse(spark, warehouse.root).current()
            for df in (read(reader_snapshot, "busy"), spark.table("busy")):
                ((n, n_rows),) = counts(df)
                assert n_rows == 100 * n
    assert [future.exception() for future in futures] == [None] * 4
    assert counts(initial_snapshot) == [(1, 100)] and counts(spark.table("busy")) == [
        (5, 500)
    ]


def test_rollback_is_metadata_only_and_preserves_versions(spark, warehouse, kind):
    file_format, write, read = kind
    for n in (11, 12):
        write("moving", result(spark, n))
    files_before = list_part_files(warehouse)
    warehouse.roll_back({"moving": 1}, file_format)
    assert (
        counts(read(warehouse.current(), "moving"))
        == counts(spark.table("moving"))
        == [(11, 8)]
    )
    assert list_part_files(warehouse) == files_before

    write("moving", result(spark, 13, 0))
    snapshots = [
        read(warehouse.as_of({"moving": version}, file_format), "moving")
        for version in (1, 2, 3)
    ]
    assert list(map(counts, snapshots)) == [[(11, 8)], [(12, 8)], []]
    assert counts(spark.table("moving")) == []

    (oldest_version_dir,) = warehouse.superseded()
    shutil.rmtree(oldest_version_dir)
    for missing_version in (1, 4):
        with pytest.raises(ArgumentError, match="no version"):
            warehouse.roll_back({"moving": missing_version}, file_format)


@pytest.mark.parametrize(
    ("owner", "step"), [(text_tables, "_add_marked_lines"), (files, "create_whole")]
)
def test_multi_table_write_commits_atomically(
    spark, warehouse, monkeypatch, owner, step
):
    def write_tables(n):
        table_name_col = explode(array(lit("one"), lit("two")))
        df_with_bom = result(spark, n, prev="\ufeffAsh").union(result(spark, n))
        write_tsv_tables(
            df_with_bom.withColumn("table_name", table_name_col),
            warehouse,
            ["one", "two"],
        )

    write_tables(11)
    fail_on_nth_call(monkeypatch, owner, step)
    with pytest.raises(Stopped):
        write_tables(12)
    assert counts(read_tsv_tables(warehouse, ["one", "two"])) == [(11, 32)]


def test_new_catalog_is_populated_from_commit_log(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "it's here"))
    warehouse.replace_table("kept", result(spark, 11))
    write_tsv_table(result(spark, 12), warehouse, "kept_text")
    Warehouse(spark, warehouse.root, "second_catalog").register()
    assert counts(spark.table("second_catalog.kept")) == [(11, 8)]
    assert counts(spark.table("second_catalog.kept_text")) == [(12, 8)]


def test_relation_can_be_overwritten_by_self_referencing_query(spark):
    save_relation(spark.range(5), "shrinks")
    save_relation(spark.table("shrinks").filter("id < 2"), "shrinks")
    assert rows(spark.table("shrinks")) == [(0,), (1,)]
