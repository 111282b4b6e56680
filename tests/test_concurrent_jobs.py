"""Tests that concurrent jobs produce the same results as serial execution."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from navflow.plans import snapshots
from navflow.plans.snapshots import load_snapshots, read_snapshot
from navflow.sources import exports
from navflow.sources.buckets import BucketSpec
from navflow.sources.exports import export_tables, read_exports
from navflow.sources.small_tables import create_small_dataframe
from navflow.sources.text_tables import write_tsv_table
from navflow.sources.warehouse import Warehouse
from tests.support import rows, site

TITLES = ["Ash", "Oak", "Elm"]


def inject_concurrent_job(monkeypatch, target, func_name, concurrent_job):
    """Run ``concurrent_job`` to completion just before the first call to the named function."""
    original = getattr(target, func_name)

    def run_after_concurrent_job(*args):
        monkeypatch.setattr(target, func_name, original)
        concurrent_job()
        return original(*args)

    monkeypatch.setattr(target, func_name, run_after_concurrent_job)


def read_index_rows(warehouse):
    index = read_snapshot(warehouse, ["en"]).index
    return rows(index.titles), rows(index.links)


def list_part_files(warehouse):
    return sorted(Path(warehouse.root).rglob("part-*"))


@pytest.mark.parametrize("is_first_load", [True, False])
def test_index_is_consistent_with_tables_after_concurrent_loads(
    spark, make_inputs, warehouse, tmp_path, monkeypatch, is_first_load
):
    if not is_first_load:
        old_dumps = make_inputs(**site(TITLES[:2], links=[("Ash", "Oak")])).dumps
        load_snapshots(old_dumps, warehouse, ["en"], n_buckets=1)
    new_dumps = make_inputs(**site(TITLES, links=[("Oak", "Elm")])).dumps

    def load(*tables):
        load_snapshots(new_dumps, warehouse, ["en"], tables, n_buckets=1)

    inject_concurrent_job(
        monkeypatch, snapshots, "has_snapshot", lambda: load("pagelinks")
    )
    load("page", "redirect")

    baseline_warehouse = Warehouse(spark, str(tmp_path / "undisturbed"))
    load_snapshots(new_dumps, baseline_warehouse, ["en"], n_buckets=1)
    assert read_index_rows(warehouse) == read_index_rows(baseline_warehouse)


def test_stale_export_does_not_overwrite_newer_export(spark, warehouse, monkeypatch):
    def write_count(n):
        schema = "prev string, curr string, type string, n long"
        write_tsv_table(
            create_small_dataframe(spark, [("Ash", "Oak", "link", n)], schema),
            warehouse,
            "raced",
        )

    def update_and_export():
        write_count(12)
        export_tables(warehouse, ["raced"])

    write_count(11)
    inject_concurrent_job(monkeypatch, exports, "export_release", update_and_export)
    export_tables(warehouse, ["raced"])
    assert rows(read_exports(warehouse.current(), ["raced"])) == [
        ("raced", "Ash\tOak\tlink\t12")
    ]


def test_blind_writes_and_pinned_version_reads_do_not_conflict(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.write_table("origin", spark.range(2))
        warehouse.replace_table("origin", spark.range(1))
    assert spark.table("origin").count() == 2

    with warehouse.draft() as draft:
        draft.replace_table("derived", draft.as_of({"origin": 1}).read_table("origin"))
        warehouse.replace_table("origin", spark.range(3))
    assert rows(spark.table("derived")) == [(0,)]


def test_concurrent_updates_are_not_lost(spark, warehouse):
    with warehouse.transaction() as txn:
        txn.write_table(
            "tally", spark.range(2).withColumn("n", lit(0)), BucketSpec(["id"], 2)
        )

    def increment(amount):
        warehouse.update_table(
            "tally", lambda df: df.withColumn("n", col("n") + amount)
        )

    with ThreadPoolExecutor(3) as pool:
        list(pool.map(increment, [1, 10, 100]))
    assert rows(spark.table("tally")) == [(0, 111), (1, 111)]
    assert warehouse.current().version("tally").buckets == BucketSpec(["id"], 2)
