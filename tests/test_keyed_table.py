"""Upserts are applied exactly once, regardless of where they are interrupted."""

from pathlib import Path

import pytest

from navflow.sources import files
from navflow.sources.keyed_table import KeyedTable, UnfinishedMergeError
from navflow.sources.small_tables import create_small_dataframe
from tests.support import Stopped, rows, fail_on_nth_call

SCHEMA = "title string, n bigint, day int"
EXPECTED_MERGED_ROWS = [("Ash", 1, 1), ("Ash", 12, 2), ("Oak", 30, 3), (None, 23, 2)]


@pytest.fixture
def table(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path / "counts"), SCHEMA, ("title", "day"), "day"
    )
    keyed_table.add(
        create_small_dataframe(
            spark, [("Ash", 1, 1), ("Ash", 2, 2), (None, 3, 2)], SCHEMA
        ),
        "first",
    )
    return keyed_table


@pytest.fixture
def changes(spark):
    return create_small_dataframe(
        spark, [("Ash", 10, 2), (None, 20, 2), ("Oak", 30, 3)], SCHEMA
    )


def test_merge_rewrites_only_affected_partitions(table, changes):
    unaffected_files = sorted(Path(table.path, "day=1").iterdir())
    assert sorted(table.add(changes, "second")) == [2, 3]
    assert rows(table.read()) == EXPECTED_MERGED_ROWS
    assert sorted(Path(table.path, "day=1").iterdir()) == unaffected_files


def test_upsert_updates_and_inserts(table, changes):
    table.upsert(changes.filter("title IS NOT NULL"), "second")
    assert rows(table.read()) == [
        ("Ash", 1, 1),
        ("Ash", 10, 2),
        ("Oak", 30, 3),
        (None, 3, 2),
    ]


def test_completed_merge_is_skipped_even_after_later_merges(table, changes):
    for merge_id in ("second", "second", "first"):
        table.add(changes, merge_id)
    assert rows(table.read()) == EXPECTED_MERGED_ROWS


@pytest.mark.parametrize(
    ("owner", "step", "call_no"),
    [(files, "touch", 1), (KeyedTable, "replace", 1), (files, "touch", 2)],
    ids=["while saving old rows", "before the swap", "after the swap"],
)
def test_retried_merge_is_applied_exactly_once(
    table, changes, monkeypatch, owner, step, call_no
):
    fail_on_nth_call(monkeypatch, owner, step, call_no)
    with pytest.raises(Stopped):
        table.add(changes, "second")
    table.add(changes, "second")
    assert rows(table.read()) == EXPECTED_MERGED_ROWS


def test_retry_restores_partition_lost_during_swap(spark, table, changes, monkeypatch):
    fail_on_nth_call(monkeypatch, KeyedTable, "replace")
    with pytest.raises(Stopped):
        table.add(changes, "second")
    changes.drop("day").limit(0).write.parquet(f"{table.path}/day=2", "overwrite")

    with pytest.raises(UnfinishedMergeError, match="second"):
        table.add(changes, "third")
    table.add(changes, "second")
    assert rows(table.read()) == EXPECTED_MERGED_ROWS
