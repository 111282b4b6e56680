"""Layers are written once, compacted periodically, and read as a single table."""

import pytest

from navflow.sources import files, layered_table
from navflow.sources.layered_table import LayeredTable
from navflow.sources.small_tables import create_small_dataframe
from tests.support import Stopped, rows, fail_on_nth_call

SCHEMA = "title string, n bigint"


@pytest.fixture(autouse=True)
def merge_every_two_layers(monkeypatch):
    monkeypatch.setattr(layered_table, "LAYERS_PER_MERGE", 2)


def append(table, batch_id):
    changes = [(None, 10 - batch_id), (f"Only_{batch_id}", 1)]
    table.append(create_small_dataframe(table.spark, changes, SCHEMA), batch_id)


@pytest.mark.parametrize(("additive", "n"), [(True, 49), (False, 4)])
def test_compacted_layers_contain_each_batch_once(spark, tmp_path, additive, n):
    table = LayeredTable(spark, str(tmp_path), SCHEMA, ["title"], additive)
    assert rows(table.read()) == []
    for batch_id in (0, 1, 2, 3, 3, 4, 5, 6, 1):
        append(table, batch_id)
    assert table.layers() == [(0, 3), (4, 5), (6, 6)] and len(table.superseded()) == 7
    assert rows(table.read()) == [*[(f"Only_{i}", 1) for i in range(7)], (None, n)]


@pytest.mark.parametrize(
    ("call_no", "n"), [(1, 10), (2, 19)], ids=["in a write", "in a merge"]
)
def test_interrupted_append_is_atomic_and_idempotent(
    spark, tmp_path, monkeypatch, call_no, n
):
    table = LayeredTable(spark, str(tmp_path), SCHEMA, ["title"], additive=True)
    append(table, 0)
    fail_on_nth_call(monkeypatch, files, "touch", call_no)
    with pytest.raises(Stopped):
        append(table, 1)
    assert rows(table.read())[-1] == (None, n)
    append(table, 1)
    assert rows(table.read())[-1] == (None, 19) and table.layers() == [(0, 1)]
