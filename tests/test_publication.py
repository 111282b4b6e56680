"""Publishing tables and their exports is atomic and can be rolled back."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql.functions import col
from navflow.cli import main
from navflow.plans import publish
from navflow.plans.reissue import reissue_month
from navflow.schemas import IntegrityError
from navflow.sources import exports
from navflow.sources.exports import (
    list_export_files,
    export_tables,
    roll_back_results,
    verify_exports,
)
from navflow.sources.small_tables import create_small_dataframe
from navflow.sources.text_tables import write_tsv_table
from tests.support import (
    Stopped,
    make_link_rows,
    requests,
    rows,
    site,
    fail_on_nth_call,
    url,
)

DUMPS = site(["Ash", "Oak", "Small_Talk:_A_Guide"], links=[("Ash", "Oak")])


def result(spark, *counts):
    pairs = [("Ash", None, "link", n) for n in counts]
    return create_small_dataframe(
        spark, pairs, "prev string, curr string, type string, n long"
    )


def read_exported_lines(warehouse, table_name):
    paths = list_export_files(warehouse.current(), table_name)
    contents = [gzip.decompress(Path(path).read_bytes()).decode() for path in paths]
    return sorted(line for content in contents for line in content.splitlines()[1:])


def list_part_files(warehouse):
    return sorted(Path(warehouse.root).rglob("part-*"))


def test_draft_is_isolated_and_commits_atomically(spark, warehouse):
    warehouse.replace_table("drafted", spark.range(1))
    with warehouse.draft() as draft:
        draft.replace_table("drafted", spark.range(2))
        with draft.draft() as nested:
            nested.replace_table(
                "drafted", nested.current().read_table("drafted").filter("id > 0")
            )
        write_tsv_table(result(spark, 11), draft, "beside")
        warehouse.replace_table("unrelated", spark.range(3))
        assert rows(warehouse.current().read_table("drafted")) == [(0,)]
        assert rows(spark.table("drafted")) == [(0,)]
        assert not warehouse.has_table("beside", "text") and not draft.has_table(
            "unrelated"
        )

    assert rows(spark.table("drafted")) == [(1,)] and warehouse.has_table("unrelated")
    version_numbers = {
        key: version.number for key, version in warehouse.commits()[3].items()
    }
    assert version_numbers == {"tables/drafted": 2, "results/beside": 1}
    assert rows(warehouse.at_commit(2).read_table("drafted")) == [(0,)]


def test_monthly_table_and_exports_update_atomically(
    spark, make_inputs, warehouse, monkeypatch
):
    log = requests(11, "Oak", url("Ash"))
    inputs = make_inputs(**DUMPS, webrequest=log + log[:2])
    publish.publish_month(
        inputs, warehouse, "2017-01", ["en"], num_files=2, strict=True
    )
    published_files = list_part_files(warehouse)

    invalid_inputs = make_inputs(
        **DUMPS, webrequest=requests(12, "Small_Talk:_A_Guide")
    )
    with pytest.raises(IntegrityError, match="Small_Talk"):
        publish.publish_month(invalid_inputs, warehouse, "2017-01", ["en"], strict=True)
    fail_on_nth_call(monkeypatch, exports, "export_release")
    with pytest.raises(Stopped):
        reissue_month(inputs, warehouse, "2017-01", ["en"])
    assert (
        list(warehouse.commits()) == [1]
        and list_part_files(warehouse) == published_files
    )
    assert rows(spark.table("2017_01_en")) == [("Ash", "Oak", "link", 13)]
    assert rows(spark.table("leaks_2017_01")) == []

    reissue_month(inputs, warehouse, "2017-01", ["en"])
    assert read_exported_lines(warehouse, "2017_01_en") == ["Ash\tOak\tlink\t11"]
    assert len(list_export_files(warehouse.current(), "2017_01_en")) == 2
    corrected_files = list_part_files(warehouse)
    roll_back_results(warehouse, {"2017_01_en": 1})
    assert read_exported_lines(warehouse, "2017_01_en") == ["Ash\tOak\tlink\t13"]
    assert (
        list(warehouse.commits()) == [1, 2, 3]
        and list_part_files(warehouse) == corrected_files
    )


def test_verify_detects_stale_and_missing_exports(spark, warehouse):
    tables = {
        "right": (11, 11, None),
        "empty": (),
        "stale": (11, 11, 12),
        "unexported": (11,),
    }
    for name, counts in tables.items():
        write_tsv_table(result(spark, *counts), warehouse, name)
    export_tables(warehouse, ["right", "empty", "stale"], num_files=2)
    write_tsv_table(result(spark, 11, 12, 12), warehouse, "stale")
    assert rows(verify_exports(warehouse.current(), list(tables)).drop("checksum")) == [
        ("empty", 0, 0, "ok"),
        ("right", 3, 37, "ok"),
        ("stale", 3, 39, "differs"),
        ("unexported", 0, 0, "missing"),
    ]


def test_archive_with_incomplete_export_is_not_published(
    make_inputs, warehouse, monkeypatch
):
    original_export = exports.export_release

    def export_with_missing_line(lines, *options):
        original_export(lines.filter(~col("line").contains("Elm")), *options)

    monkeypatch.setattr(exports, "export_release", export_with_missing_line)
    inputs = make_inputs(
        past_releases=make_link_rows([("Ash", "Oak", 11), ("Ash", "Elm", 12)])
    )
    with pytest.raises(IntegrityError, match="2016_08_en"):
        publish.publish_archive(inputs.releases, warehouse)
    assert not warehouse.commits() and not list_part_files(warehouse)


def test_cli_publish_list_verify_and_undo(make_inputs, warehouse, capsys):
    def run_cli(*args):
        return main([*args, "--warehouse", warehouse.root]), capsys.readouterr().out

    run_cli(
        "publish-archive",
        "--data",
        make_inputs(past_releases=make_link_rows([("Ash", "Oak", 11)])).folder,
    )
    run_cli("export", "--tables", "2016_08_en", "--num-files", "3")
    assert run_cli("downloads", "--tables", "2016_08_en")[1].count(".gz\n") == 3
    assert run_cli("verify", "--tables", "2016_08_en")[0] == 0
    run_cli("undo", "--commit", "2")
    assert run_cli("downloads", "--tables", "2016_08_en")[1].count(".gz\n") == 1
    assert run_cli("commits", "--newest", "1") == (0, "   3 exports/2016_08_en 1\n")
