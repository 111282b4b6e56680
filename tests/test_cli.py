"""Tests for the CLI, run in the shared test Spark session."""

import pytest

from navflow.cli import main
from tests.support import read_data_files, requests, rows, site, write_table


@pytest.fixture(scope="module")
def data(make_inputs):
    return [
        "--data",
        make_inputs(**site(["Ash"]), webrequest=requests(3, "Ash")).folder,
    ]


def test_run_check_and_export(data, tmp_path):
    warehouse_args = ["--warehouse", str(tmp_path)]
    command = (
        "run --table trial --lang en --start 2017-01-10 --stop 2017-01-10 --min-count 0"
    )
    assert main([*command.split(), "--refresh-etl", *data, *warehouse_args]) == 0
    assert (
        main(["check", "--tables", "trial", "--min-count", "0", *warehouse_args]) == 0
    )
    assert main(["check", "--tables", "trial", *warehouse_args]) == 1
    assert (
        main(["export", "--tables", "trial", "--num-files", "1", *warehouse_args]) == 0
    )
    (export_dir,) = tmp_path.glob("exports/*/table_name=trial")
    assert read_data_files(export_dir) == [
        "prev\tcurr\ttype\tn\nother-empty\tAsh\texternal\t3\n"
    ]


def test_invalid_argument_exits_with_error_message(data, tmp_path, capsys):
    command = "run --table trial --lang en --start 2017-01-11 --stop 2017-01-10"
    with pytest.raises(SystemExit) as exc_info:
        main([*command.split(), *data, "--warehouse", str(tmp_path)])
    assert exc_info.value.code == 2
    assert "start 2017-01-11 is after stop 2017-01-10" in capsys.readouterr().err


def test_listed_query_writes_parquet_output(spark, data, tmp_path, capsys):
    main(["list"])
    assert "count_pairs" in capsys.readouterr().out
    output = str(tmp_path / "pairs")
    main(["query", "count_pairs", *data, "--output", output])
    assert rows(spark.read.parquet(output)) == [("en", "other-empty", "Ash", 3)]


def test_stream_processes_available_data_and_stops(spark, tmp_path):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    write_table(input_dir / "first.parquet", "webrequest", requests(3, "Ash") * 2)
    main(
        [
            "stream",
            "unique-requests",
            "--inbox",
            str(input_dir),
            "--warehouse",
            str(tmp_path),
        ]
    )
    assert (
        spark.read.parquet(str(tmp_path / "live" / "unique-requests" / "views")).count()
        == 3
    )


def test_reissue_list_versions_and_roll_back(data, tmp_path, capsys):
    warehouse_args = ["--warehouse", str(tmp_path)]
    table_args = ["--tables", "2017_01_en"]
    main(
        [
            *"reissue --month 2017-01 --langs en --min-count 0".split(),
            *data,
            *warehouse_args,
        ]
    )
    main(["roll-back", *table_args, "--to", "1", *warehouse_args])
    capsys.readouterr()
    main(["versions", *table_args, *warehouse_args])
    main(["superseded", "--keep", "0", *warehouse_args])
    first, second, superseded_dir = capsys.readouterr().out.splitlines()
    assert (first, second) == (
        "* 2017_01_en    1",
        "  2017_01_en    2 repeated log lines removed",
    )
    assert read_data_files(superseded_dir) == ["other-empty\tAsh\texternal\t3\n"]


def test_store_and_expire_log(data, tmp_path, capsys):
    main(["store-log", *data, "--log", str(tmp_path)])
    main(["expire-log", "--log", str(tmp_path), "--keep-from", "2017-02-01"])
    assert capsys.readouterr().out == "2017-01-10\n"
