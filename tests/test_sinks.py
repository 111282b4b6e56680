"""Tests for the serialization and overwrite behavior of text tables and release files."""

import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import concat, lit

from navflow.arguments import ArgumentError
from navflow.sources import joined_files, release_files
from navflow.sources.release_files import export_release, read_release
from navflow.sources.small_tables import create_small_dataframe
from navflow.sources.text_tables import (
    load_release_files,
    read_tsv_tables,
    write_releases_as_text,
    write_tsv_table,
)
from navflow.sources.warehouse import Warehouse, save_relation, table_name
from tests.support import (
    Stopped,
    read_data_files,
    sort_rows,
    rows,
    settings,
    fail_on_nth_call,
)

RESULT_SCHEMA = "prev string, curr string, type string, n bigint"
LINES_SCHEMA = "table_name string, line_no int, line string"
HEADER = "prev\tcurr\ttype\tn\n"

# Synthetic titles that a CSV codec would quote, trim, unescape or treat as a comment.
EDGE_CASE_ROWS = [
    ('"Heroes"', "a\\Nb", "link", 2**40),
    (" Café ", 'open"quote\\', "other", 11),
    ("#1", "نهر", None, None),
]


def read_stored_lines(directory):
    return sorted(
        line for text in read_data_files(directory) for line in text.split("\n")[:-1]
    )


def test_text_table_writes_values_verbatim(spark, warehouse):
    df = create_small_dataframe(
        spark, [*EDGE_CASE_ROWS, ("", None, "", 0)], RESULT_SCHEMA
    )
    write_tsv_table(df, warehouse, "raw")
    assert read_stored_lines(warehouse.location("raw", "text")) == [
        "\t\\N\t\t0",
        ' Café \topen"quote\\\tother\t11',
        '"Heroes"\ta\\Nb\tlink\t1099511627776',
        "#1\tنهر\t\\N\t\\N",
    ]


def test_text_table_round_trips_via_path_and_catalog(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path), database="releases")
    write_tsv_table(
        create_small_dataframe(spark, EDGE_CASE_ROWS, RESULT_SCHEMA),
        warehouse,
        "2017_01_xx",
    )
    by_path_df = read_tsv_tables(warehouse, ["2017_01_xx"]).drop("table_name")
    assert (
        rows(by_path_df)
        == rows(spark.table("releases.2017_01_xx"))
        == sort_rows(EDGE_CASE_ROWS)
    )


def test_both_readers_preserve_byte_order_marks_and_empty_titles(spark, warehouse):
    bom_records = [
        ("\ufeff" * n + "Ash", "", "link", count) for n in (1, 2) for count in (11, 12)
    ]
    for records in (bom_records, [("", "\ufeff", "", 0), bom_records[0]]):
        write_tsv_table(
            create_small_dataframe(spark, records, RESULT_SCHEMA).coalesce(1),
            warehouse,
            "marked",
        )
        by_path_df = read_tsv_tables(warehouse, ["marked"]).drop("table_name")
        assert rows(by_path_df) == rows(spark.table("marked")) == sort_rows(records)
        stored_lines = read_stored_lines(warehouse.location("marked", "text"))
        assert stored_lines == sorted("\t".join(map(str, row)) for row in records)


def test_overwrite_replaces_all_rows_and_preserves_other_tables(spark, warehouse):
    df = create_small_dataframe(spark, EDGE_CASE_ROWS, RESULT_SCHEMA)
    write_tsv_table(df, warehouse, "neighbour")
    for n_rows in (3, 1, 0):
        write_tsv_table(df.limit(n_rows), warehouse, "shrinking")
        assert len(read_stored_lines(warehouse.location("shrinking", "text"))) == n_rows
        assert spark.table("shrinking").count() == n_rows
    assert spark.table("neighbour").count() == 3


def test_reports_rows_containing_delimiters_as_unwritable(
    spark, make_inputs, warehouse
):
    valid_row = ("2016-08", "zh-yue", "Ash", "Oak", "link", 11)
    invalid_rows = [
        ("2016-08", "en", f"Ash{delimiter}", "Oak", "link", 11)
        for delimiter in "\t\n\r"
    ]
    stored_df = write_releases_as_text(
        make_inputs(past_releases=[valid_row, *invalid_rows]).releases, warehouse
    )
    assert rows(stored_df) == [("2016-08", "zh-yue", "Ash\tOak\tlink\t11")]
    assert rows(spark.table("2016_08_zh_yue")) == [valid_row[2:]]
    assert rows(spark.table("2016_08_en")) == []
    assert rows(spark.table("unwritable_release_rows")) == invalid_rows


def test_quarantines_malformed_lines_with_raw_text(spark, make_inputs, warehouse):
    texts = ["Ash\t\\N\t\t11", "Ash\tOak", HEADER.strip(), "Ash\tOak\tlink\tmany"]
    lines = [("t", "f", line_no, text) for line_no, text in enumerate(texts, 1)]
    load_release_files(make_inputs(release_lines=lines).release_lines, warehouse)
    assert rows(spark.table("loaded_release_rows")) == [
        ("t", "f", 1, "Ash", None, None, 11)
    ]
    assert rows(spark.table("quarantined_release_lines")) == [
        (*lines[1], "field_count"),
        (*lines[2], "header"),
        (*lines[3], "bad_count"),
    ]


@pytest.mark.parametrize(
    ("options", "n_files"),
    [
        ({}, 1),
        ({"bytes_per_file": 100}, 21),
        ({"num_files": 1}, 1),
        ({"num_files": 11}, 11),
        ({"num_files": 1, "bytes_per_file": 100}, 1),
        ({"num_files": 11, "bytes_per_file": 100}, 11),
    ],
)
def test_every_release_file_starts_with_header(spark, tmp_path, options, n_files):
    texts = ["\\N\ta\\Nb\t\\N\t\\N", "", HEADER.strip(), '"x\t y \t\t1'] * 50
    lines = [
        (name, line_no, text)
        for name in ("a", "b")
        for line_no, text in enumerate(texts)
    ]
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "7"}):
        export_release(
            create_small_dataframe(spark, lines, LINES_SCHEMA), str(tmp_path), **options
        )

    expected = Counter(["\ta\\Nb\t\t", "", HEADER.strip(), '"x\t y \t\t1'] * 50)
    for name in ("a", "b"):
        partition_dir = tmp_path / f"table_name={name}"
        texts = read_data_files(partition_dir)
        assert len(texts) == len(list(partition_dir.glob("part-*.gz"))) == n_files
        assert all(text.startswith(HEADER) for text in texts)
        assert (
            Counter(line for text in texts for line in text.split("\n")[1:-1])
            == expected
        )
    actual = rows(read_release(spark, str(tmp_path)))
    assert Counter(line for _, line in actual) == expected + expected


def gzip_members(content):
    members = []
    while content:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(content).decode())
        content = decompressor.unused_data
    return members


@pytest.fixture(params=["mounted folder", "file system that concatenates"])
def either_way_to_join(request, spark, monkeypatch):
    """Run with each file concatenation method. RawLocalFileSystem supports concat and simulates HDFS."""
    hadoop_conf = spark._jsc.hadoopConfiguration()
    raw_fs_class = "org.apache.hadoop.fs.RawLocalFileSystem"
    raw_fs_conf = {"fs.file.impl": raw_fs_class, "fs.file.impl.disable.cache": "true"}
    overrides = {} if request.param == "mounted folder" else raw_fs_conf
    for key, value in overrides.items():
        hadoop_conf.set(key, value)
        monkeypatch.setattr(joined_files, "_is_mounted", lambda spark, path: False)
    yield
    for key in overrides:
        hadoop_conf.unset(key)


def test_compresses_single_large_file_in_parallel(spark, tmp_path, either_way_to_join):
    path = tmp_path / "my exports"
    name = "2017 01: [en]"
    lines_df = spark.range(0, 4000, 1, 40).select(
        lit(name), concat(lit("Ash\t\\N\t"), "id")
    )
    for n_files in (3, 1):
        export_release(
            lines_df.toDF("table_name", "line"), str(path), ["none"], n_files, 1000
        )

    (file,) = path.glob("table_name=2017*/part-*")
    header, *body = gzip_members(file.read_bytes())
    expected = sorted(f"Ash\t\t{i}" for i in range(4000))
    assert (
        header == HEADER
        and len(body) == 40
        and sorted("".join(body).splitlines()) == expected
    )
    assert rows(read_release(spark, str(path))) == [(name, line) for line in expected]
    assert read_data_files(path / "table_name=none") == [HEADER]
    assert list(tmp_path.iterdir()) == [path]


def test_concatenation_failure_preserves_previous_export(spark, tmp_path, monkeypatch):
    export_release(
        create_small_dataframe(spark, [("a", 1, "old")], LINES_SCHEMA), str(tmp_path)
    )
    fail_on_nth_call(monkeypatch, release_files, "join_files")
    with pytest.raises(Stopped):
        export_release(
            create_small_dataframe(spark, [("a", 1, "new")], LINES_SCHEMA),
            str(tmp_path),
            (),
            1,
            1,
        )
    assert read_data_files(tmp_path / "table_name=a") == [HEADER + "old\n"]


def test_export_with_names_overwrites_only_exported_tables(spark, tmp_path):
    old_rows = [
        (name, line_no, "old")
        for name in ("kept", "replaced", "emptied")
        for line_no in range(9)
    ]
    export_release(
        create_small_dataframe(spark, old_rows, LINES_SCHEMA),
        str(tmp_path),
        num_files=3,
    )
    new_df = create_small_dataframe(spark, [("replaced", 1, "new")], LINES_SCHEMA)
    export_release(new_df, str(tmp_path), names=["emptied"])
    assert len(read_data_files(tmp_path / "table_name=kept")) == 3
    assert read_data_files(tmp_path / "table_name=replaced") == [HEADER + "new\n"]
    assert read_data_files(tmp_path / "table_name=emptied") == [HEADER]


def test_export_without_names_overwrites_entire_previous_export(spark, tmp_path):
    for names in ("ab", "a", ""):
        export_release(
            create_small_dataframe(
                spark, [(name, 1, "x") for name in names], LINES_SCHEMA
            ),
            str(tmp_path),
        )
        assert rows(read_release(spark, str(tmp_path))) == [
            (name, "x") for name in names
        ]

    (tmp_path / "notes.txt").touch()
    with pytest.raises(ArgumentError, match="more than an export"):
        export_release(create_small_dataframe(spark, [], LINES_SCHEMA), str(tmp_path))


@pytest.mark.parametrize(
    ("name", "view"), [("saved_table", False), ("saved_view", True)]
)
def test_save_relation_replaces_existing_relation(spark, name, view):
    save_relation(spark.range(5), name, view)
    save_relation(spark.range(2).toDF("other"), name, view)
    assert rows(spark.table(name)) == [(0,), (1,)]


def test_table_names_are_sanitized_without_collisions(spark, warehouse):
    names = {table_name("2017-01", lang) for lang in ("en", "EN", "../en", "e n", "")}
    for name in names:
        warehouse.replace_table(name, spark.range(0))
    assert len({warehouse.location(name) for name in names}) == 5
    with pytest.raises(ArgumentError):
        warehouse.location("../outside")
