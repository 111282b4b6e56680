"""Tests for ARC to WARC conversion. All archives, hosts and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib
from collections import Counter

from pyspark.sql.functions import lit, right

from navflow.llm.arc import convert_arc_to_warc, parse_arc
from navflow.llm.warc import (
    REVISIT_PROFILE,
    mark_revisits,
    parse_warc,
    read_archives,
    write_warc,
)
from navflow.sources.small_tables import create_small_dataframe
from tests.llm.corpus import row_multiset, with_conflicting_columns
from tests.support import plan_nodes, settings

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"

# A payload that resembles both an ARC and a WARC record header.
HEADER_LIKE_PAYLOAD = (
    b"\nhttp://a.example/ 0 19960101 text/html 3\n\r\n\r\nWARC/1.1\r\n\x00\xff"
)


def make_arc_record(
    version, url, block, date="19961104142103", content_type="text/html"
):
    v2_fields = " 200 fac069150613fe55599cc7fa88aa089d - 209 old.arc" * (version == 2)
    return (
        f"{url} 192.0.2.7 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def make_arc_file(version, *records):
    description = (
        f"{version} 0 Example\nURL IP-address Archive-date Content-type\n".encode()
    )
    return make_arc_record(version, "filedesc://old.arc", description) + b"".join(
        records
    )


def make_archives_df(spark, *contents):
    files = [(f"/old/{i}.arc", content) for i, content in enumerate(contents)]
    df = create_small_dataframe(spark, files, "path string, content binary")
    return with_conflicting_columns(df).coalesce(2)


def convert_and_parse(spark, output_dir, archives_df, **options):
    convert_arc_to_warc(archives_df, str(output_dir / "warc"), **options)
    return parse_warc(read_archives(spark, str(output_dir / "warc")))


def test_arc_v1_and_v2_parse_to_same_records_with_stable_ids(spark):
    def make_content(version):
        return make_arc_file(
            version,
            make_arc_record(
                version, "http://a.example/a b 1", HTTP_HEADER + HEADER_LIKE_PAYLOAD
            ),
            make_arc_record(
                version, "dns:a.example", b"a.example. IN A", "19961104", "text/dns"
            ),
            make_arc_record(
                version,
                "ftp://a.example/f",
                b"",
                "199611041421",
                "text/plain; charset=x",
            ),
        )

    arc_v1, arc_v2 = make_content(1), make_content(2)
    archives_df = make_archives_df(
        spark, arc_v1, gzip.compress(arc_v2), arc_v2 + arc_v1, None, b""
    )
    records_df = parse_arc(archives_df)
    columns = (
        "record_type",
        "target_uri",
        "date",
        "content_type",
        "http_head",
        "payload",
    )
    http_type = "application/http;msgtype=response"
    text_type = "text/plain; charset=x"
    expected = [
        (
            "response",
            "http://a.example/a b 1",
            "1996-11-04T14:21:03Z",
            http_type,
            HTTP_HEADER,
            HEADER_LIKE_PAYLOAD,
        ),
        (
            "response",
            "dns:a.example",
            "1996-11-04T00:00:00Z",
            "text/dns",
            b"",
            b"a.example. IN A",
        ),
        ("resource", "ftp://a.example/f", "1996-11-04T14:21:00Z", text_type, b"", b""),
    ]
    assert row_multiset(
        records_df.filter("record_type != 'warcinfo'"), *columns
    ) == Counter(expected * 4)
    ids = row_multiset(records_df, "record_id")
    assert len(ids) == 16 and ids == row_multiset(
        parse_arc(archives_df.repartition(3)), "record_id"
    )


def test_preserves_corrupt_data_and_resumes_parsing(spark):
    valid_record = make_arc_record(1, "http://a.example/", HTTP_HEADER + b"whole")
    corrupt_arc = make_arc_file(
        1, b"no header\nat all\n", valid_record, valid_record[:-3]
    )
    records_df = parse_arc(
        make_archives_df(spark, corrupt_arc, gzip.compress(make_arc_file(1))[:-9])
    )
    captures_df = records_df.filter("record_type != 'warcinfo'")
    assert row_multiset(captures_df, "record_type", "payload", "truncated") == {
        ("metadata", b"no header\nat all\n", None): 1,
        ("response", b"whole", None): 1,
        ("response", b"who", "unspecified"): 1,
        ("metadata", b"", "unspecified"): 1,
    }


def test_duplicate_payloads_become_revisits_of_earliest_capture(
    spark, tmp_path, as_if_large
):
    payloads = (
        [b"h" * 1000] * 20 + [b"s" * 999, b"", HEADER_LIKE_PAYLOAD] * 2 + [b"L" * 2**24]
    )
    captures = [
        make_arc_record(
            2, f"http://a.example/{i}", HTTP_HEADER + payload, f"199601010000{59 - i}"
        )
        for i, payload in enumerate(payloads)
    ]
    archives_df = make_archives_df(
        spark, make_arc_file(2, *captures[::2]), make_arc_file(2, *captures[1::2])
    )
    rows = (
        convert_and_parse(spark, tmp_path, archives_df)
        .filter("record_type != 'warcinfo'")
        .collect()
    )
    pages = {int(row.target_uri.rpartition("/")[2]): row for row in rows}
    assert len(rows) == len(pages) == len(payloads)
    revisit = ("revisit", pages[19].record_id, b"")
    for i, page in pages.items():
        expected = revisit if i < 19 else ("response", None, payloads[i])
        assert (page.record_type, page.refers_to, page.payload) == expected
        assert page.payload_digest == hashlib.sha1(payloads[i]).hexdigest()
        assert (
            page.is_intact
            and page.http_head == HTTP_HEADER
            and page.ip_address == "192.0.2.7"
        )


def test_mark_revisits_parses_files_once_without_shuffling_payloads(spark, as_if_large):
    payloads = [str(i % 7).encode() * 1000 for i in range(50)]
    content = b"".join(
        make_arc_record(1, "http://a.example/", HTTP_HEADER + payload)
        for payload in payloads
    )
    n_files_read = spark.sparkContext.accumulator(0)

    def count_files(batches):
        for batch in batches:
            n_files_read.add(len(batch))
            yield batch

    archives_df = make_archives_df(spark, *[content] * 4).select("path", "content")
    marked_df = mark_revisits(
        parse_arc(archives_df.mapInArrow(count_files, archives_df.schema))
    )
    exchanges = [
        node for node, _ in plan_nodes(marked_df) if "Exchange" in node.nodeName()
    ]
    assert [node.nodeName() for node in exchanges] == ["Exchange"]
    assert "payload" not in exchanges[0].schema().toDDL()
    assert row_multiset(marked_df, "record_type") == {
        ("response",): 7,
        ("revisit",): 193,
    }
    assert n_files_read.value == 4


def test_writes_one_valid_warc_record_per_gzip_member(spark, tmp_path):
    captures = [
        make_arc_record(1, f"http://a.example/{i}", HTTP_HEADER + b"same")
        for i in (1, 2, 3)
    ]
    archives_df = make_archives_df(spark, make_arc_file(1, *captures))
    uri_suffix_desc = -right("target_uri", lit(1)).try_cast("int")
    convert_and_parse(
        spark,
        tmp_path,
        archives_df.union(archives_df),
        min_revisit_bytes=1,
        precedence=uri_suffix_desc,
    )

    record_counts = Counter()
    content = b"".join(path.read_bytes() for path in tmp_path.glob("warc/*/*.warc.gz"))
    while content:
        decompressor = zlib.decompressobj(31)
        raw_header, _, block = decompressor.decompress(content).partition(b"\r\n\r\n")
        version, *lines = raw_header.decode().split("\r\n")
        headers = dict(line.split(": ", 1) for line in lines)
        content = decompressor.unused_data
        assert (
            decompressor.eof and version == "WARC/1.1" and block.endswith(b"\r\n\r\n")
        )
        assert int(headers["Content-Length"]) == len(block) - 4
        digest = base64.b32encode(hashlib.sha1(block[:-4]).digest()).decode()
        assert headers["WARC-Block-Digest"] == f"sha1:{digest}"
        record_type = headers["WARC-Type"]
        assert (headers.get("WARC-Profile") == REVISIT_PROFILE) == (
            record_type == "revisit"
        )
        record_counts[record_type + headers.get("WARC-Target-URI", "")[-2:]] += 1
    assert record_counts == {
        "warcinfo": 2,
        "revisit/1": 2,
        "revisit/2": 2,
        "response/3": 2,
    }


def test_flags_blocks_with_digest_or_length_mismatch(spark):
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    header = (
        b"WARC/1.0\r\nwarc-block-digest: sha1:%s\r\nContent-Length: 4\r\n\r\n" % digest
    )
    record = header + b"body\r\n\r\n"
    records_df = parse_warc(
        make_archives_df(spark, record + record.replace(b"body", b"bent") + record[:-6])
    )
    is_intact_by_payload = dict(records_df.select("payload", "is_intact").collect())
    assert is_intact_by_payload == {b"body": True, b"bent": False, b"bo": False}


def test_multi_megabyte_url_produces_one_record(spark, tmp_path):
    url = "http://a.example/" + "%C3%A9" * 350_000
    records_df = convert_and_parse(
        spark,
        tmp_path,
        make_archives_df(spark, make_arc_file(2, make_arc_record(2, url, HTTP_HEADER))),
    )
    expected = [("warcinfo", None), ("response", url)]
    assert row_multiset(records_df, "record_type", "target_uri") == Counter(expected)


def test_splits_output_files_by_size(spark, tmp_path):
    payloads = [random.Random(i).randbytes(50 * i) for i in range(60)]
    captures = [
        make_arc_record(1, "http://a.example/", HTTP_HEADER + payload)
        for payload in payloads
    ]
    write_warc(
        parse_arc(make_archives_df(spark, b"".join(captures))),
        str(tmp_path / "warc"),
        10_000,
    )
    sizes = [path.stat().st_size for path in tmp_path.glob("warc/*/*.warc.gz")]
    assert max(sizes) <= 10_000 and 10 < len(sizes) < 20
    written_df = parse_warc(read_archives(spark, str(tmp_path / "warc")))
    assert row_multiset(written_df, "payload") == Counter(zip(payloads))


def test_streaming_oversized_files_matches_whole_file_reads(spark, tmp_path):
    payloads = [
        random.Random(i).randbytes(100_000) + HEADER_LIKE_PAYLOAD for i in range(30)
    ]
    large_arc = make_arc_file(
        2,
        *(
            make_arc_record(2, "http://a.example/", HTTP_HEADER + payload)
            for payload in payloads
        ),
    )
    contents = {
        "plain #1 100%.arc": large_arc,
        "packed é.arc.gz": gzip.compress(large_arc[:999])
        + gzip.compress(large_arc[999:]),
        "cut.arc.gz": gzip.compress(large_arc)[:-150_000],
        "small.arc": make_arc_file(
            1, make_arc_record(1, "http://a.example/", HTTP_HEADER)
        ),
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)

    def read_records(max_whole_bytes):
        records_df = parse_arc(read_archives(spark, str(tmp_path), max_whole_bytes))
        return row_multiset(
            records_df, "record_id", "record_type", "truncated", "payload_digest"
        )

    with settings(spark, {"spark.sql.sources.binaryFile.maxLength": "1000"}):
        streamed = read_records(1000)
    assert (
        streamed == read_records(len(large_arc) * 2)
        and streamed.total() == 31 + 31 + 30 + 2
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert convert_and_parse(spark, tmp_path, make_archives_df(spark)).isEmpty()
