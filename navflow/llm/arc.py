"""Convert legacy ARC archives (versions 1 and 2) to WARC.

An ARC record is a header line followed by a content block of the declared length. A file's first
record specifies the version, which determines the fields of subsequent headers. ARC has no record
ids, types or digests, so the converter derives them deterministically.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame

from navflow.llm.warc import (
    CORRUPTION_ERRORS,
    HTTP_RESPONSE,
    RECORD_SCHEMA,
    mark_revisits,
    parse_archives,
    read_block,
    split_http,
    write_warc,
)
from navflow.sources.scratch import scratch_scope

# Header patterns by version. Old crawlers left spaces in URLs and content types, and some truncated
# the date. Version 2 adds the result code, checksum, location, offset and file name.
_COMMON_FIELDS = rb"(?P<url>.+?) (?P<ip>\S+) (?P<date>\d{8}(?:\d\d){0,3}) (?P<type>.*?)"
HEADER_PATTERNS = {
    b"1": re.compile(_COMMON_FIELDS + rb" (?P<length>\d{1,18})\r?\n"),
    b"2": re.compile(
        _COMMON_FIELDS + rb" \S+ \S+ \S+ \d+ \S+ (?P<length>\d{1,18})\r?\n"
    ),
}

_VERSION_BLOCK_PREFIX = b"filedesc://"
_MISSING_IP_VALUES = ("-", "0", "0.0.0.0")
_MISSING_CONTENT_TYPE_VALUES = ("", "-", "no-type")
_DEFAULT_CONTENT_TYPE = "application/octet-stream"
_DEFAULT_DATE = "1970-01-01T00:00:00Z"


def parse_arc(archives: DataFrame) -> DataFrame:
    """Parse plain or gzipped ARC files, given as ``path`` and ``content``, into WARC records.

    The version block becomes a ``warcinfo`` record, HTTP and DNS responses become ``response``, and
    everything else ``resource``. A record's id is a name-based UUID derived from its file name,
    offset and content. Records shorter than their declared length are marked ``truncated``.

    No data is dropped: bytes without a valid header line become a ``metadata`` record, and parsing
    resumes at the next valid header. If the compressed stream is cut off, the file ends with a
    truncated ``metadata`` record. Null or empty files yield no records, duplicate files yield
    duplicate records, and other columns are ignored.
    """
    return parse_archives(archives, _parse_records, RECORD_SCHEMA)


def convert_arc_to_warc(
    archives: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
) -> None:
    """Write :func:`parse_arc` output as WARC files, storing duplicate payloads as revisit records.

    See :func:`navflow.llm.warc.mark_revisits` for the last two arguments. Empty input produces an
    empty archive.
    """
    with scratch_scope():
        write_warc(
            mark_revisits(parse_arc(archives), min_revisit_bytes, precedence), path
        )


def _parse_records(path: str, stream: BinaryIO) -> Iterator[dict]:
    filename = path.rpartition("/")[2]
    header_pattern = HEADER_PATTERNS[b"1"]
    date = _DEFAULT_DATE
    offset, unparsed = 0, []
    try:
        while line := stream.readline():
            is_version_block = line.startswith(_VERSION_BLOCK_PREFIX)
            header = (
                HEADER_PATTERNS[b"1"] if is_version_block else header_pattern
            ).fullmatch(line)
            if header:
                if unparsed:
                    yield _wrap_unparsed_lines(
                        f"{filename}#before-{offset}", date, unparsed
                    )
                    unparsed = []
                block = read_block(stream, int(header["length"]))
                record = _to_warc_record(f"{filename}#{offset}", header, block)
                yield record
                offset, date = offset + len(block), record["date"]
                if is_version_block:
                    header_pattern = HEADER_PATTERNS.get(block[:1], header_pattern)
            elif unparsed or line.strip():
                unparsed.append(line)
            offset += len(line)
    except CORRUPTION_ERRORS:
        yield {
            **_wrap_unparsed_lines(f"{filename}#end", date, unparsed),
            "truncated": "unspecified",
        }
    else:
        if unparsed:
            yield _wrap_unparsed_lines(f"{filename}#end", date, unparsed)


def _to_warc_record(location: str, header: re.Match, block: bytes) -> dict:
    url, ip_address, date, content_type = (
        field.decode(errors="replace")
        for field in header.group("url", "ip", "date", "type")
    )
    record_type = "response"
    http_head = b""
    payload = block
    if header["url"].startswith(_VERSION_BLOCK_PREFIX):
        record_type = "warcinfo"
        url = None
        content_type = "text/plain"
    elif block.startswith(b"HTTP/"):
        content_type, (http_head, payload) = HTTP_RESPONSE, split_http(block)
    elif not url.startswith("dns:"):
        record_type = "resource"
    digest = hashlib.sha1(payload).hexdigest()
    date = date.ljust(14, "0")
    return {
        "record_type": record_type,
        "record_id": _record_id(f"{location} {url} {date} {http_head.hex()} {digest}"),
        "date": f"{date[:4]}-{date[4:6]}-{date[6:8]}T{date[8:10]}:{date[10:12]}:{date[12:]}Z",
        "target_uri": url,
        "ip_address": None if ip_address in _MISSING_IP_VALUES else ip_address,
        "truncated": "unspecified" if len(block) < int(header["length"]) else None,
        "payload_digest": None if record_type == "warcinfo" else digest,
        "content_type": (
            _DEFAULT_CONTENT_TYPE
            if content_type in _MISSING_CONTENT_TYPE_VALUES
            else content_type
        ),
        "http_head": http_head,
        "payload": payload,
    }


def _wrap_unparsed_lines(location: str, date: str, lines: list[bytes]) -> dict:
    payload = b"".join(lines)
    return {
        "record_type": "metadata",
        "record_id": _record_id(f"{location} {hashlib.sha1(payload).hexdigest()}"),
        "date": date,
        "content_type": _DEFAULT_CONTENT_TYPE,
        "http_head": b"",
        "payload": payload,
    }


def _record_id(name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"
