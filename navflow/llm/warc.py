"""Read and write WARC 1.1 archives, and deduplicate payloads with revisit records.

A records DataFrame has one string column per entry in ``HEADERS``. The content block is split into
the binary columns ``http_head`` (empty for non-HTTP records) and ``payload``.
"""

import base64
import gzip
import hashlib
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sha2, struct, unhex, when
from pyspark.sql.pandas.types import from_arrow_schema

from navflow.llm.arrays import text_chunk_slices
from navflow.llm.resident import BUCKET_COLUMN, ColocatedTable
from navflow.operators.skew import balanced_join
from navflow.sources import files
from navflow.sources.scratch import materialize

# Maps column names to standard WARC header names.
HEADERS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "ip_address": "WARC-IP-Address",
    "refers_to": "WARC-Refers-To",
    "truncated": "WARC-Truncated",
    "payload_digest": "WARC-Payload-Digest",
    "content_type": "Content-Type",
}
RECORD_SCHEMA = pa.schema(
    {
        **dict.fromkeys(HEADERS, pa.string()),
        "http_head": pa.binary(),
        "payload": pa.binary(),
    }
)
HTTP_RESPONSE = "application/http;msgtype=response"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# Exceptions raised when reading a truncated or corrupt compressed archive.
CORRUPTION_ERRORS = (EOFError, gzip.BadGzipFile, zlib.error)

# Spark reads each file as a single value, so keep output files well below its 2 GB limit.
BYTES_PER_FILE = 100 << 20

# Maps Hadoop schemes to Arrow schemes for the file systems that tasks can open directly.
_STREAMED_SCHEMES = {"file": "file", "hdfs": "hdfs", "s3a": "s3", "gs": "gs"}

# Metadata on the ``path`` column indicating that a null ``content`` must be read from that path.
_ON_DISK_METADATA = {"navflow.on_disk": True}

_BYTES_PER_BATCH = 1 << 22
_BYTES_PER_READ = 1 << 20
_PARALLEL_RENAMES = 32
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_CONTROL_CHARACTER = re.compile(r"[\x00-\x1f\x7f]")
_BASE32_SHA1 = re.compile(r"sha1:([A-Z2-7]{32})", re.IGNORECASE)
_GZIP_MAGIC, _GZIP_FRAMING = b"\x1f\x8b", 31


def read_archives(
    spark: SparkSession, path: str, max_whole_bytes: int = 2 * BYTES_PER_FILE
) -> DataFrame:
    """Load the ``path`` and ``content`` of each file for :func:`parse_archives`.

    Files larger than ``max_whole_bytes`` get a null ``content``. The parsing task streams them and
    buffers only a few megabytes of records, so they can be any size. Streaming requires a mounted
    directory, HDFS, S3 or Google Cloud Storage, and uses Arrow's own access configuration. On other
    file systems every file is read whole, subject to Spark's 2 GB limit.
    """
    archives = spark.read.format("binaryFile").load(path)
    if files.qualify_path(spark, path).partition(":")[0] not in _STREAMED_SCHEMES:
        return archives.select("path", "content")
    # Spark pushes down the length filter, so excluded files are not opened.
    loaded = archives.where(col("length") <= max_whole_bytes).select("path", "content")
    streamed = archives.where(col("length") > max_whole_bytes).select("path", lit(None))
    return loaded.union(streamed).withMetadata("path", _ON_DISK_METADATA)


def parse_archives(
    archives: DataFrame,
    parse: Callable[[str, BinaryIO], Iterable[dict]],
    schema: pa.Schema,
) -> DataFrame:
    """Call ``parse`` with the path and decompressed stream of each archive.

    A null ``content`` is treated as empty unless :func:`read_archives` marked it for streaming.
    """
    is_on_disk = archives.schema["path"].metadata == _ON_DISK_METADATA

    def parse_file(path: str, content: bytes | None) -> Iterator[dict]:
        source = (
            _open_file(path)
            if is_on_disk and content is None
            else io.BytesIO(content or b"")
        )
        with _open_decompressed(source) as stream:
            yield from parse(path, stream)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records, n_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"], strict=True):
                for record in parse_file(path.as_py() or "", content.as_py()):
                    records.append(record)
                    n_bytes += len(record["http_head"]) + len(record["payload"]) + 256
                    if n_bytes >= _BYTES_PER_BATCH:
                        yield pa.RecordBatch.from_pylist(records, schema)
                        records, n_bytes = [], 0
        yield pa.RecordBatch.from_pylist(records, schema)

    return archives.select("path", "content").mapInArrow(
        parse_partition, from_arrow_schema(schema)
    )


def read_block(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes in chunks, so an invalid length cannot over-allocate memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, _BYTES_PER_BATCH))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split an HTTP message into its head (including the terminating blank line) and body."""
    blank_line = _BLANK_LINE.search(block)
    body_start = blank_line.end() if blank_line else len(block)
    return block[:body_start], block[body_start:]


def parse_warc(archives: DataFrame) -> DataFrame:
    """Parse records from plain or gzipped archives, given as ``path`` and ``content`` columns.

    A SHA-1 ``payload_digest`` is returned as lowercase hex. ``is_intact`` indicates whether the
    block matches its declared length and SHA-1 digest. Bytes between records are skipped. Truncated
    or corrupt compressed data ends the archive with one empty record whose ``is_intact`` is false.
    """
    return parse_archives(
        archives,
        _parse_records,
        RECORD_SCHEMA.append(pa.field("is_intact", pa.bool_())),
    )


def mark_revisits(
    records: DataFrame, min_bytes: int = 1000, precedence: Column | None = None
) -> DataFrame:
    """Deduplicate response payloads of at least ``min_bytes``, converting duplicates to revisits.

    A revisit keeps its HTTP head and digest, drops its payload, and ``refers_to`` the original
    response: the record with the lowest ``precedence``, by default the earliest. Nulls sort last,
    and ties are broken by record id. Rows with the same id count as one record. ``records`` is
    materialized once. Only ids and digests are shuffled, regardless of the number of revisits.
    """
    rank = col("date") if precedence is None else precedence
    is_eligible = (col("record_type") == "response") & (
        F.length("payload") >= min_bytes
    )
    # Compare payloads by SHA-256, since SHA-1 collisions can be crafted.
    content_hash = when(
        is_eligible & col("record_id").isNotNull(), unhex(sha2("payload", 256))
    )
    colocated = ColocatedTable.store(
        records.select(
            *RECORD_SCHEMA.names, content_hash.alias("content"), rank.alias("rank")
        )
    )
    sort_key = struct(col("rank").isNull().alias("is_last"), "rank", "record_id")
    captures = colocated.rows.dropna(subset=["content"]).select(
        BUCKET_COLUMN, "content", sort_key.alias("own")
    )
    originals = (
        captures.groupBy("content")
        .agg(F.min("own").alias("first"), count("*").alias("n_copies"))
        .where(col("n_copies") > 1)
    )
    revisits = materialize(
        balanced_join(captures, originals, ["content"])
        .select(
            BUCKET_COLUMN,
            "content",
            "own.record_id",
            col("first.record_id").alias("original"),
        )
        .where(col("record_id") != col("original"))
        .distinct()
    )
    is_revisit = col("original").isNotNull()
    updates = {
        "record_type": lit("revisit"),
        "refers_to": col("original"),
        "payload": b"",
    }
    return (
        colocated.with_facts(revisits, ["record_id", "content"])
        .withColumns(
            {
                c: when(is_revisit, value).otherwise(col(c))
                for c, value in updates.items()
            }
        )
        .select(*RECORD_SCHEMA.names)
    )


def write_warc(
    records: DataFrame, path: str, bytes_per_file: int = BYTES_PER_FILE
) -> None:
    """Write ``.warc.gz`` files with per-record compression; ``path`` must not exist.

    Only a single-record file can exceed ``bytes_per_file``. Null headers are omitted, a null HTTP
    head or payload is written as empty, and control characters in headers are percent-encoded.
    Spark's writer commits the files, so task retries do not produce duplicates.
    """

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        file_no = n_bytes = 0
        for batch in batches:
            for chunk in text_chunk_slices(batch["payload"], _BYTES_PER_BATCH):
                members = [
                    _compress(_serialize_record(record))
                    for record in batch[chunk].to_pylist()
                ]
                file_numbers = []
                for size in (len(member) + 1 for member in members):
                    if n_bytes + size > bytes_per_file:
                        file_no, n_bytes = file_no + 1, 0
                    n_bytes += size
                    file_numbers.append(file_no)
                yield pa.record_batch({"file_no": file_numbers, "member": members})

    spark = records.sparkSession
    schema = "file_no long, member binary"
    members = records.select(*RECORD_SCHEMA.names).mapInArrow(
        serialize_partition, schema
    )
    writer = members.withColumn("member", col("member").cast("string")).write
    writer.partitionBy("file_no").text(path, "none", lineSep="\0")

    def rename_part_file(part_path: str) -> None:
        files.rename(spark, part_path, f"{part_path.removesuffix('.txt')}.warc.gz")

    with ThreadPoolExecutor(_PARALLEL_RENAMES) as pool:
        list(
            pool.map(
                rename_part_file, files.glob(spark, f"{path}/file_no=*/part-*.txt")
            )
        )


def _open_file(path: str) -> BinaryIO:
    """Open a file by its Hadoop path, which, unlike a URI, is not percent-encoded."""
    scheme, _, location = path.partition(":")
    file_system, fs_path = FileSystem.from_uri(
        f"{_STREAMED_SCHEMES[scheme]}:{quote(location, '/:@')}"
    )
    return file_system.open_input_stream(fs_path, compression=None)


@contextmanager
def _open_decompressed(source: BinaryIO) -> Iterator[BinaryIO]:
    with io.BufferedReader(source, _BYTES_PER_READ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek().startswith(_GZIP_MAGIC)
            else stream
        )


def _format_sha1_digest(sha1: bytes) -> str:
    return f"sha1:{base64.b32encode(sha1).decode()}"


def _digest_to_hex(digest: str | None) -> str | None:
    match = _BASE32_SHA1.fullmatch(digest or "")
    return base64.b32decode(match[1], casefold=True).hex() if match else digest


def _serialize_record(record: dict) -> bytes:
    block = (record["http_head"] or b"") + (record["payload"] or b"")
    headers = {name: record[column] for column, name in HEADERS.items()}
    if re.fullmatch(r"[0-9a-f]{40}", record["payload_digest"] or ""):
        headers["WARC-Payload-Digest"] = _format_sha1_digest(
            bytes.fromhex(record["payload_digest"])
        )
    if record["record_type"] == "revisit":
        headers["WARC-Profile"] = REVISIT_PROFILE
    headers["WARC-Block-Digest"] = _format_sha1_digest(hashlib.sha1(block).digest())
    lines = (
        f"{name}: {_escape(value)}\r\n"
        for name, value in headers.items()
        if value is not None
    )
    warc_header = f"WARC/1.1\r\n{''.join(lines)}Content-Length: {len(block)}\r\n\r\n"
    return warc_header.encode() + block + b"\r\n\r\n"


def _escape(value: str) -> str:
    return (
        value if value.isprintable() else _CONTROL_CHARACTER.sub(_percent_encode, value)
    )


def _percent_encode(match: re.Match) -> str:
    return f"%{ord(match[0]):02X}"


def _compress(record: bytes) -> bytes:
    """Gzip a record and drop the last byte, which the text writer restores as a NUL line separator.

    That byte is the most significant byte of the uncompressed size. If it is nonzero, an empty gzip
    member is appended so that the dropped byte is always zero.
    """
    member = zlib.compress(record, 1, _GZIP_FRAMING)
    return (member + zlib.compress(b"", 1, _GZIP_FRAMING) if member[-1] else member)[
        :-1
    ]


def _parse_records(path: str, stream: BinaryIO) -> Iterator[dict]:
    try:
        while line := stream.readline():
            if line.startswith(b"WARC/"):
                yield _read_record(stream)
    except CORRUPTION_ERRORS:
        yield {"target_uri": path, "http_head": b"", "payload": b"", "is_intact": False}


def _read_record(stream: BinaryIO) -> dict:
    headers, name = {}, ""
    while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
        if line[0] in " \t" and name:
            headers[name] += f" {line.strip()}"
        else:
            name, _, value = line.partition(":")
            headers[name := name.lower()] = value.strip(" \t")
    content_length = headers.get("content-length", "")
    block = read_block(stream, int(content_length) if content_length.isdecimal() else 0)
    record = {column: headers.get(name.lower()) for column, name in HEADERS.items()}
    is_http = (record["content_type"] or "").startswith("application/http")
    record["http_head"], record["payload"] = (
        split_http(block) if is_http else (b"", block)
    )
    record["payload_digest"] = _digest_to_hex(record["payload_digest"])
    digest = headers.get("warc-block-digest", "")
    record["is_intact"] = content_length.isdecimal() and int(content_length) == len(
        block
    )
    if _BASE32_SHA1.fullmatch(digest):
        record["is_intact"] &= _digest_to_hex(digest) == hashlib.sha1(block).hexdigest()
    return record
