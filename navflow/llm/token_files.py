"""Write documents as a single stream of token ids in compact binary files, and read them back.

Each token id is replaced by its frequency rank in the corpus (most frequent first), and the ranks
are encoded with :mod:`navflow.llm.stream_vbyte`, so the 256 most frequent ids take one data byte
each. Directory layout::

    ranking/                     Parquet: rank, token_id and n (the token's count)
    tokens/start=<position>/     one file, keyed by the stream position of its first token

Files are written with Spark's text writer because it commits safely on any file system, so they
have a ``.txt`` extension. Each file is a sequence of independently decodable blocks. Block layout
(little-endian)::

    "SVB1", document count u32, first token position u64, token count u64, data byte count u64
    per document: doc_id i64, has_id u8, token count u32
    control bytes, data bytes, CRC-32 of the preceding block bytes u32, line feed
"""

import os
import struct
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, make_valid_utf8, xxhash64
from pyspark.taskcontext import TaskContext
from tokenizers import Tokenizer

from navflow.arguments import ArgumentError
from navflow.llm import stream_vbyte
from navflow.llm.arrays import (
    as_binary,
    as_lists,
    lengths_to_offsets,
    chunk_slices,
    text_chunk_slices,
)
from navflow.llm.memory import release_memory
from navflow.llm.word_encoder import CachingWordEncoder
from navflow.schemas import IntegrityError
from navflow.session import shuffle_partitions
from navflow.sources import files
from navflow.sources.scratch import temporary

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
TOKENS_PER_FILE = 1 << 24
TOKENS_PER_BLOCK = 1 << 16

_MAGIC = b"SVB1"
_HEADER_FORMAT = "<4sIQQQ"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])

_BYTES_PER_BATCH = 1 << 22

# Each task emits one row per block, with a task-relative position, then a row of token ``counts``.
_ENCODED_SCHEMA = (
    "task int, position long, documents binary, ids binary, "
    "counts array<struct<token_id: long, n: long>>"
)
_TOKEN_COUNTS_TYPE = pa.list_(pa.struct({"token_id": pa.int64(), "n": pa.int64()}))


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_path: str | None = None,
    end_id: int = 0,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize each document in full and write the token ids in ascending ``doc_id`` order.

    Texts are shuffled once and tokenized once. No special tokens are added, but any that appear
    literally in a text are encoded as their ids. A null or empty text yields only ``end_id``, and
    invalid UTF-8 becomes the replacement character. Every row is a document: null ids sort last,
    and rows with duplicate ids are ordered by a hash of their text. A document is never split
    across blocks. Other columns are ignored, and empty input yields a directory with no token
    files.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        path: Output directory, which must not exist.
        tokenizer_path: JSON file for the tokenizers library. Defaults to ``DEFAULT_TOKENIZER`` in
            ``$TOKENIZER_DIR``.
        end_id: Token id appended to each document.
        tokens_per_file: Target token count. A file ends with the first block that reaches it.

    Raises:
        ArgumentError: If ``path`` exists or a numeric argument is out of range.
    """
    spark = docs.sparkSession
    if files.exists(spark, path):
        raise ArgumentError(f"{path} exists; token files go to a new folder")
    if end_id < 0 or tokens_per_file < 1:
        raise ArgumentError("end_id must not be negative, and a file must hold an id")
    tokenizer_file = tokenizer_path or Path(
        os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER
    )
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    vocab_size = (
        max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
    )

    block_size = min(TOKENS_PER_BLOCK, tokens_per_file)
    with temporary(
        _encode(_sort_documents(docs), tokenizer_json, end_id, vocab_size, block_size)
    ) as encoded:
        # Safe to collect: at most one row per vocabulary entry, and one row per task.
        task_totals = encoded.dropna(subset=["counts"])
        ranking = _rank_ids_by_frequency(task_totals)
        task_sizes = dict(task_totals.select("task", "position").collect())

        spark.createDataFrame(ranking).coalesce(1).write.parquet(f"{path}/ranking")
        id_to_rank = np.zeros(vocab_size, np.uint32)
        id_to_rank[ranking["token_id"].to_numpy()] = ranking["rank"].to_numpy()
        blocks = _serialize_blocks(
            encoded.dropna(subset=["ids"]), id_to_rank, task_sizes, tokens_per_file
        )
        writer = blocks.write.partitionBy("start").option("maxRecordsPerFile", 0)
        writer.text(f"{path}/tokens", compression="none", lineSep="\n")


def read_token_files(
    spark: SparkSession, path: str, as_bytes: bool = False
) -> DataFrame:
    """Read the documents written by :func:`write_token_files`. A corrupt block fails the job.

    Returns:
        ``doc_id``, ``start`` (stream position), ``n_tokens`` and ``token_ids``. The last two
        include the end-of-document token. With ``as_bytes``, ``token_ids`` is a single binary value
        of little-endian 32-bit integers.
    """
    return _read_files(spark, path, [f"{path}/tokens"], as_bytes)


def read_token_span(
    spark: SparkSession, path: str, start: int, stop: int, as_bytes: bool = False
) -> DataFrame:
    """Read the complete documents that overlap the token positions ``[start, stop)``.

    Only the files containing them are opened, so a training run can resume mid-stream or look up
    the data for a given step. The schema matches :func:`read_token_files`.

    Raises:
        ArgumentError: If the span is empty or ``start`` is negative.
    """
    if not 0 <= start < stop:
        raise ArgumentError("a span must hold a position, and none is negative")
    entries = files.list_names(spark, f"{path}/tokens")
    partitions = [name for name in entries if name.startswith("start=")]
    starts = [int(name.removeprefix("start=")) for name in partitions]
    selected = partitions[
        max(bisect_right(starts, start) - 1, 0) : bisect_left(starts, stop)
    ]
    input_dirs = [f"{path}/tokens/{name}" for name in selected] or [f"{path}/tokens"]
    overlaps = (col("start") < stop) & (col("start") + col("n_tokens") > start)
    return _read_files(spark, path, input_dirs, as_bytes).filter(overlaps)


def validate_token_files(spark: SparkSession, path: str) -> None:
    """Decode all token files under ``path`` and check for missing or duplicate blocks.

    Checksums only cover the blocks that are present, so the total token count and the sum of the
    token positions are also reconciled against the counts in the ranking table.

    Raises:
        IntegrityError: If either total does not match.
    """
    n_written = spark.read.parquet(f"{path}/ranking").agg(F.sum("n")).first()[0] or 0
    start, length = (col(name).cast("decimal(16, 0)") for name in ("start", "n_tokens"))
    # In a contiguous stream, the sum of end**2 - start**2 telescopes to n_written**2.
    totals = F.sum("n_tokens"), F.sum(length * (start + start + length))
    n_found, position_checksum = (
        read_token_files(spark, path, as_bytes=True).agg(*totals).fillna(0).first()
    )
    if (n_found, position_checksum) != (n_written, n_written**2):
        raise IntegrityError(
            f"{path} is not the stream of {n_written} ids; it holds {n_found}"
        )


def _read_files(
    spark: SparkSession, path: str, input_dirs: list[str], as_bytes: bool
) -> DataFrame:
    ranking = spark.read.parquet(f"{path}/ranking").toArrow().sort_by("rank")
    rank_to_id = spark.sparkContext.broadcast(
        ranking["token_id"].to_numpy().astype("<i4")
    )

    def decode_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                for start, documents, ranks in parse_blocks(
                    memoryview(content.as_buffer())
                ):
                    offsets = lengths_to_offsets(documents["n_tokens"])
                    ids = (as_binary if as_bytes else as_lists)(
                        rank_to_id.value.take(ranks), offsets
                    )
                    doc_ids = pa.array(
                        documents["doc_id"].copy(), mask=~documents["has_id"]
                    )
                    columns = [doc_ids, start + offsets[:-1], np.diff(offsets), ids]
                    yield pa.record_batch(
                        columns, ["doc_id", "start", "n_tokens", "token_ids"]
                    )
        release_memory()

    binary_files = spark.read.load(input_dirs, "binaryFile", recursiveFileLookup=True)
    ids_type = "binary" if as_bytes else "array<int>"
    schema = f"doc_id long, start long, n_tokens long, token_ids {ids_type}"
    return binary_files.select("content").mapInArrow(decode_files, schema)


def parse_blocks(
    content: bytes | memoryview,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield the start position, document metadata and token ranks of each block in a file.

    Raises:
        ValueError: If a block is truncated or fails its checksum.
    """
    remaining = np.frombuffer(content, np.uint8)
    while len(remaining):
        header_size = struct.calcsize(_HEADER_FORMAT)
        if len(remaining) < header_size or remaining[:4].tobytes() != _MAGIC:
            raise ValueError("a token file holds something that is no block")
        _, n_documents, start, n_tokens, n_data_bytes = struct.unpack_from(
            _HEADER_FORMAT, remaining
        )
        sizes = [
            n_documents * _DOCUMENT_DTYPE.itemsize,
            stream_vbyte.n_control_bytes(n_tokens),
            n_data_bytes,
        ]
        section_ends = np.cumsum([header_size, *sizes, 5])
        block = remaining[: section_ends[-2]]
        _, documents, control, data, trailer, remaining = np.split(
            remaining, section_ends
        )
        if trailer.tobytes() != _checksum(block) + b"\n":
            raise ValueError(f"the block of token ids from {start} on is damaged")
        yield start, documents.view(_DOCUMENT_DTYPE), stream_vbyte.decode(
            control, data, n_tokens
        )


def _sort_documents(docs: DataFrame) -> DataFrame:
    sort_keys = [col("doc_id").asc_nulls_last(), col("tie")]
    return (
        docs.select(col("doc_id").cast("long"), make_valid_utf8("text").alias("text"))
        .withColumn("tie", xxhash64("text"))
        .repartitionByRange(shuffle_partitions(docs.sparkSession), *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )


def _encode(
    docs: DataFrame, tokenizer_json: str, end_id: int, vocab_size: int, block_size: int
) -> DataFrame:
    sc = docs.sparkSession.sparkContext
    # Workers reuse broadcast values, so the word cache persists across tasks.
    encoder_state = sc.broadcast((tokenizer_json, {}))

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachingWordEncoder(*encoder_state.value)
        task = TaskContext.get().partitionId()
        counts = np.zeros(vocab_size, np.int64)
        position = 0
        for batch in batches:
            for chunk in text_chunk_slices(batch["text"], _BYTES_PER_BATCH):
                ids, offsets = encoder.encode(batch["text"][chunk])
                ids = np.insert(
                    ids.astype(np.min_scalar_type(vocab_size)), offsets[1:], end_id
                )
                offsets += np.arange(len(offsets))
                counts += np.bincount(ids, minlength=vocab_size)
                documents = _build_document_metadata(
                    batch["doc_id"][chunk], np.diff(offsets)
                )
                bounds = np.array(
                    [0, *(block.stop for block in chunk_slices(offsets, block_size))]
                )
                contents = as_binary(documents, bounds), as_binary(ids, offsets[bounds])
                nulls = pa.nulls(len(bounds) - 1, _TOKEN_COUNTS_TYPE)
                yield _build_encoded_batch(
                    task, position + offsets[bounds[:-1]], *contents, nulls
                )
                position += len(ids)
        seen_ids = np.flatnonzero(counts)
        entries = pa.StructArray.from_arrays(
            [seen_ids, counts[seen_ids]], ["token_id", "n"]
        )
        nulls = pa.nulls(1, pa.binary())
        totals = as_lists(entries, np.array([0, len(seen_ids)]))
        yield _build_encoded_batch(task, np.array([position]), nulls, nulls, totals)
        release_memory()

    return docs.mapInArrow(encode_partition, _ENCODED_SCHEMA)


def _build_document_metadata(doc_ids: pa.Array, lengths: np.ndarray) -> np.ndarray:
    documents = np.empty(len(lengths), _DOCUMENT_DTYPE)
    documents["doc_id"] = doc_ids.fill_null(0).to_numpy()
    documents["has_id"] = doc_ids.is_valid().to_numpy(zero_copy_only=False)
    documents["n_tokens"] = lengths
    return documents


def _build_encoded_batch(
    task: int, positions: np.ndarray, *contents: pa.Array
) -> pa.RecordBatch:
    columns = [np.full(len(positions), task, np.int32), positions, *contents]
    return pa.record_batch(columns, ["task", "position", "documents", "ids", "counts"])


def _rank_ids_by_frequency(task_totals: DataFrame) -> pa.Table:
    """Rank the observed token ids by descending frequency, breaking ties by ascending id."""
    counts = (
        task_totals.select(inline("counts"))
        .groupBy("token_id")
        .agg(F.sum("n").alias("n"))
    )
    ranked = counts.toArrow().sort_by([("n", "descending"), ("token_id", "ascending")])
    return ranked.add_column(0, "rank", pa.array(np.arange(len(ranked))))


def _serialize_blocks(
    encoded: DataFrame,
    id_to_rank: np.ndarray,
    task_sizes: dict[int, int],
    tokens_per_file: int,
) -> DataFrame:
    """Serialize each block into ``value``, with its file's ``start`` as the partition key."""
    task_starts = lengths_to_offsets(
        [task_sizes.get(t, 0) for t in range(max(task_sizes, default=0))]
    )
    lookups = encoded.sparkSession.sparkContext.broadcast(
        (id_to_rank, task_starts.tolist())
    )

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        ranks, starts = lookups.value
        file_start = file_end = None
        for batch in batches:
            for task, position, documents, ids in zip(*batch.columns, strict=True):
                start = starts[task.as_py()] + position.as_py()
                if start != file_end or file_end - file_start >= tokens_per_file:
                    file_start = start
                block_ranks = ranks.take(
                    np.frombuffer(ids.as_buffer(), np.min_scalar_type(len(ranks)))
                )
                file_end = start + len(block_ranks)
                block = _block(start, documents.as_py(), block_ranks)
                yield pa.record_batch(
                    {"start": [f"{file_start:016}"], "value": [block]}
                )
        release_memory()

    blocks = encoded.drop("counts").mapInArrow(
        serialize_partition, "start string, value binary"
    )
    return blocks.withColumn("value", col("value").cast("string"))


def _block(start: int, documents: bytes, ranks: np.ndarray) -> bytes:
    control, data = stream_vbyte.encode(ranks)
    n_documents = len(documents) // _DOCUMENT_DTYPE.itemsize
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, n_documents, start, len(ranks), len(data)
    )
    content = b"".join([header, documents, control, data])
    return content + _checksum(content)


def _checksum(content: bytes | np.ndarray) -> bytes:
    return zlib.crc32(content).to_bytes(4, "little")
