"""Check that token files store the tokenizers library's IDs in order and in the documented format."""

import os
import random
import shutil
import zlib
from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from navflow.arguments import ArgumentError
from navflow.llm import queries, stream_vbyte, word_encoder
from navflow.llm.token_files import (
    DEFAULT_TOKENIZER,
    validate_token_files,
    parse_blocks,
    read_token_files,
    read_token_span,
    write_token_files,
)
from navflow.schemas import IntegrityError
from tests.llm.corpus import documents, make_edge_case_texts, random_text
from tests.support import rows

# Fragments that a byte-level tokenizer splits differently depending on the adjacent text.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2003\u3000.,!?'-<|>é×ßж漢😀7٣\u0301\x00",
    *["  ", "\n\n", "'s", "'ll", "word", "Word", "x", "42", "<|endoftext|>"],
]


def read_tokenizer_definition(name=DEFAULT_TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def ids_of():
    reference = Tokenizer.from_str(read_tokenizer_definition())
    return lambda text: reference.encode(text or "", add_special_tokens=False).ids


def test_stream_vbyte_uses_standard_layout():
    control, data = stream_vbyte.encode(
        np.array([1, 0x0302, 0x060504, 0x0A090807, 255])
    )
    assert control.tolist() == [0b11100100, 0] and data.tolist() == [*range(1, 11), 255]
    with pytest.raises(ValueError):
        stream_vbyte.decode(control, data[:-1], 5)


@pytest.mark.parametrize("n_values", [0, 1, 2, 3, 4, 5, 1000])
def test_stream_vbyte_round_trips_all_byte_widths(n_values):
    boundary_values = [0, 255, 256, 65_535, 65_536, 2**24 - 1, 2**24, 2**32 - 1]
    values = np.random.default_rng(n_values).choice(boundary_values, n_values)
    assert (
        stream_vbyte.decode(*stream_vbyte.encode(values), n_values).tolist()
        == values.tolist()
    )


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_per_word_encoding_matches_full_text_encoding(name, monkeypatch):
    monkeypatch.setattr(word_encoder, "MAX_KNOWN_WORDS", 4000)
    rng = random.Random(0)
    reference = Tokenizer.from_str(read_tokenizer_definition(name))
    encoder = word_encoder.CachingWordEncoder(read_tokenizer_definition(name), {})
    for _ in range(4):
        texts = [
            "".join(rng.choices(FRAGMENTS, k=rng.randrange(9))) for _ in range(3000)
        ]
        ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            encoding.ids
            for encoding in reference.encode_batch(texts, add_special_tokens=False)
        ]
        assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_edge_case_documents_round_trip_in_order(spark, tmp_path, ids_of):
    rng = random.Random(0)
    records = make_edge_case_texts() + [
        (i, random_text(rng, rng.randrange(60), "de")) for i in range(200)
    ]
    rng.shuffle(records)
    path = tmp_path / "stream"
    write_token_files(
        documents(spark, records), str(path), end_id=70_000, tokens_per_file=2000
    )

    actual = read_token_files(spark, str(path)).sort("start").collect()
    expected = Counter((doc_id, *ids_of(text), 70_000) for doc_id, text in records)
    assert Counter((row.doc_id, *row.token_ids) for row in actual) == expected
    doc_ids = [row.doc_id for row in actual]
    assert doc_ids == sorted(doc_ids, key=lambda doc_id: (doc_id is None, doc_id))
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]

    # Reading the files in path order reconstructs the full stream without Spark.
    stream = [token for row in actual for token in row.token_ids]
    counts = Counter(stream)
    ranking = pq.read_table(path / "ranking").sort_by("rank")["token_id"].to_pylist()
    assert ranking == sorted(counts, key=lambda token: (-counts[token], token))
    blocks_by_file = [
        list(parse_blocks(f.read_bytes())) for f in sorted(path.glob("tokens/*/part-*"))
    ]
    assert [
        ranking[r] for blocks in blocks_by_file for _, _, ranks in blocks for r in ranks
    ] == stream
    assert len(blocks_by_file) > 5 and all(
        blocks[-1][0] - blocks[0][0] < 2000 for blocks in blocks_by_file
    )


def test_detects_corrupt_file_and_rejects_overwrite(spark, tmp_path):
    write_token_files(documents(spark, [(1, "some words")]), str(tmp_path / "stream"))
    (file,) = tmp_path.glob("stream/tokens/*/part-*")
    content = file.read_bytes()
    for corrupted in (
        content[:-3],
        content + b"more",
        content[:-6] + b"\xff" + content[-5:],
    ):
        with pytest.raises(ValueError):
            list(parse_blocks(corrupted))
    with pytest.raises(ArgumentError, match="exists"):
        write_token_files(documents(spark, []), str(tmp_path / "stream"))


def test_span_read_prunes_files_and_validation_detects_missing_file(spark, tmp_path):
    path = str(tmp_path / "stream")
    records = [(i, "word " * (i % 9)) for i in range(80)]
    write_token_files(documents(spark, records), path, tokens_per_file=30)
    all_rows = read_token_files(spark, path).sort("start").collect()
    for start, stop in [
        (0, 1),
        (all_rows[40].start, all_rows[43].start),
        (200, 230),
        (10**6, 10**7),
    ]:
        span = read_token_span(spark, path, start, stop)
        expected = [row for row in all_rows if start - row.n_tokens < row.start < stop]
        assert span.sort("start").collect() == expected and len(span.inputFiles()) <= 3
    validate_token_files(spark, path)

    missing_partition = sorted(tmp_path.glob("stream/tokens/start=*"))[7].name
    shutil.copytree(
        path, tmp_path / "copy", ignore=shutil.ignore_patterns(missing_partition)
    )
    with pytest.raises(IntegrityError):
        validate_token_files(spark, str(tmp_path / "copy"))


def test_empty_input_produces_empty_stream(spark, tmp_path):
    write_token_files(documents(spark, []), str(tmp_path / "stream"))
    assert rows(read_token_files(spark, str(tmp_path / "stream"))) == []
    assert rows(read_token_span(spark, str(tmp_path / "stream"), 0, 1)) == []
    validate_token_files(spark, str(tmp_path / "stream"))


def test_token_stream_query_matches_sequential_encoding(spark, sample_dir, ids_of):
    expected, start = [], 0
    for doc in (
        pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    ):
        ids = np.array([*ids_of(doc["text"]), 0], "<u4")
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(ids)))
        start += len(ids)
    assert rows(queries.token_stream(spark, sample_dir)) == expected
