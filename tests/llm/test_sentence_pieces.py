import os
import random
import struct
from itertools import product
from pathlib import Path

import pytest
import sentencepiece
from pyspark.sql.functions import col

from navflow.llm import sentence_pieces
from navflow.llm.piece_model import CONTROL, NORMAL, UNKNOWN, USER_DEFINED, PieceModel
from navflow.llm.sentence_pieces import DEFAULT_MODEL, Tokenizer, tokenize
from navflow.sources.small_tables import create_small_dataframe
from tests.llm.corpus import SYLLABLES, documents, make_edge_case_texts, random_text

UNIGRAM, BPE = 1, 2


@pytest.fixture(scope="module")
def library():
    path = Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=str(path))


def make_model_bytes(
    model_type, scores, remove_extra_whitespaces=False, piece_kind=NORMAL
):
    """Serialize a small SentencePiece model protobuf with synthetic pieces and scores."""

    def encode_field(field_number, payload):
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    entries = [("<unk>", 0, UNKNOWN), ("<s>", 0, CONTROL), ("</s>", 0, CONTROL)]
    entries += [(piece, score, piece_kind) for piece, score in scores.items()]
    pieces = (
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, kind),
        )
        for piece, score, kind in entries
    )
    specs = encode_field(2, bytes([0x18, model_type])) + encode_field(
        3, bytes([0x20, remove_extra_whitespaces])
    )
    return b"".join(pieces) + specs


def test_token_ids_match_sentencepiece_and_round_trip(
    spark, sample_dir, library, monkeypatch
):
    monkeypatch.setattr(sentence_pieces, "_BYTES_PER_BATCH", 200_000)
    monkeypatch.setattr(sentence_pieces, "_BYTES_PER_INDEX", 30_000)
    rng = random.Random(0)
    texts = [
        row.text
        for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    ]
    texts += [random_text(rng, 50, lang) for lang in SYLLABLES]
    texts += [f"{' ' * n}x{'=' * n}{'─' * n}{' ' * n}" for n in range(70)]
    texts += [
        "".join(rng.choices(" \n\r;{}.-aeinst1é漢😀\x00", k=80)) for _ in range(300)
    ]
    texts += ["<s> </s> <unk> <0x41>", "▁a ▁"]
    records = list(enumerate(texts)) + make_edge_case_texts()
    rows = tokenize(documents(spark, records)).collect()
    assert len(rows) == len(records)
    for row in rows:
        assert row.token_ids == (None if row.text is None else library.encode(row.text))
        assert row.n_tokens == len(row.token_ids or [])
        assert row.round_trip == ("▁" not in (row.text or ""))


@pytest.mark.parametrize(
    ("kind", "trims"), [(UNIGRAM, False), (UNIGRAM, True), (BPE, False)]
)
def test_custom_models_match_sentencepiece(spark, tmp_path, kind, trims):
    rng = random.Random(kind)
    multi_char_pieces = [
        "".join(piece) for n in (1, 2, 3) for piece in product("▁ab", *["ab"] * n)
    ]
    # Exercise ties between BPE merges, but avoid unigram path ties, which SentencePiece breaks by rounding.
    random_score = (
        (lambda: -rng.randrange(6))
        if kind == BPE
        else (lambda: -rng.randrange(1, 9999) / 1024)
    )
    model_bytes = make_model_bytes(
        kind,
        {p: random_score() for p in [*"▁ab", *rng.sample(multi_char_pieces, 28)]},
        trims,
    )
    (tmp_path / "small.model").write_bytes(model_bytes)
    reference = sentencepiece.SentencePieceProcessor(model_proto=model_bytes)

    texts = [
        "".join(rng.choices("ab é", [9, 9, 2, 1], k=rng.randrange(40)))
        for _ in range(500)
    ]
    tokenizer = Tokenizer(spark, str(tmp_path / "small.model"))
    ids = tokenizer.encode(col("text"))
    result = documents(spark, enumerate(texts)).select(
        "text", ids, tokenizer.decode(ids)
    )
    for text, encoded, decoded in result.collect():
        assert encoded == reference.encode(text)
        assert decoded == reference.decode(encoded)


def test_unigram_tie_break_prefers_longer_final_piece(spark, tmp_path):
    scores = dict.fromkeys(["▁", "a", "b", "c", "ab", "bc"], -1)
    (tmp_path / "tied.model").write_bytes(make_model_bytes(UNIGRAM, scores))
    ids = Tokenizer(spark, str(tmp_path / "tied.model")).encode(col("text"))
    (encoded,) = documents(spark, [(1, "abc")]).select(ids).first()
    assert [list(scores)[piece_id - 3] for piece_id in encoded] == ["▁", "a", "bc"]


def test_encoding_and_round_trip_check_share_one_python_worker(spark, capsys):
    tokenize(documents(spark, [(1, "one")])).explain()
    plan = capsys.readouterr().out
    assert plan.count("ArrowEvalPython") == plan.count("encode_pieces") == 1


def test_invalid_utf8_does_not_round_trip(spark, library):
    # The invalid byte is synthetic test data.
    docs = create_small_dataframe(spark, [(b"a\xffb",)], "raw binary").selectExpr(
        "string(raw) AS text"
    )
    row = tokenize(docs).drop("text").first()
    assert (row.token_ids, row.round_trip) == (library.encode("a\ufffdb"), False)


def test_decodes_special_null_and_out_of_range_ids(spark, library):
    valid_ids = [
        [],
        [1, 272, 2],
        [0, 272],
        [35, 272],
        [28705, 28705],
        [243, 162, 155, 131],
        [258, 264],
    ]
    df = create_small_dataframe(
        spark, zip([*valid_ids, None, [None, -1, 32_000]]), "ids array<int>"
    )
    decoded = df.coalesce(1).select(Tokenizer(spark).decode(col("ids"))).collect()
    expected = [library.decode(ids) or "" for ids in valid_ids] + [
        None,
        library.decode([0, 0, 0]),
    ]
    assert [text for (text,) in decoded] == expected


def test_rejects_unsupported_models():
    with pytest.raises(ValueError, match="plain pieces"):
        PieceModel.parse(make_model_bytes(BPE, {"<mask>": 0}, piece_kind=USER_DEFINED))
    with pytest.raises(ValueError, match="within words"):
        PieceModel.parse(make_model_bytes(BPE, {"a": 0, "▁": 0, "a▁a": 0}))


def test_handles_empty_input(spark):
    assert tokenize(documents(spark, [])).collect() == []
