"""SentencePiece encoding and decoding as shuffle-free column functions.

A task encodes each distinct word in a batch once, using the lattice from
:mod:`navflow.llm.piece_lattice`. For a unigram model, an edge's weight is its piece's score. For a
BPE model, an edge is allowed only if its piece may follow the previous one, which leaves a single
valid path. In both cases the ids match those of the SentencePiece library.
"""

import os
from collections.abc import Callable, Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
)

from navflow.llm.arrays import (
    as_binary,
    as_lists,
    flatten,
    lengths_to_offsets,
    chunk_slices,
    concat_ranges,
    text_chunk_slices,
)
from navflow.llm.memory import release_memory
from navflow.llm.piece_lattice import SEPARATOR, Lattice
from navflow.llm.piece_model import (
    NORMAL,
    WORD_START,
    BpePairChecker,
    PieceModel,
    build_merge_tables,
)

DEFAULT_MODEL = "piece_bpe_32k.model"

# In a unigram model, an unknown character gets the lowest piece score minus this penalty.
UNKNOWN_PENALTY = 10

_BYTES_PER_BATCH = 1 << 22
_BYTES_PER_INDEX = 1 << 17
_IDS_PER_BATCH = 1 << 17


class Tokenizer:
    """A unigram or BPE tokenizer. Loads ``DEFAULT_MODEL`` from ``$TOKENIZER_DIR`` by default."""

    def __init__(self, spark: SparkSession, model_path: str | None = None) -> None:
        path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        self._spark = spark
        self._content = path.read_bytes()
        self._model = PieceModel.parse(self._content)

    def encode(self, text: Column) -> Column:
        """Encode each full text as token ids. Null stays null; empty text gives an empty array.

        No BOS or EOS ids are added, and strings such as ``<s>`` are treated as ordinary text.
        Invalid UTF-8 is read as the replacement character. Ties between unigram paths go to the
        path with the longer last piece.
        """
        return self._with_encoder(text, _Encoder.encode, "array<int>")

    def encode_checked(self, text: Column) -> Column:
        """Return a struct of the ``token_ids`` from :meth:`encode` and a ``round_trip`` flag.

        Encoding and decoding in the same UDF uses one Python worker per task, whereas combining
        :meth:`encode` and :meth:`decode` uses two. Null text counts as a successful round trip.
        """
        table = self._spark.sparkContext.broadcast(_build_decoding_table(self._model))
        unknown_id = self._model.unknown_id

        def encode_and_decode(encoder: _Encoder, texts: pa.Array) -> pa.Array:
            ids = encoder.encode(texts)
            decoded = pa.concat_arrays(_decode_in_batches(ids, table.value, unknown_id))
            round_trips = pc.equal(decoded, texts.cast(pa.binary())).fill_null(True)
            return pa.StructArray.from_arrays(
                [ids, round_trips], ["token_ids", "round_trip"]
            )

        schema = "token_ids array<int>, round_trip boolean"
        return self._with_encoder(text, encode_and_decode, schema)

    def decode(self, ids: Column) -> Column:
        """Decode each array of ids to text. Null stays null; an empty array gives empty text.

        Control ids are skipped. Null and out-of-vocabulary ids are treated as unknown. With byte
        fallback and no normalization, decoding is the inverse of encoding, except that U+2581
        becomes a space.
        """
        table = self._spark.sparkContext.broadcast(_build_decoding_table(self._model))
        unknown_id = self._model.unknown_id

        @arrow_udf("binary")
        def decode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                yield from _decode_in_batches(id_lists, table.value, unknown_id)
                release_memory()

        return make_valid_utf8(decode_pieces(ids).cast("string"))

    def _with_encoder(
        self,
        text: Column,
        encode_fn: Callable[["_Encoder", pa.Array], pa.Array],
        result_type: str,
    ) -> Column:
        merges = build_merge_tables(self._model) if self._model.is_bpe else None
        broadcast = self._spark.sparkContext.broadcast(
            (vars(self._model), merges, self._content)
        )

        @arrow_udf(result_type)
        def encode_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            model_fields, *encoder_args = broadcast.value
            encoder = _Encoder(PieceModel(**model_fields), *encoder_args)
            for texts in batches:
                for chunk in text_chunk_slices(texts, _BYTES_PER_BATCH):
                    yield encode_fn(encoder, texts[chunk])
                    release_memory()

        return encode_pieces(make_valid_utf8(text))


def tokenize(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Tokenize ``text``, adding ``token_ids``, ``n_tokens`` and a ``round_trip`` decoding check.

    Null text gives null ids, zero tokens and a true ``round_trip``. Rows are encoded independently.
    Existing columns with these names are overwritten, and empty input gives empty output.
    """
    encoded = Tokenizer(docs.sparkSession, model_path).encode_checked(col("text"))
    is_valid_utf8 = coalesce(F.is_valid_utf8("text"), lit(True))
    return docs.withColumns(
        {
            "token_ids": encoded["token_ids"],
            "n_tokens": coalesce(array_size(encoded["token_ids"]), lit(0)).cast("long"),
            "round_trip": encoded["round_trip"] & is_valid_utf8,
        }
    )


class _Encoder:
    def __init__(
        self, model: PieceModel, merges: Mapping[str, np.ndarray] | None, content: bytes
    ) -> None:
        self._model = model
        self._neighbours = BpePairChecker(**merges) if merges else None
        self._scores = model.scores.copy()
        self._scores[model.unknown_id] = (
            model.scores[model.kinds == NORMAL].min() - UNKNOWN_PENALTY
        )
        self._lattice = Lattice(model.normal_ids(), model.unknown_id, self._weigh)
        self._byte_ids = np.array(
            [piece_id for _, piece_id in sorted(model.byte_ids().items())]
        )
        if model.rewrites_text:
            self._normalizer = sentencepiece.SentencePieceProcessor(model_proto=content)

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = flatten(self._normalize(texts.fill_null("")))
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = (data[1:] == ord(" ")) & (data[:-1] != ord(" "))
        is_word_start[offsets] = True
        word_offsets = np.flatnonzero(is_word_start)
        words = as_binary(data, word_offsets).dictionary_encode()

        chunks = text_chunk_slices(words.dictionary, _BYTES_PER_INDEX)
        encoded = [self._encode_words(words.dictionary[chunk]) for chunk in chunks]
        ids_by_distinct_word = pa.chunked_array(
            encoded, pa.list_(pa.int32())
        ).combine_chunks()
        ids_by_word = ids_by_distinct_word.take(words.indices)
        id_offsets = ids_by_word.offsets.take(np.searchsorted(word_offsets, offsets))
        return pa.ListArray.from_arrays(
            id_offsets, ids_by_word.values, mask=texts.is_null()
        )

    def _normalize(self, texts: pa.Array) -> pa.Array:
        if self._model.rewrites_text:
            texts = pa.array(
                map(self._normalizer.normalize, texts.to_pylist()), pa.string()
            )
        elif self._model.adds_space:
            prefixes = pc.if_else(pc.equal(texts, ""), "", " ")
            texts = pc.binary_join_element_wise(prefixes, texts, "")
        return pc.replace_substring(texts, WORD_START, " ")

    def _weigh(self, before: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._neighbours is None:
            return self._scores.take(pieces)
        return np.array([-np.inf, 0]).take(self._neighbours.fit(before, pieces))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        data, offsets = flatten(pc.binary_join_element_wise(words, b"", SEPARATOR))
        starts, stops, ids = self._lattice.segment(data)
        is_unknown = ids == self._model.unknown_id
        if len(self._byte_ids):
            n_ids = np.where(is_unknown, stops - starts, 1)
            starts = concat_ranges(starts, n_ids)
            ids = ids.repeat(n_ids)
            is_byte = is_unknown.repeat(n_ids)
            ids[is_byte] = self._byte_ids[data[starts[is_byte]]]
        else:
            follows_unknown = np.append(
                False, is_unknown[:-1] & (starts[1:] == stops[:-1])
            )
            is_repeated_unknown = is_unknown & follows_unknown
            starts = starts[~is_repeated_unknown]
            ids = ids[~is_repeated_unknown]
        return as_lists(ids.astype(np.int32), np.searchsorted(starts, offsets))


def _build_decoding_table(model: PieceModel) -> pa.Array:
    """Build the id-to-bytes table. Its second half, for leading tokens, omits the dummy prefix."""
    surfaces = model.surfaces()
    leading_surfaces = [
        surface.removeprefix(b" ") if model.adds_space and kind == NORMAL else surface
        for surface, kind in zip(surfaces, model.kinds, strict=True)
    ]
    return pa.array(surfaces + leading_surfaces)


def _decode_in_batches(
    id_lists: pa.Array, table: pa.Array, unknown_id: int
) -> Iterator[pa.Array]:
    for chunk in chunk_slices(id_lists.offsets.to_numpy(), _IDS_PER_BATCH):
        yield _decode(id_lists[chunk], table, unknown_id)


def _decode(id_lists: pa.Array, table: pa.Array, unknown_id: int) -> pa.Array:
    vocab_size = len(table) // 2
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy().astype(np.intp)
    ids[(ids < 0) | (ids >= vocab_size)] = unknown_id

    lengths = pc.binary_length(table).to_numpy()
    nonempty_pos = np.append(np.flatnonzero(lengths.take(ids) > 0), len(ids))
    leading_pos = nonempty_pos[np.searchsorted(nonempty_pos, offsets[:-1])]
    ids[leading_pos[leading_pos < offsets[1:]]] += vocab_size
    data, byte_offsets = flatten(table.take(ids))
    return pc.if_else(id_lists.is_null(), None, as_binary(data, byte_offsets[offsets]))
