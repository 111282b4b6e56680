"""Tokenize text with the tokenizers library, caching the token ids of each distinct word.

A byte-level BPE tokenizer never merges across the boundaries of its split pattern. Texts are split
wherever the bytes alone identify such a boundary, so concatenating the words' ids gives the same
result as encoding the whole text. Other tokenizer types receive their texts unsplit.
"""

import json
import re
from array import array

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from navflow.llm.arrays import as_binary, flatten

MAX_KNOWN_WORDS = 800_000
_MAX_KNOWN_WORD_BYTES = 48

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SPELLING = "".join(
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
)

# One match of the split pattern. Letters below U+0800 are stable across recent Unicode versions.
_PLAIN_WORD = r"^ ?[^\P{L}\x{800}-\x{10FFFF}]+$"


def _build_suffix_table(characters: list[str]) -> np.ndarray:
    """Build a lookup table of the byte pairs that could end one of ``characters`` in UTF-8."""
    table = np.zeros((256, 256), bool)
    for encoded in map(str.encode, characters):
        table[encoded[-2] if len(encoded) > 1 else ..., encoded[-1]] = True
    return table.ravel()


class CachingWordEncoder:
    """A tokenizer wrapper that caches token ids per word.

    Args:
        tokenizer_json: The tokenizer's JSON definition. Truncation and padding are disabled.
        cache: Maps words to packed token ids. Encoders with the same definition can share it.
    """

    def __init__(self, tokenizer_json: str, cache: dict[bytes, bytes]) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known = cache
        self._cuts_words = _is_plain_byte_bpe(self._tokenizer)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self._added_tokens = "|".join(
            re.escape(token.content) for token in added_tokens
        )
        self._ends_letter = _build_suffix_table(
            [c for c in map(chr, range(0x800)) if c.isalpha()]
        )
        self._ends_space = _build_suffix_table(
            [c for c in map(chr, range(0x3001)) if c.isspace()]
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets.

        No special tokens are added, and null texts are treated as empty.
        """
        data, offsets = flatten(texts)
        is_boundary = self._boundaries(texts, data, offsets)
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = as_binary(data, word_offsets).dictionary_encode()
        ids, id_offsets = flatten(
            self._look_up(words.dictionary).take(words.indices), np.uint32
        )
        return ids, id_offsets[np.searchsorted(word_offsets, offsets)]

    def _boundaries(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the bytes where a split pattern match is guaranteed to start."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._cuts_words:
            return is_boundary
        is_letter = (data | 0x20) - ord("a") < 26
        candidates = np.flatnonzero(~is_letter[2:] & (data[2:] < 0x80)) + 2
        current = data[candidates]
        prev_pair = data[candidates - 2].astype(np.uint16) << 8 | data[candidates - 1]
        starts_whitespace = (
            (current == ord(" ")) | (current == ord("\n"))
        ) & ~self._ends_space.take(prev_pair)
        is_boundary[candidates] = starts_whitespace | self._ends_letter.take(prev_pair)

        line_ends = np.flatnonzero((data[:-1] == ord("\n")) & is_letter[1:])
        line_ends = line_ends[~np.isin(line_ends + 1, offsets)]
        is_boundary[line_ends] = is_boundary[line_ends + 1] = True

        if self._added_tokens:
            has_added_token = pc.match_substring_regex(texts, self._added_tokens)
            for text_index in pc.indices_nonzero(has_added_token).to_pylist():
                is_boundary[offsets[text_index] : offsets[text_index + 1]] = False
        return is_boundary

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each distinct word, tokenizing on a cache miss."""
        word_bytes = words.to_numpy(zero_copy_only=False).tolist()
        packed_ids = list(map(self._known.get, word_bytes))
        miss_indices = [index for index, ids in enumerate(packed_ids) if ids is None]
        if len(self._known) + len(miss_indices) > MAX_KNOWN_WORDS:
            self._known.clear()
        uncached_words = words.take(pa.array(miss_indices, pa.int32())).cast(
            pa.string()
        )
        plain_mask = pc.match_substring_regex(uncached_words, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        )
        apply_bpe = self._tokenizer.model.tokenize
        encode = self._tokenizer.encode
        for index, is_plain in zip(
            miss_indices, (plain_mask & self._cuts_words).tolist(), strict=True
        ):
            word = word_bytes[index]
            if is_plain:
                ids = [
                    token.id
                    for token in apply_bpe(word.decode("latin-1").translate(_SPELLING))
                ]
            else:
                ids = encode(word.decode(), add_special_tokens=False).ids
            packed_ids[index] = array("I", ids).tobytes()
            if len(word) <= _MAX_KNOWN_WORD_BYTES:
                self._known[word] = packed_ids[index]
        return pa.array(packed_ids, pa.binary())


def _is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    if tokenizer.normalizer or not tokenizer.pre_tokenizer:
        return False
    config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    required = {"type": "ByteLevel", "use_regex": True, "add_prefix_space": False}
    return required.items() <= config.items() and not getattr(
        tokenizer.model, "dropout", True
    )
