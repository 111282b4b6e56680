"""Parse SentencePiece model files and check which pieces may be adjacent in a BPE encoding."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from navflow.llm.arrays import GOLDEN_GAMMA

WORD_START = "▁"

# Piece types, model types and field numbers from the SentencePiece protobuf schema.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
_UNIGRAM, _BPE = 1, 2
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_KIND = 1, 2, 3
_MODEL_KIND, _UNKNOWN_SURFACE = 3, 44
_CHARACTER_MAP = 2
_ADD_DUMMY_PREFIX = 3
_REMOVE_EXTRA_SPACES = 4

_PAIR_CACHE_BITS = 20


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary and its settings.

    Attributes:
        pieces: The text of each id, with the word-start marker replaced by a space.
        scores: Log probabilities in a unigram model, and merge priorities in a BPE model.
        kinds: ``NORMAL``, ``UNKNOWN``, ``CONTROL`` or ``BYTE`` for each id.
        is_bpe: True for a BPE model, false for a unigram model.
        adds_space: Whether a space (the dummy prefix) is prepended before encoding.
        rewrites_text: Whether the model normalizes characters or whitespace before encoding.
        unknown_surface: The bytes that the unknown id decodes to.
    """

    pieces: list[str]
    scores: np.ndarray
    kinds: np.ndarray
    is_bpe: bool
    adds_space: bool
    rewrites_text: bool
    unknown_surface: bytes

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialized SentencePiece model.

        Raises:
            ValueError: For a word or character model, or one with user-defined or unused pieces,
                pieces that span words, or pieces with out-of-vocabulary characters.
        """
        fields = list(_iter_protobuf_fields(content))
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == _PIECE
        ]
        trainer = dict(_iter_protobuf_fields(dict(fields).get(_TRAINER, b"")))
        normalizer = dict(_iter_protobuf_fields(dict(fields).get(_NORMALIZER, b"")))
        model = cls(
            pieces=[
                entry[_PIECE_TEXT].decode().replace(WORD_START, " ")
                for entry in entries
            ],
            scores=np.array([entry.get(_PIECE_SCORE, 0.0) for entry in entries]),
            kinds=np.array([entry.get(_PIECE_KIND, NORMAL) for entry in entries]),
            is_bpe=trainer.get(_MODEL_KIND) == _BPE,
            adds_space=bool(normalizer.get(_ADD_DUMMY_PREFIX, True)),
            rewrites_text=bool(
                normalizer.get(_CHARACTER_MAP)
                or normalizer.get(_REMOVE_EXTRA_SPACES, True)
            ),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        )
        vocab = model.normal_ids()
        if (
            trainer.get(_MODEL_KIND, _UNIGRAM) not in (_UNIGRAM, _BPE)
            or UNKNOWN not in model.kinds
            or np.isin(model.kinds, [USER_DEFINED, UNUSED]).any()
            or any(" " in piece.lstrip(" ") for piece in vocab)
            or not set("".join(vocab)) <= vocab.keys()
        ):
            raise ValueError(
                "only unigram and BPE models of plain pieces within words are read"
            )
        return model

    @property
    def unknown_id(self) -> int:
        """The id for out-of-vocabulary characters."""
        return int(np.argmax(self.kinds == UNKNOWN))

    def normal_ids(self) -> dict[str, int]:
        """Map each piece that can match input text to its id."""
        return {
            self.pieces[i]: i for i in np.flatnonzero(self.kinds == NORMAL).tolist()
        }

    def byte_ids(self) -> dict[int, int]:
        """Map byte values to the ids of pieces like ``<0x0A>``; empty without byte fallback."""
        ids = np.flatnonzero(self.kinds == BYTE).tolist()
        return {int(self.pieces[i][1:-1], 16): i for i in ids}

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each id."""
        entries = zip(self.pieces, self.kinds, strict=True)
        surfaces = [
            piece.encode() if kind == NORMAL else b"" for piece, kind in entries
        ]
        surfaces[self.unknown_id] = self.unknown_surface
        for byte, piece_id in self.byte_ids().items():
            surfaces[piece_id] = bytes([byte])
        return surfaces


def build_merge_tables(model: PieceModel) -> dict[str, np.ndarray]:
    """Build the :class:`BpePairChecker` arguments: per-piece merge steps and all valid merges."""
    ids, n_ids = model.normal_ids(), len(model.pieces)
    priorities = dict(zip(ids, model.scores[list(ids.values())].tolist(), strict=True))
    first_steps = np.zeros(n_ids, np.intp)
    is_built = np.ones(n_ids, bool)
    steps = [(model.unknown_id, model.unknown_id, -np.inf)]
    for piece, piece_id in ids.items():
        first_steps[piece_id] = len(steps)
        for leftmost, rightmost, priority in _iter_merge_steps(piece, priorities):
            steps.append((ids[leftmost], ids[rightmost], priority))
        is_built[piece_id] = steps[-1][0] == piece_id
    merges = sorted(
        (ids[piece[:split]] * n_ids + ids[piece[split:]], priority)
        for piece, priority in priorities.items()
        for split in range(1, len(piece))
        if piece[:split] in ids and piece[split:] in ids
    )
    names = (
        "leftmost",
        "rightmost",
        "step_priorities",
        "merge_pairs",
        "merge_priorities",
    )
    columns = [
        *zip(*steps, strict=True),
        *zip(*merges, (n_ids**2, -np.inf), strict=True),
    ]
    tables = {
        name: np.array(column) for name, column in zip(names, columns, strict=True)
    }
    return {"first_steps": first_steps, "is_built": is_built, **tables}


@dataclass
class BpePairChecker:
    """Checks whether BPE encodes the concatenation of two pieces as those same two pieces.

    A sequence of pieces is the BPE encoding of its text if and only if that holds for every
    adjacent pair, because any merge across a boundary would also occur in that pair alone.

    Attributes:
        first_steps: The offset of each piece's first merge step.
        is_built: Whether those steps produce the piece itself.
        leftmost: The piece's leftmost symbol before each step.
        rightmost: The piece's rightmost symbol before each step.
        step_priorities: The priority of each step's merge; negative infinity after the last.
        merge_pairs: All mergeable symbol pairs, each packed into one integer, sorted.
        merge_priorities: The priority of each entry in ``merge_pairs``.
    """

    first_steps: np.ndarray
    is_built: np.ndarray
    leftmost: np.ndarray
    rightmost: np.ndarray
    step_priorities: np.ndarray
    merge_pairs: np.ndarray
    merge_priorities: np.ndarray

    def __post_init__(self) -> None:
        self._remembered = np.full(1 << _PAIR_CACHE_BITS, -2)

    def fit(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return whether each pair of ids may be adjacent, caching the results."""
        pairs = left_ids * len(self.is_built) + right_ids
        slots = (pairs.view(np.uint64) * GOLDEN_GAMMA >> 64 - _PAIR_CACHE_BITS).view(
            np.int64
        )
        entries = self._remembered.take(slots)
        misses = np.flatnonzero(entries >> 1 != pairs)
        if len(misses):
            distinct, inverse = np.unique(pairs[misses], return_inverse=True)
            entries[misses] = (distinct << 1 | self._replay(distinct))[inverse]
            self._remembered[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _replay(self, pairs: np.ndarray) -> np.ndarray:
        """Replay both pieces' merges by priority; reject a pair if a cross-boundary merge wins."""
        n_ids = len(self.is_built)
        lefts, rights = np.divmod(pairs, n_ids)
        is_valid = self.is_built[rights]
        pair = np.arange(len(pairs))
        left = self.first_steps[lefts]
        right = self.first_steps[rights]
        while len(pair):
            boundary_pair = self.rightmost[left] * n_ids + self.leftmost[right]
            merge_idx = np.searchsorted(self.merge_pairs, boundary_pair)
            can_merge = self.merge_pairs[merge_idx] == boundary_pair
            cross_prio = np.where(can_merge, self.merge_priorities[merge_idx], -np.inf)
            left_prio = self.step_priorities[left]
            right_prio = self.step_priorities[right]
            # Priority ties go to the leftmost merge.
            crosses = (cross_prio > left_prio) & (cross_prio >= right_prio)
            is_valid[pair[crosses]] = False
            left = left + (left_prio >= right_prio)
            right = right + (left_prio < right_prio)
            is_active = ~crosses & (np.maximum(left_prio, right_prio) > -np.inf)
            pair = pair[is_active]
            left = left[is_active]
            right = right[is_active]
        return is_valid


def _iter_merge_steps(
    piece: str, priorities: dict[str, float]
) -> Iterator[tuple[str, str, float]]:
    symbols = list(piece)
    while True:
        pair_priorities = [priorities.get(a + b, -np.inf) for a, b in pairwise(symbols)]
        max_priority = max(pair_priorities, default=-np.inf)
        yield symbols[0], symbols[-1], max_priority
        if max_priority == -np.inf:
            return
        pos = pair_priorities.index(max_priority)
        symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, pos = _read_varint(message, pos)
        elif wire_type == 2:
            length, pos = _read_varint(message, pos)
            value = message[pos : pos + length]
            pos = pos + length
        elif wire_type == 5:
            (value,), pos = struct.unpack_from("<f", message, pos), pos + 4
        else:
            raise ValueError("this is not a SentencePiece model")
        yield number, value


def _read_varint(message: bytes, start: int) -> tuple[int, int]:
    value, pos = 0, start
    while True:
        value |= (message[pos] & 0x7F) << 7 * (pos - start)
        pos += 1
        if message[pos - 1] < 0x80:
            return value, pos
