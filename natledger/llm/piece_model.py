"""Parse a SentencePiece model file into the arrays used for encoding."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import numpy as np

SPACE_MARK = "▁"
UNKNOWN_SURFACE = " ⁇ "

# Field numbers and enum values from SentencePiece's published protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP, _ADD_PREFIX, _SQUEEZE_SPACES = 2, 3, 4
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2


@dataclass(frozen=True)
class BpeMerges:
    """The BPE merge sequence that builds each piece from its characters, one state per merge.

    A piece's states start at ``first_state``. Each state holds the piece's ``leftmost`` and
    ``rightmost`` symbols and the score of its next merge (``upcoming``). ``pairs`` holds the sorted
    keys of all mergeable symbol pairs.
    """

    first_state: np.ndarray
    leftmost: np.ndarray
    rightmost: np.ndarray
    upcoming: np.ndarray
    pairs: np.ndarray
    pair_scores: np.ndarray

    def stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether each pair's concatenated text encodes to exactly those two pieces.

        Replays both pieces' merges, highest score first and leftmost on ties, and checks whether
        the two symbols at the boundary would merge instead at any step.
        """
        is_separate = np.ones(len(left), bool)
        pending = np.arange(len(left))
        left = self.first_state[left]
        right = self.first_state[right]
        while len(pending):
            boundary_key = pack_pair_keys(self.rightmost[left], self.leftmost[right])
            pair_index = np.searchsorted(self.pairs, boundary_key)
            boundary_score = np.where(
                self.pairs[pair_index] == boundary_key,
                self.pair_scores[pair_index],
                -np.inf,
            )
            left_score = self.upcoming[left]
            right_score = self.upcoming[right]
            merges_at_boundary = (boundary_score > left_score) & (
                boundary_score >= right_score
            )
            is_separate[pending[merges_at_boundary]] = False
            is_active = ~merges_at_boundary & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left = left + (left_score >= right_score)
            right = right + (left_score < right_score)
            left = left[is_active]
            right = right[is_active]
            pending = pending[is_active]
        return is_separate


@dataclass(frozen=True)
class PieceModel:
    """A parsed SentencePiece model.

    ``surfaces`` holds the decoded bytes of each id, and ``pieces`` maps the texts available for
    encoding to their ids. ``merges`` is None for a unigram model, which picks the segmentation with
    the highest total score.
    """

    surfaces: tuple[bytes, ...]
    pieces: dict[str, int]
    scores: np.ndarray
    byte_ids: np.ndarray
    unknown_id: int
    adds_prefix: bool
    squeezes_spaces: bool
    merges: BpeMerges | None


def pack_pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return (left.astype(np.int64) << 24) | right


def load_piece_model(path: str | Path) -> PieceModel:
    """Read a BPE or unigram model from a local file.

    Raises ValueError if the model's encoding can't be reproduced exactly: it normalises characters,
    lacks byte fallback, or has user-defined pieces or pieces that span words.
    """
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(n, b"")))
        for n in (_TRAINER, _NORMALIZER)
    )
    texts = [entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries]
    kinds = [entry.get(_KIND, _NORMAL) for entry in entries]
    scores = [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries]
    pieces = {
        text: piece_id
        for piece_id, text in enumerate(texts)
        if kinds[piece_id] == _NORMAL
    }
    byte_ids = {
        int(texts[i][1:-1], 16): i for i, kind in enumerate(kinds) if kind == _BYTE
    }
    model_type = trainer.get(_MODEL_TYPE, _UNIGRAM)

    compatibility_checks = {
        "is neither a BPE nor a unigram model": model_type not in (_UNIGRAM, _BPE),
        "rewrites characters": normalizer.get(_CHARACTER_MAP),
        "has no byte fallback": len(byte_ids) != 256,
        "has user-defined pieces": set(kinds) - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
        "has characters that are no pieces": set("".join(pieces)) - pieces.keys(),
        "has pieces that span words": trainer.get(_SPACE_AS_SUFFIX)
        or any(" " in text.lstrip(" ") or "\n" in text[1:] for text in pieces),
    }
    if errors := [
        message for message, failed in compatibility_checks.items() if failed
    ]:
        raise ValueError(f"{path} {' and '.join(errors)}")

    surfaces = [
        b"" if kind == _CONTROL else text.encode() for text, kind in zip(texts, kinds)
    ]
    surfaces[kinds.index(_UNKNOWN)] = UNKNOWN_SURFACE.encode()
    for byte, piece_id in byte_ids.items():
        surfaces[piece_id] = bytes([byte])
    pieces, merges = (
        _replay_merges(pieces, scores) if model_type == _BPE else (pieces, None)
    )
    return PieceModel(
        surfaces=tuple(surfaces),
        pieces=pieces,
        scores=np.array(scores),
        byte_ids=np.array([byte_ids[byte] for byte in range(256)], np.int32),
        unknown_id=kinds.index(_UNKNOWN),
        adds_prefix=bool(normalizer.get(_ADD_PREFIX, True)),
        squeezes_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
        merges=merges,
    )


def _replay_merges(
    pieces: dict[str, int], scores: list[float]
) -> tuple[dict[str, int], BpeMerges]:
    """Return the pieces reachable through BPE merges, and the merge sequence of each."""
    score_by_text = {text: scores[piece_id] for text, piece_id in pieces.items()}
    first_state = np.zeros(len(scores), np.int64)
    states = []
    reachable = {}
    # This sentinel sorts after every real pair, so a binary search never goes out of bounds.
    pairs = [(2**24, 0, -np.inf)]
    for text, piece_id in pieces.items():
        first_state[piece_id], symbols = len(states), list(text)
        while True:
            merge_scores = [
                score_by_text.get(left + right, -np.inf)
                for left, right in pairwise(symbols)
            ]
            best_score = max(merge_scores, default=-np.inf)
            states.append((pieces[symbols[0]], pieces[symbols[-1]], best_score))
            if best_score == -np.inf:
                break
            pos = merge_scores.index(best_score)
            if len(symbols) == 2:
                pairs.append((pieces[symbols[0]], pieces[symbols[1]], best_score))
            symbols[pos : pos + 2] = [symbols[pos] + symbols[pos + 1]]
        if len(symbols) == 1:
            reachable[text] = piece_id
    left, right, pair_scores = map(np.array, zip(*sorted(pairs)))
    state_arrays = map(np.array, zip(*states))
    return reachable, BpeMerges(
        first_state, *state_arrays, pack_pair_keys(left, right), pair_scores
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a Protocol Buffers message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte, offset = message[offset], offset + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else 4 if wire_type == 5 else 8
            yield field_number, message[offset : offset + length]
            offset += length
