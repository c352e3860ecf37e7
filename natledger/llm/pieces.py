"""SentencePiece encoding and decoding using suffix-array matching.

The distinct words in a batch are concatenated and indexed, and every vocabulary piece is looked up
in the index. The matches form the edges of a lattice, which are sorted by position and relaxed for
all words at once. A unigram model selects the highest-scoring path. A BPE model selects the unique
path on which no adjacent pair would have merged differently, which is equivalent to applying its
merge rules (Berglund and van der Merwe, 2023).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from natledger.llm.frames import apply_arrow_udf, with_struct_fields
from natledger.llm.piece_model import SPACE_MARK, PieceModel, pack_pair_keys
from natledger.llm.suffix_array import find_occurrences
from natledger.llm.words import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    iter_chunks,
    find_run_starts,
    get_bytes_and_offsets,
)

BATCH_BYTES = 8 * 1024 * 1024
INDEX_BYTES = 384 * 1024
DECODE_BATCH_ROWS = 512

# Number of slots (a prime) in the cache of whether a pair of pieces stays unmerged.
_PAIR_CACHE_SIZE = 2_097_143


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize the full ``text``, adding ``ids``, ``n_tokens`` and ``round_trips`` columns.

    The ids match the SentencePiece library's output without BOS or EOS tokens; text that resembles
    such a token is encoded as plain text. ``round_trips`` is true if decoding reproduces the input.
    It is false if the text contains U+2581 (the space marker) or the model collapses its spaces.

    Null text is treated as empty and yields no ids. Rows are encoded independently, including
    duplicates, and empty input gives empty output. A very long run without spaces takes one
    iteration per character.
    """

    def encode_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _Encoder(model)
        decoder = _Decoder(model)
        for texts in iter_chunks(arrays, BATCH_BYTES):
            texts = texts.cast(pa.string()).fill_null("")
            ids = encoder.encode(texts)
            n_tokens = ids.value_lengths().cast(pa.int64())
            round_trips = pc.equal(pa.concat_arrays(list(decoder.decode(ids))), texts)
            yield to_struct_array(ids=ids, n_tokens=n_tokens, round_trips=round_trips)

    return_schema = "ids array<int>, n_tokens long, round_trips boolean"
    return with_struct_fields(
        docs, apply_arrow_udf(encode_batches, "text", return_schema)
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode the ``ids`` column into a ``text`` column.

    A null array decodes to an empty string, and control tokens are omitted. Null or
    out-of-vocabulary ids decode as the unknown piece, and invalid UTF-8 bytes as U+FFFD.
    """

    def decode_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = _Decoder(model)
        for ids in arrays:
            yield from decoder.decode(ids)

    return df.withColumn("text", apply_arrow_udf(decode_batches, "ids", "string"))


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        self._surfaces = pa.array(model.surfaces, pa.large_binary())
        self._unknown_id = model.unknown_id
        self._prefix = " " if model.adds_prefix else ""

    def decode(self, id_lists: pa.ListArray) -> Iterator[pa.Array]:
        for start in range(0, len(id_lists), DECODE_BATCH_ROWS):
            batch = id_lists.slice(start, DECODE_BATCH_ROWS)
            ids = batch.flatten().fill_null(-1).to_numpy()
            ids = np.where(
                (ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown_id
            )
            data, offsets = get_bytes_and_offsets(self._surfaces.take(ids))
            offsets = offsets[
                counts_to_offsets(batch.value_lengths().fill_null(0).to_numpy())
            ]
            texts = (
                data[a:b].tobytes().decode(errors="replace")
                for a, b in pairwise(offsets)
            )
            yield pa.array(
                [text.removeprefix(self._prefix) for text in texts], pa.string()
            )


class _Encoder:
    def __init__(self, model: PieceModel) -> None:
        self._model = model
        pieces = sorted(model.pieces)
        self._ids = np.array([model.pieces[piece] for piece in pieces], np.int32)
        self._lengths = np.ones(len(model.surfaces), np.int32)
        self._lengths[self._ids] = [len(piece) for piece in pieces]
        code_points = np.array(pieces).view(np.uint32).reshape(len(pieces), -1)
        is_character = np.arange(code_points.shape[1]) < self._lengths[self._ids, None]
        self._patterns = np.where(is_character, code_points + 1, 0)
        self._remembered = np.full(_PAIR_CACHE_SIZE, -1, np.int64)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode a batch of texts. Pieces never span words, so each word is encoded only once."""
        data, offsets = get_bytes_and_offsets(self._normalised(texts))
        is_space = data == ord(" ")
        is_word_start = np.append(data == ord("\n"), True)
        is_word_start[1:-1] |= is_space[1:] & ~is_space[:-1]
        is_word_start[offsets] = True
        bounds = np.flatnonzero(is_word_start)
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(bounds) - 1, buffers
        ).dictionary_encode()
        encoded = map(
            self._encode_words,
            iter_chunks([words.dictionary], INDEX_BYTES, INDEX_BYTES),
        )
        ids = pa.concat_arrays([pa.array([], pa.list_(pa.int32())), *encoded]).take(
            words.indices
        )
        token_offsets = ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        return to_list_array(ids.values, np.diff(token_offsets))

    def _normalised(self, texts: pa.Array) -> pa.Array:
        if self._model.squeezes_spaces:
            texts = pc.utf8_trim(pc.replace_substring_regex(texts, "  +", " "), " ")
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._model.adds_prefix:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        return texts

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        joined = get_bytes_and_offsets(words)[0].tobytes().decode()
        word_bounds = counts_to_offsets(pc.utf8_length(words).to_numpy())
        code_points = np.frombuffer(joined.encode("utf-32-le"), np.uint32)
        text = np.insert(code_points + 1, word_bounds[1:], 0)
        starts, pattern_indices = find_occurrences(text, self._patterns)
        ends, ids = self._best_path(len(text), starts, self._ids[pattern_indices])

        # Byte fallback: encode out-of-vocabulary characters as bytes, and drop word separators.
        is_unknown = ids == self._model.unknown_id
        unknown = text[ends[is_unknown] - 1]
        counts = np.ones(len(ids), np.int64)
        counts[is_unknown] = np.searchsorted([0, 0x80, 0x800, 0x10000], unknown)
        fallback = (unknown[unknown > 0] - 1).tobytes().decode("utf-32-le").encode()
        ids = np.repeat(ids, counts)
        ids[np.repeat(is_unknown, counts)] = self._model.byte_ids[
            np.frombuffer(fallback, np.uint8)
        ]
        piece_offsets = np.searchsorted(
            ends, word_bounds + np.arange(len(word_bounds)), "right"
        )
        return to_list_array(ids, np.diff(counts_to_offsets(counts)[piece_offsets]))

    def _best_path(
        self, length: int, starts: np.ndarray, ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end positions and ids of the best path, given all edges' starts and ids."""
        # Segments not connected by any edge are independent, so they are processed in lockstep.
        max_ends = np.arange(1, length + 1)
        np.maximum.at(max_ends, starts, starts + self._lengths[ids])
        positions = np.arange(length + 1)
        is_boundary = np.append(0, np.maximum.accumulate(max_ends)) == positions
        depths = positions - np.maximum.accumulate(np.where(is_boundary, positions, 0))
        depths = depths.astype(np.min_scalar_type(depths.max()))[starts]
        order = np.argsort(depths, kind="stable")
        step_offsets = np.append(find_run_starts(depths[order]), len(order))
        last_piece = self._relax(length, starts[order], ids[order], step_offsets)

        is_on_path = np.zeros(length + 1, bool)
        ends = np.flatnonzero(is_boundary)[1:]
        while len(ends):
            is_on_path[ends] = True
            ends = ends - self._lengths[last_piece[ends]]
            ends = ends[~is_boundary[ends]]
        ends = np.flatnonzero(is_on_path)
        return ends, last_piece[ends]

    def _relax(
        self, length: int, starts: np.ndarray, ids: np.ndarray, step_offsets: np.ndarray
    ) -> np.ndarray:
        """Relax the edges and return the last piece of the encoding ending at each position."""
        last_piece = np.full(length + 1, self._model.unknown_id, np.int32)
        best_scores = np.full(length + 1, -np.inf)
        ends = starts + self._lengths[ids]
        for low, high in pairwise(step_offsets):
            start = starts[low:high]
            piece = ids[low:high]
            end = ends[low:high]
            if self._model.merges is None:
                score = self._model.scores[piece] + (best_scores[start] if low else 0)
                accepted = score > best_scores[end]
                best_scores[end[accepted]] = score[accepted]
            else:
                accepted = (
                    self._stay_apart(last_piece[start], piece) if low else slice(None)
                )
            last_piece[end[accepted]] = piece[accepted]
        return last_piece

    def _stay_apart(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check which pairs stay unmerged. Cache entries hold the pair key plus a result bit."""
        keys = pack_pair_keys(left, right)
        entries = self._remembered[keys % _PAIR_CACHE_SIZE]
        is_miss = entries >> 1 != keys
        if is_miss.any():
            misses, inverse = np.unique(keys[is_miss], return_inverse=True)
            new_entries = (misses << 1) | self._model.merges.stay_apart(
                misses >> 24, misses & (2**24 - 1)
            )
            self._remembered[misses % _PAIR_CACHE_SIZE] = new_entries
            entries[is_miss] = new_entries[inverse]
        return (entries & 1).astype(bool)
