"""Vectorized word tokenization and n-gram hashing over UTF-8 bytes, using NumPy.

Words are delimited by ASCII whitespace. Null texts are treated as empty strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

MAX_CHUNK_BYTES = 2 * 1024 * 1024
MAX_CHUNK_TEXTS = 4_096

# Longer words are rare, so they are hashed individually rather than vectorized.
_SHORT_WORD_BYTES = 40
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_chunks(
    arrays: Iterable[pa.Array],
    max_bytes: int = MAX_CHUNK_BYTES,
    max_texts: int = MAX_CHUNK_TEXTS,
) -> Iterator[pa.Array]:
    """Yield texts in chunks of at most ``max_bytes``; an oversized text gets its own chunk."""
    for texts in arrays:
        offsets = get_bytes_and_offsets(texts)[1]
        start = 0
        while start < len(texts):
            fit_count = (
                np.searchsorted(offsets, offsets[start] + max_bytes, "right")
                - 1
                - start
            )
            count = int(np.clip(fit_count, 1, max_texts))
            yield texts.slice(start, count)
            start += count


def iter_chunk_ranges(offsets: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Yield the start row and row count of chunks whose ``offsets`` span at most ``max_size``.

    An oversized row gets its own chunk.
    """
    start = 0
    while start < len(offsets) - 1:
        count = max(
            int(np.searchsorted(offsets, offsets[start] + max_size, "right"))
            - 1
            - start,
            1,
        )
        yield start, count
        start += count


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    texts = texts.cast(pa.large_binary())
    texts = texts.fill_null(b"") if texts.null_count else texts
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def count_bytes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a 256-bin histogram of byte values for each text."""
    return np.array(
        [np.bincount(data[a:b], minlength=256) for a, b in pairwise(offsets)]
    )


def lower_ascii(data: np.ndarray) -> np.ndarray:
    return data | ((data - np.uint8(ord("A")) < 26).view(np.uint8) << 5)


def find_word_spans(
    data: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end offsets of every word, and the word count per text."""
    return find_masked_spans(
        (data != ord(" ")) & (data - np.uint8(ord("\t")) > 4), offsets
    )


def find_masked_spans(
    mask: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the start and end offsets of each run of true values, and the run count per text."""
    continues_span = np.zeros(len(mask) + 1, bool)
    continues_span[1:-1] = mask[:-1] & mask[1:]
    continues_span[offsets] = False
    starts = np.flatnonzero(mask & ~continues_span[:-1])
    ends = np.flatnonzero(mask & ~continues_span[1:]) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of the bytes in each span."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(data) + 1, "<u8", padded, strides=1)
    lengths = ends - starts
    first_block = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(lengths.astype(np.uint64) * _HASH_MULTIPLIER ^ first_block)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(hashes[pending] ^ block)
        pending = pending[remaining > 8]
    for span in pending:
        digest = hashlib.blake2b(
            padded[starts[span] : ends[span]], digest_size=8
        ).digest()
        hashes[span] = int.from_bytes(digest)
    return hashes


def hash_windows(
    word_hashes: np.ndarray, counts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and first-word index of every n-gram of ``width`` words within a text."""
    starts = concat_ranges(
        counts_to_offsets(counts)[:-1], np.maximum(counts - width + 1, 0)
    )
    length = max(len(word_hashes) - width + 1, 0)
    hashes = np.zeros(length, np.uint64)
    for offset in range(width):
        hashes *= _HASH_MULTIPLIER
        hashes += word_hashes[offset : offset + length]
    return mix64(hashes[starts]), starts


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects all output bits."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to cumulative offsets, starting at 0."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count into one array."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive equal rows."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def distinct_per_text(
    values: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct values in ascending order, and the distinct count per text."""
    values = values.copy()
    offsets = counts_to_offsets(counts)
    for start, end in pairwise(offsets):
        values[start:end].sort()
    run_starts = find_run_starts(
        values, np.repeat(np.arange(len(counts), dtype=np.int32), counts)
    )
    return values[run_starts], np.diff(np.searchsorted(run_starts, offsets))


def to_list_array(values: np.ndarray, counts: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        pa.array(counts_to_offsets(counts), pa.int32()), values
    )


def to_struct_array(**fields) -> pa.StructArray:
    return pa.RecordBatch.from_pydict(fields).to_struct_array()
