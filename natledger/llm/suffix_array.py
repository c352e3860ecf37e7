"""Find all occurrences of many short patterns using a suffix array."""

from __future__ import annotations

import numpy as np

from natledger.llm.words import concat_ranges


def find_occurrences(
    text: np.ndarray, patterns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset of every match in ``text`` and the row index of its pattern.

    Both inputs hold positive character codes. A 0 in the text matches nothing, and patterns are
    zero-padded to the same length. Characters are bit-packed to compare several at a time.
    """
    # Dense-encode the characters that occur, so that more of them fit into one integer.
    is_used = np.zeros(max(text.max(initial=0), patterns.max(initial=0)) + 1, bool)
    is_used[text] = is_used[0] = True
    pattern_ids = np.flatnonzero(is_used[patterns].all(axis=1))
    dense_codes = np.cumsum(is_used) - 1
    text = dense_codes[text]
    patterns = dense_codes[patterns[pattern_ids]]
    bits_per_char = max(int(dense_codes[-1]).bit_length(), 1)
    max_length = patterns.shape[1]
    chars_per_key = min(62 // bits_per_char, max_length)

    padded = np.concatenate([text, np.zeros(2 * max_length + chars_per_key, np.int64)])
    packed = np.zeros(len(padded) - chars_per_key, np.int64)
    for i in range(chars_per_key):
        packed = (packed << bits_per_char) | padded[i : i + len(packed)]
    suffixes = _sort_suffixes(packed, len(text), chars_per_key, max_length)

    low = np.zeros(len(pattern_ids), np.int64)
    high = np.full(len(pattern_ids), len(text))
    for offset in range(0, max_length, chars_per_key):
        active = np.flatnonzero((patterns[:, offset] > 0) & (low < high))
        chunk = patterns[active, offset : offset + chars_per_key]
        start_keys = (
            chunk << (bits_per_char * (chars_per_key - 1 - np.arange(chunk.shape[1])))
        ).sum(axis=1)
        end_keys = start_keys + (
            1 << (bits_per_char * (chars_per_key - np.count_nonzero(chunk, axis=1)))
        )
        keys = packed[suffixes + offset]
        low[active] = _lower_bound(keys, start_keys, low[active], high[active])
        high[active] = _lower_bound(keys, end_keys, low[active], high[active])
    return suffixes[concat_ranges(low, high - low)], np.repeat(pattern_ids, high - low)


def _sort_suffixes(
    packed: np.ndarray, length: int, depth: int, target_depth: int
) -> np.ndarray:
    """Sort the suffixes by their first ``target_depth`` characters using prefix doubling."""
    keys = packed[:length]
    suffixes = np.argsort(keys)
    while depth < target_depth:
        ranks = np.zeros(length + depth, np.int64)
        ranks[suffixes] = np.cumsum(np.diff(keys[suffixes], prepend=0) > 0)
        keys = ranks[:length] * (length + 1) + ranks[depth:]
        # The keys are nearly sorted at this point, which makes the stable sort fast.
        suffixes = suffixes[np.argsort(keys[suffixes], kind="stable")]
        depth *= 2
    return suffixes


def _lower_bound(
    keys: np.ndarray, targets: np.ndarray, low: np.ndarray, high: np.ndarray
) -> np.ndarray:
    """Binary search for each target within its own sorted ``[low, high)`` range of ``keys``."""
    while (is_active := low < high).any():
        mid = (low + high) >> 1
        is_less = is_active & (keys.take(mid, mode="clip") < targets)
        low = np.where(is_less, mid + 1, low)
        high = np.where(is_less, high, mid)
    return low
