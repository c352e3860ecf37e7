"""Suffix array construction by Lyndon prefix grouping, based on Baier's algorithm (2016).

A group contains suffixes that start with the same Lyndon word and occupies a range of slots in the
suffix array. Phase one refines the groups in descending order; phase two sorts their members in
ascending group order. Each suffix is processed once per phase, with no recursion or reduced text.

The steps are sequential, so the work is vectorized across texts instead: each NumPy step processes
the next group of many short texts at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from natledger.llm.words import find_run_starts


class _RefinementStep(NamedTuple):
    """One finalized group per text. Its members form runs, each a repeated Lyndon word."""

    members: np.ndarray
    groups: np.ndarray
    sizes: np.ndarray
    repeats: np.ndarray
    run_ends: np.ndarray


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return each text's suffixes in ascending order, as positions in ``data``.

    Consecutive ``offsets`` delimit both the input texts and their suffix arrays in the result.
    """
    # Prepend a sentinel smaller than any byte to each text; it also terminates the previous text.
    symbols = np.insert(data.astype(np.int16) + 1, offsets, 0)
    text_ids = np.cumsum(symbols == 0)
    steps = list(
        _refine_groups(
            _SuffixGroups(text_ids * 257 + symbols), offsets + np.arange(len(offsets))
        )
    )
    ranks = (_assign_suffix_ranks(steps, len(symbols)) - text_ids)[symbols > 0]
    suffixes = np.empty(len(data), np.int64)
    suffixes[ranks] = np.arange(len(data))
    return suffixes


class _SuffixGroups:
    """An ordered partition of the suffixes. A group's ID is its first slot.

    Member lists live in an append-only pool, so they may contain stale entries for suffixes that
    have since moved to another group.
    """

    def __init__(self, keys: np.ndarray) -> None:
        n_suffixes = len(keys)
        self.of, self._end, self._ending_at, self._list, self._listed = np.zeros(
            (5, n_suffixes + 1), np.int32
        )
        self._pool = np.empty(2 * n_suffixes, np.int32)
        self._used = 0
        sorted_keys = np.sort(keys << 32 | np.arange(n_suffixes))
        group_starts = find_run_starts(sorted_keys >> 32)
        self._add(group_starts, group_starts, sorted_keys & 0xFFFFFFFF)

    def ending_at(self, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the groups that end just before ``slots``, and their members in text order."""
        groups = self._ending_at[slots].astype(np.intp)
        counts = self._listed[groups]
        candidates = self._pool[_concat_ranges(self._list[groups], counts)].astype(
            np.intp
        )
        return groups, candidates[self.of[candidates] == groups.repeat(counts)]

    def promote(self, suffixes: np.ndarray, repeats: np.ndarray) -> None:
        """Split suffixes into new groups at the top of their old ones, ordered by ``repeats``."""
        keys = self.of[suffixes].astype(np.int64) << 32 | repeats
        order = keys.argsort(kind="stable")
        keys = keys[order]
        group_starts = find_run_starts(keys)
        source_groups = keys >> 32
        old_groups = source_groups[group_starts]
        new_groups = self._end[old_groups] - (
            source_groups.searchsorted(old_groups, "right") - group_starts
        )
        first_splits = find_run_starts(old_groups)
        first_splits = first_splits[new_groups[first_splits] > old_groups[first_splits]]
        (
            self._end[old_groups[first_splits]],
            self._ending_at[new_groups[first_splits]],
        ) = (new_groups[first_splits], old_groups[first_splits])
        self._add(new_groups, group_starts, suffixes[order])

    def _add(
        self, groups: np.ndarray, group_starts: np.ndarray, members: np.ndarray
    ) -> None:
        sizes = _lengths(group_starts, len(members))
        self.of[members] = groups.repeat(sizes)
        self._end[groups], self._ending_at[groups + sizes] = groups + sizes, groups
        self._list[groups], self._listed[groups] = self._used + group_starts, sizes
        self._pool[self._used : self._used + len(members)] = members
        self._used += len(members)


def _refine_groups(
    groups: _SuffixGroups, sentinels: np.ndarray
) -> Iterator[_RefinementStep]:
    """Finalize each text's groups in descending order.

    Unprocessed suffixes form a doubly linked list in text order. All are smaller than the current
    group, so the predecessor of a run of members is their previous smaller suffix. Its Lyndon
    prefix is extended by the run, which ranks it above the rest of its group.
    """
    prev_links = np.arange(-1, sentinels[-1], dtype=np.int32)
    next_links = prev_links + 2
    lower_bounds = sentinels[:-1] + 1
    upper_bounds = sentinels[1:]
    while (is_active := upper_bounds > lower_bounds).any():
        lower_bounds = lower_bounds[is_active]
        group_ends = upper_bounds[is_active]
        upper_bounds, members = groups.ending_at(group_ends)
        predecessors = prev_links[members]
        is_run_start = np.ones(len(members), bool)
        is_run_start[1:] = predecessors[1:] != members[:-1]
        run_starts = is_run_start.nonzero()[0]
        repeats = _lengths(run_starts, len(members))
        prev_smaller = predecessors[run_starts].astype(np.intp)
        run_ends = next_links[members[run_starts + repeats - 1]]
        next_links[prev_smaller], prev_links[run_ends] = run_ends, prev_smaller
        groups.promote(prev_smaller, repeats)
        yield _RefinementStep(
            members, upper_bounds, group_ends - upper_bounds, repeats, run_ends
        )


def _assign_suffix_ranks(steps: list[_RefinementStep], n_suffixes: int) -> np.ndarray:
    """Return the rank of each suffix, processing the groups in ascending order.

    Each member consists of repeats of its group's Lyndon word followed by a suffix from a lower
    group, which is already ranked. Members are sorted by repeat count, then by that suffix's rank.
    """
    ranks = np.zeros(n_suffixes, np.int32)
    for members, groups, sizes, repeats, run_ends in reversed(steps):
        remaining_repeats = repeats.cumsum().repeat(repeats) - np.arange(len(members))
        keys = (groups.repeat(sizes) + remaining_repeats) << 32 | ranks[
            run_ends
        ].repeat(repeats)
        ranks[members[keys.argsort()]] = _concat_ranges(groups, sizes)
    return ranks


def _concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + count)`` using as few NumPy calls as possible."""
    ends = counts.cumsum()
    return (starts + counts - ends).repeat(counts) + np.arange(ends[-1])


def _lengths(starts: np.ndarray, total: int) -> np.ndarray:
    ends = np.empty_like(starts)
    ends[:-1], ends[-1] = starts[1:], total
    return ends - starts
