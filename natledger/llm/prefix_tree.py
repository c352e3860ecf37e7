"""Jaccard similarity join between two blocks of ordered sets, using a prefix tree.

Sets with a common prefix share a path in the tree, so their overlap with a probe set is computed
only once. All probes traverse the tree together, and a subtree is pruned for a probe as soon as the
remaining tokens of the probe, or of the sets in the subtree, can no longer reach the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction
from itertools import pairwise

import numpy as np

PROBE_TABLE_CELLS = 2**22


@dataclass(frozen=True)
class OrderedSet:
    """Weighted tokens in ascending order. ``size`` also counts items unique to this set."""

    size: int
    tokens: np.ndarray
    weights: np.ndarray


@dataclass
class _Node:
    """A tree node. ``edge`` holds the tokens from its parent; ``ending`` lists sets that end here.

    ``least_size`` and ``spare`` are pruning bounds over all sets in the subtree. ``spare`` is the
    maximum slack: the overlap a set's remaining tokens could add, minus the overlap its own size
    requires.
    """

    edge: np.ndarray
    least_size: int
    spare: int
    last_set: int
    ending: list[int] = field(default_factory=list)
    children: list[_Node] = field(default_factory=list)


def find_similar_sets(
    indexed_sets: Sequence[OrderedSet],
    probes: Sequence[OrderedSet] | None,
    threshold: Fraction,
    min_common_token: int = 0,
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(set index, probe indices)`` for pairs with similarity of at least ``threshold``.

    If ``probes`` is None, ``indexed_sets`` is self-joined and each pair is reported once. Pairs
    that share a token below ``min_common_token`` are skipped; the call for that token handles them.
    """
    is_self_join, probes = probes is None, indexed_sets if probes is None else probes
    if not indexed_sets or not probes:
        return
    # overlap / (a + b - overlap) >= threshold iff overlap_coef * overlap >= size_coef * (a + b).
    overlap_coef = threshold.numerator + threshold.denominator
    size_coef = threshold.numerator
    vocabulary = np.unique(np.concatenate([s.tokens for s in (*indexed_sets, *probes)]))
    root = _build_tree(indexed_sets, vocabulary, overlap_coef, size_coef)
    min_token_index = np.searchsorted(vocabulary, min_common_token)
    batch_size = max(PROBE_TABLE_CELLS // max(len(vocabulary), 1), 1)
    for start in range(0, len(probes), batch_size):
        weights, suffix_sums, sizes = _build_probe_tables(
            probes[start : start + batch_size], vocabulary
        )
        stack = [(root, np.arange(len(sizes)), np.zeros(len(sizes), np.int64))]
        while stack:
            node, candidates, overlap = stack.pop()
            excluded_tokens = node.edge[: np.searchsorted(node.edge, min_token_index)]
            mask = ~weights[excluded_tokens[:, None], candidates].any(axis=0)
            if is_self_join:
                mask &= candidates + start < node.last_set
            candidates, overlap = candidates[mask], overlap[mask]
            overlap += weights[node.edge[:, None], candidates].sum(axis=0)
            margin = overlap_coef * overlap - size_coef * sizes[candidates]
            for index in node.ending:
                matches = (
                    candidates[margin >= size_coef * indexed_sets[index].size] + start
                )
                matches = matches[matches < index] if is_self_join else matches
                if len(matches):
                    yield index, matches
            if node.children:
                remaining = suffix_sums[
                    node.edge[-1] + 1 if len(node.edge) else 0, candidates
                ]
                mask = (
                    margin
                    + np.minimum(
                        overlap_coef * remaining - size_coef * node.least_size,
                        node.spare,
                    )
                    >= 0
                )
                if mask.any():
                    candidates, overlap = candidates[mask], overlap[mask]
                    stack += [(child, candidates, overlap) for child in node.children]


def _build_tree(
    sets: Sequence[OrderedSet],
    vocabulary: np.ndarray,
    overlap_coef: int,
    size_coef: int,
) -> _Node:
    """Build a compressed prefix tree, collapsing each single-child chain into one edge."""
    paths = [np.searchsorted(vocabulary, s.tokens) for s in sets]
    order = sorted(
        range(len(sets)), key=lambda index: paths[index].astype(">u4").tobytes()
    )
    lcp = np.array(
        [_common_prefix_length(paths[a], paths[b]) for a, b in pairwise(order)],
        np.int64,
    )
    sizes = [sets[index].size for index in order]
    slacks = [
        overlap_coef * int(sets[index].weights.sum()) - size_coef * sets[index].size
        for index in order
    ]

    roots: list[_Node] = []
    stack = [(roots, 0, len(sets), 0)]
    while stack:
        siblings, low, high, parent_depth = stack.pop()
        first, range_lcp = order[low], lcp[low : high - 1]
        depth = int(range_lcp.min(initial=len(paths[first])))
        slack = max(slacks[low:high]) - overlap_coef * int(
            sets[first].weights[:depth].sum()
        )
        node = _Node(
            paths[first][parent_depth:depth],
            min(sizes[low:high]),
            slack,
            max(order[low:high]),
        )
        siblings.append(node)
        for start, end in pairwise(
            [low, *(np.flatnonzero(range_lcp == depth) + low + 1), high]
        ):
            if len(paths[order[start]]) == depth:
                node.ending.append(order[start])
            else:
                stack.append((node.children, start, end, depth))
    return roots[0]


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    min_length = min(len(a), len(b))
    return int(np.flatnonzero(a[:min_length] != b[:min_length]).min(initial=min_length))


def _build_probe_tables(
    probes: Sequence[OrderedSet], vocabulary: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the token-by-probe weight matrix, its suffix sums over tokens, and the probe sizes."""
    weights = np.zeros((len(vocabulary) + 1, len(probes)), np.int32)
    for column, probe in enumerate(probes):
        weights[np.searchsorted(vocabulary, probe.tokens), column] = probe.weights
    suffix_sums = np.cumsum(weights[::-1], axis=0, dtype=np.int64)[::-1]
    return weights, suffix_sums, np.array([probe.size for probe in probes], np.int64)
