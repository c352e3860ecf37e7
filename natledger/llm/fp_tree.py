"""Top-k document retrieval for batches of items, by branch and bound over a frequent-pattern tree.

Each document is a path of its terms in descending frequency order, so documents with the same
frequent terms share a subtree. Scores increase with term counts and decrease with the document's
length norm, so a subtree's maximum counts and minimum norm give an upper bound on its scores. Its
minimum id determines whether it could win a tie, so large groups of duplicates are pruned as well.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

from natledger.llm.words import counts_to_offsets, concat_ranges

_MAX_ID = 2**63 - 1
# Sentinel common-prefix length for identical paths, so that no branch point separates them.
_IDENTICAL_PATH_DEPTH = 2**62


class ItemBatch(NamedTuple):
    """A batch of items identified by ``numbers``, each with ``sizes`` consecutive weighted terms."""

    numbers: np.ndarray
    sizes: np.ndarray
    terms: np.ndarray
    weights: np.ndarray

    def scores(self, counts: np.ndarray, norm: int) -> np.ndarray:
        """Score each item against a document, given its dense vector of term ``counts``."""
        term_freqs = counts[self.terms]
        term_scores = self.weights * (
            1_000_000_000 * term_freqs // (1_000 * term_freqs + norm)
        )
        return np.add.reduceat(term_scores, self.sizes.cumsum() - self.sizes)

    def only(self, item_mask: np.ndarray) -> ItemBatch:
        term_mask = item_mask.repeat(self.sizes)
        numbers = self.numbers[item_mask]
        sizes = self.sizes[item_mask]
        return ItemBatch(numbers, sizes, self.terms[term_mask], self.weights[term_mask])


class TopKResults:
    """Track each item's current top ``k`` documents and the score threshold for entering them."""

    def __init__(self, n_items: int, k: int) -> None:
        self._k = k
        self._heaps: list[list[tuple]] = [[] for _ in range(n_items)]
        self._needed = np.ones(n_items, np.int64)
        self._last_ids = np.full(n_items, _MAX_ID)

    def may_join(
        self, items: np.ndarray, scores: np.ndarray, min_doc_id: int
    ) -> np.ndarray:
        """Return whether each score could enter its item's top k, given ids >= ``min_doc_id``."""
        return scores >= self._needed[items] + (min_doc_id > self._last_ids[items])

    def offer(self, item: int, score: int, doc_id: int | None) -> None:
        heap = self._heaps[item]
        entry = (score, doc_id is not None, -(doc_id or 0))
        (heapq.heappush if len(heap) < self._k else heapq.heappushpop)(heap, entry)
        if len(heap) == self._k:
            self._needed[item], has_id, negated_id = heap[0]
            self._last_ids[item] = -negated_id if has_id else _MAX_ID

    def __iter__(self) -> Iterator[tuple[int, int | None, int]]:
        """Yield ``(item, doc_id, score)`` for every top-k entry, in no particular order."""
        for item, heap in enumerate(self._heaps):
            for score, has_id, negated_id in heap:
                yield item, -negated_id if has_id else None, score


class DocumentTree:
    """A path-compressed tree stored as documents sorted by path; each subtree is a contiguous range.

    Each document has ``sizes`` consecutive entries in ``terms`` and ``counts``. Term ids are
    assigned in descending frequency order.
    """

    def __init__(
        self,
        doc_ids: list[int | None],
        norms: np.ndarray,
        sizes: np.ndarray,
        terms: np.ndarray,
        counts: np.ndarray,
    ) -> None:
        offsets = counts_to_offsets(sizes)
        term_order = np.argsort(np.repeat(np.arange(len(sizes)) << 32, sizes) | terms)
        encoded_terms = terms[term_order].astype(">u4").tobytes()
        paths = [
            encoded_terms[start:end] for start, end in pairwise((4 * offsets).tolist())
        ]
        ids = np.array(
            [_MAX_ID if doc_id is None else doc_id for doc_id in doc_ids], np.int64
        )
        order = sorted(np.lexsort((ids, norms)).tolist(), key=paths.__getitem__)
        entries = term_order[concat_ranges(offsets[order], sizes[order])]
        self._doc_ids = [doc_ids[index] for index in order]
        self._norms = norms[order]
        self._terms = terms[entries].astype(np.intp)
        self._counts = counts[entries].astype(np.int64)
        self._offsets = counts_to_offsets(sizes[order]).tolist()
        self._id_order = ids[order]
        self._shared = _common_prefix_lengths(self._terms, sizes[order])

    def search(self, items: ItemBatch, top_k: TopKResults, n_terms: int) -> int:
        """Update ``top_k`` with qualifying documents and return the number of scores computed.

        All items share one depth-first traversal, so each subtree's maximum counts are computed
        once. An item is pruned from a subtree when its upper bound is below its top-k threshold. At
        a leaf, the bound is the exact score.
        """
        max_counts = np.zeros(n_terms, np.int64)
        n_scored = 0
        stack = [(0, len(self._doc_ids), items)]
        while stack:
            start, end, items = stack.pop()
            entries = slice(self._offsets[start], self._offsets[end])
            np.maximum.at(max_counts, self._terms[entries], self._counts[entries])
            upper_bounds = items.scores(max_counts, self._norms[start:end].min())
            max_counts[self._terms[entries]] = 0
            n_scored += len(upper_bounds)
            is_candidate = top_k.may_join(
                items.numbers, upper_bounds, self._id_order[start:end].min()
            )
            if not is_candidate.any():
                continue
            if end - start == 1:
                scores = upper_bounds[is_candidate].tolist()
                for item, score in zip(items.numbers[is_candidate].tolist(), scores):
                    top_k.offer(item, score, self._doc_ids[start])
            else:
                candidates = items.only(is_candidate)
                stack += [
                    (*child, candidates)
                    for child in reversed(self._children(start, end))
                ]
        return n_scored

    def _children(self, start: int, end: int) -> list[tuple[int, int]]:
        """Split a subtree into child ranges where adjacent paths have the shortest common prefix.

        Documents with identical paths are sorted by norm and id, and are split in half instead.
        """
        prefix_lengths = self._shared[start : end - 1]
        if (depth := prefix_lengths.min()) == _IDENTICAL_PATH_DEPTH:
            return list(pairwise([start, (start + end) // 2, end]))
        split_points = np.flatnonzero(prefix_lengths == depth) + start + 1
        return list(pairwise([start, *split_points.tolist(), end]))


def _common_prefix_lengths(terms: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length of each pair of adjacent paths.

    Identical paths get ``_IDENTICAL_PATH_DEPTH``.
    """
    starts = counts_to_offsets(sizes)
    depths = np.zeros(len(sizes) - 1, np.int64)
    pairs = np.arange(len(depths))
    min_sizes = np.minimum(sizes[:-1], sizes[1:])
    while len(pairs := pairs[depths[pairs] < min_sizes[pairs]]):
        pair_depths = depths[pairs]
        pairs = pairs[
            terms[starts[pairs] + pair_depths] == terms[starts[pairs + 1] + pair_depths]
        ]
        depths[pairs] += 1
    return np.where(
        depths == np.maximum(sizes[:-1], sizes[1:]), _IDENTICAL_PATH_DEPTH, depths
    )
