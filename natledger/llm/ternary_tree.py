"""A ternary search tree over integer sequences, based on Bentley and Sedgewick (1997).

Each node represents a prefix. Its children, the prefixes one symbol longer, are stored as a binary
search tree. All operations are iterative, so the recursion limit doesn't restrict sequence length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class Node:
    """A prefix ending in ``symbol``. ``sequence`` is the index of one sequence with this prefix."""

    __slots__ = ("symbol", "sequence", "ending", "lower", "equal", "higher")

    def __init__(self, symbol: int | None, sequence_index: int) -> None:
        self.symbol = symbol
        self.sequence = sequence_index
        self.ending: int | None = None
        self.lower = self.equal = self.higher = None

    def children(self) -> Iterator[Node]:
        """Yield the child nodes in ascending symbol order."""
        stack, node = [], self.equal
        while stack or node:
            while node:
                stack.append(node)
                node = node.lower
            node = stack.pop()
            yield node
            node = node.higher

    def extended(self, symbol: int, sequence_index: int) -> Node:
        """Return the child for ``symbol``, inserting it with ``sequence_index`` if missing."""
        node = self.equal = self.equal or Node(symbol, sequence_index)
        while symbol != node.symbol:
            if symbol < node.symbol:
                node.lower = node.lower or Node(symbol, sequence_index)
                node = node.lower
            else:
                node.higher = node.higher or Node(symbol, sequence_index)
                node = node.higher
        return node


def build_balanced_tree(sequences: Sequence[Sequence[int]]) -> Node:
    """Build a balanced tree from sorted, distinct sequences and return its root.

    A node's ``ending`` is the index of the sequence that ends there, if any. The median is inserted
    first, then the medians of both halves. Each ``lower`` or ``higher`` link therefore at least
    halves the remaining sequences, so a lookup among n sequences takes O(length + log n) steps.
    """
    root = Node(None, 0)
    ranges = [(0, len(sequences))]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            median, node = (start + end) // 2, root
            for symbol in sequences[median]:
                node = node.extended(symbol, median)
            node.ending = median
            ranges += [(start, median), (median + 1, end)]
    return root


def traverse(root: Node) -> Iterator[tuple[Node, bool]]:
    """Traverse depth-first in symbol order, yielding each node on entry (True) and exit (False)."""
    stack = [(root, root.children())]
    yield root, True
    while stack:
        if child := next(stack[-1][1], None):
            stack.append((child, child.children()))
            yield child, True
        else:
            yield stack.pop()[0], False
