"""Build a trie of conversation prefixes and measure how much text prefix sharing would save.

Distinct conversations are sorted and range-partitioned into equal-sized shards, so common prefixes
cause no skew. Each shard is built as a ternary search tree and aggregated in one traversal. Only
boundary nodes, those on the path of a shard's first or last conversation, can span shards; they
are merged afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, takewhile
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from natledger.llm.frames import join_skewed, workspace
from natledger.llm.ternary_tree import build_balanced_tree, traverse
from natledger.llm.words import get_bytes_and_offsets
from natledger.operators.ordering import assign_sequential_ids
from natledger.session import Materializer, checkpoint

SHARD_CONVERSATIONS = 4_096
# A conversation takes one extra shard position per this many turns, so that long conversations
# don't produce larger trees.
TURNS_PER_PLACE = 16

_DIGEST_BYTES = 16
_SUMS = ("n_convs", "n_ends", "n_children", "n_leaves", "saved_tokens")
_SHARD_NODES = pa.schema(
    {
        **dict.fromkeys(("node_id", "parent_id"), pa.binary()),
        **dict.fromkeys(("depth", "n_tokens", "conv_id", *_SUMS), pa.int64()),
        "is_boundary": pa.bool_(),
    }
)


class PrefixTrie(NamedTuple):
    """A prefix trie represented as two DataFrames.

    ``nodes`` has one row per distinct prefix of turns, including the empty prefix at the root. A
    node's members are the conversations that start with its prefix.

    ================== ============================================================================
    node_id, parent_id Digests of the prefix, and of the prefix without its last turn
    depth, n_tokens    Number of turns, and number of code points in the last turn's text
    conv_id            Smallest member id; ``parent_conv_id`` is the same for the parent node
    n_convs, n_ends    Number of members, and number of members that end at this node
    n_children         Number of direct children
    n_leaves           Number of leaves in the subtree, including the node itself if it is one
    saved_tokens       ``(n_convs - 1) * n_tokens``, summed over the subtree
    ================== ============================================================================

    ``ends`` maps each ``conv_id`` to the ``node_id`` of its terminal node.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame, conversations: DataFrame | None = None
) -> PrefixTrie:
    """Build a trie from ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.

    ``conversations`` may supply additional ``conv_id`` values; those without turns end at the root.
    If there are no conversations, both output DataFrames are empty.

    A null role or text is treated as empty, and rows with a null ``conv_id`` are dropped. Turns are
    ordered by ``turn`` (nulls first), then role, then text digest. Duplicate rows count as separate
    turns. Texts are compared in full, by 128 bits of their SHA-256, and are never shuffled: each
    conversation is shuffled as a single row of 20 bytes per turn.
    """
    paths = checkpoint(_build_paths(turns, conversations))
    with workspace(turns.sparkSession) as stage:
        shards = _range_shards(paths, stage).groupBy("shard")
        shard_nodes = stage(
            shards.applyInArrow(_build_shard_nodes, from_arrow_schema(_SHARD_NODES))
        )
        nodes = checkpoint(_merge_boundary_nodes(shard_nodes, stage))
    return PrefixTrie(
        nodes, paths.select("conv_id", _digest(F.col("path")).alias("node_id"))
    )


def _digest(value: Column) -> Column:
    return F.unhex(F.substring(F.sha2(value, 256), 1, 2 * _DIGEST_BYTES))


def _build_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Return each conversation's ``path`` (concatenated turn digests) and turn ``sizes``."""
    role, text = (F.coalesce(name, F.lit("")) for name in ("role", "text"))
    turn_digest = _digest(F.concat_ws(":", F.octet_length(role), role, text))
    step = F.struct(
        "turn", role, turn_digest.alias("digest"), F.length(text).alias("size")
    )
    rows = turns.select("conv_id", step.alias("step"))
    if conversations is not None:
        rows = rows.unionByName(
            conversations.select("conv_id"), allowMissingColumns=True
        )
    # array_join only accepts strings. The cast is safe because Spark doesn't validate the bytes.
    path = F.array_join(F.col("steps.digest").cast("array<string>"), "").cast("binary")
    return (
        rows.dropna(subset="conv_id")
        .groupBy(F.col("conv_id").cast("long").alias("conv_id"))
        .agg(F.sort_array(F.collect_list("step")).alias("steps"))
        .select("conv_id", path.alias("path"), F.col("steps.size").alias("sizes"))
    )


def _range_shards(paths: DataFrame, stage: Materializer) -> DataFrame:
    """Deduplicate paths and range-partition them by ``shard``.

    A path occupies one or more consecutive positions and belongs to the shard of the last one. Each
    shard also gets a copy of the next shard's first path, flagged with ``is_next``.
    """
    distinct_paths = paths.groupBy("path", "sizes").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("copies")
    )
    extra_positions = f"size(sizes) div {TURNS_PER_PLACE}"
    positions = distinct_paths.orderBy("path").selectExpr(
        "*", f"explode(sequence(0, {extra_positions})) AS nth"
    )
    positions = positions.select(
        F.when(F.col("nth") == 0, F.struct(*distinct_paths.columns)).alias("row")
    )
    numbered = assign_sequential_ids(positions, "place", after=-1, materialize=stage)
    ordered = numbered.where(F.isnotnull("row")).select("row.*", "place")
    home_shard = F.expr(f"(place + {extra_positions}) div {SHARD_CONVERSATIONS}")
    previous_shard = F.expr(f"(place - 1) div {SHARD_CONVERSATIONS}")
    starts_new_shard = (F.col("place") > 0) & (home_shard != previous_shard)
    is_next_flags = F.when(starts_new_shard, F.lit([False, True])).otherwise(
        F.lit([False])
    )
    shard = F.when(F.col("is_next"), previous_shard).otherwise(home_shard)
    return ordered.withColumn("is_next", F.explode(is_next_flags)).withColumn(
        "shard", shard
    )


@dataclass(slots=True)
class _NodeStats:
    """Partial aggregates for a node within one shard."""

    node_id: bytes
    parent_id: bytes | None
    depth: int
    n_tokens: int
    is_boundary: bool
    conv_id: int = 2**63 - 1
    n_convs: int = 0
    n_ends: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0


def _build_shard_nodes(shard: pa.Table) -> pa.Table:
    shard = shard.sort_by("place")
    digests, offsets = get_bytes_and_offsets(shard["path"].combine_chunks())
    # np.unique sorts its dictionary, so the encoded ids preserve the paths' sort order.
    turn_ids = np.unique(digests.view(f"S{_DIGEST_BYTES}"), return_inverse=True)[
        1
    ].tolist()
    sequences = [
        turn_ids[start:end] for start, end in pairwise(offsets // _DIGEST_BYTES)
    ]
    shared_depth = -1
    if shard["is_next"][-1].as_py():
        next_sequence = sequences.pop()
        prefix_matches = takewhile(
            bool, (a == b for a, b in zip(sequences[-1], next_sequence))
        )
        shared_depth = sum(prefix_matches)
    node_stats = list(_iter_node_stats(sequences, shard.to_pydict(), shared_depth))
    columns = {
        name: [getattr(stats, name) for stats in node_stats]
        for name in _SHARD_NODES.names
    }
    return pa.table(columns, _SHARD_NODES)


def _iter_node_stats(
    sequences: list[list[int]], rows: dict, shared_depth: int
) -> Iterator[_NodeStats]:
    """Yield a shard's node stats in post-order, rolling each node's sums up into its parent.

    The last path shares a prefix of length ``shared_depth`` with the next shard. Only the last
    shard containing a node counts it as a child, a leaf or the retained copy of its text, so
    partial aggregates can be summed across shards without double counting.
    """
    stack: list[_NodeStats] = []
    hashers, n_ended = [], 0
    for node, is_entering in traverse(build_balanced_tree(sequences)):
        if is_entering:
            depth = len(stack)
            parent_id = None
            n_tokens = 0
            hasher = hashlib.sha256()
            if stack:
                parent_id = stack[-1].node_id
                hasher = hashers[-1].copy()
                n_tokens = rows["sizes"][node.sequence][depth - 1]
                end = depth * _DIGEST_BYTES
                hasher.update(rows["path"][node.sequence][end - _DIGEST_BYTES : end])
            node_id = hasher.digest()[:_DIGEST_BYTES]
            stats = _NodeStats(
                node_id, parent_id, depth, n_tokens, is_boundary=not n_ended
            )
            if node.ending is not None:
                stats.conv_id = rows["conv_id"][node.ending]
                stats.n_convs = stats.n_ends = rows["copies"][node.ending]
                n_ended += 1
            stack.append(stats)
            hashers.append(hasher)
            continue
        stats, _ = stack.pop(), hashers.pop()
        is_counted = n_ended < len(sequences) or stats.depth > shared_depth
        stats.is_boundary |= not is_counted
        stats.n_leaves += is_counted and not node.equal
        stats.saved_tokens += (stats.n_convs - is_counted) * stats.n_tokens
        if stack:
            parent = stack[-1]
            parent.conv_id = min(parent.conv_id, stats.conv_id)
            parent.n_convs += stats.n_convs
            parent.n_children += is_counted
            parent.n_leaves += stats.n_leaves
            parent.saved_tokens += stats.saved_tokens
        yield stats


def _merge_boundary_nodes(shard_nodes: DataFrame, stage: Materializer) -> DataFrame:
    """Merge partial aggregates into one row per node and add ``parent_conv_id``."""
    merged = (
        shard_nodes.where("is_boundary")
        .groupBy("node_id", "parent_id", "depth", "n_tokens")
        .agg(
            F.min("conv_id").alias("conv_id"),
            *(F.sum(name).alias(name) for name in _SUMS),
        )
    )
    nodes = (
        shard_nodes.where("NOT is_boundary")
        .drop("is_boundary")
        .unionByName(stage(merged))
    )
    # A non-terminal node with one child has the same members as that child, so it needs no lookup.
    branch_nodes = nodes.where(
        "n_children > 1 OR n_children = 1 AND n_ends > 0"
    ).selectExpr(
        "node_id AS parent_id", "conv_id AS parent_conv_id", "n_children AS weight"
    )
    parent_conv_id = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    joined = join_skewed(nodes, branch_nodes, "parent_id", "weight", "left")
    return joined.select(*nodes.columns, parent_conv_id.alias("parent_conv_id"))
