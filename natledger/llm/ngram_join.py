"""Cluster near-duplicate documents with an exact Jaccard similarity join on word n-grams.

Identical texts are deduplicated into one set. Sets are grouped by each of their prefix tokens and
joined with a prefix tree, and a pair is counted only under its first common token. The sets of a
skewed token are split into blocks, which are joined pairwise. Tasks return connectivity and link
counts per set, never the pairs themselves.

When link counts aren't needed, each block is first joined only with its two neighbours. That
connects almost all of a near-duplicate group, and only the remaining sets are then joined with
every block.
"""

from __future__ import annotations

from collections import defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natledger.llm.frames import (
    DOC_KEY,
    document_key,
    threshold_as_fraction,
    unused_column_name,
    workspace,
)
from natledger.llm.prefix_tree import OrderedSet, find_similar_sets
from natledger.llm.shingles import build_ordered_token_sets, with_set_sizes
from natledger.operators.graph import connected_components
from natledger.operators.joins import prepare_lookup_table
from natledger.session import Materializer, checkpoint

BLOCK_SETS = 1_024
BLOCK_TOKENS = 1_000_000
BUNDLE_TOKENS = 2_000_000
# In a ring of at most this many blocks, every block is adjacent to every other.
_FEW_BLOCKS = 3


def find_near_duplicate_groups(
    docs: DataFrame, width: int = 5, threshold: float = 0.8, count_links: bool = True
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for every row.

    Text is split into words on ASCII whitespace, with A to Z lowercased. A document's set holds the
    distinct ``width``-word shingles of its whole text, or a single shingle if it has fewer words.
    Shingles are compared by 64-bit hash. Two documents are linked if the Jaccard similarity of
    their sets is at least ``threshold``. ``component_id`` is the smallest id in the connected
    component, and ``n_links`` is the number of other rows that are directly linked.

    Counting links is quadratic in the size of a group of distinct near-duplicates. With
    ``count_links=False``, ``n_links`` is omitted and such a group takes linear time.

    Null or blank text has an empty set and no links. Every row is a document, so duplicate rows are
    linked to each other. A row with a null id is linked as usual but never supplies the component
    id. Only ``doc_id`` and ``text`` are read. Empty input gives an empty result.
    """
    groups = _cluster_distinct_texts(docs, width, threshold, count_links)
    joined = docs.select("doc_id", _text_digest()).join(groups.hint("merge"), "digest")
    has_words = F.col("size") > 0
    n_links = F.when(has_words, F.col("links") + F.col("copies") - 1).otherwise(0)
    return joined.select(
        "doc_id",
        F.col("size").alias("n_shingles"),
        F.when(has_words, F.col("leader.doc_id"))
        .otherwise(F.col("doc_id"))
        .alias("component_id"),
        *([n_links.alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each ``find_near_duplicate_groups`` group.

    A hash of the text breaks ties between equal or null ids, and duplicate rows are reduced to one.
    Null or blank documents match nothing, so all of them are kept apart from duplicate rows.
    """
    groups = _cluster_distinct_texts(docs, width, threshold, count_links=False)
    leaders = (
        groups.filter("size > 0 AND first = leader").select("leader.*").select(DOC_KEY)
    )
    key = document_key("text")
    key_names = [unused_column_name(docs, name) for name in DOC_KEY]
    blank_keys = docs.filter(
        F.col("text").isNull() | ~F.col("text").rlike(r"\S")
    ).select(key)
    retained_keys = leaders.union(blank_keys).toDF(*key_names).hint("merge")
    keyed_docs = docs.withColumns(dict(zip(key_names, key))).dropDuplicates(key_names)
    return keyed_docs.join(retained_keys, key_names, "left_semi").drop(*key_names)


def _text_digest() -> Column:
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256)).alias("digest")


def _cluster_distinct_texts(
    docs: DataFrame, width: int, threshold: float, count_links: bool
) -> DataFrame:
    """Return one row per distinct text, with its ``first`` document and its group's ``leader``.

    The ``leader`` is the group's first document. ``links`` is complete only with ``count_links``.
    """
    if width < 1:
        raise ValueError("a shingle needs at least one word")
    limit = threshold_as_fraction(threshold)
    hashed_docs = docs.select(
        _text_digest(), F.struct(*document_key("text"), "doc_id").alias("first"), "text"
    )
    distinct_texts = hashed_docs.groupBy("digest").agg(
        F.min("first").alias("first"),
        F.count("*").alias("copies"),
        F.first("text").alias("text"),
    )
    with workspace(docs.sparkSession) as stage:
        with_ids = distinct_texts.withColumn("set_id", F.monotonically_increasing_id())
        texts = stage(with_set_sizes(with_ids, width))
        metadata = texts.select("set_id", "digest", "first", "size", "copies")
        sets = build_ordered_token_sets(texts, width, limit)
        sets = stage(sets.join(metadata.select("set_id", "size", "copies"), "set_id"))
        edges = (_find_all_edges if count_links else _find_spanning_edges)(
            sets, limit, stage
        )

        members = connected_components(edges.select("set_id", "connected_id"))
        members = members.select(F.col("node").alias("set_id"), "component")
        link_counts = edges.groupBy("set_id").agg(F.sum("links").alias("links"))
        linked_sets = stage(
            members.join(link_counts, "set_id").join(
                metadata["set_id", "first"], "set_id"
            )
        )
        leaders = stage(
            linked_sets.groupBy("component").agg(F.min("first").alias("leader"))
        )
        linked_sets = linked_sets.join(leaders, "component").select(
            "set_id", "links", "leader"
        )
        groups = metadata.join(linked_sets, "set_id", "left").fillna({"links": 0})
        return checkpoint(groups.withColumn("leader", F.coalesce("leader", "first")))


def _find_all_edges(sets: DataFrame, limit: Fraction, stage: Materializer) -> DataFrame:
    """Return edges from ``set_id`` to ``connected_id``, each with a partial count of ``links``."""
    members = _assign_bundle_members(
        sets, stage(_bundle_prefix_tokens(_explode_prefix_tokens(sets)))
    )
    return stage(_join_in_blocks(members, "sequence(0, blocks - 1)", sets, limit))


def _find_spanning_edges(
    sets: DataFrame, limit: Fraction, stage: Materializer
) -> DataFrame:
    """Like ``_find_all_edges``, but skip some links between sets that are already connected."""
    bundles = stage(_bundle_prefix_tokens(_explode_prefix_tokens(sets)))
    ring_expr = "array(pmod(block - 1, blocks), pmod(block + 1, blocks))"
    neighbours_expr = (
        f"if(blocks <= {_FEW_BLOCKS}, sequence(0, blocks - 1), {ring_expr})"
    )
    edges = stage(
        _join_in_blocks(
            _assign_bundle_members(sets, bundles), neighbours_expr, sets, limit
        )
    )
    large_bundles = bundles.filter(F.col("blocks") > _FEW_BLOCKS)
    if large_bundles.isEmpty():
        return edges

    components = connected_components(edges.select("set_id", "connected_id"))
    components = stage(
        components.selectExpr(
            "node AS set_id", "component AS connected_id", "0L AS links"
        )
    )
    members = _assign_bundle_members(sets, large_bundles).join(
        components, "set_id", "left"
    )
    members = stage(
        members.withColumn("component", F.coalesce("connected_id", "set_id"))
    )
    remaining_blocks_expr = "sequence(-outer_blocks, if(block < 0, blocks - 1, -1))"
    return components.union(
        stage(
            _join_in_blocks(
                _split_off_minor_components(members), remaining_blocks_expr, sets, limit
            )
        )
    )


def _split_off_minor_components(members: DataFrame) -> DataFrame:
    """Reassign sets outside their bundle's largest component to ``outer_blocks`` negative blocks.

    Bundles with no such sets are dropped, since their links could not merge any components.
    """
    bundle_key = ["bundle", "blocks"]
    component_sizes = members.groupBy(*bundle_key, "component").agg(
        F.count("*").alias("sets"), F.sum("load").alias("load")
    )
    largest = F.max(F.struct("sets", "load", "component"))
    minor_fraction = F.greatest(
        *(1 - largest[name] / F.sum(name) for name in ("sets", "load"))
    )
    split_plans = component_sizes.groupBy(bundle_key).agg(
        largest["component"].alias("largest"),
        F.ceil(minor_fraction * F.col("blocks")).alias("outer_blocks"),
    )
    block = F.expr(
        "if(component = largest, block, -1 - pmod(xxhash64(set_id), outer_blocks))"
    )
    members = members.join(
        prepare_lookup_table(split_plans.filter("outer_blocks > 0")), bundle_key
    )
    return members.withColumn("block", block)


def _explode_prefix_tokens(sets: DataFrame) -> DataFrame:
    """Return one row per prefix token (``head``) of each set, with its predecessor (``before``)."""
    return sets.selectExpr("set_id", "size(tokens) AS load", "prefix").selectExpr(
        "set_id",
        "load",
        "inline(transform(prefix, (own, i) -> struct(own AS head, get(prefix, i - 1) AS before)))",
    )


def _assign_bundle_members(sets: DataFrame, bundles: DataFrame) -> DataFrame:
    """Return each bundle's sets, with their prefix tokens (``heads``) and assigned ``block``."""
    members = (
        _explode_prefix_tokens(sets)
        .join(bundles, "head")
        .groupBy("set_id", "load", "bundle", "blocks")
    )
    members = members.agg(F.collect_list("head").alias("heads"))
    return members.withColumn("block", F.expr("pmod(xxhash64(set_id), blocks)"))


def _join_in_blocks(
    members: DataFrame, others: str, sets: DataFrame, limit: Fraction
) -> DataFrame:
    """Join each member's block with the blocks listed by the SQL expression ``others``."""
    member_cols = ["set_id", "bundle", "blocks", "heads", "block"]
    replicated = members.selectExpr(*member_cols, f"explode({others}) AS other")
    replicated = replicated.selectExpr(
        "*", "least(block, other) AS low", "greatest(block, other) AS high"
    )
    block_pairs = replicated.join(sets.drop("prefix"), "set_id").groupBy(
        "bundle", "blocks", "low", "high"
    )
    return block_pairs.applyInArrow(
        lambda block_pair: _join_block_pair(block_pair, limit),
        "set_id long, connected_id long, links long",
    )


def _bundle_prefix_tokens(prefix_tokens: DataFrame) -> DataFrame:
    """Assign a number of ``blocks`` and a ``bundle`` to each ``head`` token that needs a join.

    Near-duplicates share many prefix tokens. Tokens with the same first set go to the same tasks,
    up to a bounded load, so that a set is shuffled once for all of them.
    """
    # If every set has the same preceding token, this one can't be any pair's first common token.
    is_needed = (
        "count(*) > 1 AND (count(before) < count(*) OR min(before) < max(before))"
    )
    token_stats = prefix_tokens.groupBy("head").agg(
        F.expr(is_needed).alias("is_needed"),
        F.ceil(
            F.greatest(F.count("*") / BLOCK_SETS, F.sum("load") / BLOCK_TOKENS)
        ).alias("blocks"),
        F.sum("load").alias("load"),
        F.min("set_id").alias("first_set"),
    )
    window = Window.partitionBy("first_set", "blocks").orderBy("head")
    bundle_index = F.floor(F.sum("load").over(window) / F.col("blocks") / BUNDLE_TOKENS)
    bundle = F.xxhash64("first_set", bundle_index).alias("bundle")
    return token_stats.filter("is_needed").select("head", "blocks", bundle)


def _join_block_pair(table: pa.Table, limit: Fraction) -> pa.Table:
    table = table.sort_by(
        [("block", "ascending"), ("set_id", "ascending")]
    ).combine_chunks()
    low = table["low"][0].as_py()
    high = table["high"][0].as_py()
    ids, copies, blocks = (
        table[name].to_numpy() for name in ("set_id", "copies", "block")
    )
    sets = [
        OrderedSet(size.as_py(), tokens.values.to_numpy(), weights.values.to_numpy())
        for size, tokens, weights in zip(
            table["size"], table["tokens"], table["weights"]
        )
    ]
    inverted_index = defaultdict(list)
    for index, heads in enumerate(table["heads"].to_pylist()):
        for head in heads:
            inverted_index[head].append(index)

    labels = ids.copy()
    link_counts = np.zeros(len(ids), np.int64)
    for head, members in inverted_index.items():
        member_sets, members = [sets[index] for index in members], np.array(members)
        probe_offset = int(np.searchsorted(blocks[members], high))
        join_sides = (
            (member_sets, None)
            if low == high
            else (member_sets[:probe_offset], member_sets[probe_offset:])
        )
        for build_index, probe_indices in find_similar_sets(*join_sides, limit, head):
            index, matches = members[build_index], members[probe_indices + probe_offset]
            link_counts[index] += copies[matches].sum()
            link_counts[matches] += copies[index]
            matched_labels = np.append(labels[matches], labels[index])
            if matched_labels.min() != matched_labels.max():
                labels[np.isin(labels, matched_labels)] = matched_labels.min()
    return pa.table(
        {"set_id": ids, "connected_id": labels, "links": link_counts}
    ).filter(link_counts > 0)
