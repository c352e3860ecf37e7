"""Tests for prefix tries built from synthetic chat turns."""

import hashlib
import random
from collections import Counter, defaultdict

import pytest

from natledger.llm import conversation_trie, digests
from natledger.llm.conversation_trie import build_prefix_trie
from natledger.llm.queries import build_trie_report
from natledger.llm.ternary_tree import build_balanced_tree
from tests.llm.corpus import with_colliding_columns

TURN_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(chats: dict[int, list]) -> Counter:
    ids_by_prefix = defaultdict(list)
    child_counts = Counter()
    leaf_counts = Counter()
    saved_chars = Counter()
    for conv_id, turns in sorted(chats.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    rows = Counter()
    for node in sorted(ids_by_prefix, key=len, reverse=True):
        conv_ids, parent = ids_by_prefix[node], node[:-1] if node else None
        leaf_counts[node] += not child_counts[node]
        saved_chars[node] += (len(conv_ids) - 1) * len(node[-1][1]) if node else 0
        child_counts[parent] += 1
        leaf_counts[parent] += leaf_counts[node]
        saved_chars[parent] += saved_chars[node]
        terminal_ids = ",".join(
            str(member_id)
            for member_id in conv_ids
            if len(chats[member_id]) == len(node)
        )
        stats = len(conv_ids), child_counts[node], leaf_counts[node], saved_chars[node]
        digest = hashlib.sha256(terminal_ids.encode()).hexdigest()
        rows[
            conv_ids[0],
            len(node),
            ids_by_prefix[parent][0] if node else None,
            *stats,
            digest,
        ] += 1
    return rows


def collect_trie_report(spark, rows, conv_ids=()) -> Counter:
    turns_df = with_colliding_columns(spark.createDataFrame(rows, TURN_SCHEMA))
    conv_ids_df = spark.createDataFrame(
        [(conv_id,) for conv_id in conv_ids], "conv_id long"
    )
    return Counter(
        map(
            tuple, build_trie_report(build_prefix_trie(turns_df, conv_ids_df)).collect()
        )
    )


@pytest.mark.parametrize("shard", [1, 7, 4_096])
def test_merged_trie_matches_brute_force_for_any_shard_size(spark, monkeypatch, shard):
    monkeypatch.setattr(conversation_trie, "SHARD_CONVERSATIONS", shard)
    monkeypatch.setattr(digests, "BLOCK_BITS", 3)
    rng = random.Random(shard)
    messages = [("user", "hi"), ("use", "rhi"), ("bot", "größer 🙂")]
    chats = {
        conv_id: rng.choices(messages, k=rng.randrange(6))
        for conv_id in range(-50, 150)
    }
    chats |= dict.fromkeys(range(1_000, 1_100), messages)
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    rng.shuffle(rows)
    assert collect_trie_report(spark, rows, chats) == brute_force(chats)


def test_shard_size_stays_bounded_for_long_conversations(spark, monkeypatch):
    shard_sizes = []
    range_shards = conversation_trie._range_shards

    def range_shards_spy(*args):
        shards_df = range_shards(*args)
        turn_counts_df = shards_df.filter("NOT is_next").selectExpr(
            "shard", "size(sizes) AS turns"
        )
        shard_sizes.extend(
            n_turns
            for _, n_turns in turn_counts_df.groupBy("shard").sum("turns").collect()
        )
        return shards_df

    monkeypatch.setattr(conversation_trie, "SHARD_CONVERSATIONS", 20)
    monkeypatch.setattr(conversation_trie, "_range_shards", range_shards_spy)
    rng = random.Random(4)
    shared_prefix = [("user", "hi")] * 60
    chats = {
        conv_id: shared_prefix[: rng.randrange(60)]
        + [("bot", str(conv_id))] * rng.choice([0, 40, 40])
        for conv_id in range(60)
    }
    rows = [
        (conv_id, turn, *message)
        for conv_id, chat in chats.items()
        for turn, message in enumerate(chat)
    ]
    assert collect_trie_report(spark, rows, chats) == brute_force(chats)
    assert (
        max(shard_sizes)
        <= 20 * conversation_trie.TURNS_PER_PLACE + 100
        < sum(shard_sizes) / 4
    )


def test_handles_edge_case_rows(spark):
    long_text = "x" * 300_000
    long_chat = [("user", str(n)) for n in range(1_500)]
    rows = [
        (1, 0, "b", long_text),
        (1, None, None, None),
        (1, 0, "a", "tie"),
        (None, 0, "a", "lost"),
    ]
    rows += [
        (2, 4, "", ""),
        (2, 9, "a", "tie"),
        (2, 9, "a", "tie"),
        (3, 0, "b", long_text + "y"),
    ]
    rows += [
        (conv_id, turn, *message)
        for conv_id in (4, 5)
        for turn, message in enumerate(long_chat)
    ]
    prefix = [("", ""), ("a", "tie")]
    chats = {
        1: [*prefix, ("b", long_text)],
        2: [*prefix, prefix[1]],
        3: [("b", long_text + "y")],
    }
    assert collect_trie_report(spark, rows, [None]) == brute_force(
        chats | {4: long_chat, 5: long_chat}
    )


def test_empty_input_builds_empty_trie(spark):
    trie = build_prefix_trie(spark.createDataFrame([], TURN_SCHEMA))
    assert trie.nodes.isEmpty() and trie.ends.isEmpty()


def test_median_insertion_balances_sorted_input():
    def height(node) -> int:
        return 1 + max(height(node.lower), height(node.higher)) if node else 0

    root = build_balanced_tree([[n] for n in range(1_023)])
    assert height(root.equal) == 10
    assert [child.symbol for child in root.children()] == list(range(1_023))
