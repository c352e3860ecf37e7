import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from natledger.llm import ngram_join
from natledger.llm.ngram_join import drop_near_duplicates, find_near_duplicate_groups
from natledger.llm.prefix_tree import OrderedSet, find_similar_sets
from tests.compare import to_row_multiset
from tests.llm.corpus import (
    BLANK_TEXTS,
    collect_and_check,
    make_documents_df,
    apply_random_edits,
    prose,
    words,
)

LONG_TEXT = " ".join(f"t{number}" for number in range(200_000))
EDGE_CASE_ROWS = [
    (None, "one two three"),
    (1, "ONE\ttwo  three\n"),
    (2, "one two"),
    *[(3, "twice over")] * 2,
    (3, "É"),
    (4, "é"),
    (5, LONG_TEXT + " more"),
    (6, LONG_TEXT),
    (None, "nameless"),
    *enumerate(BLANK_TEXTS * 2, 7),
]


def brute_force(texts: list[str], width: int, percent: int) -> list[tuple]:
    ngram_sets = [
        {
            tuple(tokens[pos : pos + width])
            for pos in range(max(len(tokens) - width + 1, 1))
            if tokens
        }
        for tokens in map(words, texts)
    ]
    group_ids, link_counts = list(range(len(ngram_sets))), [0] * len(ngram_sets)
    for (i, a), (j, b) in combinations(enumerate(ngram_sets), 2):
        if a and 100 * len(a & b) >= percent * len(a | b):
            min_id, max_id = sorted((group_ids[i], group_ids[j]))
            group_ids = [
                min_id if group_id == max_id else group_id for group_id in group_ids
            ]
            link_counts[i], link_counts[j] = link_counts[i] + 1, link_counts[j] + 1
    return list(
        zip(range(len(ngram_sets)), map(len, ngram_sets), group_ids, link_counts)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 9), min_size=1), st.integers(0, 2)),
        max_size=12,
    ),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
    st.integers(0, 3),
)
def test_prefix_tree_finds_each_similar_pair_once(samples, threshold, first_common):
    def total_weight(tokens):
        return sum(token % 3 + 1 for token in tokens)

    paths = [np.array(sorted(tokens)) for tokens, _ in samples]
    sets = [
        OrderedSet(total_weight(p) + n_unique, p, p % 3 + 1)
        for p, (_, n_unique) in zip(paths, samples)
    ]
    expected = []
    for i, j in combinations(range(len(sets)), 2):
        common = samples[i][0] & samples[j][0]
        if total_weight(common) >= threshold * (
            sets[i].size + sets[j].size - total_weight(common)
        ):
            expected += [(i, j)] * (min(common) >= first_common)
    actual = find_similar_sets(sets, None, threshold, first_common)
    assert sorted((i, j) for j, matches in actual for i in matches) == expected


@pytest.mark.parametrize("width, percent, is_split", [(4, 85, False), (2, 60, True)])
def test_groups_match_brute_force(spark, monkeypatch, width, percent, is_split):
    if is_split:
        monkeypatch.setattr("natledger.llm.ngram_join.BLOCK_SETS", 16)
        monkeypatch.setattr("natledger.llm.prefix_tree.PROBE_TABLE_CELLS", 500)
        monkeypatch.setattr("natledger.llm.shingles.SAMPLE_ONE_IN", 8)
    rng = random.Random(percent)
    texts = [prose(seed, rng.choice([1, 3, 4, 12, 50, 200])) for seed in range(80)]
    texts += [f"{prose('passage', 60)} {prose(seed, seed)}" for seed in range(30)]
    for _ in range(150):
        texts.append(apply_random_edits(rng, rng.choice(texts), rng.randrange(4)))
    texts += [
        apply_random_edits(rng, prose("crowd", 70), rng.randrange(9))
        for _ in range(150)
    ]
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), width, percent / 100
    )
    assert sorted(to_row_multiset(groups_df).elements()) == brute_force(
        texts, width, percent
    )


def test_skipping_already_connected_sets_preserves_groups(spark, monkeypatch):
    join_counts = []
    original_join = ngram_join._join_in_blocks

    def join_spy(members, others, *args):
        join_counts.append(
            members.selectExpr(f"sum(size({others}))", "sum(blocks)").first()
        )
        return original_join(members, others, *args)

    monkeypatch.setattr(ngram_join, "_join_in_blocks", join_spy)
    monkeypatch.setattr(ngram_join, "BLOCK_SETS", 8)
    base_text = prose("crowd", 100)
    passage = prose("passage", 100)
    texts = [f"{base_text} own{number}" for number in range(400)]
    # The shared passage makes these all join candidates, but each matches only the unmodified passage.
    texts += [
        passage,
        *(passage + "".join(f" t{n}x{pos}" for pos in range(20)) for n in range(60)),
    ]
    random.Random(0).shuffle(texts)
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, enumerate(texts)), count_links=False
    )
    expected = [row[:3] for row in brute_force(texts, 5, 80)]
    assert (
        sorted(to_row_multiset(groups_df).elements()) == expected
        and len({row[2] for row in expected}) == 2
    )
    (neighbour_pairs, all_pairs), (cross_group_pairs, _) = join_counts
    assert cross_group_pairs and neighbour_pairs + cross_group_pairs < all_pairs / 5


def test_groups_edge_case_rows(spark):
    assert to_row_multiset(
        find_near_duplicate_groups(make_documents_df(spark, EDGE_CASE_ROWS))
    ) == {
        (None, 1, 1, 1): 1,
        (1, 1, 1, 1): 1,
        (2, 1, 2, 0): 1,
        (3, 1, 3, 1): 2,
        (3, 1, 3, 0): 1,
        (4, 1, 4, 0): 1,
        (5, 199_997, 5, 1): 1,
        (6, 199_996, 5, 1): 1,
        (None, 1, None, 0): 1,
        **{(doc_id, 0, doc_id, 0): 1 for doc_id in range(7, 13)},
    }


def test_deduplication_keeps_one_row_per_group(spark):
    deduplicated = collect_and_check(
        drop_near_duplicates(make_documents_df(spark, EDGE_CASE_ROWS)).sort("doc_id")
    )
    assert [row["doc_id"] for row in deduplicated] == [
        None,
        1,
        2,
        3,
        3,
        4,
        5,
        *range(7, 13),
    ]


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).collect() == []
