"""Tests for BM25 ranking on synthetic texts."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from natledger.llm import lexical_search
from natledger.llm.fp_tree import DocumentTree, ItemBatch, TopKResults
from natledger.llm.lexical_search import BM25Params, search
from tests.llm.corpus import (
    BLANK_TEXTS,
    make_documents_df,
    prose,
    with_colliding_columns,
)


def terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force(items, docs, k: int, k1: int = 8, b: int = 75) -> Counter:
    term_freqs = [
        (doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)
    ]
    doc_freq = Counter(term for _, tf in term_freqs for term in tf)
    n_docs = len(term_freqs)
    n_terms = sum(tf.total() for _, tf in term_freqs)
    rows = Counter()

    def score(text: str, tf: Counter) -> int:
        length_norm = 100 - b + b * tf.total() * n_docs // n_terms
        return sum(
            math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in terms(text)
        )

    for item_id, text in set(items):
        hits = [(doc_id, score(text, tf)) for doc_id, tf in term_freqs]
        hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
        rows.update(
            (item_id, rank, *hit) for rank, hit in enumerate(hits[:k], 1) if hit[1]
        )
    return rows


def collect_search_results(spark, items, docs, *args) -> Counter:
    items_df = with_colliding_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )
    return Counter(
        map(tuple, search(items_df, make_documents_df(spark, docs), *args).collect())
    )


def test_ranking_matches_brute_force_for_edge_cases_and_ties(spark):
    texts = [prose(seed, 5 + seed % 90) for seed in range(300)] + [prose(7, 12)] * 150
    texts += [
        *BLANK_TEXTS,
        "?!",
        "KA-Lo_7 É é x y",
        "ka " * 100_000,
        prose(0, 50_000, "cc"),
    ]
    docs = [
        *enumerate(texts, -20),
        (None, texts[7]),
        (None, "only"),
        (3, "twice"),
        (3, "twice"),
    ]
    queries = [
        prose(7, 12),
        "ka KA ka",
        "É",
        "x y",
        "only twice 7",
        "unknown",
        prose(1, 900, "cc"),
    ]
    items = [
        *enumerate([*queries, *BLANK_TEXTS, "--"]),
        (None, "lo"),
        (0, "mi"),
        (0, queries[0]),
    ]
    assert collect_search_results(spark, items, docs) == brute_force(items, docs, 10)


def test_ranking_matches_brute_force_with_small_item_blocks_and_trees(
    spark, monkeypatch
):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", 1_000)
    monkeypatch.setattr(lexical_search, "TREE_ENTRIES", 40)
    rng = random.Random(2)
    texts = [
        " ".join(rng.choices("aaaabbccdefgh", k=rng.randrange(9))) for _ in range(440)
    ]
    items = list(enumerate(texts[:40]))
    docs = list(enumerate(texts[40:]))
    assert collect_search_results(
        spark, items, docs, 3, BM25Params(12, 40)
    ) == brute_force(items, docs, 3, 12, 40)


def test_empty_inputs_return_no_hits_and_invalid_params_raise(spark):
    assert not collect_search_results(spark, [], [(1, "a")])
    assert not collect_search_results(spark, [(1, "a")], [])
    assert not collect_search_results(spark, [(1, "!")], [(1, None)])
    with pytest.raises(ValueError):
        BM25Params(b=100)


def test_score_bounds_prune_most_of_the_tree():
    rng = np.random.default_rng(0)
    n_docs = 2_000
    n_terms = 60
    has_term = rng.random((n_docs, n_terms)) < 0.6 / np.arange(1, n_terms + 1)
    tree = DocumentTree(
        list(range(n_docs)),
        rng.integers(400, 1_200, n_docs),
        has_term.sum(axis=1),
        has_term.nonzero()[1],
        rng.integers(1, 4, has_term.sum()),
    )
    item = ItemBatch(*map(np.array, ([0], [3], [0, 30, 50], [500, 4_000, 4_400])))
    top_k = TopKResults(1, k=5)
    assert tree.search(item, top_k, n_terms) < n_docs / 2
    assert [has_term[doc, [30, 50]].any() for _, doc, _ in top_k] == [True] * 5


def build_document_tree(
    doc_ids: list, norms: np.ndarray, counts: np.ndarray
) -> DocumentTree:
    has_term = counts > 0
    return DocumentTree(
        doc_ids, norms, has_term.sum(axis=1), has_term.nonzero()[1], counts[has_term]
    )


def test_large_duplicate_group_is_pruned_after_lowest_ids():
    doc_ids = np.random.default_rng(1).permutation(20_000).tolist()
    tree = build_document_tree(
        doc_ids, np.full(20_000, 800), np.ones((20_000, 3), np.int64)
    )
    item = ItemBatch(*map(np.array, ([0], [2], [0, 2], [500, 900])))
    top_k = TopKResults(1, k=5)
    assert tree.search(item, top_k, 3) < 60
    assert sorted(doc for _, doc, _ in top_k) == [0, 1, 2, 3, 4]


@pytest.mark.parametrize("seed", range(40))
def test_pruning_preserves_tie_breaking_within_and_across_trees(seed):
    rng, k = np.random.default_rng(seed), 1 + seed % 7
    item = ItemBatch(*map(np.array, ([0], [3], [0, 1, 2], [0, 700, 700])))
    top_k = TopKResults(1, k)
    hits = []
    for size in rng.integers(1, 30, 3):
        doc_ids = rng.choice([None, 2**63 - 1, *range(-4, 9)], size).tolist()
        norms, counts = rng.choice([400, 800], size), rng.integers(
            [1, 0, 0, 0], 2, (size, 4)
        )
        build_document_tree(doc_ids, norms, counts).search(item, top_k, 4)
        hits += zip(
            doc_ids,
            (item.scores(*doc_stats).item() for doc_stats in zip(counts, norms)),
        )
    hits.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0]))
    assert Counter(hit[1:] for hit in top_k) == Counter(
        hit for hit in hits[:k] if hit[1]
    )
