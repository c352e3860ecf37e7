"""Tests for substring deduplication on synthetic texts."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from natledger.llm import substring_dedup
from natledger.llm.lyndon_sort import build_suffix_arrays
from natledger.llm.substring_dedup import remove_duplicate_substrings
from natledger.llm.words import counts_to_offsets
from tests.llm.corpus import (
    BLANK_TEXTS,
    collect_and_check,
    make_documents_df,
    apply_random_edits,
    prose,
)


def brute_force(docs, width: int) -> list[tuple[list[dict], bytes]]:
    """Return the removed spans and remaining bytes of each document, processed in input order."""
    seen, results = set(), []
    for _, text in docs:
        data, spans = (text or "").encode(), []
        for start in range(len(data) - width + 1):
            if (window := data[start : start + width]) not in seen:
                seen.add(window)
            elif spans and spans[-1]["end"] >= start:
                spans[-1]["end"] = start + width
            else:
                spans.append({"start": start, "end": start + width})
        offsets = [
            0,
            *(offset for span in spans for offset in span.values()),
            len(data),
        ]
        results.append(
            (spans, b"".join(data[a:b] for a, b in zip(offsets[::2], offsets[1::2])))
        )
    return results


def assert_matches_brute_force(spark, texts, width: int) -> None:
    docs = list(enumerate(texts))
    actual = collect_and_check(
        remove_duplicate_substrings(
            make_documents_df(spark, docs[::-1]), width
        ).orderBy("doc_id")
    )
    assert [(row["removed"], row["kept"]) for row in actual] == brute_force(docs, width)


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from([b"\0", b"a", b"ab", b"b", b"\xff"])), min_size=1)
)
def test_suffix_arrays_match_naive_sort(fragments):
    texts = list(map(b"".join, fragments))
    offsets = counts_to_offsets(np.array([len(text) for text in texts]))
    expected = [
        offset + start
        for offset, text in zip(offsets, texts)
        for start in sorted(range(len(text)), key=lambda start: text[start:])
    ]
    assert (
        build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets).tolist()
        == expected
    )


def test_deduplicates_copies_shared_passages_and_periodic_texts(spark):
    rng = random.Random(1)
    long_text = prose(1, 4_000, "cc")
    passage = prose(2, 70, "bb")
    texts = [
        long_text,
        *BLANK_TEXTS,
        long_text,
        long_text[777:9_000],
        "=" * 200_000,
        "ab" * 99,
        "x" * 100,
    ]
    texts += [
        (prose(period)[:period] * 101)[: 100 + period] for period in range(1, 130)
    ]
    texts += [apply_random_edits(rng, long_text[:6_000], 3) for _ in range(30)]
    texts += [f"{prose(n % 150, 9)} {passage} {prose(n % 70, 9)}" for n in range(400)]
    texts += [prose(seed, 200) for seed in range(500, 520)]
    assert_matches_brute_force(spark, texts, 100)


@pytest.mark.parametrize("width", [1, 7, 13])
def test_finds_duplicate_windows_with_small_shards(spark, monkeypatch, width):
    for name, size in {
        "STRETCH_WINDOWS": 16,
        "SHARD_BYTES": 48,
        "SORTED_BYTES": 3_000,
    }.items():
        monkeypatch.setattr(substring_dedup, name, size)
    rng = random.Random(width)
    texts = ["".join(rng.choices("aab\0é", k=rng.randrange(120))) for _ in range(60)]
    assert_matches_brute_force(spark, texts, width)


def test_hash_collisions_do_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(substring_dedup, "_HASH_BASE", 0)
    monkeypatch.setattr(substring_dedup, "SHARD_BYTES", 200)
    assert_matches_brute_force(spark, [prose(1, 20), prose(2, 20), prose(2, 30)], 12)


def test_frequent_passage_does_not_skew_shards(spark, monkeypatch):
    max_sizes = []
    build_shards = substring_dedup._shards

    def shards_spy(*args):
        shards_df = build_shards(*args)
        max_size_expr = (
            "max(aggregate(passages, 0, (sum, passage) -> sum + length(passage.data)))"
        )
        max_sizes.append(shards_df.selectExpr(max_size_expr).first()[0] or 0)
        return shards_df

    monkeypatch.setattr(substring_dedup, "_shards", shards_spy)
    assert_matches_brute_force(
        spark, [prose(n * (n % 3 > 0), 99) for n in range(3_000)], 100
    )
    assert 0 < max(max_sizes) < 2 * substring_dedup.SHARD_BYTES


def test_handles_edge_case_rows(spark):
    text, other_text = prose(1), prose(2)
    rows = [(None, text), (None, text), (5, text), (5, text), (7, None), (8, "")]
    rows += [
        (9, other_text),
        (9, f"{other_text}!"),
        (10, f"{text}ä"),
        (11, f"ö{text}ü\n."),
    ]
    actual = collect_and_check(
        remove_duplicate_substrings(make_documents_df(spark, rows)).orderBy(
            "doc_id", "text"
        )
    )
    texts = [row["text"] for row in actual]
    assert texts[:6] == ["", "", text, text, None, ""] and actual[4]["kept"] == b""
    assert texts[6:8] in (["", f"{other_text}!"], ["!", other_text])
    # "ü" and "ä" share their first UTF-8 byte, so the removed span ends mid-character.
    assert texts[8:] == ["ä", "ö\n."] and actual[9]["kept"] == "ö".encode() + b"\xbc\n."
    assert (
        collect_and_check(remove_duplicate_substrings(make_documents_df(spark, [])))
        == []
    )
    with pytest.raises(ValueError, match="one byte"):
        remove_duplicate_substrings(make_documents_df(spark, rows), 0)
