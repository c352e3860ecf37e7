import random
from fractions import Fraction

import pytest

from natledger.llm.line_dedup import (
    LINE_KEY,
    _build_set_signatures,
    _in_blocks,
    dedup_lines,
)
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_no_python_udfs,
    collect_and_check,
    make_documents_df,
    apply_random_edits,
    prose,
    words,
)


def brute_force(texts: list[str], threshold_pct: int) -> list[str]:
    seen_token_sets, results = [], []
    for text in texts:
        retained_lines = []
        for line in text.split("\n"):
            tokens = set(words(line))
            if not tokens or all(
                100 * len(tokens & seen) < threshold_pct * len(tokens | seen)
                for seen in seen_token_sets
            ):
                retained_lines.append(line)
            seen_token_sets.append(tokens)
        results.append("\n".join(retained_lines))
    return results


@pytest.mark.parametrize(
    "percent, crowded_level, block", [(80, 30, 4_096), (55, 12, 16)]
)
def test_matches_brute_force_pairwise_comparison(
    spark, monkeypatch, percent, crowded_level, block
):
    monkeypatch.setattr("natledger.llm.line_dedup.BLOCK_ENTRIES", block)
    monkeypatch.setattr("natledger.llm.line_dedup.CROWDED_LEVEL", crowded_level)
    rng = random.Random(percent)
    lines = [prose(seed, rng.choice([1, 2, 5, 9, 20, 40, 700])) for seed in range(60)]
    for _ in range(300):
        base_line = rng.choice(lines)
        lines.append(
            apply_random_edits(
                rng, base_line, rng.randrange(2 + base_line.count(" ") // 6)
            )
        )
    lines += [
        apply_random_edits(rng, prose("crowd", 30), rng.randrange(6))
        for _ in range(400)
    ] + ["", " "] * 9
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    actual = collect_and_check(
        dedup_lines(make_documents_df(spark, enumerate(texts)), percent / 100).sort(
            "doc_id"
        )
    )
    assert [row["text"] for row in actual] == brute_force(texts, percent)


def test_skewed_token_join_uses_bounded_blocks_and_emits_each_pair_once(
    spark, monkeypatch
):
    monkeypatch.setattr("natledger.llm.line_dedup.BLOCK_ENTRIES", 50)
    entries_df = spark.range(610).selectExpr(
        "id AS set_id", "if(id < 600, 40L << 56, 7) AS token"
    )
    left_df, right_df = _in_blocks(entries_df, entries_df.filter("set_id % 2 = 0"))
    join_keys = ["token", "a_block", "b_block"]
    for df in (left_df, right_df):
        assert df.groupBy(join_keys).count().filter("count > 100").isEmpty()
    pairs_df = left_df.join(
        right_df.withColumnRenamed("set_id", "other_id"), join_keys
    ).drop(*join_keys)
    assert pairs_df.count() == pairs_df.distinct().count() == 600 * 300 + 10 * 5


def test_counts_and_orders_tokens_in_a_single_scan(spark):
    texts = ["a b c d e\nx y", "  e\x0bd\x0cc  b a f \n \t", "y x\nx\u00a0y"]
    rows_read = spark.sparkContext.accumulator(0)
    rdd = spark.sparkContext.parallelize(enumerate(texts), 2).map(
        lambda row: rows_read.add(1) or row
    )
    actual = dedup_lines(
        spark.createDataFrame(rdd, "doc_id long, text string")
    ).collect()
    assert [row["text"] for row in sorted(actual)] == brute_force(texts, 80)
    # The other two scans fetch the candidate lines and rebuild the texts.
    assert rows_read.value == 3 * len(texts)


def test_level_lookup_is_not_duplicated_per_use_or_per_row(spark):
    key_exprs = (f"id AS {name}" for name in LINE_KEY)
    sets_df = spark.range(50).selectExpr(
        *key_exprs, "array(xxhash64(id), xxhash64(-1)) AS hashes"
    )
    signatures_df = _build_set_signatures(sets_df, Fraction(4, 5))
    plan = signatures_df._jdf.queryExecution().optimizedPlan()
    assert plan.subqueriesAll().size() <= 2
    assert " AS levels#" not in plan.toString()
    assert [row.size for row in signatures_df.collect()] == [2] * 50


def test_handles_edge_case_rows(spark):
    long_line = " ".join(f"t{n}" for n in range(30_000))
    many_lines = "\n".join(f"n{n % 9_000}" for n in range(10_000))
    rows = [
        (None, "a b c d\nonly here"),
        (1, "a b c d\n\nd\tc  b a a\r\nA B C D"),
        (2, "a b c d e\na b c x"),
        *[(3, "twice over")] * 2,
        (3, "same id"),
        (4, long_line),
        (5, long_line + " more"),
        (6, many_lines),
        *enumerate(BLANK_TEXTS, 7),
    ]
    deduped_df = dedup_lines(
        make_documents_df(spark, rows).withColumnRenamed("lang", "N_LINES")
    )
    assert_no_python_udfs(deduped_df)
    actual = [
        (row["doc_id"], row["text"], row["n_lines"], row["n_removed"])
        for row in collect_and_check(deduped_df.sort("doc_id", "text"))
    ]
    assert actual == [
        (None, "only here", 2, 1),
        (1, "a b c d\n\nA B C D", 3, 1),
        (2, "a b c x", 2, 1),
        (3, "same id", 1, 0),
        *[(3, "twice over", 1, 0)] * 2,
        (4, long_line, 1, 0),
        (5, "", 1, 1),
        (6, "\n".join(many_lines.split("\n")[:9_000]), 10_000, 1_000),
        *((doc_id, text, 0, 0) for doc_id, text in enumerate(BLANK_TEXTS, 7)),
    ]


def test_empty_input_returns_no_rows(spark):
    assert collect_and_check(dedup_lines(make_documents_df(spark, []))) == []
