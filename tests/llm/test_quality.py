import random
from collections import Counter

import numpy as np
import pytest

from natledger.llm.frames import workspace
from natledger.llm.quality import STAT_COLUMNS, evaluate_quality
from natledger.llm.robust import chi_square_quantile, compute_robust_distances
from tests.llm.corpus import (
    BLANK_TEXTS,
    collect_and_check,
    make_documents_df,
    prose,
    words,
)


def reference_statistics(text: str | None) -> list[int]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[pos : pos + 5]) for pos in range(len(tokens) - 4)]
    counts = Counter(ngrams)
    repeated_positions = {
        pos + n
        for pos, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for n in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return [
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def reference_concentration_steps(points: np.ndarray) -> np.ndarray:
    """Compute squared robust distances with exact C-steps, starting from the known-clean first rows."""
    distances = np.arange(len(points))
    for _ in range(100):
        support = points[np.argsort(distances)[: len(points) * 3 // 4]]
        centred = points - support.mean(axis=0)
        distances = (centred @ np.linalg.inv(np.cov(support.T)) * centred).sum(axis=1)
    # Consistency correction: the central 75% of a bivariate normal has this fraction of its variance.
    return distances * (1 - np.log(4) / 3)


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.975, 2) == pytest.approx(7.378, abs=1e-3)
    assert chi_square_quantile(0.999, 7) == pytest.approx(24.322, abs=1e-3)


def test_detects_outliers_at_20_percent_contamination(spark):
    rng = np.random.default_rng(3)
    covariance = np.array([[1, 0.95], [0.95, 1]])
    clean = rng.multivariate_normal([5, 5], covariance, 4_000)
    contaminated = np.vstack([clean[:800], rng.normal([6, 4], 0.1, (200, 2))])
    rows = [
        (n, *row)
        for n, points in enumerate((clean, contaminated))
        for row in enumerate(points.tolist())
    ]
    vectors_df = spark.createDataFrame(
        rows, "group long, id long, vector array<double>"
    )
    with workspace(spark) as stage:
        actual = sorted(
            compute_robust_distances(
                stage(vectors_df), [0.01, 0.01], 0.75, stage
            ).collect()
        )
    distances = np.array([row.distance for row in actual])
    expected = np.concatenate(
        [
            reference_concentration_steps(clean),
            reference_concentration_steps(contaminated),
        ]
    )
    assert np.sqrt(distances) == pytest.approx(np.sqrt(expected), rel=0.03, abs=0.05)
    assert np.median(distances[:4_000]) == pytest.approx(
        chi_square_quantile(0.5, 2), rel=0.05
    )
    assert distances[4_000:4_800].max() < distances[4_800:].min()


def test_evaluates_quality_per_group(spark):
    def make_tabular_text(seed):
        return prose(seed, 100).replace(" ", " | ")

    rows = [(n, prose(n, 60 + n), "aa", "prose") for n in range(120)]
    rows += [(n, make_tabular_text(n), "aa", "tables") for n in range(200, 235)]
    rows += [(300, prose(1), "aa", "tiny"), (301, prose(2), None, None)]
    outliers = [
        make_tabular_text(1),
        prose(2, 100).upper(),
        prose(3, 100).replace(" ", "$$$ "),
    ]
    rows += [(400 + n, text, "aa", "prose") for n, text in enumerate(outliers * 4)]
    rows += [(500, outliers[1], "aa", "tiny")]
    actual = collect_and_check(
        evaluate_quality(make_documents_df(spark, rows), min_group_size=30)
    )
    assert len(actual) == len(rows) and not any(row["base_failed"] for row in actual)
    assert all(row["kept"] == (row["doc_id"] < 400) for row in actual)


def test_small_group_uses_separate_estimate(spark):
    rows = [(n, prose(n, 60 + n), "aa", "prose") for n in range(200)]
    rows += [
        (n, prose(n, 100).replace(" ", " | "), "aa", "tables") for n in range(200, 240)
    ]
    rows += [(400, prose(1, 100).upper(), "aa", "tables")]
    actual = collect_and_check(evaluate_quality(make_documents_df(spark, rows)))
    assert [row["doc_id"] for row in actual if not row["kept"]] == [400]


def test_rejects_outliers_in_small_corpus(spark):
    rows = [(n, prose(n, 60 + n)) for n in range(30)] + [(400, prose(1, 100).upper())]
    actual = collect_and_check(evaluate_quality(make_documents_df(spark, rows)))
    assert [row["doc_id"] for row in actual if not row["kept"]] == [400]


def test_evaluates_all_edge_case_rows_in_small_corpus(spark):
    rng, fragments = random.Random(4), [
        "a ",
        "b ",
        "a b ",
        "\n",
        "\r\n",
        "é😀\t",
        "<#> ",
        " ",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(70))) for _ in range(80)]
    boundary_text = " ".join(map(str, [*range(45), *range(5)]))
    texts += [
        *BLANK_TEXTS,
        boundary_text,
        boundary_text.replace("44 ", ""),
        prose(1, 400_000),
        "x" * 99,
    ]
    rows = [(None, text) for text in texts + texts[:3]]
    actual = collect_and_check(
        evaluate_quality(
            make_documents_df(spark, rows).withColumnRenamed("n_chars", "kept")
        )
    )
    assert Counter(row["text"] for row in actual) == Counter(text for _, text in rows)
    cutoff = chi_square_quantile(1 - 1e-6, 7)
    for row in actual:
        expected = reference_statistics(row["text"])
        assert [row[name] for name in STAT_COLUMNS[:5]] == expected
        fails_base_rules = expected[0] < 10 or 100 * expected[4] > 20 * expected[0]
        assert (row["base_failed"], row["distance"] is None) == (
            fails_base_rules,
            fails_base_rules,
        )
        assert row["kept"] == (not fails_base_rules and row["distance"] ** 2 <= cutoff)
    assert [row["kept"] for row in actual if row["n_words"] == 400_000] == [False]


def test_empty_input_returns_no_rows(spark):
    assert collect_and_check(evaluate_quality(make_documents_df(spark, []))) == []
