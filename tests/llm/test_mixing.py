from collections import Counter
from dataclasses import replace
from types import SimpleNamespace
from uuid import uuid4

import numpy as np
import pytest
from pyspark.sql import functions as F

from natledger.llm.domains import fit_domain_classifier
from natledger.llm.mixing import (
    MixingConfig,
    mix_documents,
    compute_mixing_rates,
    compute_temperature_weights,
)
from tests.llm.corpus import BLANK_TEXTS, collect_and_check, make_documents_df, prose

LABEL_SCHEMA = "doc_id long, domain string"
DOMAINS = ["aa"] * 4 + ["bb"] * 2 + ["cc"]
SOURCES = ["big", "big", "big", "small", None]
ROWS = [
    (n, prose(n, 20 + n % 50, DOMAINS[n % 7]), DOMAINS[n % 7], SOURCES[n % 5])
    for n in range(700)
]


@pytest.fixture(scope="module")
def classifier(spark):
    labels = [(n, domain) for n, _, domain, _ in ROWS[:200]] * 2
    labels += [(None, "aa"), (5, None), (9_999, "without_text")]
    labels = spark.createDataFrame(labels, LABEL_SCHEMA)
    return fit_domain_classifier(
        make_documents_df(spark, ROWS), labels, sample_per_domain=25
    )


def test_expected_token_shares_match_targets(spark, classifier):
    mixed_domain_rows = [
        (n, f"{prose(n, 30)} {prose(n, 20, 'bb')}", None, "big")
        for n in range(700, 800)
    ]
    docs = make_documents_df(spark, ROWS + mixed_domain_rows)
    config = MixingConfig(
        {"aa": 2, "bb": 3, "cc": 5, "absent": 9}, {"big": 1, "small": 1}, 0.8, 9
    )
    rate_rows = collect_and_check(compute_mixing_rates(docs, classifier, config))
    target_tokens = 0.8 * sum(row["n_tokens"] for row in rate_rows)
    shares = Counter()
    for row in rate_rows:
        posteriors = dict(row["posteriors"])
        assert 0 <= row["rate"] <= 9 and abs(row["copies"] - row["rate"]) < 1
        assert row["lang"] in (None, max(posteriors, key=posteriors.get))
        for name, probability in [*posteriors.items(), (row["source"], 1)]:
            shares[name] += probability * row["rate"] * row["n_tokens"] / target_tokens
    expected = {"aa": 0.2, "bb": 0.3, "cc": 0.5, "big": 0.5, "small": 0.5, None: 0}
    assert shares == pytest.approx(expected, abs=0.002)
    sampled_counts = Counter(
        row["doc_id"]
        for row in collect_and_check(mix_documents(docs, classifier, config))
    )
    assert sampled_counts == +Counter(
        {row["doc_id"]: row["copies"] for row in rate_rows}
    )


def test_handles_edge_case_rows_and_infeasible_target(spark, classifier):
    texts = [*BLANK_TEXTS, prose(1, 400_000, "aa"), *[prose(2, 30, "cc")] * 2]
    docs = make_documents_df(spark, [(None, text) for text in texts]).withColumnRenamed(
        "lang", "rate"
    )
    config = MixingConfig({"aa": 1, "cc": 1}, size=0.5, max_rate=2)
    rate_rows = collect_and_check(
        compute_mixing_rates(docs, classifier, config).sort("n_tokens")
    )
    assert [row["n_tokens"] for row in rate_rows] == [0, 0, 0, 30, 30, 400_000]
    assert [row["copies"] for row in rate_rows[:5]] == [0, 0, 0, 2, 2]


def test_mixes_by_source_only_without_domain_labels(spark):
    docs = make_documents_df(spark, ROWS)
    empty_docs = make_documents_df(spark, [])
    empty_classifier = fit_domain_classifier(
        docs, spark.createDataFrame([], LABEL_SCHEMA)
    )
    config = MixingConfig({"aa": 1}, {"small": 1}, size=0.1)
    assert {
        row["source"]
        for row in collect_and_check(mix_documents(docs, empty_classifier, config))
    } == {"small"}
    assert (
        collect_and_check(
            mix_documents(
                empty_docs,
                empty_classifier,
                MixingConfig({}, compute_temperature_weights(empty_docs)),
            )
        )
        == []
    )


def test_computes_temperature_weight_per_source(spark):
    source_sizes = [("a", 16), ("b", 9), ("", 1), (None, 4)]
    rows = [(1, "x" * size, None, source) for source, size in source_sizes] + [
        (2, None, None, "blank")
    ]
    weights = dict(
        compute_temperature_weights(make_documents_df(spark, rows)).collect()
    )
    assert weights == {"a": 4, "b": 3, "": 1, None: 2, "blank": 0}


def test_rejects_negative_weights(spark, classifier):
    with pytest.raises(ValueError):
        MixingConfig({"aa": -1})
    weights_df = spark.createDataFrame([("big", -1.0)], "source string, weight double")
    with pytest.raises(ValueError):
        mix_documents(
            make_documents_df(spark, ROWS), classifier, MixingConfig({}, weights_df)
        )


@pytest.mark.parametrize("fits_broadcast", [True, False])
def test_meets_per_source_targets_with_thousands_of_sources(
    spark, classifier, monkeypatch, fits_broadcast
):
    if not fits_broadcast:
        monkeypatch.setattr("natledger.llm.mixing.BROADCAST_LIMIT_BYTES", 0)
    # Odd-numbered sources have four times the text, so temperature weighting doubles their token target.
    texts = [prose(1, 30), prose(2, 30, "bb")]
    rows = [
        (n, text, None, f"s{n}")
        for n in range(3_000)
        for text in texts * (1 + n % 2 * 3)
    ]
    docs = make_documents_df(spark, rows)
    config = MixingConfig(
        {"aa": 3, "bb": 2}, compute_temperature_weights(docs), size=0.3, max_rate=1
    )
    tokens_df = compute_mixing_rates(docs, classifier, config).selectExpr(
        "doc_id", "rate * n_tokens AS expected", "posteriors.aa"
    )
    tokens_df = tokens_df.toPandas()
    assert list(tokens_df.groupby("doc_id").expected.sum()) == pytest.approx(
        [30, 60] * 1_500, rel=0.01
    )
    assert (
        tokens_df.expected @ tokens_df.aa / tokens_df.expected.sum()
        == pytest.approx(0.6, abs=0.002)
    )


@pytest.mark.parametrize(
    "domains, sources, min_size, wanted",
    [
        ({"aa": 1, "bb": 1}, {"x": 1, "y": 1}, 0, 1),
        ({"aa": 4, "bb": 1}, None, 0, 0.5 / 0.8),
        ({}, {"x": 3, "y": 1}, 0, 0.5 / 0.75),
        # Each target alone allows a size of 0.5, but source x's bb tokens are only 0.05 of the corpus.
        ({"aa": 7, "bb": 1}, {"x": 1}, 0, 0.05 * 8),
        # The targets allow a size of 0.625. At min_size 0.9, x is fully sampled and y supplies its 1/5 share.
        ({}, {"x": 4, "y": 1}, 0.9, 0.5 + 0.9 / 5),
    ],
)
def test_unset_size_resolves_to_largest_feasible_size(
    spark, domains, sources, min_size, wanted
):
    doc_specs = [("x", 900, 1.0), ("x", 100, 0.0), ("y", 100, 1.0), ("y", 900, 0.0)]
    rate_rows = rated(
        spark,
        doc_specs,
        MixingConfig(domains, sources, size=None, max_rate=1, min_size=min_size),
    )
    assert sum(row.rate * row.n_tokens for row in rate_rows) / 2_000 == pytest.approx(
        wanted, rel=0.01
    )


def rated(spark, doc_specs, config: MixingConfig) -> list:
    """Return mixing-rate rows for documents given as (source, token count, probability of domain aa)."""
    stub_classifier = SimpleNamespace(
        domains=("aa", "bb"), memberships=lambda: F.struct("n_tokens", "chances")
    )
    rows = [
        (n, "", source, n_tokens, [p_aa, 1 - p_aa])
        for n, (source, n_tokens, p_aa) in enumerate(doc_specs)
    ]
    schema = (
        "doc_id long, text string, source string, n_tokens long, chances array<double>"
    )
    docs = spark.createDataFrame(rows, schema).coalesce(1)
    return sorted(compute_mixing_rates(docs, stub_classifier, config).collect())


def test_tiny_source_is_fully_sampled_without_shrinking_the_mix(spark):
    doc_specs = [("x", 90_000, 1.0), ("y", 10_000, 1.0), ("tiny", 3, 1.0)]
    weights = {source: n_tokens**0.5 for source, n_tokens, _ in doc_specs}
    rate_rows = rated(
        spark, doc_specs, MixingConfig({}, weights, size=None, max_rate=1)
    )
    assert [row.rate for row in rate_rows] == pytest.approx([1 / 3, 1, 1], rel=0.005)


def test_solves_bounded_least_squares_or_warns_if_not_converged(spark):
    doc_specs = [("x", 500, 0.9), ("x", 300, 0.5), ("x", 200, 0.1)]
    config = MixingConfig({"aa": 1, "bb": 3}, size=0.5, max_rate=1)
    domain_tokens = np.array(
        [[n_tokens * p_aa, n_tokens * (1 - p_aa)] for _, n_tokens, p_aa in doc_specs]
    )
    grid = np.stack(np.meshgrid(*[np.linspace(0, 1, 101)] * 3), axis=-1).reshape(-1, 3)
    losses = ((grid @ domain_tokens - [125, 375]) ** 2 / domain_tokens.sum(axis=0)).sum(
        axis=1
    )
    rates = [row.rate for row in rated(spark, doc_specs, config)]
    assert rates == pytest.approx(grid[losses.argmin()], abs=0.02)
    with pytest.warns(UserWarning, match="after 1 steps"):
        rated(spark, doc_specs, replace(config, max_steps=1))


def test_solver_runs_one_spark_job_per_step_with_few_sources(spark):
    sc = spark.sparkContext
    doc_specs = [("x", 500, 0.9), ("y", 300, 0.5), (None, 200, 0.1)]
    config = MixingConfig(
        {"aa": 1, "bb": 3}, {"x": 1, "y": 1, None: 1}, size=0.5, max_rate=1
    )

    def count_jobs(steps: int) -> int:
        sc.setJobGroup(job_group := uuid4().hex, "")
        with pytest.warns(UserWarning, match=f"after {steps} steps"):
            rated(spark, doc_specs, replace(config, max_steps=steps))
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(job_group))

    assert count_jobs(4) - count_jobs(1) == 3


@pytest.mark.parametrize("domains", [{"aa": 3, "bb": 1}, {}])
def test_few_and_many_source_code_paths_produce_same_rates(spark, monkeypatch, domains):
    doc_specs = [
        ("x", 900, 0.9),
        ("x", 100, 0.0),
        ("", 300, 0.6),
        (None, 700, 0.1),
        ("z", 0, 0.5),
    ]
    config = MixingConfig(
        domains, {"x": 3, "": 1, None: 1, "z": 1}, size=None, max_rate=1, min_size=0.7
    )
    few_source_rows = rated(spark, doc_specs, config)
    monkeypatch.setattr("natledger.llm.mixing.FEW_SOURCES_BYTES", 0)
    many_source_rows = rated(spark, doc_specs, config)
    assert [row.rate for row in few_source_rows] == pytest.approx(
        [row.rate for row in many_source_rows], abs=1e-9
    )
    assert [row.copies for row in few_source_rows] == [
        row.copies for row in many_source_rows
    ]
