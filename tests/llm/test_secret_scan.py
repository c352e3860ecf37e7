"""Tests for secret scanning. All keys and passwords are synthetic."""

import math
import random
import re
import string
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from natledger.llm.secret_scan import (
    find_secrets,
    fit_randomness_model,
    generate_training_samples,
)
from tests.llm.corpus import (
    BLANK_TEXTS,
    assert_no_python_udfs,
    collect_and_check,
    make_documents_df,
    prose,
)

ASSIGNMENT_PATTERN = (
    r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
)
BENIGN_IDENTIFIERS = """getUserAccountBalance internationalization MAX_CONNECTION_RETRIES docs/getting-started
    AbstractSingletonProxyFactoryBean counterrevolutionaries x86_64-unknown-linux-gnu
    test_parse_empty_header_2 backup-2024-03-15-final ------------------------""".split()


def reference_regex_scan(text: str) -> list[tuple]:
    hits = [
        *(
            (m, 0, "assign")
            for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A)
            if len(m[2]) >= 12
        ),
        *(
            (m, 1, "access")
            for m in re.finditer("AKIA[A-Z0-9]+", text)
            if len(m[0]) >= 18
        ),
        *((m, 2, "hex") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16),
    ]
    return [
        (kind, *m.span())
        for m, _, kind in sorted(hits, key=lambda h: (h[0].start(), h[1]))
    ]


def scan(spark, model, texts) -> list[list[tuple]]:
    docs_df = make_documents_df(
        spark, [(None, text) for text in texts]
    ).withColumnRenamed("lang", "secrets")
    result_df = find_secrets(docs_df, model)
    assert_no_python_udfs(result_df)
    return [
        [tuple(span.values()) for span in row["secrets"]]
        for row in collect_and_check(result_df)
    ]


@pytest.fixture(scope="module")
def model(spark):
    docs_df = make_documents_df(
        spark, enumerate([*BLANK_TEXTS, *map(prose, range(30))])
    )
    return fit_randomness_model(generate_training_samples(docs_df))


def test_pattern_spans_match_python_regex(spark, model):
    rng = random.Random(5)
    fragments = [
        *"=:\"' \n😀é.",
        "token",
        "API_key",
        "ſecret",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "x" * 6,
    ]
    fragments += ["token=", "Passwd': ", "secret = "]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(400)]
    texts += [
        *BLANK_TEXTS,
        "a" * 15,
        *["a" * 16] * 2,
        "AKIA" + "7" * 13,
        "AKIA" + "7" * 14,
    ]
    texts += ["😀 0123456789abcdef" * 5_000, prose(1, 100_000) + " token=abcdefghijkl"]
    actual = [
        [span for span in spans if span[0] != "random"]
        for spans in scan(spark, model, texts)
    ]
    assert actual == [reference_regex_scan(text or "") for text in texts]


def test_detects_unseen_random_strings_and_ignores_identifiers(spark, model):
    rng = random.Random(6)
    alphabets = [
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
    ]
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(20, 40)))
        for alphabet in alphabets * 100
    ]
    actual = scan(spark, model, [f"é {token}." for token in keys + BENIGN_IDENTIFIERS])
    n_detected = sum(
        ("random", 2, 2 + len(key)) in spans for key, spans in zip(keys, actual)
    )
    assert n_detected >= 0.97 * len(keys)
    assert [
        name for name, spans in zip(BENIGN_IDENTIFIERS, actual[len(keys) :]) if spans
    ] == []


def test_reports_only_pattern_matches_without_training_samples(spark):
    model = fit_randomness_model(
        spark.createDataFrame([], "sample string, is_random boolean")
    )
    assert scan(spark, model, ["0f9e8d7c6b5a4f3e"]) == [[("hex", 0, 16)]]
    assert scan(spark, model, []) == []


def test_evidence_equals_markov_chain_log_likelihood_ratio(spark):
    samples = {True: ["q7Zq7x", "Zq"], False: ["queue", "user_7"]}
    rows = [
        (sample, is_random)
        for is_random, class_samples in samples.items()
        for sample in class_samples
    ]
    model = fit_randomness_model(
        spark.createDataFrame(rows, ["sample", "is_random"]), 0.1
    )

    def log_likelihood(token: str, is_random: bool) -> float:
        bigrams = [
            bigram for sample in samples[is_random] for bigram in pairwise(sample)
        ]
        uniform_prob = 1 / 67
        first_chars = [char for char, _ in bigrams]
        probs = (
            (bigrams.count(p) + uniform_prob) / (first_chars.count(p[0]) + 1)
            for p in pairwise(token)
        )
        return sum(math.log2(0.9 * prob + 0.1 * uniform_prob) for prob in probs)

    tokens = ["q7Zq", "queuser", "AB=", "Zqu"]
    actual = (
        spark.range(1)
        .select(*(model.evidence(F.lit(token)) for token in tokens))
        .first()
    )
    assert list(actual) == pytest.approx(
        [log_likelihood(t, True) - log_likelihood(t, False) for t in tokens], abs=0.01
    )
