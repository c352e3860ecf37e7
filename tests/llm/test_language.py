from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from natledger.llm.language import (
    MAX_NGRAM_ORDER,
    _NgramHasher,
    fit_language_model,
    identify_languages,
    filter_known_languages,
)
from tests.llm.corpus import (
    BLANK_TEXTS,
    SYLLABLES,
    collect_and_check,
    make_documents_df,
    prose,
)


def make_labelled_rows(seeds: range) -> list[tuple]:
    return [
        (seed, prose(seed, 5 + seed % 60, lang), lang)
        for seed in seeds
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(None, None, "aa"), (1, "123", "zz"), (2, prose(0), None)]
    docs = make_documents_df(spark, make_labelled_rows(range(60)) * 2 + invalid_rows)
    return fit_language_model(docs, sample_per_language=50, landmarks=60)


def test_presence_vector_dot_product_equals_ngram_kernel():
    texts = ["banana band", "an urban bandana"]
    a, b = (
        {
            f" {text} "[start : start + n]
            for n in range(1, MAX_NGRAM_ORDER + 1)
            for start in range(len(text) + 2)
        }
        for text in texts
    )
    [(_, presence)] = _NgramHasher().batches(
        pa.array([texts[0].upper() + "!", texts[1]])
    )
    assert presence[0] @ presence[1] == pytest.approx(
        len(a & b) / np.sqrt(len(a) * len(b))
    )


def test_identifies_language_of_unseen_texts(spark, model):
    predictions = collect_and_check(
        identify_languages(
            make_documents_df(spark, make_labelled_rows(range(100, 160))), model
        )
    )
    assert all(
        row["lang_pred"] == row["lang"] and 0.4 < row["score"] <= 1
        for row in predictions
    )


def test_handles_edge_case_rows(spark, model):
    digit_prefixed_text = "7 " * 100_000 + prose(1, 40_000, "bb")
    texts = [
        *BLANK_TEXTS,
        "12 + 34",
        digit_prefixed_text,
        *[prose(2, 30, "cc")] * 2,
        "γνῶθι σεαυτόν",
    ]
    docs = make_documents_df(spark, [(None, text, "aa") for text in texts])
    predictions = collect_and_check(
        identify_languages(docs.withColumnRenamed("source", "score"), model)
    )
    assert [row["lang_pred"] for row in predictions[:-1]] == ["und"] * 4 + [
        "bb",
        "cc",
        "cc",
    ]
    assert [row["score"] for row in predictions[:4]] == [0] * 4
    assert [
        row["text"] for row in collect_and_check(filter_known_languages(docs, model))
    ] == texts[4:7]
    assert (
        collect_and_check(identify_languages(make_documents_df(spark, []), model)) == []
    )


def test_model_without_training_rows_predicts_undetermined(spark):
    model = fit_language_model(make_documents_df(spark, []))
    docs = make_documents_df(spark, [(1, "ka"), (2, "7")])
    assert {row.lang_pred for row in identify_languages(docs, model).collect()} == {
        "und"
    }
    assert [row.doc_id for row in filter_known_languages(docs, model).collect()] == [1]


def test_scores_match_dense_ridge_regression_when_all_texts_are_landmarks(spark):
    train_rows = make_labelled_rows(range(20, 28))
    test_rows = make_labelled_rows(range(100, 104))
    model = fit_language_model(
        make_documents_df(spark, train_rows), landmarks=len(train_rows), ridge=0.1
    )
    [(_, vectors)] = _NgramHasher().batches(
        pa.array([text for _, text, _ in train_rows + test_rows])
    )
    kernel = vectors @ vectors[: len(train_rows)].T
    n = len(train_rows)
    labels = np.equal.outer([lang for *_, lang in train_rows], model.languages)
    scores = kernel[n:] @ np.linalg.solve(kernel[:n] + 0.1 * np.eye(n), labels)
    predictions = identify_languages(
        make_documents_df(spark, test_rows), model
    ).collect()
    assert [row.score for row in predictions] == pytest.approx(
        scores.max(axis=1).clip(0, 1), abs=1e-3
    )


def test_breaks_ties_by_language_name(spark, model):
    tied_model = replace(model, weights=np.ones_like(model.weights))
    assert (
        identify_languages(make_documents_df(spark, [(1, "да")]), tied_model)
        .first()
        .lang_pred
        == "aa"
    )


def test_fit_is_robust_to_many_noisy_labels(spark):
    noisy_rows = [(n, prose(n, 3, "aa"), f"label {n}") for n in range(2_000)]
    model = fit_language_model(
        make_documents_df(spark, make_labelled_rows(range(60)) + noisy_rows),
        landmarks=60,
    )
    predictions = identify_languages(
        make_documents_df(spark, make_labelled_rows(range(130, 160))), model
    ).collect()
    assert all(row.lang_pred == row.lang for row in predictions)
