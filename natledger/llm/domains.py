"""A text classifier that predicts per-domain probabilities, trained on labelled document ids.

The model is a softmax regression. Its features are the most discriminative words and word stems,
the text's byte distribution, and its lexical diversity.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natledger.llm.frames import apply_arrow_udf, sample_per_label, workspace
from natledger.llm.regression import fit_softmax, softmax
from natledger.llm.words import (
    to_list_array,
    to_struct_array,
    count_bytes,
    iter_chunks,
    distinct_per_text,
    lower_ascii,
    hash_spans,
    get_bytes_and_offsets,
    find_word_spans,
)
from natledger.operators.joins import prepare_lookup_table

STEM_BYTES = 5

_LOWERCASE_BYTE_TABLE = lower_ascii(np.arange(256, dtype=np.uint8))
_LOWERCASE_BYTE_TABLE[list(string.punctuation.encode())] = ord(" ")
# 256 byte frequencies, plus type-token ratio, log length and a bias term.
_NUM_SHAPE_FEATURES = 259


@dataclass(frozen=True)
class DomainClassifier:
    """A fitted classifier. ``terms`` holds the sorted hashes of its vocabulary words and stems."""

    domains: tuple[str, ...]
    terms: np.ndarray
    coefficients: np.ndarray

    def memberships(self) -> Column:
        """Return a struct of the word count of ``text`` and its probabilities in domain order."""

        def predict(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for texts in iter_chunks(arrays):
                logits = _extract_features(
                    texts, self.terms
                ) @ self.coefficients.astype(np.float32)
                probs = (
                    softmax(logits.astype(float))
                    if self.domains
                    else logits.astype(float)
                )
                yield to_struct_array(
                    n_tokens=find_word_spans(*get_bytes_and_offsets(texts))[2],
                    chances=to_list_array(
                        probs.ravel(), np.full(len(texts), len(self.domains))
                    ),
                )

        return apply_arrow_udf(predict, "text", "n_tokens long, chances array<double>")


def fit_domain_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_per_domain: int = 2_000,
    max_terms: int = 512,
    ridge: float = 1e-4,
) -> DomainClassifier:
    """Fit a classifier on the full text of up to ``sample_per_domain`` documents per domain.

    ``labels`` has ``doc_id`` and ``domain``. The sample is reweighted to match the overall label
    distribution. Labels with a null field or no matching text are dropped. An id with multiple
    domains is used for each of them, and an id with multiple texts uses the lexicographically
    greatest. If no examples remain, the classifier has no domains.
    """
    labels = labels.select(
        "doc_id", F.col("domain").cast("string").alias("label")
    ).dropna()
    sampled_labels, label_counts = sample_per_label(labels, sample_per_domain)
    texts = (
        docs.select("doc_id", "text")
        .dropna()
        .join(prepare_lookup_table(sampled_labels), "doc_id")
    )
    with workspace(docs.sparkSession) as stage:
        sample = texts.groupBy("label", "doc_id").agg(F.max("text").alias("text"))
        sample = stage(
            sample.repartition(docs.sparkSession.sparkContext.defaultParallelism)
        )
        sample_counts = dict(sorted(sample.groupBy("label").count().collect()))
        if not sample_counts:
            return DomainClassifier(
                (), np.zeros(0, np.uint64), np.zeros((_NUM_SHAPE_FEATURES, 0))
            )
        terms = _select_terms_by_chi_square(sample, sample_counts, max_terms)

        def featurize(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for chunk in iter_chunks(arrays):
                yield pa.array(
                    [row.tobytes() for row in _extract_features(chunk, terms)]
                )

        featurized = sample.select(
            "label", "doc_id", apply_arrow_udf(featurize, "text", "binary")
        )
        rows = sorted(featurized.collect())
    domains = tuple(sample_counts)
    features = np.array([np.frombuffer(row[2], np.float32) for row in rows])
    classes = np.array([domains.index(row.label) for row in rows])
    weights = np.array(
        [label_counts[domain] / sample_counts[domain] for domain in domains]
    )[classes]
    prior = np.zeros((features.shape[1], len(domains)))
    return DomainClassifier(
        domains, terms, fit_softmax(features, classes, weights, prior, ridge)
    )


def _terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a (word hash, stem hash) row for every word, and the word count of each text."""
    normalized = _LOWERCASE_BYTE_TABLE.take(data)
    starts, ends, n_words = find_word_spans(normalized, offsets)
    stem_hashes = hash_spans(normalized, starts, np.minimum(ends, starts + STEM_BYTES))
    return np.column_stack([hash_spans(normalized, starts, ends), stem_hashes]), n_words


def _select_terms_by_chi_square(
    sample: DataFrame, sample_counts: dict[str, int], max_terms: int
) -> np.ndarray:
    """Select the terms whose presence is most associated with the domain, ranked by chi-square."""

    def extract_distinct_terms(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_chunks(arrays):
            hashes, n_words = _terms(*get_bytes_and_offsets(texts))
            yield to_list_array(
                *distinct_per_text(hashes.ravel().view(np.int64), 2 * n_words)
            )

    term = F.explode(
        apply_arrow_udf(extract_distinct_terms, "text", "array<long>")
    ).alias("term")
    n_docs = sum(sample_counts.values())
    doc_freq = F.count("*")
    squares = F.array(
        *(
            F.count_if(F.col("label") == name) ** 2 / n
            for name, n in sample_counts.items()
        )
    )
    deviation = (
        F.aggregate(squares, F.lit(0.0), lambda acc, x: acc + x) * n_docs / doc_freq
        - doc_freq
    )
    score = (deviation / (n_docs + 1 - doc_freq)).alias("score")
    scores = (
        sample.select("label", term)
        .groupBy("term")
        .agg(score, doc_freq.alias("holders"))
    )
    top_terms = (
        scores.filter("holders >= 3")
        .orderBy(F.desc("score"), "term")
        .limit(max_terms)
        .collect()
    )
    return np.sort(np.array([row.term for row in top_terms], np.int64).view(np.uint64))


def _extract_features(texts: pa.Array, terms: np.ndarray) -> np.ndarray:
    data, offsets = get_bytes_and_offsets(texts)
    hashes, n_words = _terms(data, offsets)
    has_term = np.zeros((len(texts), len(terms)), np.float32)
    # Prefilter on the low 16 hash bits to discard most words before the slower binary search.
    prefilter = np.zeros(2**16, bool)
    prefilter[terms.astype(np.uint16)] = True
    candidates = np.flatnonzero(prefilter.take(hashes.ravel().astype(np.uint16)))
    columns = np.searchsorted(terms[:-1], hashes.ravel()[candidates])
    is_term = terms[columns] == hashes.ravel()[candidates]
    has_term[
        np.searchsorted(2 * n_words.cumsum(), candidates[is_term], "right"),
        columns[is_term],
    ] = 1

    byte_features = np.sqrt(
        count_bytes(data, offsets) / np.maximum(np.diff(offsets), 1)[:, None]
    )
    type_token_ratio = (
        distinct_per_text(hashes[:, 0].astype(np.uint32), n_words)[1] + 1
    ) / (n_words + 1)
    shape_features = [
        byte_features,
        type_token_ratio,
        np.log1p(n_words) / 5,
        np.ones(len(texts)),
    ]
    return np.column_stack([has_term, *shape_features]).astype(np.float32)
