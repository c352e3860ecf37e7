"""Quality filtering: two fixed rules plus robust outlier detection per language and source.

Typical symbol and uppercase ratios vary by language and source, and low-quality text skews ordinary
averages. Each document is therefore compared against a minimum covariance determinant (MCD)
estimate for its own group.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natledger.llm.frames import (
    DOC_KEY,
    document_key,
    apply_arrow_udf,
    enrich_documents,
    with_struct_fields,
    workspace,
)
from natledger.llm.robust import (
    MAX_STEPS,
    chi_square_quantile,
    compute_robust_distances,
)
from natledger.llm.words import (
    to_struct_array,
    counts_to_offsets,
    count_bytes,
    iter_chunks,
    hash_spans,
    get_bytes_and_offsets,
    hash_windows,
    find_word_spans,
)
from natledger.session import checkpoint

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

STAT_COLUMNS = (
    "n_words word_chars n_symbols n_dup_lines n_repeat_words n_lines n_capitals n_punctuation"
).split()

# Feature expressions mapped to their standard deviation floors. Square roots and logs stabilise
# the variances, and the smoothing constants keep short texts from looking like outliers.
FEATURES = {
    "ln(n_words)": 0.5,
    "ln((word_chars + 100) / (n_words + 20))": 0.05,
    "sqrt(n_symbols / (word_chars + 100))": 0.04,
    "sqrt((n_capitals + 3) / (word_chars + 100))": 0.04,
    "sqrt((n_punctuation + 3) / (word_chars + 100))": 0.04,
    "n_dup_lines / (n_lines + 4)": 0.07,
    "n_repeat_words / n_words": 0.06,
}


def evaluate_quality(
    docs: DataFrame,
    group_by: Sequence[str] = ("lang", "source"),
    support_fraction: float = 0.75,
    false_positive_rate: float = 1e-6,
    min_group_size: int = 100,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Add ``STAT_COLUMNS`` for the full ``text``, plus ``base_failed``, ``distance`` and ``kept``.

    A document fails the base rules if it has fewer than 10 words, or if over 20% of its words are
    in repeated 5-grams. Other documents are kept unless their Mahalanobis ``distance`` exceeds the
    cutoff that normally distributed data would exceed with probability ``false_positive_rate``.

    Distances are computed per group, over all documents that pass the base rules. Each group's
    estimate is shrunk smoothly towards that of its parent group (``group_by`` without its last
    column), and so on up to the whole corpus. The group's own estimate dominates once it reaches
    ``min_group_size`` documents. ``distance`` is null only when the base rules fail. Estimates that
    have not converged after ``max_steps`` are used as is, with a warning.

    Null text is treated as empty and fails. A null language or source forms its own group.
    Duplicate rows count once in the estimates and get the same result. Empty input gives empty
    output.
    """
    key = document_key("text", *group_by)
    levels = (
        F.to_json(F.struct(F.lit(n), *group_by[:n])) for n in range(len(group_by) + 1)
    )
    df = docs.select(*key, F.array(*map(F.xxhash64, levels)).alias("groups"), "text")
    stats = apply_arrow_udf(
        _compute_text_stats, "text", ", ".join(f"{name} long" for name in STAT_COLUMNS)
    )
    fail_expr = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    cutoff = chi_square_quantile(1 - false_positive_rate, len(FEATURES)) ** 0.5

    with workspace(docs.sparkSession) as materialize:
        df = with_struct_fields(df, stats).drop("text").dropDuplicates(DOC_KEY)
        df = materialize(df.withColumn("base_failed", F.expr(fail_expr)))
        parent_cols = [f"wider_{n}" for n in range(len(group_by))]
        features_df = df.filter("NOT base_failed").select(
            *DOC_KEY,
            F.array(*map(F.expr, FEATURES)).alias("vector"),
            *(
                F.col("groups")[n].alias(name)
                for n, name in enumerate([*parent_cols, "group"])
            ),
        )
        std_floors = list(FEATURES.values())
        distances = compute_robust_distances(
            materialize(features_df),
            std_floors,
            support_fraction,
            materialize,
            parent_cols,
            min_group_size,
            max_steps,
        )
        distances = distances.select(*DOC_KEY, F.sqrt("distance").alias("distance"))
        is_kept = ~F.col("base_failed") & (F.col("distance") <= cutoff)
        results = df.drop("groups").join(distances, DOC_KEY, "left")
        results = checkpoint(results.withColumn("kept", is_kept))
    return enrich_documents(docs, results, key)


def _compute_text_stats(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in iter_chunks(arrays):
        data, offsets = get_bytes_and_offsets(texts)
        byte_counts = count_bytes(data, offsets)
        n_spaces, n_symbols, n_capitals, n_punctuation = (
            byte_counts[:, list(charset.encode())].sum(axis=1)
            for charset in (
                string.whitespace,
                SYMBOLS,
                string.ascii_uppercase,
                string.punctuation,
            )
        )
        n_chars = np.diff(offsets) - byte_counts[:, 0x80:0xC0].sum(axis=1)
        starts, ends, n_words = find_word_spans(data, offsets)
        lines_per_doc = [
            [line for line in data[start:end].tobytes().split(b"\n") if line.strip()]
            for start, end in pairwise(offsets)
        ]
        yield to_struct_array(
            n_words=n_words,
            word_chars=n_chars - n_spaces,
            n_symbols=n_symbols,
            n_dup_lines=[len(lines) - len(set(lines)) for lines in lines_per_doc],
            n_repeat_words=_count_repeated_words(
                hash_spans(data, starts, ends), n_words
            ),
            n_lines=list(map(len, lines_per_doc)),
            n_capitals=n_capitals,
            n_punctuation=n_punctuation,
        )


def _count_repeated_words(
    word_hashes: np.ndarray, word_counts: np.ndarray
) -> np.ndarray:
    """Count the words in each text that belong to an n-gram repeated within that text."""
    ngrams, ngram_starts = hash_windows(word_hashes, word_counts, REPEAT_WINDOW)
    is_repeated = np.zeros(len(word_hashes), bool)
    for start, end in pairwise(
        np.searchsorted(ngram_starts, counts_to_offsets(word_counts))
    ):
        sorted_ngrams = np.sort(ngrams[start:end])
        duplicates = sorted_ngrams[1:][sorted_ngrams[1:] == sorted_ngrams[:-1]]
        if len(duplicates):
            repeat_starts = ngram_starts[start:end][
                np.isin(ngrams[start:end], duplicates)
            ]
            is_repeated[repeat_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return np.diff(counts_to_offsets(is_repeated)[counts_to_offsets(word_counts)])
