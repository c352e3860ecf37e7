"""Language identification using kernel ridge regression with string kernels.

Uses the blended-spectrum presence kernel (Ionescu, Popescu and Cahill, EMNLP 2014): the number of
character n-grams of length up to ``MAX_NGRAM_ORDER`` shared by two texts, normalized so that
self-similarity is 1. The Nystroem approximation restricts each language's one-vs-rest regression
to linear combinations of a small set of landmark texts.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natledger.llm.frames import (
    apply_arrow_udf,
    sample_per_label,
    with_struct_fields,
    workspace,
)
from natledger.llm.words import to_list_array, to_struct_array, iter_chunks

UNDETERMINED = "und"
MAX_NGRAM_ORDER = 4
SLOT_BITS = 20

BATCH_TEXTS = 64
CHUNK_CHARS = 65_536
TRAINING_TASKS = 8

_SPACE = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one row of ``weights`` per n-gram hash slot.

    A score is a weighted sum of kernel values and therefore linear in the text's n-gram features,
    so the landmark coefficients are stored as per-slot weights.
    """

    languages: tuple[str, ...]
    slots: np.ndarray
    weights: np.ndarray


def fit_language_model(
    docs: DataFrame,
    sample_per_language: int = 1_500,
    landmarks: int = 512,
    ridge: float = 0.01,
    max_languages: int = 500,
) -> LanguageModel:
    """Train a model that predicts ``lang`` from ``text``.

    Samples up to ``sample_per_language`` untruncated texts for each of the ``max_languages`` most
    frequent languages. Landmarks are drawn from the sample, split as evenly across languages as
    their text counts allow. Texts are deduplicated, and rows with a null language or no letters
    are ignored. If no rows remain, the model has no languages.
    """
    labelled_df = docs.select(F.col("lang").cast("string").alias("label"), "text")
    sample_df, label_counts = sample_per_label(
        labelled_df, sample_per_language, max_languages
    )
    languages = tuple(label_counts)
    quotas = np.arange(1, landmarks + 1)
    landmark_totals = np.minimum.outer(quotas, list(label_counts.values())).sum(axis=1)
    quota = int(quotas[landmark_totals < landmarks + len(label_counts)].max(initial=1))
    with workspace(docs.sparkSession) as materialize:
        sample_df = sample_df.filter(F.col("text").rlike(r"\p{L}")).repartition(
            TRAINING_TASKS
        )
        sample_df = materialize(sample_df)
        landmarks_df = sample_df.filter(F.col("row_no") <= quota)
        slots, landmark_matrix = _build_landmark_table(landmarks_df)
        if not len(slots):
            return LanguageModel((), slots, np.zeros((0, 0), np.float32))
        products = _compute_kernel_products(
            sample_df, slots, landmark_matrix, languages
        )
    n_landmarks = landmark_matrix.shape[1]
    scale = 1 / np.sqrt(landmark_matrix.sum(axis=0))
    blocks = np.array_split(landmark_matrix, len(landmark_matrix) // 4_096 + 1)
    landmark_kernel = sum(
        block.T @ block for block in map(np.float32, blocks)
    ) * np.outer(scale, scale)
    # The diagonal jitter keeps the system nonsingular when landmarks have identical n-grams.
    system_matrix = (
        products[:, :n_landmarks] + ridge * landmark_kernel + 1e-6 * np.eye(n_landmarks)
    )
    coefficients = scale[:, None] * np.linalg.solve(
        system_matrix, products[:, n_landmarks:]
    )
    weights = np.concatenate([block @ coefficients for block in blocks])
    return LanguageModel(languages, slots, weights.astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` in [0, 1], predicted from the full ``text`` only.

    Null texts and texts without letters get ``und`` with score 0, as does every row if the model
    has no languages. Ties are broken by language name. Rows are scored independently, so
    duplicates are preserved and empty input gives empty output.
    """
    return with_struct_fields(docs, _predict_language(docs, model))


def filter_known_languages(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.2
) -> DataFrame:
    """Keep the rows that score at least ``min_score`` for one of the model's languages.

    Drops texts that have no letters or resemble none of the trained languages, and leaves the
    remaining rows unchanged. If the model has no languages, only texts without letters are dropped.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    prediction = _predict_language(docs, model)
    return docs.filter(
        (prediction["lang_pred"] != UNDETERMINED) & (prediction["score"] >= min_score)
    )


class _NgramHasher:
    """Hashes character n-grams to slots, after lowercasing and collapsing non-letters to a space."""

    def __init__(self) -> None:
        self._folded = np.zeros(0x110000, np.uint32)
        self._column = np.zeros(2**SLOT_BITS, np.int32)

    def slots(self, text: str | None) -> np.ndarray:
        """Return the text's n-gram slots, possibly with duplicates. Empty if it has no letters."""
        if not text or not any(map(str.isalpha, text)):
            return np.zeros(0, np.intp)
        letters = self._letters(f" {text} ")
        if len(letters) <= CHUNK_CHARS:
            return self._hashed(letters)
        seen = np.zeros(2**SLOT_BITS, bool)
        for start in range(0, len(letters), CHUNK_CHARS):
            seen[
                self._hashed(letters[start : start + CHUNK_CHARS + MAX_NGRAM_ORDER])
            ] = True
        return np.flatnonzero(seen)

    def batches(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the active slots and L2-normalized presence vectors for each mini-batch of texts."""
        for chunk in iter_chunks([texts], 4 * CHUNK_CHARS):
            for start in range(0, len(chunk), BATCH_TEXTS):
                yield self._presence(chunk.slice(start, BATCH_TEXTS).to_pylist())

    def _presence(self, texts: Iterable[str | None]) -> tuple[np.ndarray, np.ndarray]:
        slots_per_text = [self.slots(text) for text in texts]
        seen = np.zeros(2**SLOT_BITS, bool)
        for slots in slots_per_text:
            seen[slots] = True
        active_slots = np.flatnonzero(seen)
        self._column[active_slots] = np.arange(len(active_slots))
        presence = np.zeros((len(slots_per_text), len(active_slots)), np.float32)
        for row, slots in zip(presence, slots_per_text):
            row[self._column[slots]] = 1
        presence /= np.sqrt(np.maximum(presence.sum(axis=1, keepdims=True), 1))
        return active_slots, presence

    def _letters(self, text: str) -> np.ndarray:
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        letters = self._folded[code_points]
        if not letters.all():
            for code_point in np.unique(code_points[letters == 0]):
                is_letter = unicodedata.category(chr(code_point))[0] in "LM"
                self._folded[code_point] = (
                    ord(chr(code_point).lower()[0]) if is_letter else _SPACE
                )
            letters = self._folded[code_points]
        is_letter = letters != _SPACE
        return letters[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]

    @staticmethod
    def _hashed(letters: np.ndarray) -> np.ndarray:
        hashes = np.zeros(len(letters), np.uint32)
        slots_per_order = []
        for order in range(min(MAX_NGRAM_ORDER, len(letters))):
            prefix_hashes = hashes[: len(letters) - order]
            hashes = (
                (prefix_hashes ^ (prefix_hashes >> 15)) + letters[order:]
            ) * np.uint32(0x9E3779B1)
            slots_per_order.append(hashes >> (32 - SLOT_BITS))
        return np.concatenate(slots_per_order, dtype=np.intp)


def _make_row_lookup(slots: np.ndarray, table: np.ndarray):
    """Return a function that looks up ``table`` rows by slot, giving zeros for unknown slots."""
    slot_to_row = np.full(2**SLOT_BITS, len(slots), np.int32)
    slot_to_row[slots] = np.arange(len(slots))
    padded_table = np.concatenate([table, np.zeros((1, table.shape[1]), table.dtype)])
    return lambda query_slots: padded_table.take(slot_to_row[query_slots], axis=0)


def _build_landmark_table(landmarks_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots used by any landmark and a boolean slot-by-landmark presence matrix."""

    def extract_distinct_slots(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = _NgramHasher()
        for texts in arrays:
            for active_slots, presence in hasher.batches(texts):
                slots = active_slots[np.nonzero(presence)[1]].astype(np.int32)
                yield to_list_array(slots, np.count_nonzero(presence, axis=1))

    slots_col = apply_arrow_udf(extract_distinct_slots, "text", "array<int>").alias(
        "slots"
    )
    table = landmarks_df.select("label", "row_no", slots_col).toArrow()
    slot_lists = table.sort_by([("label", "ascending"), ("row_no", "ascending")])[
        "slots"
    ]
    slots_per_landmark = [slot_list.values.to_numpy() for slot_list in slot_lists]
    slots = np.flatnonzero(
        np.bincount(np.concatenate([np.zeros(0, np.int32), *slots_per_landmark]))
    )
    landmark_matrix = np.zeros((len(slots), len(slots_per_landmark)), bool)
    for landmark_idx, landmark_slots in enumerate(slots_per_landmark):
        landmark_matrix[np.searchsorted(slots, landmark_slots), landmark_idx] = True
    return slots, landmark_matrix


def _compute_kernel_products(
    sample_df: DataFrame,
    slots: np.ndarray,
    landmark_matrix: np.ndarray,
    languages: tuple[str, ...],
) -> np.ndarray:
    """Return ``[K'K | K'Y]`` for the sample-by-landmark kernel matrix K and one-hot labels Y."""
    n_landmarks = landmark_matrix.shape[1]
    scale = 1 / np.sqrt(landmark_matrix.sum(axis=0))
    landmarks_bc = sample_df.sparkSession.sparkContext.broadcast(
        (slots, np.packbits(landmark_matrix, axis=1))
    )

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        hasher = _NgramHasher()
        lookup_rows = _make_row_lookup(*landmarks_bc.value)
        total = np.zeros((n_landmarks, n_landmarks + len(languages)))
        for batch in batches:
            dot_products = [
                presence
                @ np.unpackbits(
                    lookup_rows(active_slots), axis=1, count=n_landmarks
                ).astype(np.float32)
                for active_slots, presence in hasher.batches(batch["text"])
            ]
            kernel = np.concatenate(dot_products) * scale
            one_hot_labels = np.equal.outer(batch["label"].to_pylist(), languages)
            total += kernel.T @ np.hstack([kernel, one_hot_labels])
        yield pa.RecordBatch.from_pydict({"total": [total.tobytes()]})

    partial_sums = (
        sample_df.coalesce(TRAINING_TASKS)
        .mapInArrow(aggregate_partition, "total binary")
        .collect()
    )
    return sum(np.frombuffer(row.total) for row in partial_sums).reshape(
        n_landmarks, -1
    )


def _predict_language(docs: DataFrame, model: LanguageModel) -> Column:
    model_bc = docs.sparkSession.sparkContext.broadcast((model.slots, model.weights))
    labels = pa.array([UNDETERMINED, *model.languages])

    def predict(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = _NgramHasher()
        lookup_weights = _make_row_lookup(*model_bc.value)
        for texts in iter_chunks(arrays):
            batch_scores = []
            for active_slots, presence in hasher.batches(texts):
                undetermined_scores = np.where(presence.any(axis=1), -np.inf, 0)
                batch_scores.append(
                    np.column_stack(
                        [undetermined_scores, presence @ lookup_weights(active_slots)]
                    )
                )
            scores = np.concatenate(batch_scores)
            best_idx = scores.argmax(axis=1)
            best_score = scores.max(axis=1).clip(0, 1)
            yield to_struct_array(lang_pred=labels.take(best_idx), score=best_score)

    return apply_arrow_udf(predict, "text", "lang_pred string, score double")
