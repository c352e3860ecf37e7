"""Convert texts to sets of shingles (word n-grams), globally ordered from rare to frequent.

A shingle that occurs in only one text can't contribute to an overlap, and shingles that occur in
exactly the same texts always contribute together. Each set is therefore stored as *tokens*: one
per equivalence class of shingles, weighted by the size of the class. Two near-duplicates of any
length then share just a few high-weight tokens.

For the shuffle, shingles are packed into one row per bucket, at about nine bytes per shingle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natledger.llm.frames import apply_arrow_udf, with_struct_fields
from natledger.llm.words import (
    MAX_CHUNK_BYTES,
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    iter_chunks,
    distinct_per_text,
    lower_ascii,
    concat_ranges,
    find_run_starts,
    mix64,
    hash_spans,
    get_bytes_and_offsets,
    hash_windows,
    find_word_spans,
)

SHINGLES_PER_BUCKET = 500_000

# To avoid skew, hot shingles (those in very many texts) are spread over all buckets. They are
# detected by sampling; which ones are detected affects only the token order, never the results.
SAMPLE_ONE_IN = 1_024
HOT_SAMPLE_THRESHOLD = 16
MAX_HOT_SHINGLES = 1_000_000

# A token's high bits hold its level, which grows with document frequency; the low 56 are a hash.
_HOT_LEVEL = 127
_PACKED = "bucket long, count long, first_owner long, owners binary, items binary, weights binary"
_PACKED_SCHEMA = pa.schema(
    (name, pa.int64() if type_name == "long" else pa.binary())
    for name, type_name in map(str.split, _PACKED.split(","))
)


def compute_shingle_hashes(
    texts: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's distinct shingles, and the count per text."""
    data, offsets = get_bytes_and_offsets(texts)
    starts, ends, counts = find_word_spans(data, offsets)
    word_hashes = hash_spans(lower_ascii(data), starts, ends)
    padding = np.where(counts > 0, np.maximum(ngram_size - counts, 0), 0)
    word_hashes = np.insert(
        word_hashes, np.repeat(counts_to_offsets(counts)[1:], padding), 0
    )
    shingles, _ = hash_windows(word_hashes, counts + padding, ngram_size)
    return distinct_per_text(shingles, np.maximum(counts + padding - ngram_size + 1, 0))


def with_set_sizes(texts: DataFrame, ngram_size: int) -> DataFrame:
    """Add the ``size`` of each ``text``'s shingle set and a small ``sample`` of its shingles."""

    def count_and_sample(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in iter_chunks(arrays):
            shingles, sizes = compute_shingle_hashes(chunk, ngram_size)
            offsets = counts_to_offsets(sizes)
            prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
            salted_hashes = mix64(
                shingles + np.repeat(np.diff(prefix_sums[offsets]), sizes)
            )
            sampled = np.flatnonzero(salted_hashes < 2**64 // SAMPLE_ONE_IN)
            counts = np.diff(np.searchsorted(sampled, offsets))
            yield to_struct_array(
                size=sizes,
                sample=to_list_array(shingles[sampled].view(np.int64), counts),
            )

    return with_struct_fields(
        texts,
        apply_arrow_udf(count_and_sample, "text", "size long, sample array<long>"),
    )


def build_ordered_token_sets(
    texts: DataFrame, ngram_size: int, threshold: Fraction
) -> DataFrame:
    """Return each ``set_id`` with its sorted ``tokens``, their ``weights`` and token ``prefix``.

    ``texts`` must be materialized and have ``set_id`` plus the columns from ``with_set_sizes``.
    If the similarity of two sets is at least ``threshold``, their first common token is in both
    prefixes (prefix filtering). Sets that overlap too little with all others combined are dropped.
    """
    sc = texts.sparkSession.sparkContext
    total_shingles = texts.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        math.ceil(total_shingles / SHINGLES_PER_BUCKET), 4 * sc.defaultParallelism
    )
    hot_shingles = sc.broadcast(_find_frequent_shingles(texts))

    def partition_shingles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["set_id"].to_numpy()
            for chunk in iter_chunks([batch["text"]], 2 * MAX_CHUNK_BYTES):
                shingles, sizes = compute_shingle_hashes(chunk, ngram_size)
                owners = np.repeat(ids[: len(chunk)], sizes)
                ids = ids[len(chunk) :]
                partition_keys = np.where(
                    _isin_sorted(shingles, hot_shingles.value),
                    owners.view(np.uint64),
                    shingles,
                )
                yield from _pack_buckets(
                    partition_keys % num_buckets, owners, shingles
                ).to_batches()

    bucketed = (
        texts.select("set_id", "text")
        .mapInArrow(partition_shingles, _PACKED)
        .groupBy("bucket")
    )
    shared_tokens = bucketed.applyInArrow(
        lambda packed: _extract_shared_tokens(packed, hot_shingles.value, num_buckets),
        _PACKED,
    )
    sizes = texts.select(
        (F.col("set_id") % num_buckets).alias("bucket"), "set_id", "size"
    )
    return (
        shared_tokens.groupBy("bucket")
        .cogroup(sizes.groupBy("bucket"))
        .applyInArrow(
            lambda packed, set_sizes: _assemble_token_sets(
                packed, set_sizes, threshold
            ),
            "set_id long, tokens array<long>, weights array<int>, prefix array<long>",
        )
    )


def _find_frequent_shingles(texts: DataFrame) -> np.ndarray:
    counts = (
        texts.select(F.explode("sample").alias("shingle")).groupBy("shingle").count()
    )
    frequent = counts.filter(F.col("count") >= HOT_SAMPLE_THRESHOLD).orderBy(
        F.desc("count"), "shingle"
    )
    hot_shingles = frequent.limit(MAX_HOT_SHINGLES).toArrow()["shingle"].to_numpy()
    return np.sort(hot_shingles.astype(np.uint64))


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )


def _extract_shared_tokens(
    packed: pa.Table, hot_shingles: np.ndarray, num_buckets: int
) -> pa.Table:
    """Convert a bucket's shingles that occur in multiple texts to tokens, rebucketed by set ID."""
    owners, shingles, _ = _unpack_buckets(packed)
    order = np.argsort(shingles)
    owners, shingles = owners[order], shingles[order]
    run_starts = find_run_starts(shingles)
    doc_freqs = np.diff(run_starts, append=len(shingles))
    class_hashes = np.add.reduceat(mix64(~owners.view(np.uint64)), run_starts)
    is_hot = _isin_sorted(shingles[run_starts], hot_shingles)
    is_shared = is_hot | (doc_freqs > 1)
    run_starts, doc_freqs, class_hashes, is_hot = (
        arr[is_shared] for arr in (run_starts, doc_freqs, class_hashes, is_hot)
    )

    # Keep low frequencies exact so tokens unique to a duplicate group sort before its other tokens.
    levels = np.minimum(
        np.minimum(doc_freqs, 60 + 3 * np.log2(doc_freqs)), _HOT_LEVEL - 1
    )
    levels = np.where(is_hot, _HOT_LEVEL, levels)
    tokens = (levels.astype(np.uint64) << 56) | (
        np.where(is_hot, shingles[run_starts], class_hashes) >> 8
    )
    tokens, first_indexes, weights = np.unique(
        tokens, return_index=True, return_counts=True
    )
    doc_freqs = doc_freqs[first_indexes]
    owners = owners[concat_ranges(run_starts[first_indexes], doc_freqs)]
    order = np.argsort(owners)
    tokens, weights = (np.repeat(arr, doc_freqs)[order] for arr in (tokens, weights))
    return _pack_buckets(owners[order] % num_buckets, owners[order], tokens, weights)


def _assemble_token_sets(
    packed: pa.Table, set_sizes: pa.Table, threshold: Fraction
) -> pa.Table:
    """Build the token sets and prefixes for one bucket of texts."""
    owners, tokens, weights = _unpack_buckets(packed)
    set_sizes = set_sizes.sort_by("set_id")
    ids = set_sizes["set_id"].to_numpy()
    sizes = set_sizes["size"].to_numpy()
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    owners = np.searchsorted(ids, owners)
    is_candidate = np.bincount(owners, weights, len(ids)) >= np.maximum(min_overlaps, 1)
    order = np.flatnonzero(is_candidate[owners])
    order = order[np.lexsort((tokens[order], owners[order]))]
    run_starts = find_run_starts(owners[order], tokens[order])
    owners = owners[order][run_starts]
    tokens = tokens[order][run_starts].view(np.int64)
    weights = np.add.reduceat(weights[order], run_starts)

    counts = np.bincount(owners, minlength=len(ids))
    cum_weights = counts_to_offsets(weights)
    in_prefix = (
        cum_weights[counts_to_offsets(counts)[1:]][owners] - cum_weights[:-1]
        >= min_overlaps[owners]
    )
    prefix_counts = np.bincount(owners[in_prefix], minlength=len(ids))
    return pa.table(
        {
            "set_id": ids[is_candidate],
            "tokens": to_list_array(tokens, counts[is_candidate]),
            "weights": to_list_array(weights.astype(np.int32), counts[is_candidate]),
            "prefix": to_list_array(tokens[in_prefix], prefix_counts[is_candidate]),
        }
    )


def _pack_buckets(
    buckets: np.ndarray,
    owners: np.ndarray,
    items: np.ndarray,
    weights: np.ndarray | None = None,
) -> pa.Table:
    """Pack items into one row per bucket. Owner IDs are delta-encoded, so compact when sorted."""
    order = np.argsort(_downcast(buckets), kind="stable")
    rows = []
    for indexes in np.split(order, find_run_starts(buckets[order]))[1:]:
        ids = owners[indexes]
        deltas = _downcast(np.diff(ids, prepend=ids[0]).view(np.uint64)).tobytes()
        weight_bytes = b"" if weights is None else _downcast(weights[indexes]).tobytes()
        values = (
            int(buckets[indexes[0]]),
            len(indexes),
            ids[0],
            deltas,
            items[indexes].tobytes(),
            weight_bytes,
        )
        rows.append(dict(zip(_PACKED_SCHEMA.names, values)))
    return pa.Table.from_pylist(rows, _PACKED_SCHEMA)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max(initial=0)))


def _unpack_buckets(packed: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    def decode_ints(data: bytes, count: int) -> np.ndarray:
        return np.frombuffer(data, f"<u{len(data) // count or 1}").astype(np.int64)

    owners, items, weights = ([np.zeros(0, np.int64)] for _ in range(3))
    for row in packed.to_pylist():
        owners.append(
            row["first_owner"] + np.cumsum(decode_ints(row["owners"], row["count"]))
        )
        items.append(decode_ints(row["items"], row["count"]))
        weights.append(decode_ints(row["weights"], row["count"]))
    return (
        np.concatenate(owners),
        np.concatenate(items).view(np.uint64),
        np.concatenate(weights),
    )
