"""Exact substring deduplication: remove long repeated byte strings using suffix arrays.

A *window* is a substring of the minimum duplicate length. A corpus-wide suffix array doesn't fit
on one machine, so text is first partitioned into small shards that co-locate equal windows:

1. Texts are split into overlapping *segments* (identified by the ``stretch`` column). A window's
   *anchor* is its minimizer, the minimum hash of its k-grams, so equal windows have equal anchors.
2. An anchor's *home* is the earliest segment that contains it. Consecutive windows with the same
   home are shuffled there as one *passage*. Windows with a unique anchor can't be duplicates.
3. Each shard's suffix array groups equal windows, and all but the earliest are duplicates.

A skewed home is split into several shards, each with a copy of the home's own passages. A window
that is new in one of these shards may still occur in another, so it goes through the same steps
again with the hash of the whole window as its anchor. Hashes are only used for partitioning:
every removal is confirmed by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natledger.functions.text import REPLACEMENT_CHARACTER
from natledger.llm.frames import (
    DOC_KEY,
    document_key,
    join_skewed,
    let,
    apply_arrow_udf,
    enrich_documents,
    workspace,
)
from natledger.llm.lyndon_sort import build_suffix_arrays
from natledger.llm.words import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    iter_chunks,
    concat_ranges,
    find_run_starts,
    get_bytes_and_offsets,
    iter_chunk_ranges,
)
from natledger.session import Materializer, checkpoint

STRETCH_WINDOWS = 2_048
SHARD_BYTES = 16 * 1024
SORTED_BYTES = 2 * 1024 * 1024

_STRETCH = [*DOC_KEY, "start"]
_HASHED_BYTES = 64 * 1024
_COMPARED_BYTES = 1024 * 1024
_HASH_BASE = 0x9E3779B97F4A7C15
# A home's own passages come from a single segment, so this many homes are safe to broadcast.
_HOT_HOMES = 256
_SPANS = "array<struct<start: int, end: int>>"
_VERDICTS = "doc_order long, doc_hash long, start int, end int, data binary"


def remove_duplicate_substrings(docs: DataFrame, min_bytes: int = 100) -> DataFrame:
    """Remove from ``text`` every substring of at least ``min_bytes`` that also occurs earlier.

    Earlier means starting in a document with a smaller ``doc_id``, or at a smaller offset in the
    same document. Substrings are compared as UTF-8 bytes of the input, may overlap, and never span
    documents. Adds ``removed``, the maximal removed spans as ``start`` and ``end`` (exclusive) byte
    offsets, and ``kept``, the remaining bytes. ``text`` is replaced by those bytes, minus any
    partial characters at span boundaries.

    All rows are returned, and an empty input produces an empty result. Null text stays null and
    has an empty ``kept``. Texts are never truncated. Null IDs sort last, and different texts with
    the same ID are ordered by hash. Rows with the same ID and text count as one document and get
    the same result. Other columns are unchanged unless their names collide with the added ones.
    """

    def to_removed_struct(result: Column) -> Column:
        return F.struct(
            F.coalesce(result["spans"], F.array().cast(_SPANS)).alias("removed")
        )

    annotated = enrich_documents(
        docs,
        _find_duplicate_spans(docs, min_bytes),
        document_key("text"),
        to_removed_struct,
    )
    parts = _slice_outside_spans(_to_bytes("text"), F.col("removed"))
    text = F.when(
        F.size("removed") > 0, F.array_join(F.transform(parts, _trim_partial_utf8), "")
    )
    kept_bytes = F.array_join(parts, "").cast("binary")
    return annotated.withColumns({"kept": kept_bytes, "text": F.coalesce(text, "text")})


def _find_duplicate_spans(docs: DataFrame, width: int) -> DataFrame:
    """Return the ``DOC_KEY`` and duplicate ``spans`` of each document that has any."""
    if width < 1:
        raise ValueError(f"a repeat must be at least one byte long, not {width}")
    segments = _split_into_segments(docs, width)
    anchor_bytes = max(2 * width // 5, 1)
    duplicate_dfs = []
    with workspace(docs.sparkSession) as stage:
        # Only a hash collision causes a third iteration, and each one resolves at least its homes.
        while not duplicate_dfs or not segments.isEmpty():
            shards = _shards(
                _build_passages(segments, width, anchor_bytes, stage), stage
            )
            results = stage(
                shards.mapInArrow(_make_duplicate_detector(width), _VERDICTS)
            )
            duplicate_dfs.append(results.filter(F.isnull("data")))
            segments, anchor_bytes = results.dropna(subset="data").drop("end"), width
        spans_by_doc = reduce(DataFrame.union, duplicate_dfs).groupBy(DOC_KEY)
        return checkpoint(spans_by_doc.agg(_merge_spans("start", "end").alias("spans")))


def _split_into_segments(docs: DataFrame, width: int) -> DataFrame:
    """Split texts into segments, keyed by ``start``, so that each window lies in exactly one."""
    texts = docs.select(*document_key("text"), _to_bytes("text").alias("data"))
    starts = F.sequence(F.lit(0), F.length("data") - width, F.lit(STRETCH_WINDOWS))
    segment = F.substring("data", F.col("start") + 1, STRETCH_WINDOWS + width - 1)
    exploded = texts.filter(F.length("data") >= width).withColumn(
        "start", F.explode(starts)
    )
    return exploded.select(*_STRETCH, segment.alias("data"))


def _build_passages(
    segments: DataFrame, width: int, anchor_bytes: int, stage: Materializer
) -> DataFrame:
    """Return runs of windows that share a ``home``, with their source segment ID in ``stretch``."""

    def find_anchors(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            chunks = iter_chunks([array], _HASHED_BYTES)
            yield pa.concat_arrays(
                [_compute_anchor_runs(chunk, width, anchor_bytes) for chunk in chunks]
            )

    runs = apply_arrow_udf(
        find_anchors, "data", "struct<anchors: array<long>, ends: array<short>>"
    )
    anchored = stage(
        segments.select(*_STRETCH, runs.alias("runs"))
        .dropDuplicates(_STRETCH)
        .orderBy(_STRETCH)
        .select(*_STRETCH, F.monotonically_increasing_id().alias("stretch"), "runs.*")
    )
    occurrences = anchored.select(
        "stretch", "ends", F.posexplode("anchors").alias("nth", "anchor")
    )
    homes = occurrences.groupBy("anchor").agg(
        F.min("stretch").alias("home"), F.count("*").alias("uses")
    )
    run_bounds = "nvl(get(ends, nth - 1), 0S) AS first", "ends[nth] AS beyond"
    occurrences = occurrences.selectExpr("anchor", "stretch", *run_bounds)
    routes = (
        join_skewed(occurrences, stage(homes.filter("uses > 1")), "anchor", "uses")
        .groupBy("stretch", "home")
        .agg(_merge_spans("first", "beyond").alias("spans"))
        .join(anchored.select("stretch", *_STRETCH).hint("merge"), "stretch")
    )
    routed = segments.join(stage(routes).hint("merge"), _STRETCH)
    span_start = F.col("span.start").cast("int")
    span_end = F.col("span.end").cast("int")
    return stage(
        routed.withColumn("span", F.explode("spans")).select(
            *("home", "stretch", *DOC_KEY),
            (F.col("start") + span_start).alias("start"),
            F.substring(
                "data", span_start + 1, span_end - span_start + width - 1
            ).alias("data"),
        )
    )


def _shards(passages: DataFrame, stage: Materializer) -> DataFrame:
    """Group ``passages`` into one row per shard, each up to roughly ``SHARD_BYTES``.

    Only the first ``judged`` passages of a shard produce results. The rest are the home's own
    passages, replicated to every shard of a split home for comparison only.
    """
    passage = F.struct(
        "stretch", *_STRETCH, "data", F.expr("stretch = home").alias("is_home")
    )
    skewed_homes = stage(
        passages.groupBy("home")
        .agg(
            F.ceil(F.sum(F.length("data")) / SHARD_BYTES).alias("shards"),
            F.collect_set(F.when(F.expr("stretch = home"), passage)).alias("own"),
        )
        .filter("shards > 1")
    )
    shards = (
        join_skewed(passages, skewed_homes.drop("own"), "home", "shards", "left")
        .groupBy("home", F.pmod(F.xxhash64("stretch", "start"), "shards"))
        .agg(F.collect_set(passage).alias("passages"))
    )
    return join_skewed(
        stage(shards), skewed_homes, "home", "shards", "left", _HOT_HOMES
    ).select(
        F.coalesce(F.concat("passages", "own"), "passages").alias("passages"),
        F.size("passages").alias("judged"),
        F.isnotnull("own").alias("is_split"),
    )


def _make_duplicate_detector(
    width: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def detect_duplicates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shards in batches:
            passages, shard_ids = _flatten_shards(shards)
            lengths = pc.binary_length(passages.field("data")).to_numpy()
            unique_indexes, _ = _deduplicate_passages(passages, shard_ids)
            sizes = np.bincount(shard_ids[unique_indexes], lengths[unique_indexes])
            # Batch shards by size: suffix sorting a batch takes as many steps as its longest shard.
            order = np.argsort(sizes)
            costs = (sizes + np.bincount(shard_ids, lengths) / 2)[order]
            for start, count in iter_chunk_ranges(
                counts_to_offsets(costs), SORTED_BYTES
            ):
                yield _detect_duplicate_windows(
                    shards.take(order[start : start + count]), width
                )

    return detect_duplicates


def _detect_duplicate_windows(shards: pa.RecordBatch, width: int) -> pa.RecordBatch:
    """Return spans of duplicate windows (null ``data``) and unresolved ones (with ``data``)."""
    passages, shard_ids = _flatten_shards(shards)
    unique_indexes, inverse = _deduplicate_passages(passages, shard_ids)
    data, offsets = get_bytes_and_offsets(passages.field("data").take(unique_indexes))
    suffixes = build_suffix_arrays(
        data, offsets[counts_to_offsets(np.bincount(shard_ids[unique_indexes]))]
    )
    starts = passages.field("start").to_numpy()
    counts = np.diff(offsets)[inverse] - width + 1
    windows = concat_ranges(offsets[inverse], counts)
    intervals = _find_suffix_intervals(data, suffixes, windows, width)
    segment_ranks = np.unique(passages.field("stretch"), return_inverse=True)[1]
    positions = concat_ranges(segment_ranks << 32 | starts, counts)
    earliest = np.full(len(data), 2**63 - 1)
    np.minimum.at(earliest, intervals, positions)
    is_duplicate = positions > earliest[intervals]

    shard_starts = find_run_starts(shard_ids)
    is_primary = (
        np.arange(len(passages))
        < (shard_starts + shards["judged"].to_numpy())[shard_ids]
    )
    needs_recheck = np.array(shards["is_split"])[shard_ids] & ~np.array(
        passages.field("is_home")
    )
    passage_ids = np.repeat(np.arange(len(passages)), counts)
    run_starts = find_run_starts(passage_ids, is_duplicate)
    lengths = np.diff(run_starts, append=len(windows)) + width - 1
    should_emit = is_primary[passage_ids[run_starts]] & (
        is_duplicate[run_starts] | needs_recheck[passage_ids[run_starts]]
    )
    run_starts = run_starts[should_emit]
    lengths = lengths[should_emit]
    passage_ids, data_offsets = passage_ids[run_starts], windows[run_starts]
    span_starts = starts[passage_ids] + data_offsets - offsets[inverse[passage_ids]]
    spans = zip(
        data_offsets.tolist(), lengths.tolist(), is_duplicate[run_starts].tolist()
    )
    unresolved_data = [
        None if is_dup else data[offset : offset + size].tobytes()
        for offset, size, is_dup in spans
    ]
    return pa.record_batch(
        {
            **{name: passages.field(name).take(passage_ids) for name in DOC_KEY},
            "start": pa.array(span_starts, pa.int32()),
            "end": pa.array(span_starts + lengths, pa.int32()),
            "data": pa.array(unresolved_data, pa.binary()),
        }
    )


def _flatten_shards(shards: pa.RecordBatch) -> tuple[pa.StructArray, np.ndarray]:
    """Return all passages and the shard index of each."""
    counts = shards["passages"].value_lengths().to_numpy()
    return shards["passages"].flatten(), np.repeat(np.arange(len(shards)), counts)


def _deduplicate_passages(
    passages: pa.StructArray, shard_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Deduplicate passage data within each shard, returning unique and inverse indexes."""
    codes = passages.field("data").dictionary_encode().indices.to_numpy()
    return np.unique(shard_ids << 32 | codes, return_index=True, return_inverse=True)[
        1:
    ]


def _find_suffix_intervals(
    data: np.ndarray, suffixes: np.ndarray, windows: np.ndarray, width: int
) -> np.ndarray:
    """For each window, return the ID of the suffix array interval whose suffixes start with it."""
    is_window_start = np.zeros(len(data), bool)
    is_window_start[windows] = True
    suffixes = suffixes[is_window_start[suffixes]]
    substrings = np.ndarray(len(data) - width + 1, f"S{width}", data, strides=1)
    is_boundary = np.zeros(len(suffixes), bool)
    batch_size = _COMPARED_BYTES // width + 1
    for start in range(1, len(suffixes), batch_size):
        batch = substrings[suffixes[start - 1 : start + batch_size]]
        is_boundary[start : start + batch_size] = batch[1:] != batch[:-1]
    interval_ids = np.zeros(len(data), np.intp)
    interval_ids[suffixes] = np.cumsum(is_boundary)
    return interval_ids[windows]


def _compute_anchor_runs(
    segments: pa.Array, width: int, anchor_bytes: int
) -> pa.StructArray:
    """Run-length encode each segment's window minimizers as ``anchors`` and run ``ends``."""
    data, offsets = get_bytes_and_offsets(segments)
    word_bytes = min(anchor_bytes, 8)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    hashes = np.ndarray(len(data) - word_bytes + 1, "<u8", padded, strides=1) << 8 * (
        8 - word_bytes
    )
    hashes ^= hashes >> 32
    for shift in _doubling_shifts(word_bytes, anchor_bytes):
        hashes = (
            hashes[:-shift] * np.uint64(pow(_HASH_BASE, shift, 2**64)) + hashes[shift:]
        )
    anchors = hashes = (hashes * np.uint64(_HASH_BASE | 1)).view(np.int64)
    for shift in _doubling_shifts(1, width - anchor_bytes + 1):
        anchors = np.minimum(anchors[:-shift], anchors[shift:])
    window_limits = offsets[1:] - width + 1
    is_boundary = np.ones(len(anchors) + 1, bool)
    is_boundary[1:-1] = anchors[1:] != anchors[:-1]
    is_boundary[offsets[:-1]] = is_boundary[window_limits] = True
    # In periodic text an anchor recurs within its own run. Count that as a second occurrence.
    recurrences = np.flatnonzero(
        (hashes[-len(anchors) :] == anchors) & ~is_boundary[:-1]
    )
    is_boundary[
        recurrences[
            find_run_starts(np.searchsorted(np.flatnonzero(is_boundary), recurrences))
        ]
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    segment_ids = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    valid_runs = np.flatnonzero(boundaries[:-1] < window_limits[segment_ids])
    ends = (boundaries[valid_runs + 1] - offsets[segment_ids[valid_runs]]).astype(
        np.int16
    )
    counts = np.bincount(segment_ids[valid_runs])
    return to_struct_array(
        anchors=to_list_array(anchors[boundaries[valid_runs]], counts),
        ends=to_list_array(ends, counts),
    )


def _doubling_shifts(current_length: int, length: int) -> Iterator[int]:
    """Yield the shifts that extend ranges of ``current_length`` to ``length`` by doubling."""
    while current_length < length:
        shift = min(current_length, length - current_length)
        yield shift
        current_length += shift


def _to_bytes(text: str) -> Column:
    return F.coalesce(text, F.lit("")).cast("binary")


def _merge_spans(start: str, end: str) -> Column:
    """Aggregate a group's spans, merging those that are adjacent or overlapping.

    With starts and ends sorted independently, there is a gap wherever an end is less than the
    next start.
    """

    def merge(bounds: Column) -> Column:
        starts, ends = bounds["starts"], bounds["ends"]
        merged_starts = F.filter(
            starts, lambda pos, i: (i == 0) | (pos > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda pos, i: F.nvl(pos < F.get(starts, i + 1), F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    starts, ends = (F.sort_array(F.collect_list(name)) for name in (start, end))
    return let(F.struct(starts.alias("starts"), ends.alias("ends")), merge)


def _slice_outside_spans(data: Column, spans: Column) -> Column:
    """Return the byte slices outside sorted ``spans`` as strings, which Spark doesn't validate."""

    def slice_gaps(content: Column) -> Column:
        starts = F.array_prepend(spans["end"], 0)
        ends = F.array_append(spans["start"], F.length(content))
        return F.zip_with(starts, ends, lambda a, b: F.substring(content, a + 1, b - a))

    return let(data, slice_gaps).cast("array<string>")


def _trim_partial_utf8(part: Column) -> Column:
    trimmed = F.btrim(F.make_valid_utf8(part), F.lit(REPLACEMENT_CHARACTER))
    return F.when(F.is_valid_utf8(part), part).otherwise(trimmed)
