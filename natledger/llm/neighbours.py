"""Exact k-nearest-neighbour search by cosine similarity, as a block join of queries and corpus.

Each tile multiplies int8-quantised vectors with a known quantisation error, so every product gives
bounds on the true cosine. Only pairs that these bounds can't prune are rescored in double precision
and pushed onto the query's top-k heap. The result is therefore exact.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natledger.operators.ordering import top_n_per_group

TILE_ROWS = 512

# Allows for floating-point error in the bounds themselves.
_EPSILON = 1e-9
_RESCORE_BATCH_VALUES = 2**20
_RESULT_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())]
)


def find_nearest_neighbours(
    queries: DataFrame, corpus: DataFrame, k: int = 5, block_rows: int = 4_096
) -> DataFrame:
    """Return each query's ``k`` nearest corpus rows as ``query_id, rank, vec_id, score``.

    Both inputs need ``vec_id`` and ``embedding`` columns. The score is the cosine similarity in
    double precision, and ties go to the smaller id. A task holds about ``block_rows`` rows of each
    input.

    Corpus rows with the query's own id are excluded. Rows are ignored if the id or vector is null,
    or the vector is empty, zero or has a null or non-finite component. Only vectors of the same
    dimension are compared. Queries are deduplicated by id, keeping the smallest vector; duplicate
    corpus rows remain separate candidates. A query without candidates produces no rows.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    n_query_blocks, n_corpus_blocks = (
        max(math.ceil(df.count() / block_rows), 1) for df in (queries, corpus)
    )
    # Too few blocks would leave most cores idle.
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    n_corpus_blocks = max(n_corpus_blocks, parallelism // n_query_blocks)
    grouped_queries = (
        _usable(queries).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )
    grouped_queries = _group_by_block_pair(
        grouped_queries,
        _assign_block(n_query_blocks),
        _explode_all_blocks(n_corpus_blocks),
    )
    grouped_corpus = _group_by_block_pair(
        _usable(corpus),
        _explode_all_blocks(n_query_blocks),
        _assign_block(n_corpus_blocks),
    )
    candidates = grouped_queries.cogroup(grouped_corpus).applyInArrow(
        lambda left, right: _search_block_pair(left, right, k),
        "query_id long, vec_id long, score double",
    )
    top_k = top_n_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select(
        "query_id", F.col("row_no").cast("int").alias("rank"), "vec_id", "score"
    )


def _usable(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    is_nonzero = F.exists("embedding", lambda value: value != 0)
    df = df.select(F.col("vec_id").cast("long"), "embedding")
    return df.filter(F.col("vec_id").isNotNull() & is_finite & is_nonzero)


def _assign_block(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(n_blocks)).cast("int")


def _explode_all_blocks(n_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))


def _group_by_block_pair(df: DataFrame, query_block: Column, corpus_block: Column):
    df = df.withColumn("query_block", query_block).withColumn(
        "corpus_block", corpus_block
    )
    df = df.withColumn("length", F.size("embedding"))
    return df.groupBy("query_block", "corpus_block", "length")


@dataclass(frozen=True)
class _QuantisedTile:
    """A batch of vectors, each within L2 distance ``error`` of ``step * codes`` once normalised."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    codes: np.ndarray
    step: np.ndarray
    error: np.ndarray


def _quantise_vectors(table: pa.Table) -> _QuantisedTile:
    flat = table["embedding"].combine_chunks().flatten().cast(pa.float64()).to_numpy()
    vectors = flat.reshape(len(table), -1)
    # Scaling by a power of two preserves cosines and keeps the squares within float range.
    vectors = np.ldexp(
        vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    )
    norms = np.sqrt((vectors * vectors).sum(axis=1))
    unit_vectors = vectors / norms[:, None]
    step = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / step[:, None]).astype(np.int8)
    error = np.linalg.norm(unit_vectors - codes * step[:, None], axis=1)
    return _QuantisedTile(
        table["vec_id"].to_numpy(), vectors, norms, codes, step, error
    )


def _search_block_pair(queries: pa.Table, corpus: pa.Table, k: int) -> pa.Table:
    corpus_tiles = [
        _quantise_vectors(corpus.slice(offset, TILE_ROWS))
        for offset in range(0, len(corpus), TILE_ROWS)
    ]
    results = []
    for start in range(0, len(queries), TILE_ROWS):
        query_tile = _quantise_vectors(queries.slice(start, TILE_ROWS))
        heaps = [[] for _ in query_tile.ids]
        for corpus_tile in corpus_tiles:
            _update_top_k(query_tile, corpus_tile, heaps, k)
        for query_id, heap in zip(query_tile.ids.tolist(), heaps):
            results += [(query_id, -negated_id, score) for score, negated_id in heap]
    return pa.Table.from_pylist(
        [dict(zip(_RESULT_SCHEMA.names, row)) for row in results], _RESULT_SCHEMA
    )


def _update_top_k(
    query_tile: _QuantisedTile, corpus_tile: _QuantisedTile, heaps: list[list], k: int
) -> None:
    """Update each query's min-heap of its ``k`` best matches so far."""
    thresholds = np.array([heap[0][0] if len(heap) == k else -np.inf for heap in heaps])
    rows, columns = _prune_candidates(query_tile, corpus_tile, thresholds, k)
    scores = _cosine_similarities(query_tile, corpus_tile, rows, columns)
    ids = corpus_tile.ids[columns]
    # Many identical vectors can all survive pruning, but only a query's top k can enter its heap.
    top_k = np.lexsort((ids, -scores, rows))[
        np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    ]
    for row, score, vec_id in zip(
        rows[top_k], scores[top_k].tolist(), ids[top_k].tolist()
    ):
        push = heapq.heappushpop if len(heaps[row]) == k else heapq.heappush
        push(heaps[row], (score, -vec_id))


def _prune_candidates(
    query_tile: _QuantisedTile,
    corpus_tile: _QuantisedTile,
    thresholds: np.ndarray,
    k: int,
) -> tuple[np.ndarray, ...]:
    # NumPy has no fast integer matrix multiply, but floats represent these integer sums exactly.
    dtype = np.float32 if query_tile.codes.shape[1] * 127**2 < 2**24 else np.float64
    products = query_tile.codes.astype(dtype) @ corpus_tile.codes.astype(dtype).T
    approx_scores = products * np.outer(query_tile.step, corpus_tile.step)
    margin = np.outer(1 + query_tile.error, 1 + corpus_tile.error) - 1 + _EPSILON
    is_different_id = query_tile.ids[:, None] != corpus_tile.ids
    if len(corpus_tile.ids) >= k:
        lower_bounds = np.where(is_different_id, approx_scores - margin, -np.inf)
        thresholds = np.maximum(
            thresholds, np.partition(lower_bounds, -k, axis=1)[:, -k]
        )
    return np.nonzero(is_different_id & (approx_scores + margin >= thresholds[:, None]))


def _cosine_similarities(
    query_tile: _QuantisedTile,
    corpus_tile: _QuantisedTile,
    rows: np.ndarray,
    columns: np.ndarray,
) -> np.ndarray:
    dot_products = np.zeros(len(rows))
    batch_size = _RESCORE_BATCH_VALUES // query_tile.vectors.shape[1] + 1
    for start in range(0, len(rows), batch_size):
        batch = slice(start, start + batch_size)
        dot_products[batch] = (
            query_tile.vectors[rows[batch]] * corpus_tile.vectors[columns[batch]]
        ).sum(axis=1)
    return dot_products / (query_tile.norms[rows] * corpus_tile.norms[columns])
