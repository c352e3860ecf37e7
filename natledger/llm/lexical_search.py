"""Top-k BM25 search over a corpus for a set of query items, such as benchmark questions.

Scores use integer arithmetic, so they don't depend on summation order. The corpus is never
shuffled: each task restricts its documents to the query vocabulary, indexes them in
frequent-pattern trees (FP-trees), and emits only the top k hits per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natledger.functions.measures import total
from natledger.llm.fp_tree import DocumentTree, ItemBatch, TopKResults
from natledger.llm.frames import apply_arrow_udf, workspace
from natledger.llm.words import (
    to_list_array,
    to_struct_array,
    counts_to_offsets,
    iter_chunks,
    lower_ascii,
    find_masked_spans,
    get_bytes_and_offsets,
    iter_chunk_ranges,
)
from natledger.operators.ordering import top_n_per_group
from natledger.session import checkpoint

BLOCK_BYTES = 8 * 1024 * 1024
TREE_ENTRIES = 1_000_000

# Per-task overhead of one top-k entry, in equivalent bytes of query text.
_LEADER_BYTES = 16
_IS_TERM_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])
_HITS = pa.schema({"item_no": pa.int64(), "doc_id": pa.int64(), "score": pa.int64()})


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters, with ``k1`` in tenths and ``b`` in hundredths.

    Let N be the number of documents, L their total length in terms, df a term's document
    frequency, and tf its frequency in a document of length n. Each occurrence of the term in the
    query adds the following to the score, where all divisions but the first round down::

        floor(1000 * ln((2N + 2) / (2df + 1))) * (10^9 * tf / (1000 * tf + k1 * m))
        where m = 100 - b + b * n * N / L
    """

    k1: int = 8
    b: int = 75

    def __post_init__(self) -> None:
        if self.k1 < 1 or not 0 <= self.b < 100:
            raise ValueError(
                f"k1 must be positive and b from 0 to 99, unlike in {self}"
            )

    def weight(self, doc_freq: int, n_docs: int) -> int:
        return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * doc_freq + 1)))

    def norm(self, length: str, n_docs: int, n_terms: int) -> Column:
        """Return the length normalization term ``k1 * m``.

        Uses decimals because the intermediate product can overflow 64 bits on a large corpus.
        """
        scaled_length = F.expr(
            f"CAST({length} AS DECIMAL(12)) * {self.b * n_docs}BD div {n_terms}"
        )
        return self.k1 * (100 - self.b + scaled_length)


def search(
    items: DataFrame, docs: DataFrame, k: int = 10, bm25: BM25Params = BM25Params()
) -> DataFrame:
    """Return each item's top ``k`` documents scoring above 0, as ``item_id, rank, doc_id, score``.

    Both inputs need an id and a ``text`` column; other columns are ignored. A term is a run of
    ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. Texts are never truncated.
    Null texts and texts without terms are ignored, and the result is empty if either input is.

    Ties are broken by ascending ``doc_id``, nulls last. Duplicate documents are counted and ranked
    separately. Items are deduplicated on id and text; distinct items with the same id or a null id
    are searched independently. The corpus is scanned once per ``BLOCK_BYTES`` of items.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    queries_df = items.select("item_id", "text").filter(F.col("text") != "").distinct()
    queries_df = checkpoint(
        queries_df.withColumn("item_no", F.monotonically_increasing_id())
    )
    total_bytes = queries_df.agg(
        total(F.octet_length("text") + k * _LEADER_BYTES)
    ).first()[0]
    n_blocks = total_bytes // BLOCK_BYTES + 1
    block_id = F.pmod(F.xxhash64("item_no"), F.lit(n_blocks))
    blocks = (
        queries_df.filter(block_id == i)["item_no", "text"] for i in range(n_blocks)
    )
    block_results = (
        _search_query_block(block_df.toArrow(), docs, k, bm25) for block_df in blocks
    )
    ranked_df = reduce(DataFrame.union, block_results).join(queries_df, "item_no")
    return ranked_df.select(
        "item_id", F.col("row_no").cast("int").alias("rank"), "doc_id", "score"
    )


def _search_query_block(
    queries: pa.Table, docs: DataFrame, k: int, bm25: BM25Params
) -> DataFrame:
    spark = docs.sparkSession
    tokens, lengths = _terms(queries["text"].combine_chunks())
    encoded_tokens = tokens.dictionary_encode()
    with workspace(spark) as materialize:
        vectors_df = materialize(_build_term_vectors(docs, encoded_tokens.dictionary))
        n_docs, n_terms = vectors_df.agg(
            F.count_if(F.col("length") > 0), total("length")
        ).first()
        doc_freq_table = (
            vectors_df.select(F.explode("terms").alias("term"))
            .groupBy("term")
            .count()
            .toArrow()
        )
        doc_freqs = np.zeros(len(encoded_tokens.dictionary), np.int64)
        doc_freqs[doc_freq_table["term"].to_numpy()] = doc_freq_table[
            "count"
        ].to_numpy()
        ranks = np.argsort(np.argsort(-doc_freqs, kind="stable"))
        idf = np.array(
            [bm25.weight(doc_freq, n_docs) for doc_freq in doc_freqs.tolist()], np.int64
        )

        sizes, term_ids, term_freqs = _count_terms(
            encoded_tokens.indices.to_numpy(), lengths
        )
        query_indices = np.flatnonzero(sizes)
        # Broadcast only plain values, because a broadcast can't ship class definitions.
        query_fields = (
            query_indices,
            sizes[query_indices],
            ranks[term_ids],
            idf[term_ids] * term_freqs,
        )
        queries_bc = spark.sparkContext.broadcast(
            (query_fields, ranks, queries["item_no"].to_pylist())
        )

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            fields, term_ranks, item_nos = queries_bc.value
            yield _search_partition_top_k(
                batches, ItemBatch(*fields), term_ranks, item_nos, k
            )

        norm = bm25.norm("length", n_docs, max(n_terms, 1))
        candidates_df = vectors_df.filter(F.size("terms") > 0).withColumn("norm", norm)
        hits_df = candidates_df.mapInArrow(
            search_partition, "item_no long, doc_id long, score long"
        )
        order_by = [F.desc("score"), F.asc_nulls_last("doc_id")]
        return checkpoint(top_n_per_group(hits_df, ["item_no"], order_by, k))


def _build_term_vectors(docs: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Return each document's ``length``, its in-vocabulary ``terms`` and their ``counts``."""
    vocabulary_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def vectorize(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_chunks(arrays):
            tokens, lengths = _terms(texts)
            token_ids = (
                pc.index_in(tokens, vocabulary_bc.value).fill_null(-1).to_numpy()
            )
            sizes, terms, counts = _count_terms(token_ids, lengths)
            terms, counts = (
                to_list_array(values.astype(np.int32), sizes)
                for values in (terms, counts)
            )
            yield to_struct_array(length=lengths, terms=terms, counts=counts)

    return_type = "struct<length: long, terms: array<int>, counts: array<int>>"
    vector_col = apply_arrow_udf(vectorize, "text", return_type).alias("vector")
    return docs.select(F.col("doc_id").cast("long"), vector_col).select(
        "doc_id", "vector.*"
    )


def _search_partition_top_k(
    batches: Iterator[pa.RecordBatch],
    items: ItemBatch,
    term_ranks: np.ndarray,
    item_nos: list,
    k: int,
) -> pa.RecordBatch:
    """Search a partition one FP-tree at a time, carrying the top k over to prune later trees sooner."""
    top_k = TopKResults(len(item_nos), k)
    for batch in batches:
        for start, n_rows in iter_chunk_ranges(
            batch["terms"].offsets.to_numpy(), TREE_ENTRIES
        ):
            docs = batch.slice(start, n_rows)
            tree = DocumentTree(
                docs["doc_id"].to_pylist(),
                docs["norm"].to_numpy(),
                docs["terms"].value_lengths().to_numpy(),
                term_ranks[docs["terms"].flatten().to_numpy()],
                docs["counts"].flatten().to_numpy(),
            )
            tree.search(items, top_k, len(term_ranks))
    hits = [
        dict(zip(_HITS.names, (item_nos[item_idx], *hit))) for item_idx, *hit in top_k
    ]
    return pa.RecordBatch.from_pylist(hits, _HITS)


def _terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize the texts, returning a flat array of tokens and the token count of each text."""
    data, offsets = get_bytes_and_offsets(texts)
    term_mask = _IS_TERM_BYTE[data]
    starts, ends, lengths = find_masked_spans(term_mask, offsets)
    buffers = [
        None,
        pa.py_buffer(counts_to_offsets(ends - starts)),
        pa.py_buffer(lower_ascii(data[term_mask])),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(starts), buffers), lengths


def _count_terms(
    token_ids: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct term count, term ids and term frequencies, ignoring negative ids."""
    keys = np.repeat(np.arange(len(lengths)) << 32, lengths) | token_ids
    keys, counts = np.unique(keys[token_ids >= 0], return_counts=True)
    return np.bincount(keys >> 32, minlength=len(lengths)), keys & 0xFFFFFFFF, counts
