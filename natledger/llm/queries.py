"""Jobs that run the corpus operators on a directory of tables. Each takes ``(spark, data_dir)``.

The directory contains ``<table>.parquet`` for ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html), ``embeddings`` (vec_id,
embedding) and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natledger.llm.conversation_trie import PrefixTrie
from natledger.llm.digests import compute_id_digests
from natledger.llm.domains import DomainClassifier, fit_domain_classifier
from natledger.llm.language import LanguageModel, fit_language_model, identify_languages
from natledger.llm.lexical_search import search
from natledger.llm.line_dedup import dedup_lines
from natledger.llm.main_text import extract_main_text, fit_block_classifier
from natledger.llm.mixing import (
    MixingConfig,
    compute_mixing_rates,
    compute_temperature_weights,
)
from natledger.llm.neighbours import find_nearest_neighbours
from natledger.llm.ngram_join import find_near_duplicate_groups
from natledger.llm.piece_model import PieceModel, load_piece_model
from natledger.llm.pieces import encode
from natledger.llm.quality import evaluate_quality
from natledger.llm.secret_scan import (
    find_secrets,
    fit_randomness_model,
    generate_training_samples,
)
from natledger.llm.substring_dedup import remove_duplicate_substrings
from natledger.sources.filesystem import Folder, escape_glob

DOMAIN_WEIGHTS = {"clean": 0.90, "low_quality": 0.07, "toxic": 0.03}
PIECE_MODEL = "piece_bpe_32k.model"

# Enough compressed text to justify a task, although Spark never splits files this finely.
_BYTES_PER_TASK = 1024 * 1024
_SMALL_TABLE_BYTES = 16 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it is small enough to leave most cores idle."""
    table = Folder(spark, f"{data_dir}/{name}.parquet")
    df = spark.read.parquet(escape_glob(table.path))
    size_bytes = table.size()
    n_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _BYTES_PER_TASK
    )
    return (
        df.repartition(n_partitions)
        if n_partitions > 1 and size_bytes <= _SMALL_TABLE_BYTES
        else df
    )


def is_held_out() -> Column:
    """Flag the third of documents held out from language model training; null if the id is null."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def train_language_model(docs: DataFrame) -> LanguageModel:
    return fit_language_model(docs.filter(~is_held_out()))


def build_mixing_plan(
    docs: DataFrame, labels: DataFrame
) -> tuple[DomainClassifier, MixingConfig]:
    """Fit the domain classifier and build the mixing config.

    The config samples as many tokens as ``DOMAIN_WEIGHTS`` and the temperature-scaled source
    weights allow without repeating a row.
    """
    domain = (
        F.when(F.col("toxic") == 1, "toxic")
        .when((F.col("toxic") == 0) & (F.col("quality") == 0), "low_quality")
        .when((F.col("toxic") == 0) & (F.col("quality") == 1), "clean")
    )
    classifier = fit_domain_classifier(
        docs, labels.select("doc_id", domain.alias("domain"))
    )
    return classifier, MixingConfig(
        DOMAIN_WEIGHTS, compute_temperature_weights(docs), size=None, max_rate=1.0
    )


def resolve_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the SentencePiece model from ``tokenizer_dir``, falling back to ``$TOKENIZER_DIR``."""
    if not (model_dir := tokenizer_dir or os.environ.get("TOKENIZER_DIR")):
        raise ValueError(
            f"give tokenizer_dir or set TOKENIZER_DIR to the folder of {PIECE_MODEL}"
        )
    return load_piece_model(Path(model_dir) / PIECE_MODEL)


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near-duplicates of an earlier line in the corpus."""
    docs = dedup_lines(read_table(spark, data_dir, "documents"))
    return docs.select("doc_id", "text", "n_lines", "n_removed")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language and flag whether it was held out from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(is_held_out(), F.lit(False)).alias("held_out")
    predictions = identify_languages(docs, train_language_model(docs))
    return predictions.select("doc_id", held_out, "lang_pred", "score")


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text from each HTML page."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(pages, fit_block_classifier(pages))
    n_chars = F.length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_blocks", "n_dropped")


def sentence_pieces(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize each document and check whether the ids decode back to its text."""
    encoded = encode(
        read_table(spark, data_dir, "documents"), resolve_piece_model(tokenizer_dir)
    )
    return encoded.select("doc_id", "n_tokens", "round_trips", "ids")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's domain probabilities, sampling rate and number of sampled copies."""
    docs = read_table(spark, data_dir, "documents")
    rates = compute_mixing_rates(
        docs, *build_mixing_plan(docs, read_table(spark, data_dir, "labels"))
    )
    probability_cols = (
        F.col("posteriors")[name].alias(f"p_{name}") for name in DOMAIN_WEIGHTS
    )
    return rates.select(
        "doc_id", "source", "n_tokens", *probability_cols, "rate", "copies"
    )


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with a digest of the pattern matches."""

    def count_secrets(kind: str) -> Column:
        matches = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(matches).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        texts = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        )
        return F.array_join(texts, ",")

    docs = read_table(spark, data_dir, "documents")
    pattern_matches = F.filter("secrets", lambda span: span["kind"] != "random")
    return find_secrets(
        docs, fit_randomness_model(generate_training_samples(docs))
    ).select(
        "doc_id",
        *map(count_secrets, ("assign", "access", "hex")),
        F.sha2(format_spans(pattern_matches), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_secrets("random"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by Jaccard similarity >= 0.85 on four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, width=4, threshold=0.85, count_links=False)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours among all vectors for each id divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.filter(F.col("vec_id") % 50 == 0), vectors, k=5
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality filter."""
    evaluated = evaluate_quality(read_table(spark, data_dir, "documents"))
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring documents for each benchmark item."""
    items, docs = (
        read_table(spark, data_dir, name) for name in ("benchmark", "documents")
    )
    return search(items, docs, k=10)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of 100+ bytes, returning counts and a digest of the kept text."""
    deduped = remove_duplicate_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=100
    )
    n_removed = F.expr(
        "aggregate(removed, 0L, (sum, span) -> sum + span.end - span.start)"
    )
    return deduped.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def build_trie_report(trie: PrefixTrie) -> DataFrame:
    """List trie nodes by minimum ``conv_id`` and depth, with a digest of the ids ending at each."""
    nodes = trie.nodes.join(
        compute_id_digests(trie.ends, "node_id", "conv_id"), "node_id", "left"
    )
    stat_cols = (
        "depth",
        "parent_conv_id",
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
    )
    digest = F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")
    return nodes.select("conv_id", *stat_cols, digest)
