"""Five-stage pipeline from raw documents to token ids. Each stage reads the previous stage's output.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. All but
the last preserve the schema of ``docs``, including extra columns, and empty input gives empty
output. Texts are never truncated. See the operator docstrings for tie-breaking rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natledger.llm import queries
from natledger.llm.language import filter_known_languages
from natledger.llm.line_dedup import dedup_lines
from natledger.llm.mixing import mix_documents
from natledger.llm.ngram_join import drop_near_duplicates
from natledger.llm.pieces import encode
from natledger.session import new_work_dir
from natledger.sources.filesystem import escape_glob


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, have no letters, or match none of the corpus's labelled languages.

    The filter depends only on the text, so duplicate rows and nulls in other columns are kept.
    """
    return filter_known_languages(docs, queries.train_language_model(docs))


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines, keeping the first occurrence, and drop documents that lose every line.

    ``n_chars`` is recomputed for modified texts. Null and blank texts pass through unchanged, and
    duplicate rows get the same result.
    """
    deduped_df = dedup_lines(docs.select("doc_id", "text", F.struct("*").alias("row")))
    retained_df = deduped_df.filter("n_removed = 0 OR n_removed < n_lines")
    n_chars = F.when(F.col("n_removed") > 0, F.length("text")).otherwise(
        F.col("row.n_chars")
    )
    row = F.col("row").withField("text", F.col("text")).withField("n_chars", n_chars)
    return retained_df.select(row.alias("row")).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster and drop duplicate rows.

    Null and blank texts never count as near-duplicates, and null ids sort last.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample as many words as the weights allow, favouring clean text and balancing the sources.

    Sampling is without replacement and excludes null and blank texts. Null sources are treated as
    one source, and duplicate rows are kept or dropped together.
    """
    return mix_documents(
        docs,
        *queries.build_mixing_plan(docs, queries.read_table(spark, sf_dir, "labels")),
    )


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace ``text`` with ``ids``, ``n_tokens`` and ``round_trips``. Null text yields no ids."""
    return encode(docs, queries.resolve_piece_model()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("ngram_jaccard_join", keep_one_of_each_group),
    ("source_mixing", mix_to_weights),
    ("sentence_pieces", tokenise),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output.

    Each stage writes Parquet to ``out_dir/<stage name>``. ``out_dir`` defaults to a new directory
    under the shared work directory.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    out_dir = out_dir or new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{out_dir}/{name}")
        docs = spark.read.parquet(escape_glob(f"{out_dir}/{name}"))
    return docs
