"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natledger.operators.ordering import top_n_per_group
from natledger.session import Materializer, checkpoint, get_shared_dir
from natledger.sources.filesystem import Folder, escape_glob

DOC_KEY = ["doc_order", "doc_hash"]
MAX_LABELS = 1_000
MAX_HOT_KEYS = 10_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_ID = 2**63 - 1


@contextmanager
def workspace(spark: SparkSession, dictionaries: bool = True) -> Iterator[Materializer]:
    """Yield a function that materializes DataFrames in a shared scratch directory, deleted on exit.

    Materialized results survive executor loss, so their shuffle files are cleaned up immediately
    and peak disk usage is that of the largest step rather than the sum of all steps. Set
    ``dictionaries=False`` to disable Parquet dictionary encoding, which speeds up writing data
    that is mostly hashes.
    """
    options = {} if dictionaries else {"parquet.enable.dictionary": "false"}
    previous_cleanup = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    with Folder(spark, get_shared_dir(spark)).scratch() as scratch_dir:

        def materialize(df: DataFrame) -> DataFrame:
            path = f"{scratch_dir}/{uuid.uuid4().hex}"
            df.write.options(**options).parquet(path, compression="zstd")
            return spark.read.schema(df.schema).parquet(escape_glob(path))

        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
        try:
            yield materialize
        finally:
            # When contexts overlap, only the one that enabled the setting restores it.
            if previous_cleanup != "true":
                spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_cleanup)


def document_key(*content_cols: str) -> list[Column]:
    """Return the ``DOC_KEY`` columns, which sort documents by id and disambiguate duplicate ids.

    Null ids sort last. Rows with the same id and ``content_cols`` values get the same key.
    """
    doc_order = F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_ID))
    hash_inputs = [
        col
        for name in ("doc_id", *content_cols)
        for col in (F.isnull(name), F.col(name))
    ]
    return [doc_order.alias(DOC_KEY[0]), F.xxhash64(*hash_inputs).alias(DOC_KEY[1])]


def enrich_documents(
    docs: DataFrame,
    attributes_df: DataFrame,
    key: list[Column],
    derive_fields: Callable[[Column], Column] = lambda attributes: attributes,
) -> DataFrame:
    """Left join ``attributes_df`` to ``docs`` and add the fields computed by ``derive_fields``.

    ``attributes_df`` must have at most one row per ``DOC_KEY``. It scales with the corpus, so it
    is never broadcast.
    """
    join_keys = [unused_column_name(docs, name) for name in DOC_KEY]
    struct_col = unused_column_name(docs)
    packed_df = attributes_df.select(
        *DOC_KEY, F.struct(*attributes_df.drop(*DOC_KEY).columns)
    ).toDF(*join_keys, struct_col)
    # Compute the join key first, so the text is only shuffled if it is used downstream.
    joined_df = docs.withColumns(dict(zip(join_keys, key))).join(
        packed_df.hint("merge"), join_keys, "left"
    )
    return with_struct_fields(
        joined_df.drop(*join_keys), derive_fields(F.col(struct_col))
    ).drop(struct_col)


def join_skewed(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    weight_col: str,
    how: str = "inner",
    max_hot_keys: int = MAX_HOT_KEYS,
) -> DataFrame:
    """Join ``df`` to ``lookup_df`` on a skewed key. Both inputs should be materialized.

    ``lookup_df`` has one row per key, with the key's weight in ``weight_col``. The
    ``max_hot_keys`` heaviest keys use a broadcast join, so no shuffled key accounts for more than
    ``1 / max_hot_keys`` of the total weight.
    """
    hot_keys_df = lookup_df.orderBy(F.desc(weight_col), key).limit(max_hot_keys)
    cold_df = df.join(F.broadcast(hot_keys_df.select(key)), key, "left_anti")
    return cold_df.join(lookup_df.hint("merge"), key, how).unionByName(
        df.join(F.broadcast(hot_keys_df), key)
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Evaluate a struct once and add its fields as top-level columns."""
    temp_col = unused_column_name(df)
    df = df.withColumn(temp_col, struct)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def unused_column_name(df: DataFrame, name: str = "spare") -> str:
    """Return a column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def apply_arrow_udf(
    func: Callable[[Iterator[pa.Array]], Iterator[pa.Array]],
    column: str,
    return_type: str,
) -> Column:
    """Apply ``func`` to ``column`` as an iterator-style Arrow UDF."""

    def apply_batches(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return func(arrays)

    return F.arrow_udf(apply_batches, return_type)(column)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, no matter how often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def hash_uniform(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / 2.0**53


def threshold_as_fraction(threshold: float) -> Fraction:
    """Convert a similarity threshold to a fraction, avoiding rounding errors at the boundary."""
    if not 0.001 <= threshold <= 1:
        raise ValueError(
            f"a similarity threshold must be from 0.001 to 1, not {threshold}"
        )
    return Fraction(threshold).limit_denominator(100_000)


def sample_per_label(
    df: DataFrame, limit: int, max_labels: int = MAX_LABELS
) -> tuple[DataFrame, dict]:
    """Return a stratified sample of up to ``limit`` distinct rows per ``label``, and label counts.

    The counts cover the full input. Only the ``max_labels`` most frequent labels are included, so
    noisy labels can't inflate the sample. The sample depends only on the row values, and
    ``row_no`` numbers each label's rows in pseudorandom order.
    """
    df = df.filter(F.col("label").isNotNull())
    label_counts = (
        df.groupBy("label").count().orderBy(F.desc("count"), "label").limit(max_labels)
    )
    label_counts = checkpoint(label_counts)
    random_value = hash_uniform(*df.columns)
    sample_rate = (2 * limit + 50) / F.col("count")
    candidates_df = df.join(F.broadcast(label_counts), "label").filter(
        random_value < sample_rate
    )
    sample_df = top_n_per_group(
        candidates_df.select(df.columns).distinct(), ["label"], [random_value], limit
    )
    return sample_df, dict(sorted(label_counts.collect()))
