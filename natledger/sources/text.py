"""Read text files with Spark's built-in reader and assign line numbers."""

from __future__ import annotations

from codecs import BOM_UTF8
from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natledger.operators.joins import prepare_lookup_table
from natledger.session import Materializer, checkpoint
from natledger.sources.filesystem import Folder, escape_glob


def read_numbered_lines(
    spark: SparkSession,
    paths: Sequence[str],
    line_sep: str | None = None,
    materialize: Materializer = checkpoint,
) -> DataFrame:
    """Return each line's ``path``, ``line_no``, ``value`` and input ``split`` offset.

    Lines are delimited by ``line_sep``, or by CR, LF or CRLF by default. They are materialized in
    read order, so only per-split line counts are shuffled. Filtering on ``split`` and ``uri``
    (Spark's URL-encoded path) enables data skipping on the materialized lines.
    """
    text_df = spark.read.text(
        [escape_glob(str(path)) for path in paths], lineSep=line_sep
    )
    metadata_cols = "_metadata.file_path AS uri", "_metadata.file_block_start AS split"
    lines = materialize(
        text_df.selectExpr(
            *metadata_cols, "monotonically_increasing_id() AS place", "value"
        )
    )
    split_stats = lines.groupBy("uri", "split").agg(
        F.count("*").alias("lines"), F.max("place")
    )
    line_offset = F.sum("lines").over(
        Window.partitionBy("uri").orderBy("split")
    ) - F.col("max(place)")
    path = F.url_decode(F.replace("uri", F.lit("+"), F.lit("%2B")))
    split_offsets = split_stats.select(
        "uri", "split", path.alias("path"), line_offset.alias("shift")
    )
    joined = lines.join(prepare_lookup_table(split_offsets), ["uri", "split"])
    return joined.selectExpr(
        "path", "uri", "split", "place + shift AS line_no", "value"
    )


def read_numbered_parts(
    spark: SparkSession, path: str, materialize: Materializer
) -> DataFrame:
    """Like ``read_numbered_lines``, for plain text split at line boundaries into part files.

    ``path`` is the directory of parts. Line numbers continue across parts in file name order.
    """
    folder = Folder(spark, path)
    uris = spark.read.text(escape_glob(str(path))).inputFiles()
    names = (unquote(uri.rpartition("/")[2]) for uri in sorted(uris))
    parts = [(name, *folder.read_edges(name, len(BOM_UTF8))) for name in names]
    non_empty_parts = [(name, head, tail) for name, head, tail in parts if head]
    for name, _, tail in non_empty_parts[:-1]:
        if not tail.endswith(b"\n"):
            raise ValueError(
                f"{path}/{name} must be plain text that ends with a line feed"
            )
    lines = read_numbered_lines(spark, [path], materialize=materialize)
    line_offset = F.sum("count").over(Window.orderBy("uri")) - F.col("count")
    part_offsets = (
        lines.groupBy("uri").count().select("uri", line_offset.alias("earlier"))
    )
    # Spark strips a leading BOM from every file, but after the first part it is data, so restore it.
    bom_files = [name for name, head, _ in non_empty_parts[1:] if head == BOM_UTF8]
    needs_bom = (F.col("line_no") == 1) & F.substring_index("path", "/", -1).isin(
        bom_files
    )
    value = F.when(needs_bom, F.concat(F.lit(BOM_UTF8.decode()), "value")).otherwise(
        F.col("value")
    )
    return (
        lines.join(prepare_lookup_table(part_offsets), "uri")
        .withColumns({"line_no": F.col("earlier") + F.col("line_no"), "value": value})
        .drop("earlier")
    )
