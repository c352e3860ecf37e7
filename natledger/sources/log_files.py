"""Read raw log files with arbitrary names and assign line numbers.

A plain scan uses Spark's text reader wherever possible. Loads must resume from an offset and
tolerate corrupt files, which that reader can't do, so their tasks open the files directly.
"""

from __future__ import annotations

import copy
import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping, Sequence
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from natledger.functions.measures import coalesce_zero, total
from natledger.functions.text import drop_invalid_utf8, strip
from natledger.operators.files import LOG_SUFFIX, folder_name
from natledger.operators.joins import prepare_lookup_table
from natledger.operators.ordering import assign_increasing_ids
from natledger.operators.rotation import is_compressed, base_log_path
from natledger.session import Materializer, checkpoint, materialize_with_metrics
from natledger.sources.file_access import list_entries, read_blocks, read_head
from natledger.sources.filesystem import Folder
from natledger.sources.text import read_numbered_lines

BLOCK_BYTES = 64 * 1024 * 1024

_REFUSED_BY_SPARK = r"/(?:[_.][^/]*|[^/]*:[^/]*|[^/]*\._COPYING_)\z"


class ScanSize(NamedTuple):
    """Estimated file and byte counts of a scan, used to choose its number of partitions."""

    files: int
    size: int


class NumberedLines(NamedTuple):
    """Lines with a ``line_no`` and a unique ``row_no`` no greater than ``last_row``.

    ``unreadable`` holds the ``source_file`` and ``error`` of any files that couldn't be read in
    full. All lines from those files are excluded from ``rows``.
    """

    rows: DataFrame
    last_row: int
    unreadable: DataFrame | None = None


class LogSource(ABC):
    """A set of log files, each identified by a name that is stable across runs."""

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark

    def listing(self) -> DataFrame:
        """Return the name, size and modification time of each file, including empty files."""
        return self._named(self._entries().filter("NOT is_dir"))

    def with_heads(self, files: DataFrame, unpack: bool = True) -> DataFrame:
        """Add the ``read_head`` fields to a file listing. They are null where ``mtime`` is null."""
        path = F.when(F.isnotnull("mtime"), self.path_of(F.col("file_path")))
        files_with_heads = files.drop("size_bytes").withColumn(
            "opened", read_head(path, unpack)
        )
        return files_with_heads.select("*", "opened.*").drop("opened")

    def scan(
        self, files: DataFrame | None = None, scan_size: ScanSize | None = None
    ) -> DataFrame:
        """Read unnumbered lines from ``files``, which defaults to the full listing.

        A file with ``lines_done`` and ``bytes_done`` is resumed from that position. If
        ``scan_size`` is provided, ``files`` must already be checkpointed.
        """
        files = self.listing() if files is None else files
        if "bytes_done" not in files.columns:
            files = files.withColumns({"lines_done": F.lit(0), "bytes_done": F.lit(0)})
        if scan_size is None:
            files, *scan_size = materialize_with_metrics(files, *scan_size_aggregates())
        first_offset = coalesce_zero("bytes_done").cast("long")
        last_offset = F.greatest(
            first_offset, F.when(~is_compressed("source_file"), F.col("size_bytes") - 1)
        )
        blocks = self._in_blocks(
            files, F.sequence(first_offset, last_offset, F.lit(BLOCK_BYTES))
        ).withColumns(
            {
                "lines_before": F.when(first_offset > 0, F.col("lines_done")).otherwise(
                    0
                ),
                "origin": self.origin(F.col("source_file")),
                "block_no": ((F.col("block_start") - first_offset) / BLOCK_BYTES).cast(
                    "int"
                ),
            }
        )
        num_files, num_bytes = scan_size
        num_partitions = max(
            num_bytes // BLOCK_BYTES,
            min(self.spark.sparkContext.defaultParallelism, num_files),
            1,
        )
        passthrough_cols = [
            "source_file",
            "origin",
            "file_mtime",
            "block_no",
            "lines_before",
            "lines_done",
        ]
        return _decode_lines(
            read_blocks(blocks.repartition(num_partitions), passthrough_cols)
        )

    def first_lines(self, count: int, files: DataFrame | None = None) -> DataFrame:
        """Read and number only the first ``count`` lines of each readable file."""
        blocks = self._in_blocks(
            self.listing() if files is None else files, F.array(F.lit(0))
        )
        blocks = blocks.repartition(self.spark.sparkContext.defaultParallelism, "path")
        lines = _decode_lines(read_blocks(blocks, ["source_file", "file_mtime"], count))
        return lines.withColumnRenamed("line_in_block", "line_no").filter(
            F.isnull("error")
        )

    def lines(self, files: DataFrame | None = None) -> DataFrame:
        """Return all lines with their line numbers. Raise OSError if a file can't be read."""
        lines, _, unreadable = number_lines(self.scan(files))
        if unreadable is not None:
            failure = unreadable.first()
            raise OSError(f"{failure.source_file} can't be read: {failure.error}")
        return lines

    def clean_lines(self) -> DataFrame:
        """Return all non-blank lines, stripped, with their file, directory and line number."""
        files = checkpoint(self.listing())
        use_spark_reader = ~F.col("file_path").rlike(
            _REFUSED_BY_SPARK
        ) & ~is_compressed("file_path")
        paths = files.filter(use_spark_reader).select(self.path_of(F.col("file_path")))
        # Collecting the paths is fine: Spark's reader keeps its file list on the driver anyway.
        spark_lines = read_numbered_lines(
            self.spark, [row[0] for row in paths.collect()], "\n"
        ).select(self._name_of(F.col("path")), "line_no", drop_invalid_utf8("value"))
        arrow_lines = self.lines(files.filter(~use_spark_reader)).select(
            "source_file", "line_no", "line_text"
        )
        folder = folder_name("source_file")
        text = strip("line_text")
        return (
            arrow_lines.union(spark_lines)
            .select(
                "source_file",
                folder.alias("source_dir"),
                "line_no",
                text.alias("line_text"),
            )
            .filter(F.col("line_text") != "")
        )

    def origin(self, name: Column) -> Column:
        """Return the name that a file's lines are stored under."""
        return name

    def path_of(self, name: Column) -> Column:
        """Resolve a file name to its full path."""
        return name

    @abstractmethod
    def _entries(self) -> DataFrame:
        """Return the distinct files in the ``list_entries`` schema."""

    def _name_of(self, path: Column) -> Column:
        return path

    def _named(self, entries: DataFrame) -> DataFrame:
        name = self._name_of(F.col("path")).alias("file_path")
        return entries.select(name, "is_dir", "size_bytes", "mtime")

    def _in_blocks(self, files: DataFrame, start_offsets: Column) -> DataFrame:
        return (
            files.withColumnsRenamed(
                {"file_path": "source_file", "mtime": "file_mtime"}
            )
            .withColumn("path", self.path_of(F.col("source_file")))
            .withColumn("block_start", F.explode(start_offsets))
            .withColumn(
                "block_end", F.least(F.col("block_start") + BLOCK_BYTES, "size_bytes")
            )
        )


class LogFiles(LogSource):
    """Log files specified by path, directory or glob pattern, and identified by full path."""

    def __init__(self, spark: SparkSession, paths: Sequence[str]) -> None:
        super().__init__(spark)
        self._starts = []
        for pattern in (
            expanded for path in paths for expanded in _expand_braces(str(path))
        ):
            segments = pattern.rstrip("/").split("/")
            literal_prefix = list(
                takewhile(lambda name: not re.search(r"(?<!\\)[*?\[]", name), segments)
            )
            base = Folder(
                spark, re.sub(r"\\(.)", r"\1", "/".join([*literal_prefix, "."]))
            )
            if not base.exists():
                raise FileNotFoundError(f"{base.path} does not exist")
            patterns = [
                re.sub(r"\\(.)", r"[\1]", name)
                for name in segments[len(literal_prefix) :]
            ]
            self._starts.append((base.resolved().rstrip("/"), patterns))
        if not self._starts:
            raise ValueError("no files were given")

    def _entries(self) -> DataFrame:
        entries = list_entries(self.spark, self._starts, recursive=True)
        return entries.dropDuplicates(["path"]) if len(self._starts) > 1 else entries


class LogTree(LogSource):
    """Root directories with one folder per hotspot, watched for ``root/folder/name.log`` files.

    Files are identified by that relative path, so a tree can be moved without being reloaded. A
    root is named by its basename, or by its key if ``roots`` is a mapping. Missing roots are
    skipped.
    """

    def __init__(
        self, spark: SparkSession, roots: Sequence[str] | Mapping[str, str]
    ) -> None:
        super().__init__(spark)
        self._patterns: tuple[str, ...] = ("*", f"*{LOG_SUFFIX}")
        self._has_generations = False
        if isinstance(roots, Mapping):
            self.roots = {
                name: Folder(spark, path).resolved() for name, path in roots.items()
            }
        else:
            folders = [Folder(spark, path) for path in roots]
            self.roots = {
                folder.path.rpartition("/")[2]: folder.resolved() for folder in folders
            }
        if not roots or len(self.roots) < len(roots):
            raise ValueError(
                "a tree needs roots with distinct last names, or a mapping of names"
            )

    def all_files(self) -> LogTree:
        """Return a copy that also includes unwatched files, such as rotated and archived logs."""
        tree = copy.copy(self)
        tree._patterns, tree._has_generations = (), False
        return tree

    def with_generations(self) -> LogTree:
        """Return a copy that also includes the rotated generations of the watched files."""
        tree = copy.copy(self)
        if self._patterns:
            tree._patterns, tree._has_generations = ("*", f"*{LOG_SUFFIX}*"), True
        return tree

    def origin(self, name: Column) -> Column:
        return base_log_path(name) if self._has_generations else name

    def path_of(self, name: Column) -> Column:
        return _replace_prefix(name, F.substring_index(name, "/", 1), self.roots)

    def folders(self) -> DataFrame:
        """Return ``file_path`` and ``is_dir`` for each ``root/folder`` directory, even if empty."""
        return self._named(self._below_roots("*").filter("is_dir")).select(
            "file_path", "is_dir"
        )

    def _entries(self) -> DataFrame:
        entries = self._below_roots(*self._patterns)
        is_log_file = base_log_path("path").endswith(LOG_SUFFIX)
        return entries.filter(is_log_file) if self._has_generations else entries

    def _below_roots(self, *patterns: str) -> DataFrame:
        starts = [(root, patterns) for root in self.roots.values()]
        return list_entries(self.spark, starts, recursive=not patterns)

    def _name_of(self, path: Column) -> Column:
        names_by_root = {root: name for name, root in self.roots.items()}
        longest_first = sorted(names_by_root, key=len, reverse=True)
        root = F.regexp_extract(
            path, rf"\A({'|'.join(map(re.escape, longest_first))})/", 1
        )
        return _replace_prefix(path, root, names_by_root)


def scan_size_aggregates(should_read: Column | None = None) -> list[Column]:
    """Return the ``ScanSize`` aggregates for files with ``bytes_done``, optionally filtered."""
    bytes_done = F.when(~is_compressed("file_path"), F.col("bytes_done"))
    unread_bytes = F.col("size_bytes") - coalesce_zero(bytes_done)
    unread_bytes = (
        unread_bytes if should_read is None else F.when(should_read, unread_bytes)
    )
    return [F.count(unread_bytes), total(unread_bytes)]


def number_lines(
    scanned_lines: DataFrame, materialize: Materializer = checkpoint
) -> NumberedLines:
    """Materialize a scan and return its new lines with line numbers.

    Large files are read in blocks by multiple tasks. Only per-block line counts are shuffled, and
    each file is read once, so concurrent appends are safe. Transformations may be applied between
    the scan and this step as long as they don't drop any lines.
    """
    lines, last_row, later_block_line_count, error_count = assign_increasing_ids(
        scanned_lines,
        F.count_if(F.col("block_no") > 0),
        F.count("error"),
        materialize=materialize,
    )
    line_no = F.expr("lines_before + line_in_block").cast("long")
    unreadable = None
    # Most files are a single readable block, so their line numbers need no correction.
    if later_block_line_count or error_count:
        file_window = Window.partitionBy("source_file")
        block_keys = ["source_file", "block_no"]
        preceding_window = file_window.orderBy("block_no").rowsBetween(
            Window.unboundedPreceding, -1
        )
        corrections = prepare_lookup_table(
            lines.groupBy(block_keys)
            .agg(F.count("*").alias("lines"), F.max("error").alias("error"))
            .withColumn("shift", coalesce_zero(F.sum("lines").over(preceding_window)))
            .select(
                *block_keys, "shift", F.max("error").over(file_window).alias("error")
            )
            .filter("shift > 0 OR error IS NOT NULL")
        )
        joined = lines.drop("error").join(corrections, block_keys, "left")
        lines = joined.filter(F.isnull("error"))
        line_no = line_no + coalesce_zero("shift")
        if error_count:
            failed_files = corrections.filter("error IS NOT NULL AND shift = 0")
            unreadable = failed_files.select("source_file", "error")
    numbered_lines = (
        lines.withColumn("line_no", line_no)
        .filter("line_no > lines_done")
        .drop(
            "block_no", "lines_before", "shift", "line_in_block", "lines_done", "error"
        )
    )
    return NumberedLines(numbered_lines, last_row, unreadable)


def _decode_lines(lines: DataFrame) -> DataFrame:
    text = drop_invalid_utf8(F.col("data").cast("string"))
    return lines.withColumn("line_text", text).drop("data")


def _replace_prefix(
    text: Column, start: Column, replacements: Mapping[str, str]
) -> Column:
    lookup = F.create_map(
        *(F.lit(part) for pair in replacements.items() for part in pair)
    )
    return F.concat(lookup[start], F.substr(text, F.length(start) + 1))


def _expand_braces(pattern: str) -> Iterator[str]:
    """Yield every pattern produced by expanding ``{a,b}`` groups."""
    if group := re.search(r"(?<!\\)\{([^{}]*)\}", pattern):
        for choice in group[1].split(","):
            yield from _expand_braces(
                pattern[: group.start()] + choice + pattern[group.end() :]
            )
    else:
        yield pattern
