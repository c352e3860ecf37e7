"""Read tables from a plain-text PostgreSQL dump without a server and without executing its SQL.

A table's rows are a block of lines between ``COPY name (columns) FROM stdin;`` and ``\\.``. Line
breaks within values are escaped, so Spark can split the file like any text file. Only block headers
and terminators are collected to the driver; their line numbers map every other line to its table.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType, StructType, TimestampNTZType

from natledger.functions.times import to_utc_ntz
from natledger.session import Materializer
from natledger.sources.filesystem import escape_glob
from natledger.sources.text import read_numbered_lines, read_numbered_parts

MAX_BLOCKS = 10_000
END_OF_BLOCK, NULL = "\\.", "\\N"
# Backslash escapes in the COPY text format, mapped to the characters they represent.
ESCAPES = {"b": "\b", "f": "\f", "n": "\n", "r": "\r", "t": "\t", "v": "\v"}

_IDENTIFIER_PATTERN = r'(?:"(?:[^"]|"")++"|[^\s".,()]++)'
_COPY_HEADER_PATTERN = (
    rf"COPY (?:({_IDENTIFIER_PATTERN})\.)?({_IDENTIFIER_PATTERN}) \((.*)\) FROM stdin;"
)
_UNKNOWN_ESCAPE_PATTERN = rf"\\(?![N{''.join(ESCAPES)}])"
_TIMESTAMP_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?"


@dataclass(frozen=True)
class CopyBlock:
    """One table's COPY data, spanning dump lines ``first_line`` to ``last_line`` inclusive."""

    table: str
    columns: tuple[str, ...]
    first_line: int
    last_line: int
    is_closed: bool
    # The first and last input splits containing the block, each as (file URI, byte offset).
    splits: tuple[tuple[str, int], tuple[str, int]]

    @property
    def row_count(self) -> int:
        return self.last_line - self.first_line + 1


class SqlDump:
    """A dump in one plain or compressed file, or in a directory of part files if ``in_pieces``.

    Its lines are read once and persisted with ``materialize``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        materialize: Materializer,
        in_pieces: bool = False,
    ) -> None:
        num_files = len(spark.read.text(escape_glob(str(path))).inputFiles())
        if num_files == 1:
            lines = read_numbered_lines(spark, [path], materialize=materialize)
        elif num_files and in_pieces:
            lines = read_numbered_parts(spark, path, materialize)
        else:
            raise ValueError(f"{path} must be one file that isn't empty or hidden")
        self._lines = lines.selectExpr(
            "(uri, split) AS origin", "line_no AS dump_line", "value"
        )
        end_of_file = self._lines.agg(F.count("*") + 1, F.max("origin")).first()
        self.blocks = self._find_blocks(tuple(end_of_file))

    def rows(
        self,
        block: CopyBlock,
        schema: StructType,
        required_cols: Collection[str] = (),
        column_mapping: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Parse a block into ``schema``, keyed by ``dump_line``. Columns the block lacks are null.

        Invalid rows also have their ``line_text`` and the first ``problem`` found: ``cut_off``,
        ``not_utf8``, ``field_count``, ``unknown_escape``, ``bad_<field>``, or ``missing_<field>``
        for a field in ``required_cols``.
        """
        positions = {
            (column_mapping or {}).get(name, name): i
            for i, name in enumerate(block.columns)
        }
        raw_cols = {
            name: F.get("parts", positions.get(name, -1)) for name in schema.names
        }
        text_cols = {
            name: F.nullif(raw_col, F.lit(NULL)) for name, raw_col in raw_cols.items()
        }
        typed_cols = (
            _cast_field(text_cols[field.name], field.dataType).alias(field.name)
            for field in schema
        )
        masked_line = F.replace("value", F.lit("\\\\"), F.lit("_"))
        problem = (
            F.when(
                (F.col("dump_line") == block.last_line) & (not block.is_closed),
                "cut_off",
            )
            .when(~F.is_valid_utf8("value"), "not_utf8")
            .when(F.size("parts") != len(block.columns), "field_count")
            .when(
                masked_line.contains("\\") & masked_line.rlike(_UNKNOWN_ESCAPE_PATTERN),
                "unknown_escape",
            )
        )
        for name, text in text_cols.items():
            problem = problem.when(text.isNotNull() & F.isnull(name), f"bad_{name}")
        for name in required_cols:
            problem = problem.when(F.isnull(name), f"missing_{name}")
        return (
            self._lines.filter(_split_range_filter(*block.splits))
            .filter(F.col("dump_line").between(block.first_line, block.last_line))
            .withColumn("parts", F.split("value", "\t"))
            .select("dump_line", "value", "parts", *typed_cols)
            .withColumn("problem", problem)
            .withColumn(
                "line_text", F.when(F.isnotnull("problem"), F.make_valid_utf8("value"))
            )
            .drop("value", "parts")
        )

    def _find_blocks(self, end_of_file: tuple[int, tuple[str, int]]) -> list[CopyBlock]:
        """Locate the COPY blocks in the dump.

        A data row can look like a header but never like a terminator, so the first header after
        each terminator is a real one.
        """
        terminators = self._lines.filter(F.col("value") == END_OF_BLOCK).select(
            "dump_line", "origin"
        )
        ends = [
            *map(tuple, terminators.orderBy("dump_line").take(MAX_BLOCKS)),
            end_of_file,
        ]
        if len(ends) > MAX_BLOCKS:
            raise ValueError(
                f"the dump has {MAX_BLOCKS} tables or more; dump only those needed"
            )
        preceding_ends = F.filter(
            F.lit([end for end, _ in ends]), lambda x: x < F.col("dump_line")
        )
        headers = (
            self._lines.filter(F.col("value").startswith("COPY "))
            .filter(F.col("value").rlike(rf"\A{_COPY_HEADER_PATTERN}\z"))
            .groupBy(F.size(preceding_ends))
            .agg(F.min(F.struct("dump_line", "origin", "value")))
        )
        blocks = []
        for index, (header_line_no, first_split, header_text) in sorted(
            headers.collect()
        ):
            schema, name, columns = re.fullmatch(
                _COPY_HEADER_PATTERN, header_text
            ).groups()
            (end, last_split), is_closed = ends[index], index < len(ends) - 1
            table = f"{_parse_identifier(schema or 'public')}.{_parse_identifier(name)}"
            column_names = tuple(
                map(_parse_identifier, re.findall(_IDENTIFIER_PATTERN, columns))
            )
            blocks.append(
                CopyBlock(
                    table,
                    column_names,
                    header_line_no + 1,
                    end - 1,
                    is_closed,
                    (first_split, last_split),
                )
            )
        return blocks


def _split_range_filter(first: tuple[str, int], last: tuple[str, int]) -> Column:
    """Build a split range filter field by field, as Parquet predicate pushdown requires."""
    (first_uri, start), (last_uri, end) = first, last
    uri = F.col("origin.uri")
    split = F.col("origin.split")
    at_or_after_first = (uri > first_uri) | (uri == first_uri) & (split >= start)
    return at_or_after_first & ((uri < last_uri) | (uri == last_uri) & (split <= end))


def _parse_identifier(written: str) -> str:
    return (
        written[1:-1].replace('""', '"') if written.startswith('"') else written.lower()
    )


def _cast_field(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return F.when(text.contains("\\"), _unescape(text)).otherwise(text)
    if isinstance(data_type, TimestampNTZType):
        has_offset = text.rlike(rf"{_TIMESTAMP_PATTERN}[+-]\d\d(:\d\d){{0,2}}\z")
        utc_timestamp = F.when(has_offset, to_utc_ntz(text.try_cast("timestamp")))
        return utc_timestamp.when(
            text.rlike(rf"{_TIMESTAMP_PATTERN}\z"), text.try_cast(data_type)
        )
    return text.try_cast(data_type)


def _unescape(text: Column) -> Column:
    """Decode COPY escape sequences.

    The text is split on escaped backslashes first, so every remaining backslash starts an escape.
    """

    def unescape_segment(segment: Column) -> Column:
        for letter, character in ESCAPES.items():
            segment = F.replace(segment, F.lit(f"\\{letter}"), F.lit(character))
        return segment

    return F.array_join(F.transform(F.split(text, r"\\\\"), unescape_segment), "\\")
