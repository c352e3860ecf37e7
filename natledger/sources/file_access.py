"""List and read text files on the executors using Arrow filesystems.

Spark's built-in readers are unsuitable for logs: they skip empty files and names that start with
``_`` or ``.``, fail on names containing a colon, and can't resume reading from an offset.
"""

from __future__ import annotations

import math
import re
import sys
from collections.abc import Iterable, Iterator, Sequence
from fnmatch import fnmatchcase
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileInfo, FileSelector, FileSystem, FileType, LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from natledger.operators.rotation import CODECS

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HEAD_BYTES = 1024
READ_BYTES = 1024 * 1024
BYTE_ORDER_MARK = b"\xef\xbb\xbf"

_SYSTEMS: dict[str, FileSystem] = {"file:": LocalFileSystem()}
_ENTRIES = pa.schema(
    {
        "path": pa.string(),
        "patterns": pa.list_(pa.string()),
        "is_dir": pa.bool_(),
        "size_bytes": pa.int64(),
        "mtime": pa.timestamp("us"),
    }
)
_HEAD = pa.schema(
    {
        "head": pa.binary(),
        "size_bytes": pa.int64(),
        "gzip_size": pa.int64(),
        "error": pa.string(),
    }
)
_LINES = pa.schema(
    {
        "line_in_block": pa.int64(),
        "line_end": pa.int64(),
        "has_newline": pa.bool_(),
        "data": pa.binary(),
        "error": pa.string(),
    }
)


def list_entries(
    spark: SparkSession, starts: Sequence[tuple[str, Sequence[str]]], recursive: bool
) -> DataFrame:
    """Return ``path, is_dir, size_bytes, mtime`` for the entries that match ``starts``.

    Each item in ``starts`` is a base path, which may not exist, and one glob pattern per directory
    level below it. If ``recursive`` is set, a matched directory expands to all files under it. A
    directory that can't be listed is returned as a file, so the error surfaces when it is read.
    """

    def walk(fs: FileSystem, entry: dict, max_depth: float) -> Iterator[dict]:
        patterns = entry["patterns"]
        if not (entry["is_dir"] and max_depth and (patterns or recursive)):
            if entry["is_dir"] or not patterns:
                yield entry
            return
        try:
            children = fs.get_file_info(
                FileSelector(to_arrow_path(entry["path"]), True)
            )
        except OSError:
            children = []
            yield entry | {"is_dir": False, "patterns": []}
        for child in children:
            if not patterns or fnmatchcase(child.base_name, patterns[0]):
                child_entry = _entry(
                    f"{entry['path']}/{child.base_name}", patterns[1:], child
                )
                yield from walk(fs, child_entry, max_depth - 1)

    def list_first_level(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for fs, start in _iter_rows_with_filesystem(batches):
            info = fs.get_file_info(to_arrow_path(start["path"]))
            if info.type != FileType.NotFound:
                yield from walk(fs, _entry(start["path"], start["patterns"], info), 1)

    def list_remaining_levels(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for fs, entry in _iter_rows_with_filesystem(batches):
            yield from walk(fs, entry, math.inf)

    def expand_entries(df: DataFrame, list_fn) -> DataFrame:
        def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entries in batched(list_fn(batches), 10_000):
                yield pa.RecordBatch.from_pylist(entries, _ENTRIES)

        return df.mapInArrow(
            map_batches, from_arrow_schema(_ENTRIES, prefer_timestamp_ntz=True)
        )

    start_structs = (
        F.struct(F.lit(path), F.lit(list(patterns)).cast("array<string>"))
        for path, patterns in starts
    )
    df = spark.range(1, numPartitions=1).select(F.inline(F.array(*start_structs)))
    df = expand_entries(df.toDF("path", "patterns"), list_first_level)
    if recursive or any(len(patterns) > 1 for _, patterns in starts):
        num_partitions = spark.sparkContext.defaultParallelism
        df = expand_entries(
            df.repartition(num_partitions, "path"), list_remaining_levels
        )
    return df.drop("patterns")


def read_head(path: Column, unpack: bool = True) -> Column:
    """Return a struct with a file's first bytes (``head``) and ``size_bytes``, or an ``error``.

    Both values come from the same file handle, so they are consistent even if the file is replaced
    concurrently. For gzip files, ``gzip_size`` is the uncompressed size modulo 2**32.
    """

    def read_file_head(path: str) -> dict:
        try:
            with get_filesystem(path).open_input_file(to_arrow_path(path)) as file:
                size = file.size()
                codec = unpack and _infer_codec(path)
                metadata = {"size_bytes": size}
                if codec == "gzip" and size > 4:
                    metadata["gzip_size"] = int.from_bytes(
                        file.read_at(4, size - 4), "little"
                    )
                    file.seek(0)
                return metadata | {
                    "head": _wrap_decompressor(file, codec).read(HEAD_BYTES)
                }
        except (OSError, pa.ArrowException) as error:
            return {"error": str(error)}

    def read_heads(paths: pa.Array) -> pa.Array:
        return pa.array(
            [path and read_file_head(path) for path in paths.to_pylist()],
            pa.struct(_HEAD),
        )

    return F.arrow_udf(read_heads, from_arrow_schema(_HEAD)).asNondeterministic()(path)


def read_blocks(
    blocks: DataFrame, passthrough_cols: Sequence[str], max_lines: float = math.inf
) -> DataFrame:
    """Read the lines that start in ``[block_start, block_end)`` of each block's ``path``.

    Each row has the block's ``passthrough_cols``, a 1-based ``line_in_block``, the raw bytes as
    ``data``, ``has_newline``, and the exclusive end offset as ``line_end``. A compressed file is a
    single block whose offsets refer to decompressed bytes. If a read fails, or the file no longer
    starts with the block's ``head``, the block's final row holds the ``error``.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in _coalesce_line_batches(batch.to_pylist(), max_lines):
                block_indices, line_batches = zip(*group)
                passthrough = batch.select(passthrough_cols).take(
                    np.repeat(block_indices, [len(b) for b in line_batches])
                )
                columns = map(pa.concat_arrays, zip(*(b.columns for b in line_batches)))
                yield pa.record_batch(
                    [*columns, *passthrough.columns],
                    names=[*_LINES.names, *passthrough_cols],
                )

    schema = from_arrow_schema(_LINES)
    for name in passthrough_cols:
        schema.add(name, blocks.schema[name].dataType)
    return blocks.mapInArrow(read_partition, schema)


def read_chunks(
    path: str, offset: int, head: bytes, unpack: bool = True
) -> Iterator[bytes]:
    """Yield a file's bytes from ``offset``. Raise OSError unless the file starts with ``head``."""
    with get_filesystem(path).open_input_file(to_arrow_path(path)) as file:
        stream = _wrap_decompressor(file, codec := unpack and _infer_codec(path))
        if stream.read(len(head)) != head:
            raise OSError("the file was replaced while it was being read")
        if offset < len(head):
            yield head[offset:]
        elif not codec:
            file.seek(offset)
        bytes_to_skip = max(offset - len(head), 0) if codec else 0
        while chunk := stream.read(READ_BYTES):
            if bytes_to_skip < len(chunk):
                yield chunk[bytes_to_skip:]
            bytes_to_skip = max(bytes_to_skip - len(chunk), 0)


def get_filesystem(path: str) -> FileSystem:
    fs_uri = re.match(r"\w+:(//[^/]*)?", path)[0]
    if fs_uri not in _SYSTEMS:
        _SYSTEMS[fs_uri] = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", fs_uri) + "/")[
            0
        ]
    return _SYSTEMS[fs_uri]


def to_arrow_path(path: str) -> str:
    """Convert a Hadoop path to an Arrow path, which starts with the bucket on object stores."""
    scheme, authority, fs_path = re.match(
        r"(\w+):(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups()
    is_object_store = scheme not in ("file", "hdfs", "viewfs")
    return authority.partition("@")[0] + fs_path if is_object_store else fs_path or "/"


def _iter_rows_with_filesystem(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[FileSystem, dict]]:
    return (
        (get_filesystem(row["path"]), row)
        for batch in batches
        for row in batch.to_pylist()
    )


def _infer_codec(path: str) -> str | None:
    return CODECS.get(path.rpartition(".")[2])


def _wrap_decompressor(file: pa.NativeFile, codec: str | None) -> pa.NativeFile:
    return pa.CompressedInputStream(file, codec) if codec else file


def _entry(path: str, patterns: list[str], info: FileInfo) -> dict:
    is_dir = info.type == FileType.Directory
    mtime_ms = (info.mtime_ns or 0) // 10**6
    return dict(
        zip(_ENTRIES.names, (path, patterns, is_dir, info.size or 0, 1000 * mtime_ms))
    )


def _coalesce_line_batches(
    blocks: list[dict], max_lines: float
) -> Iterator[list[tuple[int, pa.RecordBatch]]]:
    """Yield lists of (block index, line batch) so that small batches are sent to Spark together."""
    buffer, buffered_bytes = [], 0
    for index, block in enumerate(blocks):
        for lines in _read_lines_or_error(block, max_lines):
            buffer.append((index, lines))
            if (
                buffered_bytes := buffered_bytes + lines.get_total_buffer_size()
            ) >= READ_BYTES:
                yield buffer
                buffer, buffered_bytes = [], 0
    if buffer:
        yield buffer


def _read_lines_or_error(block: dict, max_lines: float) -> Iterator[pa.RecordBatch]:
    codec, lines_read = _infer_codec(block["path"]), 0
    try:
        for offset, chunk, has_newline in _iter_line_chunks(block, codec):
            if not offset and chunk.startswith(BYTE_ORDER_MARK):
                offset, chunk = len(BYTE_ORDER_MARK), chunk.removeprefix(
                    BYTE_ORDER_MARK
                )
            lines = pc.split_pattern(pa.array([chunk]), b"\n").flatten()
            lines = lines[: min(len(lines), max_lines - lines_read)]
            end_offsets = offset + np.cumsum(
                pc.binary_length(lines).to_numpy() + has_newline
            )
            columns = [
                lines_read + 1 + np.arange(len(lines)),
                end_offsets,
                np.full(len(lines), has_newline or bool(codec)),
                lines,
                pa.nulls(len(lines), pa.string()),
            ]
            yield pa.record_batch(columns, schema=_LINES)
            if (lines_read := lines_read + len(lines)) >= max_lines:
                return
    except (OSError, pa.ArrowException) as error:
        yield pa.RecordBatch.from_pylist([{"data": b"", "error": str(error)}], _LINES)


def _iter_line_chunks(
    block: dict, codec: str | None
) -> Iterator[tuple[int, bytes, bool]]:
    """Yield ``(start offset, data, has_newline)`` for each chunk of consecutive lines."""
    start = block["block_start"]
    end = math.inf if codec else block["block_end"]
    # The line containing the byte just before this block belongs to an earlier block.
    offset = max(start - 1, 0)
    buffer = bytearray()
    skip_first_line = start > 0
    for chunk in read_chunks(block["path"], offset, block.get("head") or b""):
        buffer += chunk
        if b"\n" not in chunk:
            continue
        start_pos = buffer.index(b"\n") + 1 if skip_first_line else 0
        end_pos = (
            buffer.find(b"\n", min(end - offset - 1, len(buffer))) + 1
            or buffer.rindex(b"\n") + 1
        )
        if start_pos < end_pos and offset < end:
            yield offset + start_pos, bytes(buffer[start_pos : end_pos - 1]), True
        offset = offset + end_pos
        buffer = buffer[end_pos:]
        skip_first_line = False
        if offset >= end:
            return
    if buffer and offset < end and not skip_first_line:
        yield offset, bytes(buffer), False
