"""Convert files to and from rows of binary chunks, so a table can store byte-exact copies."""

from __future__ import annotations

import os
import sys
import uuid
from collections.abc import Iterable, Iterator
from datetime import timezone
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import LocalFileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from natledger.functions.measures import total
from natledger.session import materialize_with_metrics
from natledger.sources.file_access import to_arrow_path, read_chunks, get_filesystem
from natledger.sources.filesystem import Folder
from natledger.sources.log_files import BLOCK_BYTES, LogTree

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Spark reads batches of a few thousand rows, and each batch must fit in memory.
PIECE_BYTES = 8 * 1024

_PIECES = pa.schema(
    {
        "file_path": pa.string(),
        "size_bytes": pa.int64(),
        "mtime": pa.timestamp("us"),
        "offset": pa.int64(),
        "data": pa.binary(),
    }
)


def read_tree_chunks(tree: LogTree) -> DataFrame:
    """Read every file in a tree as ``data`` chunks keyed by ``offset``.

    Hotspot directories are included as rows with null ``data``. Large files are split across tasks.
    A growing file is read up to the size it had when first opened. A replaced or unreadable file
    raises an error, since its copy would be corrupt.
    """
    tree, parallelism = tree.all_files(), tree.spark.sparkContext.defaultParallelism
    files_with_heads = tree.with_heads(
        tree.listing().repartition(parallelism, "file_path"), unpack=False
    )
    error_agg = F.max(F.concat("file_path", F.lit(" can't be read: "), "error"))
    files, total_bytes, error = materialize_with_metrics(
        files_with_heads, total("size_bytes"), error_agg
    )
    if error:
        raise OSError(error)
    last_offset = F.greatest(F.col("size_bytes") - 1, F.lit(0))
    blocks = (
        files.withColumn("path", tree.path_of(F.col("file_path")))
        .withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_offset, F.lit(BLOCK_BYTES)))
        )
        .withColumn("end", F.least(F.col("start") + BLOCK_BYTES, "size_bytes"))
        .repartition(max(total_bytes // BLOCK_BYTES, parallelism))
    )
    chunks = blocks.mapInArrow(
        _read_chunk_batches, from_arrow_schema(_PIECES, prefer_timestamp_ntz=True)
    )
    return chunks.unionByName(
        tree.folders().select("file_path"), allowMissingColumns=True
    )


def write_files(pieces: DataFrame, target: Folder) -> None:
    """Reassemble files from their chunks under a new directory.

    Each file is written atomically, so task retries are safe. On a local filesystem, modification
    times are also restored.
    """
    if target.exists():
        raise FileExistsError(f"{target.path} exists already")
    with target.scratch() as temp_dir:
        target_dir = target.path

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for batch in batches for row in batch.to_pylist())
            for (name, size, mtime), file_chunks in groupby(
                rows, itemgetter(*_PIECES.names[:3])
            ):
                fs = get_filesystem(target_dir)
                path = to_arrow_path(f"{target_dir}/{name}")
                fs.create_dir(path if size is None else path.rpartition("/")[0])
                if size is not None:
                    fs.move(_write_temp_file(temp_dir, file_chunks, size, name), path)
                if mtime and isinstance(fs, LocalFileSystem):
                    os.utime(
                        path, (mtime.replace(tzinfo=timezone.utc).timestamp(),) * 2
                    )
            return iter(())

        sorted_chunks = pieces.repartition("file_path").sortWithinPartitions(
            "file_path", "offset"
        )
        sorted_chunks.mapInArrow(write_partition, "nothing INT").write.save(
            format="noop", mode="append"
        )


def _read_chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in (row for batch in batches for row in batch.to_pylist()):
        offset, end = block["start"], block["end"]
        chunks = read_chunks(block["path"], offset, block["head"], unpack=False)
        if not end:
            yield pa.RecordBatch.from_pylist(
                [block | {"offset": 0, "data": b""}], _PIECES
            )
        while offset < end:
            if not (chunk := next(chunks, b"")[: end - offset]):
                raise OSError(f"{block['file_path']} shrank while it was being read")
            starts = range(0, len(chunk), PIECE_BYTES)
            rows = (
                {"offset": offset + i, "data": chunk[i : i + PIECE_BYTES]}
                for i in starts
            )
            yield pa.RecordBatch.from_pylist([block | row for row in rows], _PIECES)
            offset += len(chunk)


def _write_temp_file(
    temp_dir: str, pieces: Iterable[dict], size: int, name: str
) -> str:
    path = to_arrow_path(f"{temp_dir}/{uuid.uuid4().hex}")
    with get_filesystem(temp_dir).open_output_stream(
        path, None, buffer_size=1024 * 1024
    ) as file:
        bytes_written = sum(file.write(piece["data"]) for piece in pieces)
    if bytes_written != size:
        raise OSError(f"the copy of {name} has {bytes_written} bytes instead of {size}")
    return path
