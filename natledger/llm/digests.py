"""Compact digests of large id lists, used to compare the output of two runs."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

BLOCK_BITS = 12


def compute_id_digests(rows: DataFrame, key: str, ids: str) -> DataFrame:
    """Return the ``sha256`` of each key's distinct ids, as ascending comma-separated decimals.

    Ids are serialized in parallel, in blocks covering a bounded id range. Hashing is sequential, so
    each key's blocks are then streamed through a single task that holds only one batch at a time.
    """
    serialized_ids = F.array_join(
        F.sort_array(F.collect_set(ids)).cast("array<string>"), ","
    )
    blocks = rows.groupBy(key, F.shiftright(ids, BLOCK_BITS).alias("block"))
    sorted_blocks = (
        blocks.agg(serialized_ids.alias("ids"))
        .repartition(key)
        .sortWithinPartitions(key, "block")
    )
    schema = rows.select(key, F.lit("").alias("sha256")).schema
    arrow_schema = to_arrow_schema(schema)

    def iter_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        block_stream = (block for batch in batches for block in batch.to_pylist())
        for key_value, key_blocks in groupby(block_stream, itemgetter(key)):
            digest = hashlib.sha256(next(key_blocks)["ids"].encode())
            for block in key_blocks:
                digest.update(f",{block['ids']}".encode())
            yield {key: key_value, "sha256": digest.hexdigest()}

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for records in batched(iter_digests(batches), 10_000):
            yield pa.RecordBatch.from_pylist(records, arrow_schema)

    return sorted_blocks.mapInArrow(hash_partition, schema).hint("merge")
