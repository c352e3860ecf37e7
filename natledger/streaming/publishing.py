"""Read a table as a stream and commit each micro-batch to a store exactly once."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from natledger.jobs.compaction import compact
from natledger.session import build_streaming_session
from natledger.store import Store, Table, Write

POLL_SECONDS = 30


def stream_table(
    spark: SparkSession, folder: str, table: Table, files_per_batch: int | None = None
) -> DataFrame:
    """Return a streaming DataFrame of the Parquet files found recursively under ``folder``."""
    reader = build_streaming_session(spark).readStream.schema(table.schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(str(folder), recursiveFileLookup=True)


@dataclass(frozen=True)
class Publisher:
    """The target store and trigger interval for a streaming query.

    With ``poll_seconds=None``, the query processes all available data and stops.
    """

    store: Store
    poll_seconds: int | None = POLL_SECONDS

    def start(
        self,
        name: str,
        stream: DataFrame,
        build_writes: Callable[[Store, DataFrame], Sequence[Write]],
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start or resume the named query, checkpointing under the store's root.

        Spark may replay a batch after a failure. The batch id is committed atomically with its
        writes, so replays are detected and change nothing.
        """
        store = self.store

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            query_id = store.spark.sparkContext.getLocalProperty(
                "sql.streaming.queryId"
            )
            progress_key = f"{name}:{query_id}"
            store.refresh()
            if batch_id > store.marks.get(progress_key, -1):
                store.commit(
                    *build_writes(store, batch), marks={progress_key: batch_id}
                )
                compact(store)
            else:
                # Stateful operators must still run on a replay to save their state for this batch.
                batch.write.format("noop").mode("append").save()

        writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
        if self.poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(processingTime=f"{self.poll_seconds} seconds")
        return writer.start(checkpointLocation=f"{store.root}/streams/{name}")
