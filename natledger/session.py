"""SparkSession setup and shared storage for intermediate results."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession

from natledger.sources.filesystem import Folder, escape_glob

Materializer = Callable[[DataFrame], DataFrame]
Result = TypeVar("Result")

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Keep long-running loaders from accumulating checkpoints of completed batches.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Device state never expires, so use RocksDB to let it grow beyond the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Every loader batch runs the same query plans, so reuse generated code across batches.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults, none of which affect results."""
    builder = SparkSession.builder.appName("natledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with config overrides, leaving the original unchanged."""
    new_session = spark.newSession()
    inherited_conf = new_session.conf.getAll
    for key, value in {**spark.conf.getAll, **settings}.items():
        if inherited_conf.get(key) != value:
            new_session.conf.set(key, value)
    return new_session


def build_streaming_session(spark: SparkSession) -> SparkSession:
    """Clone a session for streaming, with one shuffle partition per core.

    The high partition count used for batch jobs would make each micro-batch commit that many
    state store partitions.
    """
    num_cores = str(spark.sparkContext.defaultParallelism)
    return clone_session(spark, {"spark.sql.shuffle.partitions": num_cores})


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that small Spark jobs don't leave the cluster idle.

    If a step fails, its exception is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def run_with_prefetch(
    spark: SparkSession,
    contexts: Iterable[AbstractContextManager[Result]],
    process: Callable[[Result], None],
) -> None:
    """Call ``process`` on each context manager's value in order, entering the next concurrently.

    At most two contexts are open at a time. A failure to enter one doesn't interrupt processing
    of the previous one.
    """

    def process_and_close(stack: ExitStack, value: Result) -> None:
        with stack:
            process(value)

    with ExitStack() as cleanup_stack:
        pending_steps = []
        for context in contexts:
            stack = cleanup_stack.enter_context(ExitStack())
            *_, value = run_concurrently(
                spark, *pending_steps, partial(stack.enter_context, context)
            )
            pending_steps = [partial(process_and_close, stack, value)]
        for step in pending_steps:
            step()


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="natledger-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/natledger/{prefix}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so they survive executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_metrics(
    rows: DataFrame, *metrics: Column, materialize: Materializer = checkpoint
) -> tuple:
    """Return the materialized DataFrame followed by the metrics observed while writing it."""
    observation = Observation()
    aliased_metrics = (metric.alias(str(i)) for i, metric in enumerate(metrics))
    materialized_df = materialize(rows.observe(observation, *aliased_metrics))
    return materialized_df, *observation.get.values()


@contextmanager
def staging_area(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like ``checkpoint`` that writes Parquet files, deleted on exit.

    Suits wide DataFrames read by many steps that benefit from column pruning. If each step filters
    on a single value of a column, pass that column as ``partition_by`` for partition pruning.
    """
    with Folder(spark, get_shared_dir(spark)).scratch() as staging_dir:

        def stage(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
            path = f"{staging_dir}/{uuid.uuid4().hex}"
            rows.write.parquet(path, partitionBy=partition_by)
            return spark.read.schema(rows.schema.toNullable().toDDL()).parquet(
                escape_glob(path)
            )

        yield stage
