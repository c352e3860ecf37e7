"""Run a job on a streaming trigger, with retries and failure logging."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime
from itertools import count
from threading import Event

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

from natledger.functions.times import utc_now
from natledger.operators.events import POLLING, build_log_event
from natledger.session import new_work_dir
from natledger.store import Store, append
from natledger.store.tables import SYSTEM_LOG

MAX_BACKOFF_SECONDS = 300
MAX_DRAIN_ATTEMPTS = 3
MAX_MESSAGE_LENGTH = 500
LISTENER_SECONDS = 60

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Pace:
    """The poll interval, the initial retry delay, and whether to run only ``once``."""

    poll_seconds: int = 30
    retry_seconds: int = 10
    once: bool = False
    clock: Callable[[], datetime] = utc_now

    def pause(self, failures: int) -> int:
        """Return the capped exponential backoff, in seconds, after consecutive ``failures``."""
        return min(self.retry_seconds << (failures - 1), MAX_BACKOFF_SECONDS)


def start_polling(
    store: Store, job: Callable[[], object], schedule: Pace
) -> StreamingQuery:
    """Run a job on a schedule, refreshing the store before each run.

    The job must track progress in its own commits; the stream is only a timer. A failed run is
    logged as an ERROR and retried with backoff. Retries are limited only in ``once`` mode.
    """
    spark = store.spark

    def is_active_after_wait(seconds: int) -> bool:
        query = spark.streams.get(
            spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        )
        deadline = time.monotonic() + seconds
        while query and query.isActive and time.monotonic() < deadline:
            time.sleep(0.2)
        return bool(query and query.isActive)

    def run_with_retries(*_) -> None:
        for attempt in count(1):
            try:
                store.refresh()
                job()
                return
            except Exception as error:
                # Stopping a query cancels its Spark jobs; don't report that as a failure.
                if not is_active_after_wait(0):
                    return
                log_failure(
                    store, POLLING, f"{type(error).__name__}: {error}", schedule.clock()
                )
                if schedule.once and attempt == MAX_DRAIN_ATTEMPTS:
                    raise
            if not is_active_after_wait(schedule.pause(attempt)):
                return

    ticks = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    trigger = (
        {"once": True}
        if schedule.once
        else {"processingTime": f"{schedule.poll_seconds} seconds"}
    )
    writer = ticks.writeStream.foreachBatch(run_with_retries).trigger(**trigger)
    return writer.start(checkpointLocation=new_work_dir(spark, "polls"))


def log_failure(store: Store, source: str, message: str, now: datetime) -> None:
    """Append an ERROR to the system log. Never raises, since the store itself may have failed."""
    _log.error("%s failed: %s", source, message)
    try:
        entry = build_log_event(
            store.spark, source, message[:MAX_MESSAGE_LENGTH], now, "ERROR"
        )
        Store(store.spark, store.root).commit(append(SYSTEM_LOG, entry), relies_on=())
    except Exception:
        _log.exception("the failure couldn't be recorded in %s", store.root)


class FailureListener(StreamingQueryListener):
    """Logs a session's streaming query failures, which otherwise go unnoticed unless awaited."""

    def __init__(self, store: Store) -> None:
        self._store = store
        self.has_seen_an_end = Event()

    def onQueryStarted(self, event) -> None:
        """Ignore query start events."""

    def onQueryProgress(self, event) -> None:
        """Ignore query progress events."""

    def onQueryTerminated(self, event) -> None:
        if event.exception:
            log_failure(self._store, "stream", event.exception, utc_now())
        self.has_seen_an_end.set()


@contextmanager
def logging_failures(spark: SparkSession, store: Store) -> Iterator[None]:
    """Register a ``FailureListener`` on the session until the query run in the block terminates."""
    listener = FailureListener(store)
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        # Listeners receive the termination event shortly after awaitTermination() returns.
        if not spark.streams.active:
            listener.has_seen_an_end.wait(LISTENER_SECONDS)
        spark.streams.removeListener(listener)
