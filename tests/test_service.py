"""Tests for the polling loader and its downstream views, using synthetic logs and injected failures."""

from datetime import datetime
from threading import Event

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from natledger.jobs.compaction import compact
from natledger.jobs.config import STREAM_LOAD
from natledger.jobs.loading import import_connections
from natledger.sources.log_files import LogTree
from natledger.store import Store
from natledger.store.tables import CONNECTIONS, MANIFEST, SYSTEM_LOG
from natledger.streaming import polling, status, traffic
from natledger.streaming.following import refresh_view, start_view_refresh
from natledger.streaming.ingest import watch_tree
from natledger.streaming.polling import Pace, logging_failures, start_polling
from tests.samples import (
    after_noon,
    make_connections_df,
    inject_write_failure,
    make_log_line,
    mac,
    values,
    write_file,
)


@pytest.fixture
def views(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "views")


def test_appended_lines_and_hidden_files_load_exactly_once_across_failures_and_restart(
    spark, store, views, tmp_path, monkeypatch
):
    tree = LogTree(spark, [tmp_path / "r"])
    config = STREAM_LOAD.but(outputs=(), retry_seconds=0)
    write_file(tmp_path / "r/cafe/a.log", f"{make_log_line()}\n")
    watch_tree(store, tree, config, once=True, dashboard=views).awaitTermination()
    write_file(
        tmp_path / "r/cafe/a.log",
        f"{make_log_line()}\n{make_log_line(device=mac(2))}\n{make_log_line()}",
        after_noon(0),
    )
    write_file(
        tmp_path / "r/park/_b.log", f"{make_log_line('Mar  5 10:00:00', host='PARK')}\n"
    )
    tables_to_fail = [MANIFEST, status.DEVICE_COUNT]
    observed_totals = []

    def clock() -> datetime:
        """Return a fixed time, injecting one load failure and then one publish failure."""
        observed_totals.append(
            values(status.read_service_dashboard(views), "total_connections")
        )
        if len(observed_totals) % 2:
            monkeypatch.undo()
            inject_write_failure(
                monkeypatch, tables_to_fail.pop(0) if tables_to_fail else None
            )
        return after_noon(0)

    store, views = Store(spark, store.root), Store(spark, views.root)
    watch_tree(store, tree, config, True, clock, views).awaitTermination()

    assert observed_totals == [[1]] * 5 and store.read(CONNECTIONS).count() == 3
    dashboard_df = status.read_service_dashboard(views)
    latest_macs = ",".join(map(mac, (1, 2, 1)))
    assert values(dashboard_df, *dashboard_df.columns) == [
        ("TCP (SYN)", 3, 2, 2, 3, 180, latest_macs, 2)
    ]
    devices_df = views.read(status.DEVICE_STATE)
    assert values(devices_df, "mac_address", "hotspot_name", "total_connections") == [
        (mac(1), "park", 2),
        (mac(2), "cafe", 1),
    ]


def test_view_refresh_ignores_compaction_and_reflects_deletes(spark, store, views):
    def refresh_row_counts(recount: bool = True) -> list[int]:
        refresh_view(store, views, status.DELIVERIES_VIEW, recount)
        return values(views.read(status.DELIVERIES), "rows_received")

    def delete_connection(connection_id: int) -> None:
        keep_condition = F.col("id") != connection_id
        store.commit(
            store.rewrite(
                CONNECTIONS, {"2024_03"}, lambda df: df.filter(keep_condition)
            )
        )

    import_connections(store, make_connections_df(spark, {}, {}))
    assert refresh_row_counts() == [2]
    import_connections(store, make_connections_df(spark, {}, first_id=3))
    compact(store, max_recent_writes=0)
    import_connections(store, make_connections_df(spark, {}, first_id=4))
    assert refresh_row_counts() == refresh_row_counts() == [
        4
    ] and not store.was_edited_since(CONNECTIONS, 0)
    delete_connection(1)
    assert refresh_row_counts(recount=False) == [4]
    delete_connection(2)
    assert refresh_row_counts() == [2]


def test_sessions_view_reflects_source_appends_and_deletes(spark, store, views):
    for seconds in ((0, 3600), (1800,)):
        import_connections(
            store,
            make_connections_df(
                spark, *({"event_time": after_noon(s)} for s in seconds)
            ),
        )
        start_view_refresh(
            store, views, traffic.SESSIONS_VIEW, Pace(once=True)
        ).awaitTermination()
    assert values(views.read(traffic.SESSIONS), "connection_count") == [3]
    store.commit(store.rewrite(CONNECTIONS, {"2024_03"}, lambda df: df.limit(0)))
    refresh_view(store, views, traffic.SESSIONS_VIEW)
    assert views.read(traffic.SESSIONS).isEmpty()


def test_polling_continues_after_failure_and_can_stop_during_backoff(store):
    outcomes = [OSError("no disk"), None, ValueError("no luck")]
    failed_again = Event()

    def job() -> None:
        if error := outcomes.pop(0):
            raise error

    class LongFinalBackoffSchedule(Pace):
        def pause(self, failures: int) -> int:
            if not outcomes:
                failed_again.set()
            return 0 if outcomes else 3600

    query = start_polling(store, job, LongFinalBackoffSchedule(poll_seconds=1))
    try:
        assert failed_again.wait(120) and query.isActive
    finally:
        query.stop()
    store.refresh()
    assert values(store.read(SYSTEM_LOG), "level", "source", "message") == [
        ("ERROR", "polling", "OSError: no disk"),
        ("ERROR", "polling", "ValueError: no luck"),
    ]


def test_exponential_backoff_is_capped_and_drain_fails_after_max_attempts(
    store, monkeypatch
):
    assert [Pace().pause(failures) for failures in (1, 2, 3, 99)] == [10, 20, 40, 300]
    attempts = []
    inject_write_failure(monkeypatch, SYSTEM_LOG)
    query = start_polling(
        store, lambda: attempts.append(1) or 1 / 0, Pace(retry_seconds=0, once=True)
    )
    with pytest.raises(StreamingQueryException, match="ZeroDivisionError"):
        query.awaitTermination()
    assert len(attempts) == polling.MAX_DRAIN_ATTEMPTS


def test_streaming_query_failure_is_logged(spark, store, tmp_path):
    rate_df = spark.readStream.load(format="rate-micro-batch", rowsPerBatch=1)
    writer = rate_df.select(F.raise_error("made up")).writeStream.format("noop")
    with pytest.raises(StreamingQueryException), logging_failures(spark, store):
        writer.start(checkpointLocation=str(tmp_path / "progress")).awaitTermination()
    store.refresh()
    [(level, message)] = values(store.read(SYSTEM_LOG), "level", "message")
    assert level == "ERROR" and "made up" in message
