"""Tests for streaming queries over synthetic rows and log files, with restarts between batches."""

from datetime import date, datetime
from functools import partial
from threading import Semaphore

import pytest
from pyspark.errors import StreamingQueryException

from natledger.jobs.compaction import compact
from natledger.jobs.config import STREAM_LOAD
from natledger.jobs.loading import load_source
from natledger.operators import statistics, visits
from natledger.operators.parsing import LENIENT, LineFormat
from natledger.sources.log_files import LogTree
from natledger.sources.tables import read_table
from natledger.store import Store, append, tables
from natledger.store.tables import CONNECTION_ROWS, CONNECTIONS, HOTSPOTS, LOG_LINES
from natledger.streaming import status, traffic
from natledger.streaming.following import refresh_view
from natledger.streaming.ingest import watch_tree
from natledger.streaming.publishing import Publisher, stream_table
from tests.compare import assert_same_rows
from tests.samples import (
    NOW,
    after_noon,
    make_connection_rows,
    make_hotspots_df,
    make_log_line,
    mac,
    values,
    write_file,
    write_table,
)


@pytest.fixture
def deliver(spark, store, tmp_path):
    """Write rows to the source directory and run a streaming view over all available input."""
    source_dir = tmp_path / "inbox"

    def run(view, rows, table=CONNECTION_ROWS):
        write_table(
            source_dir / f"{len(list(source_dir.glob('*')))}.parquet", table, rows
        )
        view(
            stream_table(spark, source_dir, table), Publisher(store, None)
        ).awaitTermination()

    return run


def test_log_tree_is_loaded_exactly_once_across_restarts_and_loaders(
    spark, store, tmp_path
):
    store.commit(append(HOTSPOTS, make_hotspots_df(spark, "cafe", status="inactive")))
    tree = LogTree(spark, [tmp_path / "r,1", tmp_path / "r2"])
    write_file(
        tmp_path / "r,1/cafe/a.log",
        f"{make_log_line(host='CAFE')}\n{make_log_line(host='stranger')}\n",
    )
    write_file(tmp_path / "r,1/cafe/d.log/inner.log", f"{make_log_line()}\n")
    watch_tree(store, tree, once=True).awaitTermination()
    write_file(tmp_path / "r2/park/synced.log", f"{make_log_line(size=2)}\n")
    load_source(store, tree, STREAM_LOAD, NOW)
    write_file(
        tmp_path / "r2/park/old.log",
        make_log_line(host="park", out="wan 1"),
        datetime(2023, 4, 1),
    )
    final_drain_config = STREAM_LOAD.but(hold_back_unfinished=False)
    watch_tree(store, tree, final_drain_config, once=True).awaitTermination()

    statuses = values(store.read(HOTSPOTS), "name", "status")
    assert statuses == [("cafe", "active"), ("park", "active")]
    connections_df = store.read(CONNECTIONS)
    assert values(
        connections_df, "source_file", "hotspot_id", "event_month", "raw_line"
    ) == [
        ("r,1/cafe/a.log", 1, "2024_03", None),
        ("r2/park/old.log", 2, "2023_03", None),
        ("r2/park/synced.log", 1, "2024_03", None),
    ]
    assert values(store.read(tables.QUARANTINE), "reject_reason") == ["unknown_hotspot"]
    assert values(store.read(tables.DEVICES), "hotspot_id", "total_connections") == [
        (1, 3)
    ]


def test_polling_tails_growing_file_and_discovers_empty_directory(
    spark, store, tmp_path
):
    log_path = tmp_path / "r/cafe/_a.log"
    tree = LogTree(spark, [tmp_path / "r"])
    config = STREAM_LOAD.but(outputs=(), poll_seconds=1)
    write_file(log_path, make_log_line(size=14))
    watch_tree(store, tree, config, once=True).awaitTermination()
    write_file(
        log_path,
        f"{make_log_line(size=1400)}\n{make_log_line(size=7)}\n",
        after_noon(0),
    )
    poll_started = Semaphore(0)

    def clock() -> datetime:
        if store.has(CONNECTIONS) and not store.read(CONNECTIONS).isEmpty():
            (tmp_path / "r/park").mkdir(exist_ok=True)
        poll_started.release()
        return NOW

    query = watch_tree(store, tree, config, clock=clock)
    try:
        assert all(poll_started.acquire(timeout=120) for _ in range(3))
    finally:
        query.stop()
    assert values(store.read(CONNECTIONS), "line_no", "packet_size") == [
        (1, 1400),
        (2, 7),
    ]
    assert values(store.read(HOTSPOTS), "name") == ["cafe", "park"]


def test_views_refresh_from_loaded_log_tree(spark, store, tmp_path):
    source_store = Store(spark, tmp_path / "loaded")
    write_file(
        tmp_path / "r/cafe/a.log",
        f"{make_log_line()}\njunk\n{make_log_line(host='stranger')}\n",
    )
    config = STREAM_LOAD.but(register_hosts=True, outputs=())
    load_source(source_store, LogTree(spark, [tmp_path / "r"]), config, NOW)
    for view in (
        status.DELIVERIES_VIEW,
        status.build_service_dashboard_view(source_store),
    ):
        refresh_view(source_store, store, view)

    deliveries_df = store.read(status.DELIVERIES)
    assert values(deliveries_df, "hotspot_id", "last_received") == [(1, NOW), (2, NOW)]
    dashboard_df = status.dashboard(store, source_store.read(HOTSPOTS))
    assert values(dashboard_df, "total_connections", "unique_users") == [(2, 1)]
    assert len(set(dashboard_df.first().latest_ids.split(","))) == 2


def test_running_view_processes_new_files_on_arrival(spark, store, tmp_path):
    (tmp_path / "inbox").mkdir()
    stream_df = stream_table(
        spark, tmp_path / "inbox", CONNECTION_ROWS, files_per_batch=1
    )
    query = status.track_deliveries(stream_df, Publisher(store, poll_seconds=1))
    try:
        for file_index, delay in enumerate((3601, -1)):
            rows = make_connection_rows({"created_at": after_noon(delay)})
            write_table(tmp_path / "draft", CONNECTION_ROWS, rows)
            (tmp_path / "draft").rename(tmp_path / f"inbox/{file_index}.parquet")
            query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    health_df = status.get_hotspot_health(
        store, make_hotspots_df(spark, "cafe", "idle"), after_noon(7200)
    )
    assert values(
        health_df, "name", "rows_received", "late_rows", "future_rows", "is_silent"
    ) == [
        ("cafe", 2, 1, 1, False),
        ("idle", 0, 0, 0, True),
    ]


@pytest.fixture
def deliver_and_die(deliver, monkeypatch):
    """Process rows, then crash after the store commit but before Spark checkpoints the batch."""

    def simulate_crash(*_):
        raise OSError("the process is gone")

    def run(*args):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr("natledger.streaming.publishing.compact", simulate_crash)
            deliver(*args)

    return run


def test_batch_replay_is_idempotent(spark, store, deliver, deliver_and_die):
    first_batch = make_connection_rows(
        {"event_time": after_noon(9)}, {"protocol": None}
    )
    deliver_and_die(status.track_dashboard, first_batch)
    deliver(
        status.track_dashboard,
        make_connection_rows({}, {"src_mac": mac(2)}, first_id=3),
    )

    dashboard_df = status.dashboard(store, make_hotspots_df(spark, "cafe"))
    assert values(dashboard_df, *dashboard_df.columns) == [
        (None, 1, 1, 2, 4, 240, "1,4,3,2"),
        ("TCP (SYN)", 3, 1, 2, 4, 240, "1,4,3,2"),
    ]


def test_device_state_handles_batch_replay_and_late_data(
    store, deliver, deliver_and_die
):
    view = partial(status.track_devices, line_format=LineFormat(LENIENT, 2024))
    deliver_and_die(
        view,
        [{"line_text": make_log_line(host="park")}, {"line_text": "junk"}],
        LOG_LINES,
    )
    deliver(
        view, [{"line_text": make_log_line("Jan  1 00:00:00", host="zoo")}], LOG_LINES
    )
    assert values(store.read(status.DEVICE_STATE), *status.DEVICE_STATE.columns) == [
        (mac(1), "park", datetime(2024, 1, 1), datetime(2024, 3, 5, 9, 15, 2), 2)
    ]


def test_late_row_merges_two_sessions(store, deliver):
    separate_events = ({"event_time": after_noon(second)} for second in (0, 3600, 5401))
    deliver(traffic.track_sessions, make_connection_rows(*separate_events))
    deliver(
        traffic.track_sessions, make_connection_rows({"event_time": after_noon(1800)})
    )
    sessions_df = store.read(traffic.SESSIONS)
    assert values(sessions_df, "session_start", "session_end", "connection_count") == [
        (after_noon(0), after_noon(3600), 3),
        (after_noon(5401), after_noon(5401), 1),
    ]


def test_late_row_extends_start_of_multi_day_session(store, deliver):
    session_events = ({"event_time": after_noon(1800 * step)} for step in range(200))
    deliver(traffic.track_sessions, make_connection_rows(*session_events))
    deliver(
        traffic.track_sessions, make_connection_rows({"event_time": after_noon(-60)})
    )
    sessions_df = store.read(traffic.SESSIONS)
    assert values(sessions_df, "session_start", "connection_count") == [
        (after_noon(-60), 201)
    ]


@pytest.mark.parametrize(
    ("view", "table", "at_once"),
    [
        (traffic.track_sessions, traffic.SESSIONS, visits.device_sessions),
        (
            traffic.track_daily_stats,
            traffic.DAILY_STATS,
            partial(statistics.daily_connection_stats, today=date(2000, 1, 1)),
        ),
    ],
    ids=["sessions", "daily_stats"],
)
def test_out_of_order_stream_matches_batch_result(
    spark, store, deliver, awkward_tables, view, table, at_once
):
    connections_df = read_table(spark, awkward_tables, CONNECTION_ROWS)
    rows = connections_df.toArrow().to_pylist()
    for batch_index in range(3):
        deliver(view, rows[batch_index::3])
        compact(store, max_recent_writes=0)
    expected_df = at_once(connections_df).select(table.columns)
    assert_same_rows(store.read(table).select(table.columns), expected_df)


def test_window_aggregates_accumulate_across_batches(store, deliver):
    deliver(
        traffic.track_window_traffic,
        make_connection_rows({"event_time": after_noon(900)}),
    )
    late_rows = make_connection_rows(
        {"event_time": after_noon(899), "packet_size": None}
    )
    deliver(traffic.track_window_traffic, late_rows)
    windows_df = store.read(traffic.WINDOW_TRAFFIC)
    assert values(windows_df, "window_start", "connection_count", "total_bytes") == [
        (after_noon(-2700), 1, 0),
        *((after_noon(start), 2, 60) for start in (-1800, -900, 0)),
        (after_noon(900), 1, 60),
    ]


def test_port_scan_across_batches_raises_one_alert(store, deliver):
    def probe_ports(ports):
        deliver(
            traffic.track_scans,
            make_connection_rows(*({"dst_port": port} for port in ports)),
        )
        alerts_df = store.read(traffic.SCAN_ALERTS)
        return values(alerts_df, "target_count", "address_count", "port_count")

    assert probe_ports([*range(19), *range(19), None]) == []
    assert probe_ports([19]) == [(20, 1, 20)]
    assert probe_ports([0, 20]) == [(21, 1, 21)]
    assert store.read(traffic.SCAN_TARGETS).count() == 21
