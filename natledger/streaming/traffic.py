"""Live time-series views: daily statistics, sliding-window traffic, sessions and scan alerts.

Each batch is pre-aggregated, then merged with the stored rows it affects. Only the changed rows
are written. Columns are selected on the stream, since Spark cannot prune them from within a batch.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from natledger.functions.measures import total
from natledger.functions.times import event_date_of, seconds_between
from natledger.jobs.expiry import RetentionRun
from natledger.operators.joins import (
    broadcast_if_small,
    join_null_safe,
    filter_by_batch_keys,
)
from natledger.operators.periods import (
    filter_time_range,
    month_partition_name,
    prune_to_ranges,
    filter_date_range,
    get_daily_ranges,
)
from natledger.operators.statistics import aggregate_per_device
from natledger.operators.users import USER_KEY
from natledger.operators.visits import (
    SESSION_GAP,
    build_activity_spans,
    span_merge_aggregates,
    assign_session_numbers,
)
from natledger.session import checkpoint
from natledger.store import Store, Table, Write, append, replace, upsert
from natledger.streaming.following import MaterializedView
from natledger.streaming.publishing import Publisher

TRAFFIC_WINDOW = "60 minutes"
TRAFFIC_STEP = "15 minutes"
SCAN_WINDOW = "5 minutes"
SCAN_ALERT_THRESHOLD = 20

DAILY_STATS = Table(
    "live_daily_stats",
    "connection_date DATE, hotspot_id BIGINT, connection_count BIGINT, unique_users BIGINT, "
    "total_bytes BIGINT",
    key=("connection_date", "hotspot_id"),
)
DAILY_DEVICES = Table(
    "live_daily_devices",
    "connection_date DATE, hotspot_id BIGINT, src_mac STRING",
    month_of="connection_date",
)
WINDOW_TRAFFIC = Table(
    "live_window_traffic",
    "hotspot_id BIGINT, window_start TIMESTAMP_NTZ, window_end TIMESTAMP_NTZ, "
    "connection_count BIGINT, total_bytes BIGINT",
    key=("hotspot_id", "window_start", "window_end"),
    month_of="window_start",
)
SESSIONS = Table(
    "live_sessions",
    "mac_address STRING, hotspot_id BIGINT, session_start TIMESTAMP_NTZ, "
    "session_end TIMESTAMP_NTZ, connection_count BIGINT, total_bytes BIGINT",
    key=("mac_address", "hotspot_id", "session_end"),
    month_of="session_end",
)
LONGEST_SESSION = Table(
    "live_longest_session", "session_start TIMESTAMP_NTZ, session_end TIMESTAMP_NTZ"
)
SCAN_TARGETS = Table(
    "live_scan_targets",
    "hotspot_id BIGINT, mac_address STRING, window_start TIMESTAMP_NTZ, dst_ip STRING, "
    "dst_port INT",
    month_of="window_start",
)
SCAN_ALERTS = Table(
    "live_scan_alerts",
    "hotspot_id BIGINT, mac_address STRING, window_start TIMESTAMP_NTZ, target_count BIGINT, "
    "address_count BIGINT, port_count BIGINT",
    key=("hotspot_id", "mac_address", "window_start"),
)


def track_daily_stats(connections: DataFrame, publisher: Publisher) -> StreamingQuery:
    """Maintain ``DAILY_STATS``, with exact device counts however late a row arrives."""
    rows = connections.select("hotspot_id", "event_time", "src_mac", "packet_size")
    return publisher.start("daily_stats", rows, _update_daily_stats)


def track_window_traffic(
    connections: DataFrame, publisher: Publisher
) -> StreamingQuery:
    """Maintain ``WINDOW_TRAFFIC``: one-hour windows per hotspot, sliding every 15 minutes."""
    rows = connections.select("hotspot_id", "event_time", "packet_size")
    return publisher.start("window_traffic", rows, _update_window_traffic)


def track_sessions(connections: DataFrame, publisher: Publisher) -> StreamingQuery:
    """Maintain ``SESSIONS``. A late row may extend a session or merge two sessions."""
    rows = connections.select("hotspot_id", "event_time", "src_mac", "packet_size")
    return publisher.start("sessions", rows, _update_sessions)


def track_scans(connections: DataFrame, publisher: Publisher) -> StreamingQuery:
    """Maintain ``SCAN_ALERTS``: devices that contact many targets within one ``SCAN_WINDOW``."""
    rows = connections.select(
        "hotspot_id", "event_time", "src_mac", "dst_ip", "dst_port"
    )
    return publisher.start("scans", rows, _update_scans)


def _update_daily_stats(store: Store, batch: DataFrame) -> list[Write]:
    day = event_date_of("event_time").alias("connection_date")
    devices = checkpoint(aggregate_per_device(batch, day, "hotspot_id"))
    existing = _read_matching_rows(store, DAILY_DEVICES, devices, DAILY_DEVICES.columns)
    devices = join_null_safe(
        devices,
        existing.withColumn("known", F.lit(True)),
        DAILY_DEVICES.columns,
        "left",
    )
    increments = devices.groupBy(*DAILY_STATS.key).agg(
        F.sum("connections").alias("connection_count"),
        F.count_if(F.isnull("known")).alias("unique_users"),
        F.sum("bytes").alias("total_bytes"),
    )
    return [
        append(DAILY_DEVICES, devices.filter(F.isnull("known"))),
        _add_to_totals(store, DAILY_STATS, increments),
    ]


def _expire_daily_stats(store: Store, expiry: RetentionRun) -> list[Write]:
    return [
        _delete_expired_rows(store, table, "connection_date", expiry)
        for table in DAILY_STATS_VIEW.tables
    ]


def _aggregate_windows(connections: DataFrame) -> DataFrame:
    return (
        connections.filter(F.col("hotspot_id").isNotNull())
        .withColumn("window", F.window("event_time", TRAFFIC_WINDOW, TRAFFIC_STEP))
        .withColumns(
            {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
        )
        .groupBy(*WINDOW_TRAFFIC.key)
        .agg(
            F.count("*").alias("connection_count"),
            total("packet_size").alias("total_bytes"),
        )
    )


def _update_window_traffic(store: Store, batch: DataFrame) -> list[Write]:
    return [_add_to_totals(store, WINDOW_TRAFFIC, _aggregate_windows(batch))]


def _expire_window_traffic(store: Store, expiry: RetentionRun) -> list[Write]:
    """Delete expired windows; recompute those spanning the cutoff from the first retained day."""
    first_day = filter_date_range(expiry.kept, last=expiry.cutoff.date())
    boundary_windows = _aggregate_windows(first_day).filter(
        expiry.covers("window_start")
    )
    return [
        _delete_expired_rows(
            store, WINDOW_TRAFFIC, "window_start", expiry, boundary_windows
        )
    ]


def _update_sessions(store: Store, batch: DataFrame) -> list[Write]:
    spans = checkpoint(build_activity_spans(batch).drop("slot"))
    daily_bounds = spans.groupBy(event_date_of("session_start")).agg(
        F.min("session_start"), F.max("session_end")
    )
    # Sessions are partitioned by end time, which is at most the longest duration past a span.
    duration_source = store.read(
        LONGEST_SESSION if store.has(LONGEST_SESSION) else SESSIONS
    )
    duration = seconds_between("session_start", "session_end")
    lookahead = SESSION_GAP + timedelta(
        seconds=1 + (duration_source.agg(F.max(duration)).first()[0] or 0)
    )
    time_ranges = [
        (start - SESSION_GAP, end + lookahead)
        for _, start, end in daily_bounds.collect()
    ]
    if not time_ranges:
        return []
    merge_bounds = spans.groupBy(*USER_KEY).agg(
        (F.min("session_start") - SESSION_GAP).alias("reach_from"),
        (F.max("session_end") + SESSION_GAP).alias("reach_to"),
    )
    merge_candidates = checkpoint(
        prune_to_ranges(store.read(SESSIONS), time_ranges, "session_end")
        .join(broadcast_if_small(merge_bounds), USER_KEY)
        .filter("session_end >= reach_from AND session_start <= reach_to")
        .select(SESSIONS.columns)
    )
    numbered = assign_session_numbers(merge_candidates.unionByName(spans))
    sessions = checkpoint(
        numbered.groupBy(*USER_KEY, "session_no").agg(*span_merge_aggregates())
    )
    superseded = merge_candidates.join(sessions, list(SESSIONS.key), "left_anti")
    time_columns = LONGEST_SESSION.columns
    longest = (
        duration_source.select(time_columns)
        .union(sessions.select(time_columns))
        .orderBy(duration.desc())
        .limit(1)
    )
    return [upsert(SESSIONS, sessions, superseded), replace(LONGEST_SESSION, longest)]


def _expire_sessions(store: Store, expiry: RetentionRun) -> list[Write]:
    """Delete expired sessions and trim the expired rows from those that span the cutoff.

    A trimmed session starts within ``SESSION_GAP`` of the cutoff.
    ``LONGEST_SESSION`` is left unchanged, since it only has to be an upper bound.
    """
    affected = checkpoint(store.read(SESSIONS).filter(expiry.covers("session_start")))
    is_session_expired = expiry.covers("session_end")
    boundary_sessions = affected.filter(~is_session_expired).select(SESSIONS.columns)
    rows = expiry.dropped.unionByName(
        filter_time_range(expiry.kept, end=expiry.cutoff + SESSION_GAP)
    )
    is_row_expired = expiry.covers("event_time")
    expired_bytes = total(F.when(is_row_expired, F.col("packet_size")))
    trimmed = (
        rows.withColumnRenamed("src_mac", "mac_address")
        .join(broadcast_if_small(boundary_sessions), USER_KEY)
        .filter("event_time >= session_start")
        .groupBy(*SESSIONS.key)
        .agg(
            F.min(F.when(~is_row_expired, F.col("event_time"))).alias("session_start"),
            (F.max("connection_count") - F.count_if(is_row_expired)).alias(
                "connection_count"
            ),
            (F.max("total_bytes") - expired_bytes).alias("total_bytes"),
        )
    )
    return [upsert(SESSIONS, trimmed, affected.filter(is_session_expired))]


def _update_scans(store: Store, batch: DataFrame) -> list[Write]:
    key = list(SCAN_ALERTS.key)
    targets = checkpoint(
        batch.dropna(subset=["hotspot_id", "dst_port"])
        .withColumn("window_start", F.window("event_time", SCAN_WINDOW)["start"])
        .withColumnRenamed("src_mac", "mac_address")
        .select(SCAN_TARGETS.columns)
        .distinct()
    )
    existing = checkpoint(_read_matching_rows(store, SCAN_TARGETS, targets, key))
    alerts = (
        existing.unionByName(targets)
        .distinct()
        .groupBy(key)
        .agg(
            F.count("*").alias("target_count"),
            F.count_distinct("dst_ip").alias("address_count"),
            F.count_distinct("dst_port").alias("port_count"),
        )
        .filter(F.col("target_count") >= SCAN_ALERT_THRESHOLD)
    )
    new_targets = join_null_safe(targets, existing, SCAN_TARGETS.columns, "left_anti")
    return [append(SCAN_TARGETS, new_targets), upsert(SCAN_ALERTS, alerts)]


def _expire_scans(store: Store, expiry: RetentionRun) -> list[Write]:
    return [
        _delete_expired_rows(store, table, "window_start", expiry)
        for table in SCANS_VIEW.tables
    ]


def _delete_expired_rows(
    store: Store,
    table: Table,
    time_column: str,
    expiry: RetentionRun,
    replacements: DataFrame | None = None,
) -> Write:
    """Delete a table's expired rows. If the table has a key, also upsert any ``replacements``."""
    is_expired = expiry.covers(time_column)
    if not table.key:
        months = {
            month
            for month in store.partitions(table)
            if month <= month_partition_name(expiry.cutoff)
        }
        return store.rewrite(table, months, lambda rows: rows.filter(~is_expired))
    expired = filter_time_range(
        store.read(table), end=expiry.cutoff, column=time_column
    ).filter(is_expired)
    if replacements is None:
        return upsert(table, expired.limit(0), expired)
    return upsert(
        table,
        replacements,
        join_null_safe(expired, replacements, table.key, "left_anti"),
    )


def _read_matching_rows(
    store: Store, table: Table, batch: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Read the stored rows matching a checkpointed batch's keys, pruning the scan to its dates."""
    rows = store.read(table)
    if not store.has(table):
        return rows.select(table.columns)
    if table.month_of:
        rows = prune_to_ranges(
            rows, get_daily_ranges(batch, table.month_of), table.month_of
        )
    return filter_by_batch_keys(rows.select(table.columns), batch, keys)


def _add_to_totals(store: Store, table: Table, increments: DataFrame) -> Write:
    """Add a batch's aggregates to a table whose non-key columns are all sums."""
    increments = checkpoint(increments)
    sums = (F.sum(name).alias(name) for name in table.columns if name not in table.key)
    existing = _read_matching_rows(store, table, increments, table.key)
    return upsert(
        table, existing.unionByName(increments).groupBy(*table.key).agg(*sums)
    )


# The same views, updated from a loader's store.
DAILY_STATS_VIEW = MaterializedView(
    "daily_stats",
    (DAILY_STATS, DAILY_DEVICES),
    _update_daily_stats,
    _expire_daily_stats,
)
WINDOW_TRAFFIC_VIEW = MaterializedView(
    "window_traffic", (WINDOW_TRAFFIC,), _update_window_traffic, _expire_window_traffic
)
SESSIONS_VIEW = MaterializedView(
    "sessions", (SESSIONS, LONGEST_SESSION), _update_sessions, _expire_sessions
)
SCANS_VIEW = MaterializedView(
    "scans", (SCAN_ALERTS, SCAN_TARGETS), _update_scans, _expire_scans
)
