"""Live views of current state: device state, the dashboard and hotspot health.

The ``track_`` functions update them from any stream, and the ``MaterializedView`` objects from a
loader's store.
"""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from natledger.functions.measures import coalesce_zero, total
from natledger.functions.times import timestamp_lit
from natledger.jobs.expiry import RetentionRun
from natledger.operators.events import get_failed_polls
from natledger.operators.hotspots import ACTIVE, with_hotspot_name
from natledger.operators.joins import (
    fits_broadcast,
    join_null_safe,
    prepare_lookup_table,
    filter_by_batch_keys,
)
from natledger.operators.ordering import SortOrder, top_n_rows
from natledger.operators.paging import order_by_event_time_desc
from natledger.operators.parsing import LineFormat, parse_lines
from natledger.operators.statistics import row_count
from natledger.session import checkpoint, materialize_with_metrics
from natledger.store import Store, Table, Write, replace, upsert
from natledger.store.tables import HOTSPOTS, SYSTEM_LOG
from natledger.streaming.following import MaterializedView
from natledger.streaming.publishing import Publisher

LATEST_CONNECTIONS_LIMIT = 10
LATE_THRESHOLD = timedelta(hours=1)
SILENCE_THRESHOLD = timedelta(hours=24)

DEVICE_STATE = Table(
    "live_devices",
    "mac_address STRING, hotspot_name STRING, first_seen TIMESTAMP_NTZ, last_seen TIMESTAMP_NTZ, "
    "total_connections BIGINT",
    key=("mac_address",),
    bucket_by="mac_address",
)
PROTOCOL_TOTALS = Table(
    "live_protocols", "protocol STRING, connection_count BIGINT, bytes BIGINT"
)
DEVICE_COUNT = Table("live_device_count", "devices BIGINT")
LATEST_CONNECTIONS = Table(
    "live_latest",
    "row_no BIGINT, id BIGINT, hotspot_id BIGINT, src_ip STRING, src_mac STRING, protocol STRING, "
    "event_time TIMESTAMP_NTZ",
)
SERVICE_STATE = Table("live_service", "hotspot_count BIGINT, failed_polls BIGINT")
DELIVERIES = Table(
    "live_deliveries",
    "hotspot_id BIGINT, rows_received BIGINT, last_received TIMESTAMP_NTZ, late_rows BIGINT, "
    "future_rows BIGINT",
)
DELIVERY_COUNT_COLUMNS = ("rows_received", "late_rows", "future_rows")


def track_devices(
    lines: DataFrame, publisher: Publisher, line_format: LineFormat
) -> StreamingQuery:
    """Maintain ``DEVICE_STATE`` from raw log lines, upserting the devices that changed."""
    devices = _build_device_states(parse_lines(lines, line_format))
    return publisher.start(
        "devices", devices, lambda _, changed: [upsert(DEVICE_STATE, changed)], "update"
    )


def track_dashboard(connections: DataFrame, publisher: Publisher) -> StreamingQuery:
    """Maintain the totals, protocol counts and latest connections that ``dashboard`` reads."""
    rows = connections.select(*LATEST_CONNECTIONS.columns[1:], "packet_size")
    # Stateful deduplication emits each device once, so a batch looks up only its own devices.
    new_devices = connections.select(
        F.col("src_mac").alias("new_device")
    ).dropDuplicates()
    combined = rows.unionByName(new_devices, allowMissingColumns=True)
    return publisher.start("dashboard", combined, _update_dashboard)


def dashboard(store: Store, hotspots: DataFrame) -> DataFrame:
    """Return the last published dashboard: one row per protocol, each with the overall metrics."""
    return _read_overview(store, row_count(hotspots)).withColumn(
        "latest_ids", _latest_values_subquery(store, "id")
    )


def build_service_dashboard_view(source: Store) -> MaterializedView:
    """Build the view of a loader's store for ``read_service_dashboard`` and ``DEVICE_STATE``."""
    tables = (
        PROTOCOL_TOTALS,
        LATEST_CONNECTIONS,
        DEVICE_COUNT,
        DEVICE_STATE,
        SERVICE_STATE,
    )
    return MaterializedView(
        "dashboard",
        tables,
        partial(_update_service_dashboard, source),
        _expire_service_dashboard,
    )


def read_service_dashboard(view_store: Store) -> DataFrame:
    """Return a loader's last published dashboard, with the latest MACs and failed poll count."""
    hotspot_count, failed_poll_count = (
        _sum_subquery(view_store, SERVICE_STATE, name) for name in SERVICE_STATE.columns
    )
    metrics = {
        "latest_macs": _latest_values_subquery(view_store, "src_mac"),
        "failed_polls": failed_poll_count,
    }
    return _read_overview(view_store, hotspot_count).withColumns(metrics)


def track_deliveries(connections: DataFrame, publisher: Publisher) -> StreamingQuery:
    """Maintain the per-hotspot delivery counts and times that ``get_hotspot_health`` reads."""
    counts = _aggregate_deliveries(connections)
    return publisher.start(
        "deliveries", counts, lambda _, state: [replace(DELIVERIES, state)], "complete"
    )


def get_hotspot_health(store: Store, hotspots: DataFrame, now: datetime) -> DataFrame:
    """Return the delivery metrics of each active hotspot.

    ``is_silent`` is computed at read time, because a silent hotspot triggers no batch.
    """
    active = hotspots.filter(F.col("status") == ACTIVE).selectExpr(
        "id AS hotspot_id", "name"
    )
    is_silent = F.coalesce(
        F.col("last_received") < timestamp_lit(now - SILENCE_THRESHOLD), F.lit(True)
    )
    health = active.join(store.read(DELIVERIES), "hotspot_id", "left")
    return health.fillna(0).withColumn("is_silent", is_silent)


def _read_overview(store: Store, hotspot_count: Column) -> DataFrame:
    return store.read(PROTOCOL_TOTALS).select(
        "protocol",
        "connection_count",
        hotspot_count.alias("hotspot_count"),
        _sum_subquery(store, DEVICE_COUNT, "devices").alias("unique_users"),
        _sum_subquery(store, PROTOCOL_TOTALS, "connection_count").alias(
            "total_connections"
        ),
        _sum_subquery(store, PROTOCOL_TOTALS, "bytes").alias("total_bytes"),
    )


def _sum_subquery(store: Store, table: Table, column: str) -> Column:
    return store.read(table).agg(total(column)).scalar()


def _latest_values_subquery(store: Store, column: str) -> Column:
    values = F.sort_array(F.collect_list(F.struct("row_no", column)))[column].cast(
        "array<string>"
    )
    return store.read(LATEST_CONNECTIONS).agg(F.array_join(values, ",")).scalar()


def _build_device_states(connections: DataFrame) -> DataFrame:
    state_exprs = (
        "event_time AS first_seen",
        "event_time AS last_seen",
        "1L AS total_connections",
    )
    return _merge_device_states(
        connections.selectExpr("src_mac AS mac_address", "hotspot_name", *state_exprs)
    )


def _merge_device_states(device_states: DataFrame) -> DataFrame:
    return device_states.groupBy("mac_address").agg(
        F.max(F.struct("last_seen", "hotspot_name"))["hotspot_name"].alias(
            "hotspot_name"
        ),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("total_connections").alias("total_connections"),
    )


def _aggregate_deliveries(connections: DataFrame) -> DataFrame:
    event_time = F.col("event_time")
    received_at = F.col("created_at")
    return (
        connections.filter(received_at.isNotNull())
        .groupBy("hotspot_id")
        .agg(
            F.count("*").alias("rows_received"),
            F.max(received_at).alias("last_received"),
            F.count_if(received_at > event_time + LATE_THRESHOLD).alias("late_rows"),
            F.count_if(event_time > received_at).alias("future_rows"),
        )
    )


def _update_deliveries(store: Store, batch: DataFrame) -> list[Write]:
    sums = (F.sum(name).alias(name) for name in DELIVERY_COUNT_COLUMNS)
    by_hotspot = (
        store.read(DELIVERIES)
        .unionByName(_aggregate_deliveries(batch))
        .groupBy("hotspot_id")
    )
    return [
        replace(
            DELIVERIES,
            by_hotspot.agg(F.max("last_received").alias("last_received"), *sums),
        )
    ]


def _expire_deliveries(store: Store, expiry: RetentionRun) -> list[Write]:
    """Subtract the expired rows, recomputing only hotspots whose latest delivery expired."""
    key = ["hotspot_id"]
    expired_counts = _aggregate_deliveries(expiry.dropped).select(
        *key, F.struct("*").alias("gone")
    )
    joined = join_null_safe(store.read(DELIVERIES), expired_counts, key, "left")
    updated_counts = {
        name: F.col(name) - coalesce_zero(f"gone.{name}")
        for name in DELIVERY_COUNT_COLUMNS
    }
    needs_recompute = F.expr("last_received <=> gone.last_received")
    remaining, recompute_count = materialize_with_metrics(
        joined.withColumns(updated_counts).filter("rows_received > 0"),
        F.count_if(needs_recompute),
    )
    rows = remaining.filter(~needs_recompute).drop("gone")
    if recompute_count:
        rows = rows.unionByName(
            _aggregate_deliveries(
                filter_by_batch_keys(
                    expiry.kept, remaining.filter(needs_recompute), key
                )
            )
        )
    return [replace(DELIVERIES, rows)]


def _update_dashboard(store: Store, both: DataFrame) -> list[Write]:
    both = checkpoint(both)
    batch = both.filter(F.isnull("new_device"))
    new_device_count = both.agg(F.count("new_device"))
    return _update_overview(store, batch, new_device_count, order_by_event_time_desc())


def _update_service_dashboard(
    source: Store, store: Store, batch: DataFrame
) -> list[Write]:
    hotspots = source.read(HOTSPOTS)
    batch_devices = _build_device_states(with_hotspot_name(batch, hotspots, "left"))
    metrics = (
        F.count("*"),
        fits_broadcast(batch_devices),
        F.collect_set(DEVICE_STATE.bucket),
    )
    batch_devices, batch_device_count, can_broadcast, buckets = (
        materialize_with_metrics(batch_devices, *metrics)
    )
    existing = filter_by_batch_keys(
        store.read_buckets(DEVICE_STATE, buckets),
        batch_devices,
        DEVICE_STATE.key,
        can_broadcast,
    )
    existing, existing_count = materialize_with_metrics(existing, F.count("*"))
    one_row = store.spark.range(1, numPartitions=1)
    counts = map(row_count, (hotspots, get_failed_polls(source.read(SYSTEM_LOG))))
    # Ids depend on how lines were split across polls, so they break ties only after the MAC.
    sort_order = [F.desc("event_time"), F.desc("src_mac"), F.desc("id")]
    return [
        *_update_overview(
            store,
            batch,
            one_row.select(F.lit(batch_device_count - existing_count)),
            sort_order,
        ),
        upsert(DEVICE_STATE, _merge_device_states(existing.unionByName(batch_devices))),
        replace(SERVICE_STATE, one_row.select(*counts).toDF(*SERVICE_STATE.columns)),
    ]


def _expire_service_dashboard(store: Store, expiry: RetentionRun) -> list[Write]:
    """Subtract the expired rows. Retained rows are read only to recompute ``first_seen``."""
    key = list(DEVICE_STATE.key)
    has_connections = F.col("total_connections") > 0
    expired_counts = expiry.dropped.groupBy(
        F.col("src_mac").alias("mac_address")
    ).count()
    affected, deleted_count = materialize_with_metrics(
        store.read(DEVICE_STATE)
        .join(prepare_lookup_table(expired_counts), key)
        .withColumn("total_connections", F.col("total_connections") - F.col("count"))
        .drop("first_seen"),
        F.count_if(~has_connections),
    )
    retained_events = expiry.kept.selectExpr("src_mac AS mac_address", "event_time")
    events_by_device = filter_by_batch_keys(
        retained_events, affected.filter(has_connections), key
    ).groupBy(key)
    updated = affected.join(
        events_by_device.agg(F.min("event_time").alias("first_seen")), key
    )
    latest = store.read(LATEST_CONNECTIONS)
    device_count = store.read(DEVICE_COUNT)
    return [
        replace(
            PROTOCOL_TOTALS, _merge_protocol_totals(store, expiry.dropped, sign=-1)
        ),
        replace(LATEST_CONNECTIONS, latest.filter(~expiry.covers("event_time"))),
        replace(
            DEVICE_COUNT,
            device_count.withColumn("devices", F.col("devices") - deleted_count),
        ),
        upsert(DEVICE_STATE, updated, affected.filter(~has_connections)),
    ]


def _merge_protocol_totals(
    store: Store, connections: DataFrame, sign: int = 1
) -> DataFrame:
    size = F.col("packet_size").cast("long")
    return (
        store.read(PROTOCOL_TOTALS)
        .union(connections.select("protocol", F.lit(sign), sign * size))
        .groupBy("protocol")
        .agg(
            F.sum("connection_count").alias("connection_count"),
            total("bytes").alias("bytes"),
        )
        .filter("connection_count > 0")
    )


def _update_overview(
    store: Store, batch: DataFrame, new_device_count: DataFrame, latest_first: SortOrder
) -> list[Write]:
    columns = LATEST_CONNECTIONS.columns[1:]
    candidates = (
        store.read(LATEST_CONNECTIONS).select(columns).union(batch.select(columns))
    )
    device_counts = store.read(DEVICE_COUNT).union(new_device_count)
    return [
        replace(PROTOCOL_TOTALS, _merge_protocol_totals(store, batch)),
        replace(
            LATEST_CONNECTIONS,
            top_n_rows(candidates, latest_first, LATEST_CONNECTIONS_LIMIT),
        ),
        replace(DEVICE_COUNT, device_counts.agg(F.sum("devices").alias("devices"))),
    ]


DELIVERIES_VIEW = MaterializedView(
    "deliveries", (DELIVERIES,), _update_deliveries, _expire_deliveries
)
