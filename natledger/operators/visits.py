"""Sessionize each device's connections at a hotspot, splitting on inactivity longer than a gap.

A time slot as long as the gap cannot contain a session boundary. Connections are therefore
pre-aggregated to one span per slot, and window functions run over the spans: at most 48 per day
with the default gap, however many connections the device makes.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natledger.functions.measures import total
from natledger.functions.times import event_date_of, seconds_between, time_bucket_index
from natledger.operators.users import USER_KEY

SESSION_GAP = timedelta(minutes=30)


def build_activity_spans(
    connections: DataFrame, gap: timedelta = SESSION_GAP
) -> DataFrame:
    """Aggregate connections into one partial session per user and time ``slot``."""
    return (
        _with_time_slot(connections, gap)
        .groupBy(*USER_KEY, "slot")
        .agg(*_session_measures())
    )


def assign_session_numbers(spans: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Add ``session_no``, shared by a user's spans that overlap or are at most ``gap`` apart."""
    user_window = Window.partitionBy(*USER_KEY).orderBy("session_start")
    previous_max_end = F.max("session_end").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_new_session = F.coalesce(
        F.col("session_start") > previous_max_end + gap, F.lit(True)
    )
    flagged = spans.withColumn("starts", is_new_session)
    return flagged.withColumn(
        "session_no", F.count_if("starts").over(user_window)
    ).drop("starts")


def span_merge_aggregates() -> list[Column]:
    """Return the aggregate expressions that merge several spans into one."""
    return [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("connection_count").alias("connection_count"),
        F.sum("total_bytes").alias("total_bytes"),
    ]


def device_sessions(connections: DataFrame, gap: timedelta = SESSION_GAP) -> DataFrame:
    """Return each session with its duration, connections, bytes and distinct destinations."""
    numbered_spans = assign_session_numbers(build_activity_spans(connections, gap), gap)
    return (
        _with_time_slot(connections, gap)
        .groupBy(*USER_KEY, "slot", "dst_ip")
        .agg(*_session_measures())
        .join(
            numbered_spans.select(*USER_KEY, "slot", "session_no"), ["slot", *USER_KEY]
        )
        .groupBy(*USER_KEY, "session_no")
        .agg(
            *span_merge_aggregates(),
            F.count_distinct("dst_ip").alias("destination_count"),
        )
        .select(
            *(*USER_KEY, "session_no", "session_start", "session_end"),
            seconds_between("session_start", "session_end").alias("duration_seconds"),
            *("connection_count", "total_bytes", "destination_count"),
        )
    )


def compute_peak_concurrency(
    connections: DataFrame, linger: timedelta = SESSION_GAP
) -> DataFrame:
    """Compute peak concurrent devices per hotspot and day, and the first event time at that peak.

    A device counts as online for ``linger`` after each connection. Each span emits a +1 and a -1
    delta, and is split at midnight so that each day's running sum can be computed independently.
    """
    if timedelta(days=1) % linger:
        raise ValueError("linger must divide a day, so that each day starts a new span")
    next_start = F.lead("session_start").over(
        Window.partitionBy(*USER_KEY).orderBy("slot")
    )
    online_intervals = build_activity_spans(connections, linger).select(
        "hotspot_id",
        F.col("session_start").alias("since"),
        F.least(F.col("session_end") + linger, next_start).alias("until"),
    )
    midnight = F.col("connection_date").cast("timestamp_ntz")
    deltas = [
        _concurrency_delta(
            F.greatest("since", midnight), 1, F.col("since") >= midnight
        ),
        _concurrency_delta(F.col("until"), -1, F.lit(False)),
    ]
    day_key = ["hotspot_id", "connection_date"]
    online_count = F.sum("change").over(Window.partitionBy(*day_key).orderBy("at"))
    return (
        online_intervals.withColumn(
            "connection_date",
            F.explode(F.sequence(event_date_of("since"), event_date_of("until"))),
        )
        .select(*day_key, F.inline(F.array(*deltas)))
        .groupBy(*day_key, "at")
        .agg(F.sum("change").alias("change"), F.max("is_event").alias("is_event"))
        .withColumn("online", online_count)
        .filter("is_event")
        .groupBy(*day_key)
        .agg(
            F.max("online").alias("peak_devices"),
            F.min(F.struct(-F.col("online"), "at"))["at"].alias("peak_at"),
        )
    )


def _with_time_slot(connections: DataFrame, gap: timedelta) -> DataFrame:
    return (
        connections.filter(F.col("hotspot_id").isNotNull())
        .withColumnRenamed("src_mac", "mac_address")
        .withColumn("slot", time_bucket_index("event_time", int(gap.total_seconds())))
    )


def _session_measures() -> list[Column]:
    return [
        F.min("event_time").alias("session_start"),
        F.max("event_time").alias("session_end"),
        F.count("*").alias("connection_count"),
        total("packet_size").alias("total_bytes"),
    ]


def _concurrency_delta(timestamp: Column, delta: int, is_event: Column) -> Column:
    return F.struct(
        timestamp.alias("at"), F.lit(delta).alias("change"), is_event.alias("is_event")
    )
