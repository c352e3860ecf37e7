"""Aggregations for the dashboard and the report pages.

Byte totals always sum the logged size of one packet per connection, not the volume of a flow.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natledger.functions import ColumnOrName
from natledger.functions.measures import coalesce_zero, total, traffic_aggregates
from natledger.functions.text import readable_bytes
from natledger.functions.times import event_date_of, format_month_partition, month_of
from natledger.operators.hotspots import ACTIVE, get_hotspot_ids
from natledger.operators.periods import filter_date_range

RECENT_DAYS = 30
GRAIN_UNITS = {"daily": "day", "weekly": "week", "monthly": "month"}


def row_count(rows: DataFrame) -> Column:
    """Return a DataFrame's row count as a scalar subquery."""
    return rows.agg(F.count("*")).scalar()


def period_start(time: ColumnOrName, grain: str) -> Column:
    """Truncate a timestamp to the start date of its day, week (Monday) or month."""
    if grain not in GRAIN_UNITS:
        raise ValueError(f"unknown grain {grain!r}; use one of {list(GRAIN_UNITS)}")
    return (
        event_date_of(time)
        if grain == "daily"
        else F.trunc(event_date_of(time), GRAIN_UNITS[grain])
    )


def aggregate_per_device(
    connections: DataFrame, *group_cols: ColumnOrName
) -> DataFrame:
    """Pre-aggregate connections and bytes per group and device, so that rollups stay exact."""
    return connections.groupBy(*group_cols, "src_mac").agg(
        F.count("*").alias("connections"), F.sum("packet_size").alias("bytes")
    )


def rollup_measures() -> list[Column]:
    """Return the equivalent of ``traffic_aggregates`` for ``aggregate_per_device`` output."""
    return [
        F.sum("connections").alias("total_connections"),
        F.count_distinct("src_mac").alias("unique_users"),
        total("bytes").alias("total_bytes"),
    ]


def global_statistics(
    hotspots: DataFrame, users: DataFrame, connections: DataFrame
) -> DataFrame:
    """Return one row of totals: hotspots of any status, distinct user MACs, connections and bytes."""
    traffic = connections.agg(
        F.count("*").alias("total_connections"),
        total("packet_size").alias("total_bytes"),
    )
    return traffic.select(
        row_count(hotspots).alias("hotspot_count"),
        row_count(users.select("mac_address").distinct()).alias("unique_users"),
        "*",
    )


def protocol_distribution(connections: DataFrame) -> DataFrame:
    """Count connections by raw protocol string, including flags."""
    return connections.groupBy("protocol").agg(F.count("*").alias("connection_count"))


def with_statistics(
    hotspots: DataFrame, users: DataFrame, connections: DataFrame
) -> DataFrame:
    """Add users, connections, bytes and last activity to the hotspots; null unless active.

    Users and connections are each aggregated to one row per hotspot before the join, which avoids
    fan-out.
    """
    is_active = F.col("status") == ACTIVE
    active_ids = get_hotspot_ids(hotspots.filter(is_active))

    def aggregate_per_hotspot(rows: DataFrame, *measures: Column) -> DataFrame:
        # Spark pushes this semi join below the aggregate whenever it can be broadcast.
        totals = (
            rows.groupBy("hotspot_id")
            .agg(*measures)
            .join(active_ids, "hotspot_id", "left_semi")
        )
        return totals.withColumnRenamed("hotspot_id", "id")

    user_counts = aggregate_per_hotspot(
        users, F.count_distinct("mac_address").alias("unique_users")
    )
    traffic = aggregate_per_hotspot(
        connections,
        F.count("*").alias("total_connections"),
        F.sum("packet_size").alias("total_bytes"),
        F.max("event_time").alias("last_activity"),
    )
    count_cols = ("unique_users", "total_connections", "total_bytes")
    return (
        hotspots.join(user_counts, "id", "left")
        .join(traffic, "id", "left")
        .withColumns(
            {name: F.when(is_active, coalesce_zero(name)) for name in count_cols}
        )
    )


def hotspot_statistics(
    hotspots: DataFrame, users: DataFrame, connections: DataFrame
) -> DataFrame:
    """Return the statistics for each active hotspot."""
    return with_statistics(
        hotspots.filter(F.col("status") == ACTIVE), users, connections
    ).select(
        *("id", "name", "location"),
        *("unique_users", "total_connections", "total_bytes", "last_activity"),
    )


def daily_connection_stats(
    connections: DataFrame,
    today: date,
    days: int = RECENT_DAYS,
    hotspot: str = "hotspot_id",
) -> DataFrame:
    """Aggregate connections, devices and bytes per day and hotspot.

    The date range starts ``days`` before ``today`` and has no upper bound.
    """
    return (
        filter_date_range(connections, today - timedelta(days=days))
        .groupBy(event_date_of("event_time").alias("connection_date"), hotspot)
        .agg(
            F.count("*").alias("connection_count"),
            F.count_distinct("src_mac").alias("unique_users"),
            F.sum("packet_size").alias("total_bytes"),
        )
    )


def daily_stats(
    connections: DataFrame, today: date, days: int = RECENT_DAYS
) -> DataFrame:
    """Sum the daily statistics across hotspots, counting a device once per hotspot it visits."""
    return (
        daily_connection_stats(connections, today, days)
        .groupBy("connection_date")
        .agg(
            F.sum("connection_count").alias("total_connections"),
            F.sum("unique_users").alias("total_unique_users"),
            F.sum("total_bytes").alias("total_bytes"),
        )
    )


def daily_traffic_report(
    connections: DataFrame, today: date, limit: int = 10
) -> DataFrame:
    """Return the latest ``limit`` days of ``daily_stats``, with traffic in human-readable units."""
    return (
        daily_stats(connections, today)
        .orderBy(F.desc("connection_date"))
        .limit(limit)
        .withColumn("total_bytes", coalesce_zero("total_bytes"))
        .withColumn("traffic", readable_bytes("total_bytes"))
    )


def period_report(
    connections: DataFrame,
    start_date: date,
    end_date: date,
    grains: Sequence[str] = tuple(GRAIN_UNITS),
) -> DataFrame:
    """Compute network totals per day, week or month in a range, counting a device once per period."""
    device_days = aggregate_per_device(
        filter_date_range(connections, start_date, end_date),
        event_date_of("event_time").alias("day"),
    )
    periods = [
        F.struct(
            F.lit(grain).alias("grain"),
            period_start("day", grain).alias("period_start"),
        )
        for grain in dict.fromkeys(grains)
    ]
    return (
        device_days.select("*", F.inline(F.array(*periods)))
        .groupBy("grain", "period_start")
        .agg(*rollup_measures())
    )


def location_statistics(connections: DataFrame, hotspots: DataFrame) -> DataFrame:
    """Count hotspots, connections, devices and bytes per location, for hotspots with traffic."""
    locations = hotspots.select(F.col("id").alias("hotspot_id"), "location")
    return (
        aggregate_per_device(connections, "hotspot_id")
        .join(locations, "hotspot_id")
        .groupBy("location")
        .agg(F.count_distinct("hotspot_id").alias("hotspot_count"), *rollup_measures())
    )


def month_inventory(connections: DataFrame) -> DataFrame:
    """Return the row counts, bytes and time range of each monthly partition of stored connections."""
    partition_stats = connections.groupBy("event_month").agg(
        F.count("*").alias("row_count"),
        F.count("raw_line").alias("raw_lines"),
        total("packet_size").alias("total_bytes"),
        F.min("event_time").alias("first_event"),
        F.max("event_time").alias("last_event"),
    )
    month_start = F.to_date("event_month", "yyyy_MM")
    bounds = [
        month_start.alias("range_start"),
        F.add_months(month_start, 1).alias("range_end"),
    ]
    return partition_stats.select("event_month", *bounds, *partition_stats.columns[1:])


def monthly_growth(connections: DataFrame, after_id: int) -> DataFrame:
    """Compute monthly totals per hotspot name, and count the rows with ids above ``after_id``."""
    measures = traffic_aggregates()
    measures.insert(1, F.count_if(F.col("id") > after_id).alias("new_connections"))
    return (
        connections.groupBy("hotspot_name", month_of("event_time").alias("event_month"))
        .agg(*measures, F.max("event_time").alias("last_activity"))
        .withColumn("event_month", format_month_partition("event_month"))
    )
