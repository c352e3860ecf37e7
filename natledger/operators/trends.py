"""Traffic and device trends over time. Window functions run over daily or monthly aggregates only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from natledger.functions.measures import active_days_bitmap, total
from natledger.functions.network import protocol_family
from natledger.functions.times import event_date_of, month_of
from natledger.operators.statistics import (
    GRAIN_UNITS,
    aggregate_per_device,
    period_start,
    rollup_measures,
)


def traffic_by_protocol_port(connections: DataFrame) -> DataFrame:
    """Roll up traffic by day, protocol family and port; ``depth`` counts a row's grouping columns."""
    group_cols = ["connection_date", "protocol_family", "dst_port"]
    device_totals = aggregate_per_device(
        connections,
        event_date_of("event_time").alias("connection_date"),
        protocol_family("protocol").alias("protocol_family"),
        "dst_port",
    )
    depth = len(group_cols) - F.bit_count(F.grouping_id())
    totals = device_totals.rollup(*group_cols).agg(
        *rollup_measures(), depth.alias("depth")
    )
    return totals.select("depth", *totals.columns[:-1])


def usage_trends(connections: DataFrame, grain: str = "monthly") -> DataFrame:
    """Count and rank each hotspot's connections per period.

    The change is measured against the hotspot's previous period with traffic.
    """
    period = period_start("event_time", grain)
    unit = GRAIN_UNITS[grain]
    period_col = f"{unit}_start"
    count = F.col("total_connections")
    hotspot_window = Window.partitionBy("hotspot_id").orderBy(period_col)
    rank_window = Window.partitionBy(period_col).orderBy(count.desc())
    previous_count = F.lag(count).over(hotspot_window)
    return (
        _drop_null_hotspots(connections)
        .groupBy("hotspot_id", period.alias(period_col))
        .agg(F.count("*").alias("total_connections"))
        .withColumns(
            {
                f"previous_{unit}": F.lag(period_col).over(hotspot_window),
                "connection_change": count - previous_count,
                "change_ratio": (count - previous_count) / previous_count,
                f"{unit}_rank": F.dense_rank().over(rank_window),
            }
        )
    )


def detect_traffic_spikes(
    connections: DataFrame,
    baseline_days: int = 28,
    factor: int = 5,
    min_connections: int = 20,
) -> DataFrame:
    """Find the days when a hotspot's connections exceeded ``factor`` times its trailing daily mean."""
    count = F.col("connection_count")
    baseline_total = F.col("earlier")
    baseline_window = (
        Window.partitionBy("hotspot_id")
        .orderBy(F.unix_date("connection_date"))
        .rangeBetween(-baseline_days, -1)
    )
    return (
        _drop_null_hotspots(connections)
        .groupBy("hotspot_id", event_date_of("event_time").alias("connection_date"))
        .agg(F.count("*").alias("connection_count"))
        .withColumn("earlier", F.sum(count).over(baseline_window))
        .filter(
            (count >= min_connections)
            & (count * baseline_days > baseline_total * factor)
        )
        .withColumn("baseline_mean", baseline_total / baseline_days)
        .withColumn("spike_ratio", count / F.col("baseline_mean"))
        .drop("earlier")
    )


def device_usage(connections: DataFrame) -> DataFrame:
    """Aggregate each device's monthly connections, bytes, active days, hotspots and destinations."""
    return connections.groupBy(
        F.col("src_mac").alias("mac_address"),
        month_of("event_time").alias("month_start"),
    ).agg(
        F.count("*").alias("total_connections"),
        total("packet_size").alias("total_bytes"),
        active_days_bitmap("event_time").alias("active_days"),
        F.count_distinct("hotspot_id").alias("hotspot_count"),
        F.count_distinct("dst_ip").alias("destination_count"),
    )


def returning_cohorts(connections: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts of devices, grouped by the month they were first seen."""
    device_months = connections.select(
        "src_mac", month_of("event_time").alias("month")
    ).distinct()
    months_later = F.months_between("month", "cohort_month").cast("int")
    # Every device in a cohort is active in its first month, so the maximum is the cohort size.
    cohort_size = F.max("active_devices").over(Window.partitionBy("cohort_month"))
    return (
        device_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("src_mac"))
        )
        .groupBy("cohort_month", months_later.alias("months_later"))
        .agg(F.count("*").alias("active_devices"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("return_rate", F.col("active_devices") / F.col("cohort_size"))
    )


def rolling_active_devices(
    connections: DataFrame, window_sizes: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compute exact rolling distinct device counts for each hotspot and day with traffic.

    ``window_sizes`` are in days. Each visit adds 1 to the count, and subtracts 1 when it leaves the
    window or the device's next visit supersedes it. A running sum of these deltas avoids exploding
    every visit into each day that it counts towards.
    """
    output_cols = {size: f"devices_{size}d" for size in window_sizes}
    visits = _drop_null_hotspots(connections).select(
        "hotspot_id", "src_mac", event_date_of("event_time").alias("day")
    )
    next_day = F.lead("day").over(
        Window.partitionBy("hotspot_id", "src_mac").orderBy("day")
    )
    events = [
        F.struct(F.lit(0).alias("ends_span"), F.col("day").alias("connection_date"))
    ]
    for size in output_cols:
        expiry_date = F.least(F.date_add("day", size), "next_day")
        events.append(
            F.struct(
                F.lit(size).alias("ends_span"), expiry_date.alias("connection_date")
            )
        )
    arrivals = F.count_if(F.col("ends_span") == 0)
    deltas = (arrivals - F.count_if(F.col("ends_span") == size) for size in output_cols)
    cumulative_window = Window.partitionBy("hotspot_id").orderBy("connection_date")
    return (
        visits.distinct()
        .withColumn("next_day", next_day)
        .select("hotspot_id", F.inline(F.array(*events)))
        .groupBy("hotspot_id", "connection_date")
        .agg(arrivals, *deltas)
        .toDF("hotspot_id", "connection_date", "arrivals", *output_cols.values())
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in output_cols.values()}
        )
        .filter(F.col("arrivals") > 0)
        .drop("arrivals")
    )


def _drop_null_hotspots(connections: DataFrame) -> DataFrame:
    return connections.filter(F.col("hotspot_id").isNotNull())
