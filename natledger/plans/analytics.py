"""Analytics jobs for traffic destinations, usage trends and device behaviour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from natledger.operators import ip_ranges, roaming, trends, visits
from natledger.sources.tables import read_table, read_tables
from natledger.store.tables import CONNECTIONS, HOTSPOTS, IP_RANGES


def enrich_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each connection with the country and ISP of its destination IP."""
    connections, ranges = read_tables(spark, data_dir, CONNECTIONS, IP_RANGES)
    return ip_ranges.with_ip_block(connections.select("id", "dst_ip"), ranges)


def traffic_by_country_isp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly connections, devices and bytes by destination country and ISP."""
    return ip_ranges.traffic_by_country_isp(
        *read_tables(spark, data_dir, CONNECTIONS, IP_RANGES)
    )


def source_range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each hotspot's logged source IPs against its registered IP range."""
    return ip_ranges.source_range_audit(
        *read_tables(spark, data_dir, HOTSPOTS, CONNECTIONS)
    )


def traffic_by_protocol_port(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up traffic by day, protocol and port, with subtotals."""
    return trends.traffic_by_protocol_port(read_table(spark, data_dir, CONNECTIONS))


def usage_trends(
    spark: SparkSession, data_dir: str, *, grain: str = "monthly"
) -> DataFrame:
    """Compute each hotspot's period-over-period growth and its rank in each period."""
    return trends.usage_trends(read_table(spark, data_dir, CONNECTIONS), grain)


def traffic_spike_alerts(
    spark: SparkSession, data_dir: str, *, factor: int = 5
) -> DataFrame:
    """Find days when a hotspot's traffic exceeds its rolling baseline by the given factor."""
    return trends.detect_traffic_spikes(
        read_table(spark, data_dir, CONNECTIONS), factor=factor
    )


def device_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly usage per device."""
    return trends.device_usage(read_table(spark, data_dir, CONNECTIONS))


def returning_device_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cohort retention, grouping devices by the month they were first seen."""
    return trends.returning_cohorts(read_table(spark, data_dir, CONNECTIONS))


def rolling_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rolling daily, weekly and monthly active devices per hotspot and day."""
    return trends.rolling_active_devices(read_table(spark, data_dir, CONNECTIONS))


def device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize connections by device and hotspot, with start time, duration and usage."""
    return visits.device_sessions(read_table(spark, data_dir, CONNECTIONS))


def peak_concurrent_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute peak concurrent devices per hotspot and day, for capacity planning."""
    return visits.compute_peak_concurrency(read_table(spark, data_dir, CONNECTIONS))


def roaming_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count device transitions between hotspots."""
    return roaming.roaming_flows(read_table(spark, data_dir, CONNECTIONS))


def roaming_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group hotspots into zones: connected components of hotspots that share devices."""
    return roaming.roaming_zones(*read_tables(spark, data_dir, CONNECTIONS, HOTSPOTS))


def link_rotating_macs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each device's rotating MAC addresses, which otherwise inflate user counts."""
    return roaming.link_rotating_macs(read_table(spark, data_dir, CONNECTIONS))
