"""Hotspot, user and connection lookups. Defaults correspond to the operator's routine queries."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from natledger.operators import lookup
from natledger.operators.hotspots import belongs_to_hotspot, select_hotspot
from natledger.operators.lookup import ConnectionPageRequest, UserPageRequest
from natledger.operators.statistics import row_count, with_statistics
from natledger.plans import LOG_YEAR, REPORT_TIME
from natledger.sources.tables import read_table, read_tables
from natledger.store.tables import CONNECTIONS, HOTSPOTS, USERS

WATCHED_HOTSPOT = "grand-terminal.example.net"
WATCHED_DEVICE = "f2:00:5e:10:ab:01"
WATCHED_ADDRESS = "10.1.255.2"
SAVED_FILTER = (WATCHED_HOTSPOT, datetime(LOG_YEAR, 1, 1), datetime(LOG_YEAR, 3, 1))
SAVED_SEARCHES = ("F2:00_5E", "TERMINAL", "113.5", "tcp%ack", "32")
SAVED_CONNECTION_PAGES = {
    "all": ConnectionPageRequest(page=3),
    "hotspot": ConnectionPageRequest(page=2, hotspot=WATCHED_HOTSPOT, protocol="TCP"),
    "day": ConnectionPageRequest(day=REPORT_TIME.date(), protocol="UDP"),
    "address": ConnectionPageRequest(src_ip=WATCHED_ADDRESS),
}
SAVED_USER_PAGES = {
    "all": UserPageRequest(page=2),
    "device": UserPageRequest(mac_address=WATCHED_DEVICE),
    "hotspot_day": UserPageRequest(hotspot=WATCHED_HOTSPOT, day=date(LOG_YEAR, 2, 1)),
}


def list_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all hotspots with a row number ordered by name."""
    return lookup.list_hotspots(read_table(spark, data_dir, HOTSPOTS))


def hotspot_detail(
    spark: SparkSession, data_dir: str, *, hotspot: int | str = WATCHED_HOTSPOT
) -> DataFrame:
    """Return a hotspot by ID or name, with statistics if active. Empty if it is not found."""
    hotspots, users, connections = read_tables(
        spark, data_dir, HOTSPOTS, USERS, CONNECTIONS
    )
    hotspot_filter = belongs_to_hotspot(hotspots, hotspot)
    selected_df = select_hotspot(hotspots, hotspot)
    return with_statistics(
        selected_df, users.filter(hotspot_filter), connections.filter(hotspot_filter)
    )


def monitor_status(
    spark: SparkSession, data_dir: str, *, limit: int = 5, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the latest connections and table row counts as an ingestion health check."""
    connections, hotspots = read_tables(spark, data_dir, CONNECTIONS, HOTSPOTS)
    row_counts = {
        "hotspot_count": row_count(hotspots),
        "connection_count": row_count(connections),
    }
    return lookup.get_recent_activity(
        connections, hotspots, limit, now.date()
    ).withColumns(row_counts)


def recent_connections(
    spark: SparkSession, data_dir: str, *, limit: int = 10, now: datetime = REPORT_TIME
) -> DataFrame:
    """Return the most recent connections."""
    return lookup.get_recent_connections(
        read_table(spark, data_dir, CONNECTIONS), limit, now.date()
    )


def recent_users(spark: SparkSession, data_dir: str, *, limit: int = 10) -> DataFrame:
    """Return the most recently seen users."""
    return lookup.get_recent_users(read_table(spark, data_dir, USERS), limit)


def recent_user_activity(
    spark: SparkSession, data_dir: str, *, limit: int = 100
) -> DataFrame:
    """Return the most recently seen users with all columns and their hotspot names."""
    return lookup.get_recent_user_activity(
        *read_tables(spark, data_dir, USERS, HOTSPOTS), limit
    )


def user_activity(
    spark: SparkSession, data_dir: str, *, mac_address: str = WATCHED_DEVICE
) -> DataFrame:
    """Return a device's activity at each hotspot it has visited, most recent first."""
    return lookup.get_user_activity(
        *read_tables(spark, data_dir, USERS, HOTSPOTS), mac_address
    )


def filter_connections(
    spark: SparkSession,
    data_dir: str,
    *,
    hotspot: int | str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    limit: int = 100,
) -> DataFrame:
    """Return the latest connections by hotspot and time range, or by ``SAVED_FILTER`` if unset."""
    if hotspot is start is end is None:
        hotspot, start, end = SAVED_FILTER
    connections, hotspots = read_tables(spark, data_dir, CONNECTIONS, HOTSPOTS)
    return lookup.filter_connections(connections, hotspots, hotspot, start, end, limit)


def search_connections(
    spark: SparkSession,
    data_dir: str,
    *,
    terms: Sequence[str] = SAVED_SEARCHES,
    limit: int = 100,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Return the latest connections matching each term on MAC, IP, protocol or hotspot name."""
    connections, hotspots = read_tables(spark, data_dir, CONNECTIONS, HOTSPOTS)
    return lookup.search_connections(connections, hotspots, terms, limit, now.date())


def browse_connections(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: Mapping[str, ConnectionPageRequest] = SAVED_CONNECTION_PAGES,
) -> DataFrame:
    """Return paginated connections, filtered by source IP, protocol, day and hotspot."""
    return lookup.browse_connections(
        *read_tables(spark, data_dir, CONNECTIONS, HOTSPOTS), requests
    )


def browse_users(
    spark: SparkSession,
    data_dir: str,
    *,
    requests: Mapping[str, UserPageRequest] = SAVED_USER_PAGES,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Return paginated users with their latest IP address and an ``is_active`` flag."""
    users, connections, hotspots = read_tables(
        spark, data_dir, USERS, CONNECTIONS, HOTSPOTS
    )
    return lookup.browse_users(users, connections, hotspots, requests, now)
