"""Boundary condition tests with small inputs and hand-computed expected results."""

from datetime import date, timedelta

import pytest

from natledger.operators import ip_ranges, legal, retention, statistics, trends, visits
from natledger.operators.users import aggregate_users
from natledger.store.tables import IP_RANGES, LEGAL_REQUESTS
from tests.samples import (
    NOON,
    after_noon,
    make_connections_df,
    make_df,
    make_hotspots_df,
    mac,
    values,
)

SECONDS_PER_DAY = 86400
MIDNIGHT_OFFSET_SECONDS = SECONDS_PER_DAY // 2


def make_device_connections(spark, *events: tuple[int, float]):
    """Build a connections DataFrame from (device number, seconds after noon) pairs."""
    overrides = (
        {"src_mac": mac(device), "event_time": after_noon(offset)}
        for device, offset in events
    )
    return make_connections_df(spark, *overrides)


def test_hotspot_traffic_is_not_inflated_by_user_join_fanout(spark):
    connections_df = make_device_connections(spark, (1, 0), (2, 5), (1, -9))
    stats_df = statistics.hotspot_statistics(
        make_hotspots_df(spark, "cafe", "idle"),
        aggregate_users(connections_df),
        connections_df,
    )
    metric_columns = (
        "unique_users",
        "total_connections",
        "total_bytes",
        "last_activity",
    )
    assert values(stats_df, "name", *metric_columns) == [
        ("cafe", 2, 3, 180, after_noon(5)),
        ("idle", 0, 0, 0, None),
    ]


def test_roaming_device_counts_twice_in_daily_stats_but_once_in_period_report(spark):
    connections_df = make_connections_df(spark, {}, {"hotspot_id": 2})
    day = NOON.date()
    assert values(
        statistics.daily_stats(connections_df, day), "total_unique_users"
    ) == [2]
    assert values(
        statistics.period_report(connections_df, day, day), "unique_users"
    ) == [1, 1, 1]


def test_gap_equal_to_timeout_does_not_split_session(spark):
    sessions_df = visits.device_sessions(
        make_device_connections(spark, (1, 0), (1, 1800), (1, 3600.000001))
    )
    metric_columns = ("duration_seconds", "connection_count", "destination_count")
    assert values(sessions_df, "session_no", *metric_columns) == [
        (1, 1800, 2, 1),
        (2, 0, 1, 1),
    ]


def test_concurrency_intervals_span_midnight_and_are_end_exclusive(spark):
    connections_df = make_device_connections(
        spark,
        (1, MIDNIGHT_OFFSET_SECONDS - 1700),
        (2, MIDNIGHT_OFFSET_SECONDS - 10),
        (3, MIDNIGHT_OFFSET_SECONDS + 100),
    )
    assert values(
        visits.compute_peak_concurrency(connections_df),
        "connection_date",
        "peak_devices",
        "peak_at",
    ) == [
        (date(2024, 3, 5), 2, after_noon(MIDNIGHT_OFFSET_SECONDS - 10)),
        (date(2024, 3, 6), 2, after_noon(MIDNIGHT_OFFSET_SECONDS + 100)),
    ]
    with pytest.raises(ValueError, match="divide a day"):
        visits.compute_peak_concurrency(connections_df, timedelta(minutes=7))


def test_rolling_count_excludes_devices_outside_window(spark):
    connections_df = make_device_connections(
        spark,
        (1, 0),
        (2, 6 * SECONDS_PER_DAY),
        (2, 7 * SECONDS_PER_DAY),
        (3, 30 * SECONDS_PER_DAY),
    )
    rolling_df = trends.rolling_active_devices(connections_df).orderBy(
        "connection_date"
    )
    assert [row[2:] for row in rolling_df.collect()] == [
        (1, 1, 1),
        (1, 2, 2),
        (1, 1, 2),
        (1, 1, 2),
    ]


def test_exactly_one_day_of_inactivity_is_not_a_logging_gap(spark):
    connections_df = make_device_connections(
        spark,
        (1, 0),
        (1, SECONDS_PER_DAY),
        (1, 2 * SECONDS_PER_DAY + 1),
        (1, 9 * SECONDS_PER_DAY),
    )
    gaps_df = retention.find_logging_gaps(
        connections_df, now=after_noon(4 * SECONDS_PER_DAY)
    )
    assert values(gaps_df, "gap_seconds", "is_open") == [
        (SECONDS_PER_DAY + 1, False),
        (2 * SECONDS_PER_DAY - 1, True),
    ]


def test_longest_prefix_match_breaks_ties_by_latest_range_and_preserves_nulls(spark):
    blocks = [
        ("0.0.0.0/0", "any"),
        ("9.9.9.0/25", "old"),
        ("9.9.9.77/25", None),
        ("9.9/8", "bad"),
    ]
    ranges = [
        {"range_id": n, "cidr": cidr, "isp": isp}
        for n, (cidr, isp) in enumerate(blocks)
    ]
    connections_df = make_connections_df(
        spark, *({"dst_ip": ip} for ip in ("9.9.9.127", "9.9.9.128", "9.9.9.256"))
    )
    enriched_df = ip_ranges.with_ip_block(
        connections_df, make_df(spark, IP_RANGES, ranges)
    )
    actual = values(enriched_df, "id", "range_id", "isp")
    assert actual == [(1, 2, None), (2, 0, "any"), (3, None, None)]


def test_disclosure_report_matches_each_connection_once_for_any_window_length(spark):
    durations = [0, 3600, 16 * 3600, 300 * SECONDS_PER_DAY, 400_000 * SECONDS_PER_DAY]
    uppercase_mac = mac(171).upper()
    requests = [
        {
            "request_id": n,
            "window_start": after_noon(0),
            "window_end": after_noon(n),
            "mac_address": uppercase_mac,
        }
        for n in durations
    ]
    offsets = [
        -1,
        *(duration + delta for duration in durations[:-1] for delta in (0, 1)),
    ]
    connections_df = make_device_connections(
        spark, (1, 0), *((171, offset) for offset in offsets)
    )
    requests_df = make_df(spark, LEGAL_REQUESTS, requests * 2)
    report_df = legal.build_disclosure_report(
        requests_df, connections_df, make_hotspots_df(spark, "cafe")
    )
    assert values(report_df, "request_id", "row_no", "event_time") == [
        (duration, row_no, after_noon(offset))
        for duration in durations
        for row_no, offset in enumerate(offsets[1:], 1)
        if offset <= duration
    ]
