"""Data retention policies and completeness checks on the retained history."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natledger.functions.network import is_valid_mac
from natledger.functions.times import (
    event_date_of,
    timestamp_lit,
    subtract_months,
    seconds_between,
    time_bucket_index,
)
from natledger.operators.periods import filter_time_range, filter_date_range


@dataclass(frozen=True)
class RetentionPolicy:
    """Retention periods in years for each kind of data, relative to ``today``."""

    today: date
    raw_line_years: int = 1
    connection_years: int = 2
    summary_years: int = 5

    @property
    def raw_lines_from(self) -> date:
        return subtract_months(self.today, 12 * self.raw_line_years)

    @property
    def connections_from(self) -> date:
        return subtract_months(self.today, 12 * self.connection_years)

    @property
    def summaries_from(self) -> date:
        return subtract_months(self.today, 12 * self.summary_years)


def find_overdue_connections(
    connections: DataFrame, policy: RetentionPolicy
) -> DataFrame:
    """Return the connections that must be deleted or have their ``raw_line`` cleared."""
    last_overdue_day = max(policy.raw_lines_from, policy.connections_from) - timedelta(
        days=1
    )
    has_expired_raw_line = (
        _is_before_day(policy.raw_lines_from) & F.col("raw_line").isNotNull()
    )
    return filter_date_range(connections, last=last_overdue_day).filter(
        _is_before_day(policy.connections_from) | has_expired_raw_line
    )


def find_expired_connections(
    connections: DataFrame, policy: RetentionPolicy
) -> DataFrame:
    """Return the expired connections whose month is still within summary retention."""
    start_date = policy.summaries_from.replace(day=1)
    return filter_date_range(
        connections, start_date, policy.connections_from - timedelta(days=1)
    )


def apply_connection_retention(
    connections: DataFrame, policy: RetentionPolicy
) -> DataFrame:
    raw_line = F.when(~_is_before_day(policy.raw_lines_from), F.col("raw_line"))
    return filter_date_range(connections, policy.connections_from).withColumn(
        "raw_line", raw_line
    )


def find_expired_summaries(summaries: DataFrame, policy: RetentionPolicy) -> DataFrame:
    """Return the expired daily or monthly summaries. A month expires when its last day does."""
    if "summary_date" in summaries.columns:
        return summaries.filter(F.col("summary_date") < policy.summaries_from)
    last_day = F.last_day(F.make_date("summary_year", "summary_month", F.lit(1)))
    return summaries.filter(last_day < policy.summaries_from)


def build_compliance_report(
    hotspots: DataFrame, connections: DataFrame, policy: RetentionPolicy
) -> DataFrame:
    """Report each hotspot's date range, missing days, and counts of invalid-MAC or expired rows."""
    daily_counts = connections.groupBy(
        "hotspot_id", event_date_of("event_time").alias("day")
    ).agg(
        F.count("*").alias("rows"),
        F.count_if(~is_valid_mac("src_mac")).alias("unidentified"),
    )
    expected_days = F.datediff(F.max("day"), F.min("day")) + 1
    expired_count = F.when(F.col("day") < policy.connections_from, F.col("rows"))
    hotspot_stats = daily_counts.groupBy("hotspot_id").agg(
        F.sum("rows").alias("total_connections"),
        F.min("day").alias("oldest_day"),
        F.max("day").alias("newest_day"),
        (expected_days - F.count("*")).alias("missing_days"),
        F.sum("unidentified").alias("unidentified_rows"),
        F.sum(expired_count).alias("expired_rows"),
    )
    hotspot_names = hotspots.select(F.col("id").alias("hotspot_id"), "name")
    return hotspot_names.join(hotspot_stats, "hotspot_id", "left").fillna(0)


def find_logging_gaps(
    connections: DataFrame,
    now: datetime,
    gap_threshold: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Return each hotspot's logging gaps up to ``now``, flagging ongoing gaps with ``is_open``.

    Only gaps longer than ``gap_threshold`` are reported. Such a gap cannot fit inside a time bucket
    of that length, so only the first and last event of each bucket are needed.
    """
    bucket = time_bucket_index("event_time", int(gap_threshold.total_seconds()))
    bucket_bounds = (
        filter_time_range(connections, end=now)
        .filter(F.col("hotspot_id").isNotNull())
        .groupBy("hotspot_id", bucket.alias("slot"))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("gap_start"))
    )
    next_event_time = F.lead("first").over(
        Window.partitionBy("hotspot_id").orderBy("slot")
    )
    return (
        bucket_bounds.withColumn("resumed", next_event_time)
        .withColumn("gap_end", F.coalesce("resumed", timestamp_lit(now)))
        .filter(F.col("gap_end") > F.col("gap_start") + gap_threshold)
        .select(
            "hotspot_id",
            "gap_start",
            "gap_end",
            seconds_between("gap_start", "gap_end").alias("gap_seconds"),
            F.isnull("resumed").alias("is_open"),
        )
    )


def _is_before_day(day: date) -> Column:
    return event_date_of("event_time") < day
