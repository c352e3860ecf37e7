"""Dashboard metrics, reports and summary tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natledger.functions.times import subtract_months
from natledger.jobs.summaries import refresh_summaries, summarize
from natledger.operators import statistics, summaries
from natledger.operators.hotspots import belongs_to_hotspot, select_hotspot
from natledger.operators.periods import split_by_ingestion_time
from natledger.operators.statistics import GRAIN_UNITS, RECENT_DAYS
from natledger.operators.summaries import DAY_KEY, TOP_LISTS
from natledger.plans import LOG_YEAR, REPORT_TIME
from natledger.sources.tables import create_store, read_table, read_tables
from natledger.store import upsert
from natledger.store.tables import (
    CONNECTIONS,
    DAILY_SUMMARIES,
    HOTSPOTS,
    MONTHLY_SUMMARIES,
    USERS,
)


def global_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return overall totals for hotspots, devices, connections and bytes."""
    return statistics.global_statistics(
        *read_tables(spark, data_dir, HOTSPOTS, USERS, CONNECTIONS)
    )


def protocol_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count connections by protocol, as logged."""
    return statistics.protocol_distribution(read_table(spark, data_dir, CONNECTIONS))


def hotspot_statistics(
    spark: SparkSession, data_dir: str, *, hotspot: int | str | None = None
) -> DataFrame:
    """Return devices, connections, bytes and last activity for one or all active hotspots."""
    hotspots, users, connections = read_tables(
        spark, data_dir, HOTSPOTS, USERS, CONNECTIONS
    )
    hotspot_filter = belongs_to_hotspot(hotspots, hotspot)
    selected_df = select_hotspot(hotspots, hotspot)
    return statistics.hotspot_statistics(
        selected_df, users.filter(hotspot_filter), connections.filter(hotspot_filter)
    )


def daily_connection_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Aggregate connections, devices and bytes by hotspot and day over the lookback window."""
    connections = read_table(spark, data_dir, CONNECTIONS)
    return statistics.daily_connection_stats(connections, now.date(), days)


def daily_stats(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Sum the per-hotspot statistics into network-wide daily totals over the lookback window."""
    return statistics.daily_stats(
        read_table(spark, data_dir, CONNECTIONS), now.date(), days
    )


def daily_traffic_report(
    spark: SparkSession, data_dir: str, *, now: datetime = REPORT_TIME, limit: int = 10
) -> DataFrame:
    """Return totals for the most recent days, with traffic in human-readable units."""
    connections = read_table(spark, data_dir, CONNECTIONS)
    return statistics.daily_traffic_report(connections, now.date(), limit)


def period_report(
    spark: SparkSession,
    data_dir: str,
    *,
    first: date | None = None,
    last: date | None = None,
    grains: Sequence[str] = tuple(GRAIN_UNITS),
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Return totals and distinct device counts per time grain, by default for the past month."""
    last = last or now.date()
    connections = read_table(spark, data_dir, CONNECTIONS)
    return statistics.period_report(
        connections, first or subtract_months(last, 1), last, grains
    )


def location_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate connections, devices and bytes by hotspot location."""
    return statistics.location_statistics(
        *read_tables(spark, data_dir, CONNECTIONS, HOTSPOTS)
    )


def daily_summaries(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Populate the daily summary table and return it with top-N lists formatted as strings."""
    store = create_store(spark, data_dir, out_dir, CONNECTIONS)
    summarize(store, DAILY_SUMMARIES)
    formatted_cols = {name: summaries.format_top_list(name) for name in TOP_LISTS}
    return store.read(DAILY_SUMMARIES).withColumns(formatted_cols)


def monthly_summaries(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Populate the monthly summary table and return it."""
    store = create_store(spark, data_dir, out_dir, CONNECTIONS)
    summarize(store, MONTHLY_SUMMARIES)
    return store.read(MONTHLY_SUMMARIES)


def refresh_daily_summaries(
    spark: SparkSession,
    data_dir: str,
    *,
    summarized_until: datetime = datetime(LOG_YEAR, 3, 1),
    out_dir: str | None = None,
) -> DataFrame:
    """Summarize rows ingested before a cutoff, refresh incrementally and label the changes."""
    store = create_store(spark, data_dir, out_dir, CONNECTIONS)
    initial_df, incremental_df = split_by_ingestion_time(
        store.read(CONNECTIONS), summarized_until
    )
    store.commit(upsert(DAILY_SUMMARIES, summaries.daily_summaries(initial_df)))
    baseline_df = store.read(DAILY_SUMMARIES).selectExpr(
        *DAY_KEY, "total_connections AS before"
    )
    refresh_summaries(store, incremental_df)
    outcome = (
        F.when(F.isnull("before"), "inserted")
        .when(F.col("before") == F.col("total_connections"), "unchanged")
        .otherwise("updated")
    )
    joined_df = store.read(DAILY_SUMMARIES).join(baseline_df, DAY_KEY, "left")
    return joined_df.withColumn("outcome", outcome).drop("before", *TOP_LISTS)
