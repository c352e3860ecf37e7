"""Maintenance plans: data quality checks, repairs, exports and backups."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natledger.jobs import maintenance, registry
from natledger.jobs.backup import Backups, compare_stores
from natledger.jobs.loading import import_connections
from natledger.jobs.summaries import summarize
from natledger.operators import cleaning
from natledger.operators.hotspots import INACTIVE, with_hotspot_name
from natledger.operators.joins import prepare_lookup_table
from natledger.operators.parsing import STRICT, LineFormat
from natledger.operators.statistics import row_count
from natledger.operators.users import find_inconsistent_users, compute_user_totals
from natledger.plans import LOG_YEAR, REPORT_TIME
from natledger.session import new_work_dir
from natledger.sources.exports import read_export, write_export
from natledger.sources.tables import create_store, read_table, read_tables
from natledger.store.tables import (
    ALIASES,
    CONNECTION_COLUMNS,
    CONNECTION_ROWS,
    CONNECTIONS,
    DAILY_SUMMARIES,
    HOTSPOTS,
    LOG_LINES,
    MONTH,
    MONTHLY_SUMMARIES,
    USERS,
)


def normalize_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize MAC addresses, split flags from the protocol and null out invalid ports."""
    return cleaning.normalize(read_table(spark, data_dir, CONNECTIONS))


def find_reloaded_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate connections, such as those created by re-ingesting a file."""
    return cleaning.find_duplicate_groups(read_table(spark, data_dir, CONNECTIONS))


def reconcile_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (MAC, hotspot) pairs whose stored aggregates don't match the connections table."""
    return find_inconsistent_users(*read_tables(spark, data_dir, USERS, CONNECTIONS))


def repair_year_rollover(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Partition connections by month, then correct and return those dated a year ahead."""
    store = create_store(spark, data_dir, out_dir)
    import_connections(store, read_table(spark, data_dir, CONNECTIONS))
    misdated_df = maintenance.repair_year_rollover(store)
    old_times_df = prepare_lookup_table(
        misdated_df.select("id", F.col("event_time").alias("old_event_time"))
    )
    repaired_df = store.read(CONNECTIONS).join(old_times_df, "id")
    return repaired_df.select("id", "hotspot_id", "old_event_time", "event_time", MONTH)


def backfill_from_raw_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = LOG_YEAR,
    out_dir: str | None = None,
) -> DataFrame:
    """Backfill null connection fields from the raw log lines and return the updated rows."""
    store = create_store(spark, data_dir, out_dir, CONNECTIONS)
    backfilled_df = maintenance.backfill_from_raw_lines(store, LineFormat(STRICT, year))
    return backfilled_df.select("id", *cleaning.OPTIONAL_FIELDS, "filled_fields")


def consolidate_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge duplicate hotspots and return connection and user totals for each remaining one."""
    store = create_store(
        spark, data_dir, out_dir, HOTSPOTS, ALIASES, CONNECTIONS, USERS
    )
    merge_counts_df = (
        registry.merge_duplicate_hotspots(store, now)
        .groupBy(F.col("survivor_id").alias("hotspot_id"), "canonical_name")
        .agg(F.count("*").alias("merged_hotspots"))
    )
    connections_by_hotspot = store.read(CONNECTIONS).groupBy("hotspot_id")
    return (
        store.read(HOTSPOTS)
        .select(F.col("id").alias("hotspot_id"), "name")
        .join(merge_counts_df, "hotspot_id")
        .join(
            connections_by_hotspot.agg(F.count("*").alias("total_connections")),
            "hotspot_id",
            "left",
        )
        .join(compute_user_totals(store.read(USERS)), "hotspot_id", "left")
        .fillna(0)
    )


def cascade_delete_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    status: str = INACTIVE,
    out_dir: str | None = None,
) -> DataFrame:
    """Cascade-delete hotspots with the given status and count the rows deleted per table."""
    store = create_store(spark, data_dir, out_dir, HOTSPOTS, USERS, CONNECTIONS)
    summarize(store, DAILY_SUMMARIES, MONTHLY_SUMMARIES)
    pre_delete_dfs = {table: store.read(table) for table in store.tables()}
    registry.delete_hotspots(store, F.col("status") == status)
    count_dfs = (
        df.agg(
            F.lit(table.name).alias("table_name"), F.count("*").alias("rows_before")
        ).withColumn("rows_after", row_count(store.read(table)))
        for table, df in pre_delete_dfs.items()
    )
    return reduce(DataFrame.unionByName, count_dfs).selectExpr(
        "table_name",
        "rows_before",
        "rows_before - rows_after AS rows_deleted",
        "rows_after",
    )


def export_connections(
    spark: SparkSession,
    data_dir: str,
    *,
    file_format: str = "csv",
    out_dir: str | None = None,
) -> DataFrame:
    """Export connections with their hotspot names, then read the export back."""
    connections, hotspots = read_tables(spark, data_dir, CONNECTIONS, HOTSPOTS)
    export_df = with_hotspot_name(connections.select(*CONNECTION_COLUMNS), hotspots)
    return _export_and_read_back(export_df, file_format, out_dir)


def export_users(
    spark: SparkSession,
    data_dir: str,
    *,
    file_format: str = "json",
    out_dir: str | None = None,
) -> DataFrame:
    """Export users with their hotspot names, then read the export back."""
    export_df = with_hotspot_name(*read_tables(spark, data_dir, USERS, HOTSPOTS))
    return _export_and_read_back(export_df, file_format, out_dir)


def backup_and_restore(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Back up the main tables and raw log lines, restore them and compare with the source."""
    backup_dir = out_dir or new_work_dir(spark, "backups")
    source_store = create_store(
        spark, data_dir, None, HOTSPOTS, USERS, CONNECTION_ROWS, LOG_LINES
    )
    manager = Backups(spark, backup_dir)
    backup_name = manager.take(source_store, now)
    manager.expire(now)
    report_df = compare_stores(
        source_store, manager.restore(backup_name, new_work_dir(spark, "restored"))
    )
    return report_df.select(
        "table_name", F.lit(backup_name).alias("backup_name"), *report_df.columns[1:]
    )


def _export_and_read_back(
    rows: DataFrame, file_format: str, out_dir: str | None
) -> DataFrame:
    export_dir = out_dir or new_work_dir(rows.sparkSession, "export")
    write_export(rows, export_dir, file_format)
    return read_export(rows.sparkSession, export_dir, rows.schema, file_format)
