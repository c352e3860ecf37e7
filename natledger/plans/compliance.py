"""Compliance jobs: legal disclosure, IP attribution, log completeness and data retention."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natledger.functions.times import format_month_partition
from natledger.jobs import maintenance
from natledger.operators import legal, retention
from natledger.operators.retention import RetentionPolicy
from natledger.plans import REPORT_TIME
from natledger.session import new_work_dir
from natledger.sources.exports import read_export, write_export
from natledger.sources.tables import create_store, read_table, read_tables
from natledger.store.tables import (
    CONNECTIONS,
    DAILY_SUMMARIES,
    HOTSPOTS,
    LEGAL_REQUESTS,
    LOG_FILES,
    MONTH,
)


def legal_report(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Export the disclosure report and the list of invalid requests, and return the report."""
    export_dir = out_dir or new_work_dir(spark, "disclosure")
    inputs = read_tables(spark, data_dir, LEGAL_REQUESTS, CONNECTIONS, HOTSPOTS)
    report = legal.build_disclosure_report(*inputs)
    write_export(
        invalid_legal_requests(spark, data_dir), f"{export_dir}/invalid", "parquet"
    )
    write_export(report, f"{export_dir}/report", "parquet")
    return read_export(spark, f"{export_dir}/report", report.schema, "parquet")


def invalid_legal_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disclosure requests that fail validation, with the rejection reason."""
    return legal.get_invalid_requests(read_table(spark, data_dir, LEGAL_REQUESTS))


def attribute_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the device that last used each requested hotspot IP as of the requested time."""
    return legal.attribute_addresses(
        *read_tables(spark, data_dir, LEGAL_REQUESTS, CONNECTIONS)
    )


def address_leases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the lease intervals during which each device held a hotspot IP address."""
    return legal.infer_address_leases(read_table(spark, data_dir, CONNECTIONS))


def retention_compliance(
    spark: SparkSession, data_dir: str, *, now: datetime = REPORT_TIME
) -> DataFrame:
    """Report each hotspot's log completeness and its rows past the retention period."""
    hotspots, connections = read_tables(spark, data_dir, HOTSPOTS, CONNECTIONS)
    return retention.build_compliance_report(
        hotspots, connections, RetentionPolicy(now.date())
    )


def logging_gaps(
    spark: SparkSession, data_dir: str, *, now: datetime = REPORT_TIME
) -> DataFrame:
    """Find gaps longer than a day in each hotspot's logs."""
    return retention.find_logging_gaps(read_table(spark, data_dir, CONNECTIONS), now)


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Summarise connections, drop expired data, and count the retained rows per month."""
    store = create_store(spark, data_dir, out_dir, CONNECTIONS)
    counts_before = (
        store.read(CONNECTIONS).groupBy(MONTH).agg(F.count("*").alias("rows_before"))
    )
    maintenance.prepare_retention(store)
    maintenance.drop_expired(store, RetentionPolicy(now.date()))
    retained = store.read(CONNECTIONS).groupBy(MONTH)
    retained = retained.agg(
        F.count("*").alias("rows_kept"), F.count("raw_line").alias("raw_lines_kept")
    )
    summaries = store.read(DAILY_SUMMARIES).groupBy(
        format_month_partition("summary_date").alias(MONTH)
    )
    summaries = summaries.agg(F.count("*").alias("summary_rows_kept"))
    return (
        counts_before.join(retained, MONTH, "left")
        .join(summaries, MONTH, "left")
        .fillna(0)
    )


def expire_archived_logs(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the list of archived logs older than a year, and return every archived log's age."""
    store = create_store(spark, data_dir, out_dir)
    return maintenance.list_expired_files(
        store, read_table(spark, data_dir, LOG_FILES), now
    )
