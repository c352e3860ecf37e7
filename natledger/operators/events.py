"""Builders and queries for system log entries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from natledger.functions.times import timestamp_lit

LOADER, POLLING = "loader", "polling"
FILE_COUNT_COLUMNS = ("lines_read", "rows_stored", "rows_rejected")


def build_log_event(
    spark: SparkSession, source: str, message: str, now: datetime, level: str = "INFO"
) -> DataFrame:
    """Build a DataFrame containing a single log entry."""
    entry = _entry(F.lit(level), F.lit(message), source, {}, now)
    return spark.range(1, numPartitions=1).select(entry)


def build_file_events(audit: DataFrame, now: datetime) -> DataFrame:
    """Build one entry per audited file: WARNING if any line was rejected, otherwise INFO."""
    lines_read = F.col("lines_read")
    rows_stored = F.col("accepted_lines")
    rows_rejected = lines_read - F.col("blank_lines") - rows_stored
    message = F.format_string(
        "%s: %d lines read, %d stored, %d rejected",
        "source_file",
        lines_read,
        rows_stored,
        rows_rejected,
    )
    counts = dict(zip(FILE_COUNT_COLUMNS, (lines_read, rows_stored, rows_rejected)))
    details = {"source_file": F.col("source_file"), **counts}
    level = F.when(rows_rejected > 0, "WARNING").otherwise("INFO")
    return audit.select(_entry(level, message, LOADER, details, now))


def build_failure_events(unreadable_files: DataFrame, now: datetime) -> DataFrame:
    """Build an ERROR entry for each unreadable ``source_file``, including its ``error``."""
    message = F.format_string("%s can't be read: %s", "source_file", "error")
    details = {
        "source_file": F.col("source_file"),
        **dict.fromkeys(FILE_COUNT_COLUMNS, F.lit(0)),
    }
    return unreadable_files.select(
        _entry(F.lit("ERROR"), message, LOADER, details, now)
    )


def get_file_outcomes(system_log: DataFrame) -> DataFrame:
    """Return the loader's system log entries, with ``details`` flattened into typed columns."""
    details = F.col("details")
    return system_log.filter(F.col("source") == LOADER).select(
        details["source_file"].alias("source_file"),
        "level",
        "message",
        *(details[name].cast("long").alias(name) for name in FILE_COUNT_COLUMNS),
        "created_at",
    )


def get_failed_polls(system_log: DataFrame) -> DataFrame:
    return system_log.filter((F.col("source") == POLLING) & (F.col("level") == "ERROR"))


def _entry(
    level: Column,
    message: Column,
    source: str,
    details: dict[str, Column],
    now: datetime,
) -> list[Column]:
    map_args = [
        part
        for key, value in details.items()
        for part in (F.lit(key), value.cast("string"))
    ]
    return [
        level.alias("level"),
        message.alias("message"),
        F.lit(source).alias("source"),
        F.create_map(*map_args).alias("details"),
        timestamp_lit(now).alias("created_at"),
    ]
