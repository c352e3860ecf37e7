"""Jobs that parse and inspect raw log lines and files without loading them into a store."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natledger.operators import files, parsing, statistics
from natledger.operators.hotspots import match_hosts
from natledger.operators.parsing import (
    LENIENT,
    LINE_KEY,
    PARSED_FIELDS,
    STRICT,
    LineFormat,
)
from natledger.plans import LOG_YEAR, REPORT_TIME
from natledger.sources.tables import read_lines, read_table, read_tables
from natledger.store.tables import ALIASES, HOTSPOTS, LOG_FILES, LOG_LINES, MANIFEST

ROUTER_ZONE = "+03:00"


def parse_connections(
    spark: SparkSession, data_dir: str, *, year: int = LOG_YEAR, dialect: str = STRICT
) -> DataFrame:
    """Parse each valid log line into a typed connection record."""
    parsed = parsing.parse_lines(read_lines(spark, data_dir), LineFormat(dialect, year))
    return parsed.select(*LINE_KEY, *PARSED_FIELDS, "raw_line")


def parse_connections_lenient(
    spark: SparkSession, data_dir: str, *, year: int = LOG_YEAR
) -> DataFrame:
    """Parse log lines with the polling loader's lenient dialect, dropping the raw line."""
    return parse_connections(spark, data_dir, year=year, dialect=LENIENT).drop(
        "raw_line"
    )


def load_to_daily_stats(
    spark: SparkSession, data_dir: str, *, now: datetime = REPORT_TIME
) -> DataFrame:
    """Aggregate raw logs into recent daily connections, devices and bytes per host in one pass."""
    parsed = parse_connections(spark, data_dir, year=now.year)
    return statistics.daily_connection_stats(parsed, now.date(), hotspot="hotspot_name")


def resolve_event_time(
    spark: SparkSession,
    data_dir: str,
    *,
    zone: str = ROUTER_ZONE,
    now: datetime = REPORT_TIME,
) -> DataFrame:
    """Infer each line's year and UTC timestamp from its local timestamp, which has no year."""
    log_files = read_table(spark, data_dir, LOG_FILES)
    return parsing.infer_line_timestamps(
        read_lines(spark, data_dir), log_files, zone, now
    )


def resolve_hosts(
    spark: SparkSession, data_dir: str, *, year: int = LOG_YEAR
) -> DataFrame:
    """Return each host in the logs with its matching hotspot, if any, and its line count."""
    hosts = (
        parse_connections_lenient(spark, data_dir, year=year)
        .groupBy(F.col("hotspot_name").alias("host"))
        .agg(F.count("*").alias("line_count"))
    )
    aliases, hotspots = read_tables(spark, data_dir, ALIASES, HOTSPOTS)
    matched = match_hosts(hosts, aliases, hotspots, "host")
    return matched.select("host", "canonical_name", "hotspot_id", "line_count")


def ingest_audit(
    spark: SparkSession, data_dir: str, *, year: int = LOG_YEAR
) -> DataFrame:
    """Count each file's total, blank, accepted and rejected lines (by reason) without loading."""
    validated = parsing.validate_lines(
        read_lines(spark, data_dir), LineFormat(STRICT, year)
    )
    return files.audit_files(validated).drop(*files.AUDIT_PROGRESS_COLUMNS)


def pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the watched files that the next incremental load must read, with the reason."""
    watched = files.get_watched_files(read_table(spark, data_dir, LOG_FILES))
    pending = files.find_pending_files(watched, read_table(spark, data_dir, MANIFEST))
    return pending.drop("lines_done", "bytes_done")


def log_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hotspot folder's log file count, latest file and that file's last line."""
    return files.build_folder_inventory(
        *read_tables(spark, data_dir, LOG_FILES, LOG_LINES)
    )


def discover_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """List hotspot folder names across all log roots, flagging the unregistered ones."""
    folders = files.get_hotspot_folders(read_table(spark, data_dir, LOG_FILES))
    registry = read_table(spark, data_dir, HOTSPOTS).select(
        "name", F.col("id").alias("hotspot_id")
    )
    return (
        folders.groupBy("name")
        .agg(F.count("*").alias("root_count"))
        .join(registry, "name", "left")
        .withColumn("is_new", F.isnull("hotspot_id"))
    )
