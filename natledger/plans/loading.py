"""Jobs that load log lines or connections into a new store and report on the written data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from natledger.jobs import loading, registry
from natledger.jobs.config import BATCH_LOAD, INCREMENTAL_LOAD
from natledger.operators import documents, events, files
from natledger.operators.hotspots import with_hotspot_name
from natledger.operators.parsing import (
    LENIENT,
    LINE_KEY,
    PARSED_FIELDS,
    STRICT,
    LineFormat,
)
from natledger.operators.periods import split_by_ingestion_time
from natledger.operators.statistics import month_inventory
from natledger.plans import LOG_YEAR, REPORT_TIME
from natledger.plans.lines import ingest_audit, parse_connections
from natledger.sources.tables import create_store, read_lines, read_table, read_tables
from natledger.store import append, upsert
from natledger.store.tables import (
    CONNECTION_CACHE,
    CONNECTIONS,
    DEVICES,
    DISCOVERED_FOLDERS,
    HOTSPOTS,
    LOG_FILES,
    LOG_LINES,
    MANIFEST,
    QUARANTINE,
    ROSTER,
    SEARCH_DOCUMENTS,
    SYSTEM_LOG,
    USERS,
)

NEW_YEAR = datetime(LOG_YEAR, 1, 1)
MARCH = datetime(LOG_YEAR, 3, 1)
REGISTRY_COLUMNS = (
    "id",
    "name",
    "location",
    "ip_range",
    "status",
    "created_at",
    "updated_at",
)


def initialize_store(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Seed a store with the hotspots, insert new roster entries, and return the registry."""
    store = create_store(spark, data_dir, out_dir, HOTSPOTS)
    before = store.read(HOTSPOTS)
    registry.initialize(store, read_table(spark, data_dir, ROSTER), now)
    columns = (*REGISTRY_COLUMNS[:4], "description", *REGISTRY_COLUMNS[4:], "is_new")
    return _flag_new_hotspots(store.read(HOTSPOTS), before).select(*columns)


def register_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Register new hosts found in the log lines as hotspots, and return the registry."""
    store = create_store(spark, data_dir, out_dir, HOTSPOTS)
    before = store.read(HOTSPOTS)
    registry.register_hosts(
        store, parse_connections(spark, data_dir, year=now.year), now
    )
    return _flag_new_hotspots(store.read(HOTSPOTS), before).select(
        *REGISTRY_COLUMNS, "is_new"
    )


def activate_hotspots(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert an active hotspot for each log folder, and return each hotspot's outcome."""
    store = create_store(spark, data_dir, out_dir, HOTSPOTS)
    before = store.read(HOTSPOTS)
    registry.activate_folders(store, read_table(spark, data_dir, LOG_FILES), now)
    discovered = store.read(DISCOVERED_FOLDERS).withColumn("is_found", F.lit(True))
    outcome = (
        F.when(F.col("is_new"), "inserted")
        .when(F.col("is_found"), "activated")
        .otherwise("untouched")
    )
    hotspots = _flag_new_hotspots(store.read(HOTSPOTS), before).join(
        discovered, "name", "left"
    )
    return hotspots.select(*REGISTRY_COLUMNS, outcome.alias("outcome"))


def dry_run_preview(
    spark: SparkSession, data_dir: str, *, now: datetime = REPORT_TIME
) -> DataFrame:
    """Dry-run the loader to preview how the first ten lines of each file would be parsed."""
    log_files, lines = read_tables(spark, data_dir, LOG_FILES, LOG_LINES)
    store = create_store(spark, data_dir, None)
    config = BATCH_LOAD.but(year=now.year)
    return loading.load_table(store, log_files, lines, config, now, dry_run=True)


def ingest_incremental(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Load complete lines not yet recorded in the manifest, and return the stored rows."""
    store = create_store(spark, data_dir, out_dir, MANIFEST)
    watched = files.get_watched_files(read_table(spark, data_dir, LOG_FILES))
    config = INCREMENTAL_LOAD.but(year=now.year)
    loading.load_table(store, watched, read_lines(spark, data_dir), config, now)
    connections = with_hotspot_name(store.read(CONNECTIONS), store.read(HOTSPOTS))
    return connections.select(*LINE_KEY, *PARSED_FIELDS)


def quarantine_rejected_lines(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Quarantine each rejected line with its source file, line number and rejection reason."""
    store = create_store(spark, data_dir, out_dir)
    strict_format = LineFormat(STRICT, now.year)
    loading.quarantine_rejects(store, read_lines(spark, data_dir), strict_format, now)
    return store.read(QUARANTINE).drop("file_mtime")


def replay_quarantine_lenient(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Quarantine lines the strict dialect rejects, then replay them with the lenient dialect."""
    store = create_store(spark, data_dir, out_dir)
    strict_format = LineFormat(STRICT, now.year)
    loading.quarantine_rejects(store, read_lines(spark, data_dir), strict_format, now)
    lenient_config = BATCH_LOAD.but(dialect=LENIENT, year=now.year, outputs=())
    loading.replay_quarantine(store, lenient_config, now)
    connections = with_hotspot_name(store.read(CONNECTIONS), store.read(HOTSPOTS))
    return connections.select(*LINE_KEY, *PARSED_FIELDS, "raw_line")


def ingest_events(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Append each file's ingestion outcome to the system log, and return the logged outcomes."""
    store = create_store(spark, data_dir, out_dir)
    audit = ingest_audit(spark, data_dir, year=now.year)
    store.commit(append(SYSTEM_LOG, events.build_file_events(audit, now)))
    return events.get_file_outcomes(store.read(SYSTEM_LOG))


def merge_users(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Merge parsed lines into the totals per device and hotspot, and return all users."""
    store = create_store(spark, data_dir, out_dir, HOTSPOTS, USERS)
    loading.merge_users(store, parse_connections(spark, data_dir, year=now.year), now)
    return with_hotspot_name(store.read(USERS), store.read(HOTSPOTS)).select(
        *("id", "mac_address", "hotspot_name", "first_seen", "last_seen"),
        *("total_connections", "total_bytes", "device_info", "updated_at"),
    )


def merge_devices(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[datetime] = (NEW_YEAR, MARCH),
    out_dir: str | None = None,
) -> DataFrame:
    """Build the devices table incrementally, merging connection batches in ingestion order."""
    store = create_store(spark, data_dir, out_dir)
    for batch in split_by_ingestion_time(
        read_table(spark, data_dir, CONNECTIONS), *cuts
    ):
        loading.merge_devices(store, batch)
    return store.read(DEVICES)


def write_connections(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[datetime] = (NEW_YEAR,),
    out_dir: str | None = None,
) -> DataFrame:
    """Write connections in batches, partitioned by month, and return per-partition statistics."""
    store = create_store(spark, data_dir, out_dir)
    for batch in split_by_ingestion_time(
        read_table(spark, data_dir, CONNECTIONS), *cuts
    ):
        loading.import_connections(store, batch)
    return month_inventory(store.read(CONNECTIONS))


def write_search_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    year: int = LOG_YEAR,
    out_dir: str | None = None,
) -> DataFrame:
    """Write one JSON document per valid line, partitioned by day, and read the documents back."""
    store = create_store(spark, data_dir, out_dir)
    parsed = parse_connections(spark, data_dir, year=year)
    store.commit(append(SEARCH_DOCUMENTS, documents.build_search_documents(parsed)))
    return store.read(SEARCH_DOCUMENTS).withColumnRenamed("timestamp", "event_time")


def recent_connection_cache(
    spark: SparkSession,
    data_dir: str,
    *,
    now: datetime = REPORT_TIME,
    out_dir: str | None = None,
) -> DataFrame:
    """Upsert connections ingested in the last hour into the cache table, and return it."""
    store = create_store(spark, data_dir, out_dir)
    entries = documents.build_cache_entries(
        read_table(spark, data_dir, CONNECTIONS), now
    )
    store.commit(upsert(CONNECTION_CACHE, entries))
    return store.read(CONNECTION_CACHE)


def _flag_new_hotspots(hotspots: DataFrame, before: DataFrame) -> DataFrame:
    existing_ids = before.select("id", F.lit(False).alias("is_new"))
    return hotspots.join(existing_ids, "id", "left").fillna({"is_new": True})
