"""The two side outputs of a load: search index documents and cache entries."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natledger.functions.times import (
    ISO_MICROSECONDS,
    timestamp_lit,
    format_timestamp,
    time_bucket_index,
)
from natledger.store.tables import CONNECTION_COLUMNS, SEARCH_DOCUMENTS

CACHE_KEY_PREFIX = "connection"
CACHE_TTL = timedelta(hours=1)


def build_search_documents(parsed: DataFrame) -> DataFrame:
    """Build one document per parsed line, with its ``index_day`` but without ports or raw text."""
    formatted_time = format_timestamp("event_time")
    return parsed.withColumns(
        {
            "index_day": F.replace(
                F.substring(formatted_time, 1, 10), F.lit("-"), F.lit(".")
            ),
            "timestamp": F.replace(formatted_time, F.lit(" "), F.lit("T")),
        }
    ).select(SEARCH_DOCUMENTS.columns)


def get_index_partitions(documents: DataFrame) -> set[str]:
    """Return the distinct ``index_day`` partition values of the documents."""
    return {row.index_day for row in documents.select("index_day").distinct().collect()}


def filter_unexpired(cache: DataFrame, now: datetime) -> DataFrame:
    """Return the cache entries that have not expired as of ``now``."""
    return cache.filter(F.col("expires_at") > timestamp_lit(now))


def with_cached_hotspot(cache: DataFrame) -> DataFrame:
    """Add a ``hotspot_id`` column extracted from each entry's JSON record."""
    return cache.withColumn(
        "hotspot_id", F.get_json_object("record", "$.hotspot_id").cast("long")
    )


def with_hotspot_in_record(cache: DataFrame) -> DataFrame:
    """Write each entry's ``hotspot_id`` back into its JSON record."""
    json_field = F.format_string('"hotspot_id":%d', "hotspot_id")
    return cache.withColumn(
        "record", F.regexp_replace("record", r'"hotspot_id":-?\d+', json_field)
    )


def build_cache_entries(
    connections: DataFrame, now: datetime, ttl: timedelta = CACHE_TTL
) -> DataFrame:
    """Build the cache at ``now``: the last connection stored within ``ttl`` per device and second."""
    created_at = F.col("created_at")
    key_timestamp = F.translate(format_timestamp("winner.event_time"), "-: ", "")
    latest_record = F.max_by(
        F.struct(*CONNECTION_COLUMNS), F.struct("created_at", "id")
    )
    return (
        connections.filter(
            (created_at > timestamp_lit(now - ttl)) & (created_at <= timestamp_lit(now))
        )
        .groupBy(time_bucket_index("event_time", 1), "src_mac")
        .agg(latest_record.alias("winner"))
        .select(
            F.concat_ws(":", F.lit(CACHE_KEY_PREFIX), "src_mac", key_timestamp).alias(
                "cache_key"
            ),
            F.col("winner.id").alias("connection_id"),
            "winner.dst_ip",
            "winner.packet_size",
            (F.col("winner.created_at") + ttl).alias("expires_at"),
            F.to_json("winner", {"timestampNTZFormat": ISO_MICROSECONDS}).alias(
                "record"
            ),
        )
    )
