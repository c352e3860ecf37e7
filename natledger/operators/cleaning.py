"""Detection and repair of data quality issues in stored connections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natledger.functions.network import (
    protocol_family,
    protocol_flags,
    standard_mac,
    valid_port,
)
from natledger.operators.parsing import (
    ACCEPTED,
    CLOCK_TOLERANCE,
    LineFormat,
    validate_lines,
)
from natledger.store.tables import CONNECTION_COLUMNS

# Columns added at ingestion, as opposed to those that describe the logged packet.
METADATA_COLUMNS = ("id", "raw_line", "created_at")
OPTIONAL_FIELDS = (
    "src_port",
    "dst_port",
    "protocol",
    "packet_size",
    "connection_state",
    "in_interface",
    "out_interface",
)


def normalize(connections: DataFrame) -> DataFrame:
    """Standardize MAC addresses, split the protocol into family and flags, and validate ports."""
    return connections.select(
        "id",
        standard_mac("src_mac").alias("mac_address"),
        protocol_family("protocol").alias("protocol_family"),
        protocol_flags("protocol").alias("protocol_flags"),
        valid_port("src_port").alias("src_port"),
        valid_port("dst_port").alias("dst_port"),
    )


def find_duplicate_groups(connections: DataFrame) -> DataFrame:
    """Find groups of connections that match on every non-metadata column.

    Duplicates are reported but not removed, since identical lines can be distinct real packets.
    """
    return (
        connections.groupBy(
            *(name for name in CONNECTION_COLUMNS if name not in METADATA_COLUMNS)
        )
        .agg(
            F.min("id").alias("first_id"),
            F.max("id").alias("last_id"),
            F.count("*").alias("copies"),
            F.min("created_at").alias("first_stored"),
            F.max("created_at").alias("last_stored"),
        )
        .filter(F.col("copies") > 1)
        .select(
            *("first_id", "last_id", "hotspot_id", "event_time", "src_mac"),
            *("copies", "first_stored", "last_stored"),
        )
    )


def is_future_dated() -> Column:
    """Return whether ``event_time`` is more than ``CLOCK_TOLERANCE`` after ``created_at``."""
    return F.col("event_time") > F.col("created_at") + CLOCK_TOLERANCE


def redate(connections: DataFrame) -> DataFrame:
    """Shift future-dated connections back one year, to fix December lines loaded in January."""
    event_time = F.col("event_time")
    year_earlier = event_time - F.expr("INTERVAL 1 YEAR")
    return connections.withColumn(
        "event_time", F.when(is_future_dated(), year_earlier).otherwise(event_time)
    )


def is_incomplete() -> Column:
    """Return whether a connection has a null optional field and a raw line to backfill from."""
    has_null_field = F.expr(" OR ".join(f"{name} IS NULL" for name in OPTIONAL_FIELDS))
    return has_null_field & F.col("raw_line").isNotNull()


def backfill_from_raw_line(
    connections: DataFrame, line_format: LineFormat
) -> DataFrame:
    """Backfill null fields by reparsing each row's raw line, and count them in ``filled_fields``.

    Stored values take precedence. Ids and row order are preserved, and no shuffle is needed.
    """
    stored_names = {name: f"stored_{name}" for name in connections.columns}
    lines = connections.withColumns(
        {
            "line_text": F.when(is_incomplete(), F.col("raw_line")),
            "file_mtime": F.col("event_time"),
        }
    )
    is_accepted = F.col("verdict") == ACCEPTED

    def backfill_column(name: str) -> Column:
        if name in OPTIONAL_FIELDS:
            return F.coalesce(stored_names[name], F.when(is_accepted, F.col(name)))
        return F.col(stored_names[name])

    null_count = sum(
        F.isnull(stored_names[name]).cast("int") for name in OPTIONAL_FIELDS
    )
    return validate_lines(lines.withColumnsRenamed(stored_names), line_format).select(
        *(backfill_column(name).alias(name) for name in connections.columns),
        F.when(is_accepted, null_count).otherwise(0).alias("filled_fields"),
    )
