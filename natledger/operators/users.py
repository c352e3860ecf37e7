"""Incremental usage aggregates per user (a MAC at one hotspot) and device (a MAC at any hotspot).

Aggregates are merged with min, max and sum, so results do not depend on load order or batching.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from natledger.functions.measures import coalesce_zero, total
from natledger.functions.times import timestamp_lit
from natledger.operators.ordering import assign_increasing_ids

USER_KEY = ["mac_address", "hotspot_id"]


def aggregate_users(connections: DataFrame) -> DataFrame:
    """Aggregate first and last seen times, connections and bytes per MAC and hotspot."""
    return (
        connections.filter(F.col("hotspot_id").isNotNull())
        .groupBy(F.col("src_mac").alias("mac_address"), "hotspot_id")
        .agg(*_usage_aggregates())
    )


def aggregate_users_by_host(parsed: DataFrame) -> DataFrame:
    """Aggregate like ``aggregate_users``, but by ``hotspot_name``.

    ``first_line`` holds the source file, line number and event time of each group's first line.
    """
    first_line = F.min(F.struct("source_file", "line_no", "event_time")).alias(
        "first_line"
    )
    by_user = parsed.groupBy(F.col("src_mac").alias("mac_address"), "hotspot_name")
    return by_user.agg(*_usage_aggregates(), first_line)


def build_user_upserts(
    existing_users: DataFrame, batch_totals: DataFrame, last_id: int, now: datetime
) -> tuple[DataFrame, int]:
    """Build the updated and new user rows that result from merging in a batch's totals.

    ``existing_users`` must include the stored rows for the users in ``batch_totals``. New users get
    ids above ``last_id``; the second return value is an upper bound on those ids.
    """
    stored = existing_users.select(*USER_KEY, F.struct("*").alias("old"))
    joined, last_id = assign_increasing_ids(
        batch_totals.join(stored, USER_KEY, "left"), after=last_id
    )
    upserts = joined.select(
        F.coalesce("old.id", "row_no").alias("id"),
        *USER_KEY,
        F.least("old.first_seen", "first_seen").alias("first_seen"),
        F.greatest("old.last_seen", "last_seen").alias("last_seen"),
        (coalesce_zero("old.total_connections") + F.col("total_connections")).alias(
            "total_connections"
        ),
        (coalesce_zero("old.total_bytes") + F.col("total_bytes")).alias("total_bytes"),
        "old.device_info",
        F.when(F.isnull("old"), timestamp_lit(now))
        .otherwise(F.col("old.created_at"))
        .alias("created_at"),
        timestamp_lit(now).alias("updated_at"),
    )
    return upserts, last_id


def upsert_devices(existing_devices: DataFrame, batch_totals: DataFrame) -> DataFrame:
    """Merge a batch's totals into the given device rows, adding rows for new devices.

    A device takes the hotspot of its latest connection, so late-arriving rows never revert it.
    """
    return _rollup_to_devices(existing_devices.unionByName(batch_totals))


def recompute_devices(
    devices: DataFrame, macs: DataFrame, users: DataFrame, connections: DataFrame
) -> DataFrame:
    """Return all devices, recomputing those whose ``mac_address`` is in ``macs``.

    At each hotspot, the device's user row is used if there is one, and otherwise its connections.
    """
    connection_totals = aggregate_users(
        connections.join(macs, F.expr("src_mac = mac_address"), "left_semi")
    )
    stored = users.join(macs, "mac_address", "left_semi").dropna(subset="hotspot_id")
    user_totals = connection_totals.join(stored, USER_KEY, "left_anti").unionByName(
        stored.select(connection_totals.columns)
    )
    recomputed = _rollup_to_devices(user_totals).join(
        devices, "mac_address", "left_semi"
    )
    return devices.join(macs, "mac_address", "left_anti").unionByName(recomputed)


def merge_duplicate_users(users: DataFrame, now: datetime) -> DataFrame:
    """Deduplicate users by MAC and hotspot, merging their totals and keeping the lowest id."""
    id_with_device_info = F.when(F.col("device_info").isNotNull(), F.col("id"))
    return users.groupBy(*USER_KEY).agg(
        F.min("id").alias("id"),
        *_usage_merge_aggregates(),
        F.min_by("device_info", id_with_device_info).alias("device_info"),
        F.min("created_at").alias("created_at"),
        F.when(F.count("*") > 1, timestamp_lit(now))
        .otherwise(F.max("updated_at"))
        .alias("updated_at"),
    )


def find_inconsistent_users(users: DataFrame, connections: DataFrame) -> DataFrame:
    """Find the MAC and hotspot pairs whose stored aggregates do not match their connections."""

    def prefix_measures(user_totals: DataFrame, prefix: str) -> DataFrame:
        return user_totals.filter(F.col("hotspot_id").isNotNull()).select(
            *USER_KEY,
            F.col("total_connections").alias(f"{prefix}_connections"),
            F.col("first_seen").alias(f"{prefix}_first"),
            F.col("last_seen").alias(f"{prefix}_last"),
        )

    def differs(measure: str) -> Column:
        return ~F.col(f"stored_{measure}").eqNullSafe(F.col(f"actual_{measure}"))

    joined = prefix_measures(users, "stored").join(
        prefix_measures(aggregate_users(connections), "actual"), USER_KEY, "full"
    )
    finding = (
        F.when(F.isnull("stored_first"), "missing_user")
        .when(F.isnull("actual_first"), "no_connections")
        .when(differs("connections"), "count_differs")
        .when(differs("first") | differs("last"), "times_differ")
    )
    measure_cols = [name for name in joined.columns if name not in USER_KEY]
    return joined.filter(finding.isNotNull()).select(
        *USER_KEY, finding.alias("finding"), *measure_cols
    )


def compute_user_totals(users: DataFrame) -> DataFrame:
    """Count the user rows and sum their connections per hotspot."""
    return users.groupBy("hotspot_id").agg(
        F.count("*").alias("user_rows"),
        total("total_connections").alias("user_connections"),
    )


def _usage_aggregates() -> list[Column]:
    return [
        F.min("event_time").alias("first_seen"),
        F.max("event_time").alias("last_seen"),
        F.count("*").alias("total_connections"),
        total("packet_size").alias("total_bytes"),
    ]


def _rollup_to_devices(usage_totals: DataFrame) -> DataFrame:
    latest_hotspot = F.max(F.struct("last_seen", "hotspot_id"))["hotspot_id"].alias(
        "hotspot_id"
    )
    return usage_totals.groupBy("mac_address").agg(
        latest_hotspot, *_usage_merge_aggregates()
    )


def _usage_merge_aggregates() -> list[Column]:
    return [
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("total_connections").alias("total_connections"),
        F.sum("total_bytes").alias("total_bytes"),
    ]
