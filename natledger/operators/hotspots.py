"""Maintain the hotspot registry and resolve rows and host names to hotspots."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natledger.functions.times import timestamp_lit
from natledger.operators.joins import prepare_lookup_table
from natledger.operators.ordering import assign_sequential_ids
from natledger.operators.parsing import ACCEPTED, LINE_KEY

ACTIVE, INACTIVE = "active", "inactive"
UNKNOWN_HOTSPOT = "unknown_hotspot"


def get_hotspot_names(hotspots: DataFrame) -> DataFrame:
    return hotspots.select(
        F.col("id").alias("hotspot_id"), F.col("name").alias("hotspot_name")
    )


def get_hotspot_ids(hotspots: DataFrame) -> DataFrame:
    return hotspots.select(F.col("id").alias("hotspot_id"))


def matches_hotspot(hotspot: int | str) -> Column:
    """Return a predicate that matches a registry row by id or exact name."""
    return F.col("name" if isinstance(hotspot, str) else "id") == hotspot


def select_hotspot(hotspots: DataFrame, hotspot: int | str | None) -> DataFrame:
    """Filter the registry by id or exact name; ``None`` returns all hotspots."""
    return hotspots if hotspot is None else hotspots.filter(matches_hotspot(hotspot))


def belongs_to_hotspot(hotspots: DataFrame, hotspot: int | str | None) -> Column:
    """Return a pushdown predicate for the rows of one hotspot; ``None`` matches all rows."""
    if hotspot is None:
        return F.lit(True)
    ids = [row.id for row in select_hotspot(hotspots, hotspot).select("id").collect()]
    return F.col("hotspot_id").isin(ids)


def with_hotspot_name(
    df: DataFrame, hotspots: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add ``hotspot_name`` to connections or users, regardless of the hotspot's status."""
    joined = df.join(get_hotspot_names(hotspots), "hotspot_id", how)
    return joined.select(*df.columns, "hotspot_name")


def with_hotspot_id(parsed_lines: DataFrame, hotspots: DataFrame) -> DataFrame:
    """Add ``hotspot_id`` by exact match on each log line's host name, or null if unmatched."""
    return parsed_lines.join(
        prepare_lookup_table(get_hotspot_names(hotspots)), "hotspot_name", "left"
    )


def hotspots_from_roster(roster: DataFrame, now: datetime) -> DataFrame:
    """Build hotspot records from a roster, taking all fields from the first entry for each name."""
    details = F.struct("location", "ip_range", "description")
    entries = roster.groupBy("name").agg(F.min_by(details, "entry_no").alias("entry"))
    return entries.select("name", "entry.*", timestamp_lit(now).alias("created_at"))


def hotspots_from_logs(parsed_lines: DataFrame) -> DataFrame:
    """Build hotspot records from log lines, taking ``created_at`` from the first line to arrive."""
    first_event_time = F.min_by("event_time", F.struct(*LINE_KEY))
    return parsed_lines.groupBy(F.col("hotspot_name").alias("name")).agg(
        first_event_time.alias("created_at")
    )


def hotspots_from_folders(names: DataFrame, now: datetime) -> DataFrame:
    """Build hotspot records from distinct folder names, using each name as the location."""
    return names.select(
        "name", F.col("name").alias("location"), timestamp_lit(now).alias("created_at")
    )


def find_unregistered_hotspots(candidates: DataFrame, hotspots: DataFrame) -> DataFrame:
    return candidates.join(hotspots.select("name"), "name", "left_anti")


def register_hotspots(
    hotspots: DataFrame, new_hotspots: DataFrame, last_id: int, now: datetime
) -> DataFrame:
    """Append new hotspots to the registry as active, with ids after ``last_id`` in name order."""
    with_ids = assign_sequential_ids(new_hotspots.orderBy("name"), "id", after=last_id)
    new_rows = with_ids.withColumns(
        {"status": F.lit(ACTIVE), "updated_at": timestamp_lit(now)}
    )
    return hotspots.unionByName(new_rows, allowMissingColumns=True)


def reactivate_hotspots(
    hotspots: DataFrame, names: DataFrame, now: datetime
) -> DataFrame:
    """Return the registry with the named hotspots set to active. ``names`` must be distinct."""
    should_reactivate = F.col("is_named")
    return (
        hotspots.join(
            names.select("name", F.lit(True).alias("is_named")), "name", "left"
        )
        .withColumn(
            "status", F.when(should_reactivate, ACTIVE).otherwise(F.col("status"))
        )
        .withColumn(
            "updated_at",
            F.when(should_reactivate, timestamp_lit(now)).otherwise(
                F.col("updated_at")
            ),
        )
        .select(hotspots.columns)
    )


def match_hosts(
    df: DataFrame,
    aliases: DataFrame,
    hotspots: DataFrame,
    host_col: str = "hotspot_name",
) -> DataFrame:
    """Add each host's ``canonical_name`` and the ``hotspot_id`` matching it case-insensitively.

    Aliases are resolved once, not transitively. If hotspot names differ only in case, the lowest id
    is used. Unknown hosts get a null id.
    """
    ids_by_name = hotspots.groupBy(F.lower("name").alias("spelling")).agg(
        F.min("id").alias("hotspot_id")
    )
    join_condition = F.lower("canonical_name") == F.col("spelling")
    canonical = _with_canonical_name(df, aliases, host_col)
    return canonical.join(
        prepare_lookup_table(ids_by_name), join_condition, "left"
    ).drop("spelling")


def reject_unknown_hosts(
    classified_lines: DataFrame, aliases: DataFrame, hotspots: DataFrame
) -> DataFrame:
    """Add ``hotspot_id`` to classified lines, and reject accepted lines that match no hotspot."""
    is_unknown = (F.col("verdict") == ACCEPTED) & F.isnull("hotspot_id")
    verdict = F.when(is_unknown, UNKNOWN_HOTSPOT).otherwise(F.col("verdict"))
    matched = match_hosts(classified_lines, aliases, hotspots)
    return matched.withColumn("verdict", verdict).drop("canonical_name")


def find_canonical_hotspots(hotspots: DataFrame, aliases: DataFrame) -> DataFrame:
    """Map each ``hotspot_id`` to its lower-case ``canonical_name`` and the lowest id sharing it."""
    canonical = _with_canonical_name(hotspots, aliases, "name").select(
        F.col("id").alias("hotspot_id"),
        F.lower("canonical_name").alias("canonical_name"),
    )
    min_id = F.min("hotspot_id").over(Window.partitionBy("canonical_name"))
    return canonical.withColumn("survivor_id", min_id)


def _with_canonical_name(df: DataFrame, aliases: DataFrame, host_col: str) -> DataFrame:
    alias_lookup = aliases.select(
        "host_alias", F.col("hotspot_name").alias("canonical_name")
    )
    return (
        df.join(alias_lookup, F.lower(host_col) == F.col("host_alias"), "left")
        .withColumn("canonical_name", F.coalesce("canonical_name", host_col))
        .drop("host_alias")
    )
