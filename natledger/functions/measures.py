"""Aggregate expressions shared by the connection reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from natledger.functions import ColumnOrName


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def total(value: ColumnOrName) -> Column:
    """Sum the values, returning 0 instead of null for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def traffic_aggregates() -> list[Column]:
    """Return aggregates for connection count, exact distinct device count and total logged bytes.

    Spark adds the distinct column to the grouping key in a first aggregation, so a skewed group is
    distributed by device rather than processed in a single task.
    """
    return [
        F.count("*").alias("total_connections"),
        F.count_distinct("src_mac").alias("unique_users"),
        total("packet_size").alias("total_bytes"),
    ]


def active_days_bitmap(timestamp: ColumnOrName) -> Column:
    """Count a group's distinct days within one month, using a bitmap to avoid an extra shuffle."""
    day_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), F.dayofmonth(timestamp)
    )
    return F.bit_count(F.bit_or(day_bit)).cast("long")
