"""Approximate aggregates from mergeable, bounded-size sketches, where exact ones cost too much."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from natledger.functions.network import protocol_family
from natledger.functions.times import month_of
from natledger.operators.summaries import DAY_KEY, get_device_count_rows

# 2^13 registers: 8 KB at most, and a standard error of about 1.2%.
HLL_LG_CONFIG_K = 13
SCOPES = ("hotspot_month", "hotspot", "month", "all")

PERCENTILES = (50, 95, 99)
RANK_ERROR = 0.001


def device_digests(
    connections: DataFrame, retired: DataFrame | None = None
) -> DataFrame:
    """Build a HyperLogLog sketch (``digest``) of the devices per hotspot and day."""
    # Hash the value first, because the sketch would skip an empty MAC address.
    sketch = F.hll_sketch_agg(F.xxhash64("value"), HLL_LG_CONFIG_K)
    return (
        get_device_count_rows(connections, retired)
        .groupBy(*DAY_KEY)
        .agg(sketch.alias("digest"))
    )


def estimate_unique_users(digests: DataFrame) -> DataFrame:
    """Estimate distinct devices per hotspot and month, per hotspot, per month and overall."""
    return (
        digests.groupBy("hotspot_id", month_of("summary_date").alias("month_start"))
        .agg(F.hll_union_agg("digest").alias("digest"))
        .cube("hotspot_id", "month_start")
        .agg(
            F.get(F.lit(list(SCOPES)), F.grouping_id().cast("int")).alias("scope"),
            F.hll_sketch_estimate(F.hll_union_agg("digest")).alias("unique_users"),
        )
        .select("scope", "hotspot_id", "month_start", "unique_users")
    )


def packet_size_quantiles(connections: DataFrame) -> DataFrame:
    """Compute packet size min, max and approximate percentiles per hotspot and protocol family."""
    quantiles = [percentile / 100 for percentile in PERCENTILES]
    return (
        connections.filter(F.col("packet_size").isNotNull())
        .groupBy("hotspot_id", protocol_family("protocol").alias("protocol_family"))
        .agg(
            F.count("*").alias("packet_count"),
            F.min("packet_size").alias("min_size"),
            F.max("packet_size").alias("max_size"),
            F.percentile_approx(
                "packet_size", quantiles, math.ceil(1 / RANK_ERROR)
            ).alias("sizes"),
        )
        .withColumns(
            {
                f"p{percentile}": F.col("sizes")[i]
                for i, percentile in enumerate(PERCENTILES)
            }
        )
        .drop("sizes")
    )


def find_heavy_hitter_destinations(
    connections: DataFrame, share: float = 0.002
) -> DataFrame:
    """Find the destinations with at least ``share`` of each month's connections.

    The result may include destinations below ``share``, but none below half of it. A frequent-items
    sketch avoids shuffling the long tail of addresses. With ``16 / share`` counters its error is
    less than a quarter of ``share``, so the threshold is set midway between the two bounds.
    """
    num_counters = math.ceil(16 / share)
    top_k = math.ceil(2 / share)
    return (
        connections.groupBy(month_of("event_time").alias("month_start"))
        .agg(
            F.expr(f"approx_top_k(dst_ip, {top_k}, {num_counters})").alias("frequent"),
            F.count("*").alias("month_connections"),
        )
        .select("month_start", F.inline("frequent"), "month_connections")
        .toDF("month_start", "dst_ip", "estimated_connections", "month_connections")
        .filter(
            F.col("estimated_connections") >= 0.75 * share * F.col("month_connections")
        )
    )
