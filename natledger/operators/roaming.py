"""Roaming flows between hotspots, hotspot clustering, and linking of rotating MAC addresses."""

from __future__ import annotations

from datetime import timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natledger.functions.measures import coalesce_zero, total
from natledger.functions.network import is_valid_mac, normalize_mac
from natledger.operators.graph import connected_components
from natledger.operators.hotspots import get_hotspot_ids
from natledger.operators.joins import prepare_lookup_table
from natledger.operators.ordering import transitions
from natledger.session import checkpoint

MIN_ZONE_SIMILARITY = Fraction(1, 10)
BLOCK_HOTSPOTS = 128
MAC_HANDOVER_WINDOW = timedelta(seconds=60)


def roaming_flows(connections: DataFrame) -> DataFrame:
    """Count device transitions for each pair of origin and destination hotspots."""
    hotspot_connections = connections.filter(F.col("hotspot_id").isNotNull())
    total_departures = F.sum("move_count").over(Window.partitionBy("from_hotspot_id"))
    return (
        transitions(hotspot_connections, ["src_mac"], "hotspot_id")
        .groupBy(
            F.col("previous_value").alias("from_hotspot_id"),
            F.col("hotspot_id").alias("to_hotspot_id"),
        )
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("src_mac").alias("device_count"),
        )
        .withColumn("share_of_departures", F.col("move_count") / total_departures)
    )


def roaming_zones(
    connections: DataFrame,
    hotspots: DataFrame,
    min_similarity: Fraction = MIN_ZONE_SIMILARITY,
) -> DataFrame:
    """Cluster hotspots into zones, the connected components of ``find_similar_hotspots`` pairs."""
    hotspot_ids = get_hotspot_ids(hotspots)
    visits = connections.select("hotspot_id", "src_mac").distinct()
    visits = checkpoint(visits.join(hotspot_ids, "hotspot_id"))
    components = connected_components(find_similar_hotspots(visits, min_similarity))
    zones = hotspot_ids.join(
        components, F.col("hotspot_id") == F.col("node"), "left"
    ).select(
        "hotspot_id",
        F.coalesce("component", "hotspot_id").alias("zone_id"),
        F.coalesce("size", F.lit(1)).alias("zone_size"),
    )
    zones = checkpoint(zones)
    device_counts = (
        visits.join(prepare_lookup_table(zones), "hotspot_id")
        .groupBy("zone_id")
        .agg(F.count_distinct("src_mac").alias("devices"))
    )
    return zones.join(device_counts, "zone_id", "left").select(
        *zones.columns, coalesce_zero("devices").alias("zone_devices")
    )


def find_similar_hotspots(
    visits: DataFrame, min_similarity: Fraction = MIN_ZONE_SIMILARITY
) -> DataFrame:
    """Return hotspot pairs whose visitor sets have Jaccard similarity >= ``min_similarity``.

    ``visits`` must be unique on ``hotspot_id`` and ``src_mac``. This is an exact similarity join
    using prefix filtering: each hotspot's suffix holds the visitors seen at the most hotspots, too
    few to meet the threshold alone. Candidate pairs come from the remaining visitors (the prefix),
    and the suffix is counted afterwards, only for pairs whose outcome it could still change.

    A hotspot with very few visitors has an empty suffix, so a MAC seen at many such hotspots still
    generates every pair of them. To limit skew, its hotspots are hashed into blocks and each pair
    of blocks gets its own join key. The join emits a pair only if both hotspots have enough
    visitors that were also seen elsewhere.
    """

    def meets_threshold(intersection_size: Column) -> Column:
        union_size = F.col("visitors") + F.col("other_visitors") - intersection_size
        return (
            intersection_size * min_similarity.denominator
            >= union_size * min_similarity.numerator
        )

    hotspots_per_mac = F.count("*").over(Window.partitionBy("src_mac"))
    visits = checkpoint(visits.withColumn("reach", hotspots_per_mac))
    visitor_stats = prepare_lookup_table(_compute_visitor_stats(visits, min_similarity))
    roaming_visits = visits.filter("reach > 1").join(visitor_stats, "hotspot_id")
    prefix_visits = _replicate_to_block_pairs(roaming_visits.filter("reach <= cutoff"))
    join_keys = ["src_mac", "block", "other_block"]
    stat_cols = ["visitors", "roamers", "cutoff"]
    other_prefix_visits = prefix_visits.select(
        *join_keys, "hotspot_id", *stat_cols
    ).toDF(
        "src_mac",
        "other_block",
        "block",
        "other_id",
        *(f"other_{name}" for name in stat_cols),
    )
    # Any shared visitor missed by the prefix join is in the suffix of the lower-cutoff hotspot.
    has_lower_cutoff = F.expr("(cutoff, hotspot_id) < (other_cutoff, other_id)")
    candidates = checkpoint(
        prefix_visits.join(other_prefix_visits.hint("merge"), join_keys)
        .filter(has_lower_cutoff & meets_threshold(F.least("roamers", "other_roamers")))
        .groupBy("hotspot_id", "other_id", "visitors", "other_visitors", "set_aside")
        .agg(F.count("*").alias("shared"))
        .filter(meets_threshold(F.col("shared") + F.col("set_aside")))
    )
    pair_keys = ["hotspot_id", "other_id"]
    suffix_overlap = (
        candidates.filter(~meets_threshold(F.col("shared")))
        .select(pair_keys)
        .join(roaming_visits.filter("reach > cutoff"), "hotspot_id")
        .join(
            visits.withColumnRenamed("hotspot_id", "other_id"),
            ["other_id", "src_mac"],
            "semi",
        )
        .groupBy(pair_keys)
        .count()
    )
    overlap_counts = candidates.join(suffix_overlap, pair_keys, "left")
    return overlap_counts.filter(
        meets_threshold(F.col("shared") + coalesce_zero("count"))
    ).select(pair_keys)


def link_rotating_macs(
    connections: DataFrame, handover_window: timedelta = MAC_HANDOVER_WINDOW
) -> DataFrame:
    """Group rotating MAC addresses by device, using the lowest MAC as the device identifier.

    Two MACs are linked if one takes over the other's source IP at the same hotspot within
    ``handover_window``.
    """
    valid_df = connections.filter(
        F.col("hotspot_id").isNotNull() & is_valid_mac("src_mac")
    )
    normalized_df = valid_df.withColumn("mac_address", normalize_mac("src_mac"))
    mac_changes = transitions(normalized_df, ["hotspot_id", "src_ip"], "mac_address")
    edges = mac_changes.filter(
        F.col("event_time") <= F.col("previous_time") + handover_window
    )
    components = connected_components(edges.select("previous_value", "mac_address"))
    return (
        normalized_df.select("mac_address")
        .distinct()
        .join(components, F.col("mac_address") == F.col("node"), "left")
        .select(
            "mac_address",
            F.coalesce("component", "mac_address").alias("device_mac"),
            F.coalesce("size", F.lit(1)).alias("mac_count"),
        )
    )


def _replicate_to_block_pairs(visits: DataFrame) -> DataFrame:
    """Hash each MAC's visits into a ``block`` by hotspot and replicate them per ``other_block``."""
    num_blocks = F.ceil(F.col("reach") / BLOCK_HOTSPOTS)
    visits = visits.withColumn("block", F.pmod(F.xxhash64("hotspot_id"), num_blocks))
    return visits.withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )


def _compute_visitor_stats(visits: DataFrame, min_similarity: Fraction) -> DataFrame:
    """Count each hotspot's ``visitors``, its ``roamers`` and its suffix size (``set_aside``).

    Roamers are visitors also seen at another hotspot. The suffix holds the visitors whose ``reach``
    (number of hotspots visited) exceeds ``cutoff``.
    """
    hotspot_window = Window.partitionBy("hotspot_id")
    cumulative_visitors = F.sum("count").over(hotspot_window.orderBy(F.desc("reach")))
    total_visitors = F.sum("count").over(hotspot_window)
    is_in_suffix = (
        cumulative_visitors * min_similarity.denominator
        < total_visitors * min_similarity.numerator
    )
    return (
        visits.groupBy("hotspot_id", "reach")
        .count()
        .withColumn("too_few", is_in_suffix)
        .groupBy("hotspot_id")
        .agg(
            F.sum("count").alias("visitors"),
            total(F.when(F.col("reach") > 1, F.col("count"))).alias("roamers"),
            total(F.when(F.col("too_few"), F.col("count"))).alias("set_aside"),
            F.max(F.when(~F.col("too_few"), F.col("reach"))).alias("cutoff"),
        )
    )
