"""Hourly anomaly scores for each hotspot's traffic volume and service mix.

Expected volume is the hotspot's rolling baseline over the surrounding weeks times its weekly
seasonality. The baseline uses only days with traffic, so an outage of any length can't drag it
down and go undetected. The expected mix comes from the hotspot's full history. Both deviations
are likelihood-ratio residuals scaled by their median absolute value per hotspot, which makes large
and small hotspots comparable and keeps the scale robust to the anomalies themselves.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natledger.functions.measures import coalesce_zero
from natledger.functions.network import protocol_family
from natledger.functions.times import event_date_of, timestamp_lit
from natledger.models.services import service_name
from natledger.operators.joins import prepare_lookup_table
from natledger.session import checkpoint

HOUR_KEY = ["hotspot_id", "day", "hour"]
LEVEL_RADIUS_DAYS = 14
HOURS_PER_WEEK = 168
# When fitting the baseline, hourly counts are capped at this quantile of the hours with traffic.
INLIER_QUANTILE = 0.99
# Connection count at which a hotspot's own seasonality and the network prior have equal weight.
SEASONALITY_PRIOR_WEIGHT = 10_000
ALERT_THRESHOLD = 4.0
# Median absolute deviation (MAD) of the standard normal distribution.
NORMAL_MAD = 0.6745


def score_hours(connections: DataFrame, now: datetime) -> DataFrame:
    """Score every hour from a hotspot's first through ``now``, plus any later hours with traffic.

    ``volume_score`` is negative when traffic is below expectation. ``anomaly_score`` combines it
    with ``mix_score``, and ``surprising_service`` is the top contributor to ``mix_score``.
    """
    service_counts = checkpoint(_count_hourly_services(connections))
    hourly = checkpoint(_compute_mix_deviations(service_counts))
    caps = hourly.groupBy("hotspot_id").agg(
        F.percentile("connection_count", INLIER_QUANTILE).alias("ceiling")
    )
    capped = hourly.join(caps, "hotspot_id").withColumn(
        "connection_count", F.least("connection_count", "ceiling")
    )
    seasonality = prepare_lookup_table(_compute_weekly_seasonality(capped))
    active_days = checkpoint(_summarize_active_days(capped))
    active_hours = hourly.join(
        active_days.drop("busy", "next_day", "is_first"), ["hotspot_id", "day"]
    )
    scales = (
        _with_volume_residual(active_hours, seasonality)
        .groupBy("hotspot_id")
        .agg(_robust_stddev("volume"), _robust_stddev("mix"))
    )
    all_hours = active_hours.unionByName(
        _generate_zero_traffic_hours(active_days, now), allowMissingColumns=True
    ).fillna(0)
    volume_score, mix_score = (
        F.col(name) / F.col(f"{name}_scale") for name in ("volume", "mix")
    )
    residuals = _with_volume_residual(all_hours, seasonality).join(
        prepare_lookup_table(scales), "hotspot_id"
    )
    return residuals.select(
        "hotspot_id",
        _hour_start().alias("hour_start"),
        "connection_count",
        "expected_connections",
        volume_score.alias("volume_score"),
        mix_score.alias("mix_score"),
        F.hypot(volume_score, mix_score).alias("anomaly_score"),
        (F.hypot(volume_score, mix_score) >= ALERT_THRESHOLD).alias("is_anomaly"),
        "surprising_service",
    )


def _count_hourly_services(connections: DataFrame) -> DataFrame:
    family = protocol_family("protocol")
    protocol = F.when(family.isin("TCP", "UDP"), family).otherwise("other")
    return (
        connections.filter(F.col("hotspot_id").isNotNull())
        .groupBy(
            "hotspot_id",
            event_date_of("event_time").alias("day"),
            F.hour("event_time").alias("hour"),
            F.concat_ws("/", protocol, service_name()).alias("service"),
        )
        .count()
    )


def _compute_mix_deviations(service_counts: DataFrame) -> DataFrame:
    """Compute each active hour's connection count and ``mix``, the root of its G statistic."""
    share = F.sum("count") / F.sum(F.sum("count")).over(
        Window.partitionBy("hotspot_id")
    )
    baseline_shares = service_counts.groupBy("hotspot_id", "service").agg(
        share.alias("share")
    )
    count, total = F.col("count"), F.sum("count")
    g_statistic = 2 * (
        F.sum(count * F.log(count / F.col("share"))) - total * F.log(total)
    )
    surprisal = F.struct(-count * F.log("share"), "service")
    return (
        service_counts.join(baseline_shares, ["hotspot_id", "service"])
        .groupBy(*HOUR_KEY)
        .agg(
            total.alias("connection_count"),
            _clamped_sqrt(g_statistic).alias("mix"),
            F.max(surprisal)["service"].alias("surprising_service"),
        )
    )


def _with_volume_residual(hourly: DataFrame, seasonality: DataFrame) -> DataFrame:
    """Add ``expected_connections`` and the Poisson deviance residual as ``volume``."""
    observed = F.col("connection_count")
    expected = F.col("weekly_level") * F.col("share")
    deviance = 2 * (
        coalesce_zero(observed * F.log(observed / expected)) - observed + expected
    )
    return (
        hourly.withColumn("hour_of_week", _hour_of_week())
        .join(seasonality, ["hotspot_id", "hour_of_week"])
        .withColumn("expected_connections", expected)
        .withColumn("volume", F.sign(observed - expected) * _clamped_sqrt(deviance))
    )


def _summarize_active_days(hourly: DataFrame) -> DataFrame:
    """Compute each active day's hours with traffic (``busy``) and its rolling weekly baseline."""
    day_window = Window.partitionBy("hotspot_id").orderBy(F.unix_date("day"))
    rolling_window = day_window.rangeBetween(-LEVEL_RADIUS_DAYS, LEVEL_RADIUS_DAYS)
    return hourly.groupBy("hotspot_id", "day").agg(
        F.collect_list("hour").alias("busy"),
        (7 * F.avg(F.sum("connection_count")).over(rolling_window)).alias(
            "weekly_level"
        ),
        F.lead("day").over(day_window).alias("next_day"),
        F.isnull(F.lag("day").over(day_window)).alias("is_first"),
    )


def _generate_zero_traffic_hours(active_days: DataFrame, now: datetime) -> DataFrame:
    """Generate completed hours with no traffic, forward-filling the last active day's baseline."""
    end_day = F.least(F.date_sub("next_day", 1), event_date_of(timestamp_lit(now)))
    first_hour = F.when(F.col("is_first"), F.array_min("busy")).otherwise(0)
    same_day_gaps = F.array_except(F.sequence(first_hour, F.lit(23)), "busy")
    missing_hours = F.when(F.col("days_later") == 0, same_day_gaps).otherwise(
        F.expr("sequence(0, 23)")
    )
    return (
        active_days.filter(F.col("day") <= end_day)
        .withColumn("days", F.sequence("day", end_day))
        .drop("day")
        .select("*", F.posexplode("days").alias("days_later", "day"))
        .select(
            "hotspot_id", "day", "weekly_level", F.explode(missing_hours).alias("hour")
        )
        .filter(_hour_start() <= timestamp_lit(now - timedelta(hours=1)))
    )


def _compute_weekly_seasonality(hourly: DataFrame) -> DataFrame:
    """Compute each hotspot's traffic ``share`` by hour of week, shrunk toward the network's."""
    counts = hourly.select(
        "hotspot_id", _hour_of_week().alias("hour_of_week"), "connection_count"
    )
    week_hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias(
        "hour_of_week"
    )
    zero_counts = (
        hourly.select("hotspot_id").distinct().select("*", week_hours, F.lit(0))
    )
    hotspot_counts = counts.union(zero_counts).groupBy("hotspot_id", "hour_of_week")
    hotspot_counts = hotspot_counts.agg(F.sum("connection_count").alias("own"))
    network_counts = hotspot_counts.groupBy("hour_of_week").agg(
        (F.sum("own") + 1).alias("network")
    )
    hotspot_window = Window.partitionBy("hotspot_id")
    prior_count = (
        SEASONALITY_PRIOR_WEIGHT
        * F.col("network")
        / F.sum("network").over(hotspot_window)
    )
    share = (F.col("own") + prior_count) / (
        F.sum("own").over(hotspot_window) + SEASONALITY_PRIOR_WEIGHT
    )
    joined = hotspot_counts.join(network_counts, "hour_of_week")
    return joined.select("hotspot_id", "hour_of_week", share.alias("share"))


def _hour_start() -> Column:
    return F.col("day").cast("timestamp_ntz") + F.make_dt_interval(hours="hour")


def _hour_of_week() -> Column:
    return F.weekday("day") * 24 + F.col("hour")


def _clamped_sqrt(statistic: Column) -> Column:
    return F.sqrt(F.greatest(statistic, F.lit(0.0)))


def _robust_stddev(name: str) -> Column:
    """Estimate a residual's standard deviation from its MAD, floored at 1 (pure sampling noise)."""
    return F.greatest(F.median(F.abs(name)) / NORMAL_MAD, F.lit(1.0)).alias(
        f"{name}_scale"
    )
