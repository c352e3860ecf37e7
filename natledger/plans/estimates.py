"""Jobs that produce approximate results from sketches and ML models."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from natledger.jobs.summaries import summarize
from natledger.models import abuse, anomalies, forecast, segments
from natledger.operators import sketches
from natledger.plans import LOG_YEAR, REPORT_TIME
from natledger.session import new_work_dir
from natledger.sources.exports import write_export
from natledger.sources.tables import create_store, read_table, read_tables
from natledger.store.tables import CONNECTIONS, DEVICE_SKETCHES, DEVICE_LABELS


def approx_unique_users(
    spark: SparkSession, data_dir: str, *, out_dir: str | None = None
) -> DataFrame:
    """Store a sketch per hotspot and day, and estimate distinct devices at each rollup level."""
    store = create_store(spark, data_dir, out_dir, CONNECTIONS)
    summarize(store, DEVICE_SKETCHES)
    return sketches.estimate_unique_users(store.read(DEVICE_SKETCHES))


def approx_packet_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate packet size quantiles per hotspot and protocol."""
    return sketches.packet_size_quantiles(read_table(spark, data_dir, CONNECTIONS))


def approx_heavy_destinations(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find each month's most frequent destinations (heavy hitters)."""
    return sketches.find_heavy_hitter_destinations(
        read_table(spark, data_dir, CONNECTIONS), share
    )


def abusive_device_classifier(
    spark: SparkSession,
    data_dir: str,
    *,
    test_from: datetime = datetime(LOG_YEAR, 3, 1),
    out_dir: str | None = None,
) -> DataFrame:
    """Train an abuse classifier on older labels, evaluate on newer ones, and score all devices."""
    connections, labels = read_tables(spark, data_dir, CONNECTIONS, DEVICE_LABELS)
    model_dir = out_dir or new_work_dir(spark, "abuse")
    return abuse.classify_devices(connections, labels, test_from, model_dir)


def traffic_anomaly_scores(
    spark: SparkSession, data_dir: str, *, now: datetime = REPORT_TIME
) -> DataFrame:
    """Compute hourly anomaly scores per hotspot for traffic volume and service mix."""
    return anomalies.score_hours(read_table(spark, data_dir, CONNECTIONS), now)


def device_segments(
    spark: SparkSession, data_dir: str, *, count: int = 5, out_dir: str | None = None
) -> DataFrame:
    """Cluster devices by service usage, and export each segment's centroid and size."""
    devices = segments.segment_devices(read_table(spark, data_dir, CONNECTIONS), count)
    export_dir = out_dir or new_work_dir(spark, "segments")
    write_export(segments.compute_segment_centroids(devices), export_dir, "parquet")
    return devices


def hotspot_traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(LOG_YEAR, 3, 1),
    days: int = 14,
    half_life: float = forecast.HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast daily connections per hotspot from the start date, alongside the actuals."""
    connections = read_table(spark, data_dir, CONNECTIONS)
    return forecast.forecast_traffic(connections, start, days, half_life)
