"""Daily connection forecasts per hotspot: a level plus a damped trend, times a weekday factor.

Small hotspots are too noisy to estimate their own seasonality or trend reliably. Weekday factors
are therefore shrunk toward the network-wide ones until a hotspot has enough traffic, and trends
and level shifts are shrunk according to their statistical significance. All hotspots are fitted
at once using grouped aggregations.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from natledger.functions.measures import coalesce_zero, total
from natledger.functions.times import event_date_of
from natledger.operators.periods import filter_date_range
from natledger.session import checkpoint

HALF_LIFE_DAYS, LATEST_DAYS = 14, 7
# Daily counts are capped at this multiple of the hotspot's 90th percentile, plus the allowance.
SPIKE_FACTOR, SPIKE_ALLOWANCE = 1.5, 20
# Connections per weekday at which a hotspot's own factor and the network prior have equal weight.
WEEKDAY_PRIOR_WEIGHT = 4000
# The squared t statistic below which a slope or level shift is treated as noise.
SIGNIFICANCE_THRESHOLD = 9
TREND_DAMPING = 0.9


def forecast_traffic(
    connections: DataFrame,
    start: date,
    days: int = 14,
    half_life: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Forecast ``days`` days from ``start`` using all earlier connections, alongside the actuals.

    Historical days are weighted by exponential decay with a half-life of ``half_life`` days.
    """
    daily_counts = checkpoint(
        filter_date_range(connections, last=start + timedelta(days=days - 1))
        .filter(F.col("hotspot_id").isNotNull())
        .groupBy(
            "hotspot_id",
            F.datediff(event_date_of("event_time"), F.lit(start)).alias("day"),
        )
        .count()
    )
    history = checkpoint(
        _build_weighted_history(daily_counts.filter(F.col("day") < 0), half_life)
    )
    factors = checkpoint(_compute_weekday_factors(history))
    trends = _adjust_for_level_shifts(
        checkpoint(_fit_trends(history.join(factors, ["hotspot_id", "weekday"])))
    )
    damped_horizon = (
        TREND_DAMPING * (1 - F.pow(F.lit(TREND_DAMPING), "day")) / (1 - TREND_DAMPING)
    )
    level = F.greatest(F.col("level") + F.col("slope") * damped_horizon, F.lit(0.0))
    return (
        trends.withColumn("day", F.explode(F.sequence(F.lit(0), F.lit(days - 1))))
        .withColumn("weekday", F.pmod("day", 7))
        .join(factors, ["hotspot_id", "weekday"])
        .join(daily_counts, ["hotspot_id", "day"], "left")
        .select(
            "hotspot_id",
            F.date_add(F.lit(start), "day").alias("forecast_date"),
            (level * F.col("factor")).alias("predicted_connections"),
            coalesce_zero("count").alias("actual_connections"),
        )
    )


def _build_weighted_history(daily_counts: DataFrame, half_life: float) -> DataFrame:
    """Zero-fill missing days since each hotspot's first, add a decay ``weight`` and cap spikes."""
    frequency = F.ceil(1e6 * F.col("weight"))
    p90_count = F.percentile("count", 0.9, frequency).over(
        Window.partitionBy("hotspot_id")
    )
    return (
        daily_counts.groupBy("hotspot_id")
        .agg(F.sequence(F.min("day"), F.lit(-1)).alias("days"))
        .select("hotspot_id", F.explode("days").alias("day"))
        .join(daily_counts, ["hotspot_id", "day"], "left")
        .fillna(0)
        .withColumn("weight", F.pow(F.lit(2.0), (F.col("day") + 1) / half_life))
        .withColumn(
            "count", F.least("count", SPIKE_FACTOR * p90_count + SPIKE_ALLOWANCE)
        )
        .withColumn("weekday", F.pmod("day", 7))
    )


def _weighted_mean(value: Column) -> Column:
    return F.try_divide(
        F.sum(F.col("weight") * value), F.sum(F.nvl2(value, "weight", F.lit(0)))
    )


def _weighted_covariance(a: Column, b: Column) -> Column:
    return _weighted_mean(a * b) - _weighted_mean(a) * _weighted_mean(b)


def _weighted_slope(value: Column) -> Column:
    day = F.col("day").cast("double")
    return coalesce_zero(
        F.try_divide(_weighted_covariance(value, day), _weighted_covariance(day, day))
    )


def _compute_weekday_factors(history: DataFrame) -> DataFrame:
    """Compute each weekday's smoothed ratio of observed traffic to the hotspot's linear trend."""
    count = F.col("count")
    day = F.col("day")
    weight = F.col("weight")
    linear_fits = history.groupBy("hotspot_id").agg(
        (_weighted_mean(count) - _weighted_slope(count) * _weighted_mean(day)).alias(
            "level"
        ),
        _weighted_slope(count).alias("slope"),
    )
    weekday = F.explode(F.sequence(F.lit(0), F.lit(6))).alias("weekday")
    all_weekdays = history.filter(day == -1).select("hotspot_id", weekday)
    weekday_totals = (
        history.join(linear_fits, "hotspot_id")
        .withColumn("line", F.expr("greatest(level + slope * day, 0)"))
        .unionByName(all_weekdays, allowMissingColumns=True)
        .groupBy("hotspot_id", "weekday")
        .agg(
            total(weight * count).alias("seen"),
            total(weight * F.col("line")).alias("flat"),
        )
    )
    network_factors = weekday_totals.groupBy("weekday").agg(
        ((F.sum("seen") + 1) / (F.sum("flat") + 1)).alias("usual")
    )
    prior_count = WEEKDAY_PRIOR_WEIGHT * F.col("usual")
    factor = (F.col("seen") + prior_count) / (F.col("flat") + WEEKDAY_PRIOR_WEIGHT)
    return weekday_totals.join(network_factors, "weekday").select(
        "hotspot_id", "weekday", factor.alias("factor")
    )


def _fit_trends(history: DataFrame) -> DataFrame:
    """Fit each hotspot's deseasonalized ``level`` on the first forecast day and daily ``slope``."""
    deseasonalized = F.col("count") / F.col("factor")
    day = F.col("day")
    daily_diff = deseasonalized - F.lag(deseasonalized).over(
        Window.partitionBy("hotspot_id").orderBy(day)
    )
    raw_slope = _weighted_slope(deseasonalized)
    r_squared = F.try_divide(
        raw_slope * _weighted_covariance(deseasonalized, day),
        _weighted_covariance(deseasonalized, deseasonalized),
    )
    effective_days = F.sum("weight") ** 2 / F.sum(F.col("weight") ** 2)
    relative_variance = F.abs(
        F.try_divide(1 - r_squared, r_squared * (effective_days - 2))
    )
    slope = coalesce_zero(
        F.when(effective_days > 2, raw_slope * _shrinkage_factor(relative_variance))
    )
    mean = _weighted_mean(F.col("count")) / _weighted_mean(F.col("factor"))
    return (
        history.withColumn("step", daily_diff)
        .groupBy("hotspot_id")
        .agg(
            (mean - slope * _weighted_mean(day)).alias("level"),
            slope.alias("slope"),
            mean.alias("mean"),
            F.avg(F.when(day >= -LATEST_DAYS, deseasonalized)).alias("latest"),
            F.try_divide(_weighted_mean(F.pow("step", 2)) / 2, mean).alias(
                "dispersion"
            ),
        )
    )


def _adjust_for_level_shifts(trends: DataFrame) -> DataFrame:
    """Move the level toward the recent mean if it departs from the trend, e.g. after a closure.

    Significance uses the network's median variance-to-mean ratio, which is robust to one outage.
    """
    level = F.col("level")
    slope = F.col("slope")
    recent_mean = F.col("latest")
    residual = recent_mean - (level - slope * (LATEST_DAYS + 1) / 2)
    variance = trends.agg(F.median("dispersion")).scalar() * F.col("mean") / LATEST_DAYS
    weight = _shrinkage_factor(F.try_divide(variance, residual * residual))
    return trends.withColumns(
        {"level": level + weight * (recent_mean - level), "slope": slope * (1 - weight)}
    )


def _shrinkage_factor(relative_variance: Column) -> Column:
    """Return the fraction of an estimate to keep, given its variance divided by its square."""
    return F.greatest(1 - SIGNIFICANCE_THRESHOLD * relative_variance, F.lit(0.0))
