"""Hourly traffic forecasting based on the daily seasonality of previous days."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsglass.functions.times import (
    DAY,
    HOUR,
    timestamp_literal,
    shift_time,
    utc_day,
    utc_hour,
)
from opsglass.operators.filters import range_filter

# An hour is a spike if its count exceeds its baseline times this factor, plus three Poisson standard deviations.
_SPIKE_FACTOR = 1.25


def _explode_hours() -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour")


def _weighted_history(counts: DataFrame, half_life_days: float) -> DataFrame:
    """Return the spike-adjusted count (`ordinary`) and `weight` for all hours of each day with traffic."""
    volume, count = F.col("volume"), F.col("count")
    counts_by_hour = F.map_from_entries(F.collect_list(F.struct("hour", "count")))
    filled_counts = (
        counts.groupBy("day")
        .agg(F.sum(count).alias("volume"), counts_by_hour.alias("by_hour"))
        .select("*", _explode_hours())
        .withColumn("count", F.zeroifnull(F.try_element_at("by_hour", "hour")))
    )
    hour_window = Window.partitionBy("hour")
    baseline = F.percentile(count / volume, 0.5, volume).over(hour_window) * volume
    is_spike = count > baseline * _SPIKE_FACTOR + 3 * F.sqrt(baseline + 1)
    age_days = F.datediff(F.max("day").over(hour_window), "day")
    return filled_counts.select(
        "hour",
        F.when(is_spike, baseline).otherwise(count).alias("ordinary"),
        (volume * F.pow(0.5, age_days / half_life_days)).alias("weight"),
    )


def forecast_traffic(
    access_logs: DataFrame, day: date, half_life_days: float = 3.0
) -> DataFrame:
    """Return the forecast and actual request counts for each UTC hour of `day`.

    The forecast is a weighted mean of the same hour on all earlier days. A day's weight halves every
    `half_life_days` and scales with its volume, so a few misdated requests do not count as full
    low-traffic days. An hour far above its median share of daily traffic is replaced with its
    baseline, so an attack or a retry storm does not skew the seasonal pattern.
    """
    hour = utc_hour("ts").alias("hour")
    prior_counts = (
        range_filter(access_logs, "ts", lt=day)
        .groupBy(utc_day("ts").alias("day"), hour)
        .count()
    )
    history = _weighted_history(prior_counts, half_life_days)
    actual = (
        range_filter(access_logs, "ts", gte=day, lt=day + DAY).groupBy(hour).count()
    )
    hour_spine = access_logs.sparkSession.range(1, numPartitions=1).select(
        _explode_hours()
    )
    weighted_mean = F.try_divide(
        F.sum(F.col("ordinary") * F.col("weight")), F.sum("weight")
    )
    return (
        history.unionByName(actual, allowMissingColumns=True)
        .unionByName(hour_spine, allowMissingColumns=True)
        .groupBy(
            shift_time(timestamp_literal(day), HOUR, F.col("hour")).alias("hour_start")
        )
        .agg(
            F.zeroifnull(F.sum("count")).alias("actual"),
            F.zeroifnull(weighted_mean).alias("forecast"),
        )
    )
