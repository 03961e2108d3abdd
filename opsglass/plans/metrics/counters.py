"""Rates and histogram quantiles from monotonic counters, which reset when their process restarts."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsglass.functions.numbers import is_finite, parse_decimal
from opsglass.functions.times import floor_time, seconds_between
from opsglass.plans.metrics.samples import (
    SERIES_KEYS,
    metric_name,
    parse_samples,
    raw_label_map,
)

COUNTER_SUFFIX = "_total"
CPU_SECONDS_METRIC = "node_cpu_seconds_total"
REQUEST_DURATION_METRIC = "http_request_duration_seconds_bucket"
RATE_WINDOW = timedelta(minutes=5)
_INFINITY = float("inf")


def counter_increase(prev_value: Column, value: Column) -> Column:
    """Return the increase between two counter values, treating a decrease as a reset to zero."""
    return F.when(value < prev_value, value).otherwise(value - prev_value)


def aggregate_counter_windows(samples: DataFrame, window: timedelta) -> DataFrame:
    """Sum the deltas between a counter's finite samples by the tumbling window in which they end.

    Returns `increase`, `resets` and `elapsed_s` per series and window; the increase is null for a
    window that contains only the series' first sample. Samples are sorted only within their window.
    The delta across a window boundary is then added using the previous window's aggregates.
    """
    value = F.col("value")
    prev_value = F.col("before")
    sample_window = Window.partitionBy(*SERIES_KEYS, "window_start").orderBy(
        "ts", "scrape_id"
    )
    window_stats = (
        samples.filter(is_finite(value))
        .withColumn("window_start", floor_time("ts", window))
        .withColumns(
            {
                "before": F.lag(value).over(sample_window),
                "after": F.lead(value).over(sample_window),
            }
        )
        .groupBy(*SERIES_KEYS, "window_start")
        .agg(
            F.sum(counter_increase(prev_value, value)).alias("increase"),
            F.count_if(value < prev_value).alias("resets"),
            F.max(F.when(prev_value.isNull(), value)).alias("first_value"),
            F.max(F.when(F.col("after").isNull(), value)).alias("last_value"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("window_start")
    prev_last_value = F.lag("last_value").over(series_window)
    first_value = F.col("first_value")
    inner_increase = F.col("increase")
    boundary_increase = counter_increase(prev_last_value, first_value)
    return window_stats.select(
        *SERIES_KEYS,
        "window_start",
        F.coalesce(
            boundary_increase + inner_increase, boundary_increase, inner_increase
        ).alias("increase"),
        (F.col("resets") + F.when(first_value < prev_last_value, 1).otherwise(0)).alias(
            "resets"
        ),
        seconds_between(
            F.coalesce(F.lag("last_ts").over(series_window), "first_ts"), "last_ts"
        ).alias("elapsed_s"),
    )


def counter_rates(
    metric_scrapes: DataFrame, window: timedelta = RATE_WINDOW
) -> DataFrame:
    """Compute each counter's increase, reset count and per-second rate for each tumbling window."""
    samples = parse_samples(metric_scrapes, containing=COUNTER_SUFFIX)
    window_stats = aggregate_counter_windows(
        samples.filter(metric_name(F.col("series")).endswith(COUNTER_SUFFIX)), window
    )
    rates = window_stats.withColumn(
        "rate_per_s", F.try_divide("increase", "elapsed_s")
    ).drop("elapsed_s")
    return rates.filter(F.col("increase").isNotNull())


def _parse_metric_samples(metric_scrapes: DataFrame, metric: str) -> DataFrame:
    return parse_samples(metric_scrapes, containing=metric).filter(
        metric_name(F.col("series")) == metric
    )


def cpu_utilization(
    metric_scrapes: DataFrame, window: timedelta = RATE_WINDOW
) -> DataFrame:
    """Compute the percentage of non-idle CPU time across all cores, per instance and window.

    Modes are compared by rate, because a missing sample makes their increases cover different time
    spans. Cores with an unknown idle rate are excluded; if none remain, no row is returned.
    """
    labels = raw_label_map(F.col("series"))
    rate = F.try_divide("increase", "elapsed_s")
    is_idle = F.try_element_at(labels, F.lit("mode")) == "idle"
    return (
        aggregate_counter_windows(
            _parse_metric_samples(metric_scrapes, CPU_SECONDS_METRIC), window
        )
        .groupBy("instance", "window_start", F.try_element_at(labels, F.lit("cpu")))
        .agg(F.sum(F.when(is_idle, rate)).alias("idle"), F.sum(rate).alias("all_modes"))
        .filter(F.col("idle").isNotNull())
        .groupBy("instance", "window_start")
        .agg(
            (100 - F.try_divide(100 * F.sum("idle"), F.sum("all_modes"))).alias(
                "busy_pct"
            )
        )
        .dropna()
    )


def _bucket_counts(metric_scrapes: DataFrame, metric: str, by: str) -> DataFrame:
    """Return the fleet-wide cumulative count (`up_to`) per bucket bound `le`, grouped by the label `by`."""
    labels = raw_label_map(F.col("series"))
    upper_bound = F.try_element_at(labels, F.lit("le"))
    return (
        aggregate_counter_windows(
            _parse_metric_samples(metric_scrapes, metric), RATE_WINDOW
        )
        .groupBy("series")
        .agg(F.sum("increase").alias("increase"))
        .select(
            F.try_element_at(labels, F.lit(by)).alias(by),
            F.when(upper_bound == "+Inf", _INFINITY)
            .otherwise(parse_decimal(upper_bound))
            .alias("le"),
            "increase",
        )
        .groupBy(by, "le")
        .agg(F.sum("increase").alias("up_to"))
        .dropna()
    )


def histogram_quantiles(
    metric_scrapes: DataFrame,
    metric: str = REQUEST_DURATION_METRIC,
    by: str = "handler",
) -> DataFrame:
    """Estimate a histogram's fleet-wide median and 95th percentile by linear interpolation within buckets.

    A quantile beyond the last finite bound is clamped to that bound.
    """
    upper_bound = F.col("le")
    cumulative_count = F.col("up_to")
    total_count = F.col("requests")
    bucket_window = Window.partitionBy(by).orderBy("le")
    buckets = _bucket_counts(metric_scrapes, metric, by).withColumns(
        {
            "requests": F.max(F.when(upper_bound == _INFINITY, cumulative_count)).over(
                Window.partitionBy(by)
            ),
            "lower": F.lag(upper_bound).over(bucket_window),
            "below": F.lag(cumulative_count, default=0.0).over(bucket_window),
        }
    )

    def estimate_quantile(quantile: float) -> Column:
        rank = total_count * quantile
        lower_bound = F.zeroifnull("lower")
        count_below = F.col("below")
        interpolated = lower_bound + (upper_bound - lower_bound) * F.try_divide(
            rank - count_below, cumulative_count - count_below
        )
        estimate = F.when(upper_bound == _INFINITY, F.col("lower")).otherwise(
            interpolated
        )
        return F.min_by(estimate, F.when(cumulative_count >= rank, upper_bound))

    estimates = estimate_quantile(0.5).alias("p50_s"), estimate_quantile(0.95).alias(
        "p95_s"
    )
    return buckets.filter(total_count > 0).groupBy(by, "requests").agg(*estimates)
