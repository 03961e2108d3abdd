"""Anomaly detection for metric series, using a per-series baseline."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsglass.functions.numbers import is_finite
from opsglass.functions.times import MINUTE, floor_time, seconds_between
from opsglass.operators.reuse import materialize_as_parquet
from opsglass.operators.sequences import with_session
from opsglass.plans.metrics.counters import counter_increase
from opsglass.plans.metrics.samples import (
    SCRAPE_INTERVAL,
    SERIES_KEYS,
    last_sample_per_slot,
    metric_name,
    parse_samples,
)

# The median absolute deviation (MAD) of a normal distribution, in standard deviations.
_NORMAL_MAD = 0.6745
# Lower bounds on the spread of a near-constant series: a fraction of its median, and an absolute
# floor for a median of zero.
_MIN_RELATIVE_SPREAD, _MIN_SPREAD = 0.02, 1e-9
# A series that changes in more than this fraction of its slots is volatile, even if most values are equal.
_VOLATILE_FRACTION = 0.1


def detect_anomalies(
    metric_scrapes: DataFrame,
    sensitivity: float = 4.0,
    sustained_samples: int = 3,
    min_history: int = 20,
    gap: timedelta = MINUTE,
) -> DataFrame:
    """Find periods in which a series deviates from its median by more than `sensitivity` times its spread.

    Each sample is scored against its own series' baseline, so a load that is normal on one host can be
    anomalous on another. Gauges are scored on their `level` and counters on their per-second `rate`.
    Outliers in the same direction, at most `gap` apart, are sessionized into one anomaly. It is
    `sustained` if it has at least `sustained_samples` samples; anything shorter is a spike.

    A series with usable values in fewer than `min_history` scrape intervals has no baseline yet.
    It gets a single row with `judged` set to false, so that it is not mistaken for healthy.
    """
    samples = materialize_as_parquet(parse_samples(metric_scrapes))
    finite_samples = samples.filter(is_finite(F.col("value")))
    baselines = materialize_as_parquet(
        _with_baseline(last_sample_per_slot(finite_samples)).filter(
            F.col("history") >= min_history
        )
    )

    deviation = (F.col("value") - F.col("typical")) / F.col("spread")
    outliers = (
        finite_samples.withColumn("slot_start", floor_time("ts", SCRAPE_INTERVAL))
        .join(baselines, [*SERIES_KEYS, "slot_start"])
        .withColumn("value", _gauge_value_or_rate())
        .withColumns(
            {
                "score": F.abs(deviation),
                "direction": F.when(deviation > 0, "high").otherwise("low"),
            }
        )
        .filter(is_finite(F.col("value")) & (F.col("score") > sensitivity))
    )
    anomalies = (
        with_session(
            materialize_as_parquet(outliers),
            [*SERIES_KEYS, "direction"],
            "ts",
            gap,
            "ts",
            "started_at",
        )
        .groupBy(*SERIES_KEYS, "direction", "started_at")
        .agg(
            F.max("ts").alias("ended_at"),
            F.count("*").alias("samples"),
            F.max("typical").alias("typical_value"),
            F.max_by("value", "score").alias("peak_value"),
            F.max("score").alias("peak_score"),
            (F.count("*") >= sustained_samples).alias("sustained"),
        )
    )
    summary_aggs = (
        F.min("ts").alias("started_at"),
        F.max("ts").alias("ended_at"),
        F.count("*").alias("samples"),
    )
    unscored_series = (
        samples.groupBy(*SERIES_KEYS)
        .agg(*summary_aggs)
        .join(baselines.select(*SERIES_KEYS).distinct(), [*SERIES_KEYS], "left_anti")
    )
    results = anomalies.unionByName(unscored_series, allowMissingColumns=True)
    signal = F.when(_is_counter(), "rate").otherwise("level").alias("signal")
    return results.select(
        *SERIES_KEYS,
        signal,
        *results.columns[len(SERIES_KEYS) :],
        F.col("direction").isNotNull().alias("judged")
    )


def _is_counter() -> Column:
    metric = metric_name(F.col("series"))
    return metric.endswith("_total") | metric.endswith("_bucket")


def _gauge_value_or_rate() -> Column:
    """Return a gauge's value, or a counter's rate since the previous slot.

    Repeated scrapes within a slot are too close together to give a reliable rate.
    """
    rate = counter_increase(F.col("before.value"), F.col("value")) / seconds_between(
        "before.ts", "ts"
    )
    return F.when(_is_counter(), rate).otherwise(F.col("value"))


def _with_baseline(slot_samples: DataFrame) -> DataFrame:
    """Return each slot's previous sample (`before`) and series baseline (`history`, `typical`, `spread`).

    The median and MAD are robust until anomalies make up half of a series. When the MAD is zero, the
    spread falls back to the median non-zero absolute change for volatile series and to a small floor for
    flat ones. The windows process one row per scrape interval, regardless of how often a target reports.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    value = F.col("value")
    ordered_window = series_window.orderBy("slot_start")

    def median(values: Column) -> Column:
        return F.percentile_approx(values, 0.5, 1000).over(series_window)

    nonzero_delta = F.when(F.col("jump") > 0, F.col("jump"))
    mad = F.col("scatter")
    median_delta = F.when(
        F.count(nonzero_delta).over(series_window)
        > F.col("history") * _VOLATILE_FRACTION,
        median(nonzero_delta),
    )
    spread = F.when(mad > 0, mad / _NORMAL_MAD).otherwise(F.col("usual_jump"))
    spread_floors = F.abs("typical") * _MIN_RELATIVE_SPREAD, F.lit(_MIN_SPREAD)
    return (
        slot_samples.withColumn(
            "before", F.lag(F.struct("ts", "value")).over(ordered_window)
        )
        .withColumn(
            "value", F.when(is_finite(_gauge_value_or_rate()), _gauge_value_or_rate())
        )
        .withColumn("jump", F.abs(value - F.lag(value).over(ordered_window)))
        .withColumns(
            {"history": F.count(value).over(series_window), "typical": median(value)}
        )
        .withColumns(
            {
                "scatter": median(F.abs(value - F.col("typical"))),
                "usual_jump": median_delta,
            }
        )
        .select(
            *SERIES_KEYS,
            "slot_start",
            "before",
            "history",
            "typical",
            F.greatest(spread, *spread_floors).alias("spread")
        )
    )
