"""Exact response-time statistics per API endpoint."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsglass.functions.times import utc_day
from opsglass.operators.quantiles import exact_quantiles
from opsglass.plans.banking.investigation import SLOW_MS


def latency_percentiles(api_logs: DataFrame, slow_ms: int = SLOW_MS) -> DataFrame:
    """Compute exact p50, p95 and p99 latency and the slow call count per endpoint and day."""
    calls = api_logs.filter(F.col("created_at").isNotNull()).withColumn(
        "day", utc_day("created_at")
    )
    slow_call_weight = F.when(
        F.col("response_ms") > slow_ms, F.col("weight")
    ).otherwise(0)
    return exact_quantiles(
        calls,
        ["endpoint", "day"],
        "response_ms",
        {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99},
        [F.sum("weight").alias("calls"), F.sum(slow_call_weight).alias("slow_calls")],
    )


def _moments() -> dict[str, Column]:
    """Return exact aggregates for the count, sum and sum of squares of the unclipped values."""
    weight = F.when(F.col("clipped_in").isNull(), F.col("weight")).cast("decimal(15)")
    value = F.col("response_ms")
    return {
        "n": F.sum(weight),
        "total": F.sum(weight * value),
        "squares": F.sum(weight * value * value),
    }


def _scaled_variance(numeric_type: str) -> Column:
    """Compute the variance times `n` squared from the `_moments` columns, or null on overflow."""
    n, total, sum_of_squares = (
        F.col(name).cast(numeric_type) for name in ("n", "total", "squares")
    )
    return F.try_multiply(n, sum_of_squares) - F.try_multiply(total, total)


def latency_baselines(
    api_logs: DataFrame, deviations: int = 3, max_passes: int = 10
) -> DataFrame:
    """Compute each endpoint's baseline latency using iterative sigma clipping.

    Each pass excludes values more than `deviations` standard deviations from the mean of the
    remaining values. Calls are aggregated once into a per-millisecond histogram, and all passes run
    on it after one shuffle. The outlier check uses integer arithmetic, so values exactly on the
    threshold are reliably retained.
    """
    exact_type = "decimal(38)"

    def is_outlier(numeric_type: str) -> Column:
        scaled_deviation = (F.col("n") * F.col("response_ms") - F.col("total")).cast(
            numeric_type
        )
        return F.try_multiply(scaled_deviation, scaled_deviation) > F.try_multiply(
            _scaled_variance(numeric_type), F.lit(deviations**2)
        )

    outlier_condition = F.coalesce(is_outlier(exact_type), is_outlier("double"))
    moments = {
        name: moment.over(Window.partitionBy("endpoint"))
        for name, moment in _moments().items()
    }
    histogram = (
        api_logs.dropna(subset=["endpoint", "response_ms"])
        .groupBy("endpoint", "response_ms")
        .agg(F.count("*").alias("weight"), F.lit(None).cast("int").alias("clipped_in"))
    )
    for pass_number in range(1, max_passes + 1):
        clipped_in = F.coalesce("clipped_in", F.when(outlier_condition, pass_number))
        histogram = (
            histogram.withColumns(moments)
            .withColumn("clipped_in", clipped_in)
            .drop(*moments)
        )

    endpoint_stats = histogram.groupBy("endpoint").agg(
        F.sum("weight").alias("calls"),
        F.zeroifnull(F.max("clipped_in")).alias("rounds"),
        *[moment.alias(name) for name, moment in _moments().items()],
    )
    inlier_count = F.col("n").cast("long")
    scaled_variance = F.coalesce(
        _scaled_variance(exact_type).cast("double"), F.abs(_scaled_variance("double"))
    )
    return endpoint_stats.select(
        "endpoint",
        "calls",
        inlier_count.alias("kept"),
        "rounds",
        (F.col("total").cast("double") / inlier_count).alias("mean_ms"),
        (F.sqrt(scaled_variance) / inlier_count).alias("stddev_ms"),
    )
