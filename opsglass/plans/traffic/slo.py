"""Availability measured against the service-level objective (SLO).

A request counts against availability when its `is_error` flag is true. A null flag counts as a success.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.functions.numbers import pct_round, pct_trunc
from opsglass.functions.times import HOUR, floor_time, utc_day
from opsglass.operators.lookup import lookup_join

TARGET_PCT = 99.0


def request_count_aggs() -> list[Column]:
    """Return aggregate expressions that count `requests` and `errors` over raw request rows."""
    return [F.count("*").alias("requests"), F.count_if("is_error").alias("errors")]


def summed_count_aggs() -> list[Column]:
    """Return aggregate expressions that sum pre-aggregated `requests` and `errors` counts."""
    return [F.sum("requests").alias("requests"), F.sum("errors").alias("errors")]


def availability_pct() -> Column:
    """Return the truncated percentage of `requests` that are not `errors`."""
    return pct_trunc(F.col("requests") - F.col("errors"), F.col("requests"))


def error_rate_pct() -> Column:
    """Return the rounded percentage of `requests` that are `errors`."""
    return pct_round(F.col("errors"), F.col("requests"))


def slo_verdict(target: float) -> Column:
    """Return `FAIL` if availability is below the target, otherwise `PASS`."""
    return F.when(availability_pct() < target, "FAIL").otherwise("PASS")


def drop_null_timestamps(access_logs: DataFrame) -> DataFrame:
    """Drop requests whose `ts` is null."""
    return access_logs.filter(F.col("ts").isNotNull())


def with_flow(
    requests: DataFrame, endpoint_rules: DataFrame, fallback: str | None = "other"
) -> DataFrame:
    """Add the business flow of each row's endpoint, using `fallback` where `endpoint_rules` has none."""
    enriched = lookup_join(
        requests, endpoint_rules.select("endpoint", "flow"), ["endpoint"], "left"
    )
    return enriched.withColumn("flow", F.coalesce("flow", F.lit(fallback)))


def availability(
    access_logs: DataFrame,
    group_cols: Sequence[Column | str] = (),
    target: float = TARGET_PCT,
) -> DataFrame:
    """Compute availability and its SLO verdict, overall or per group. Empty input returns no rows."""
    return _with_slo_verdict(
        access_logs.groupBy(*group_cols).agg(*request_count_aggs()), target
    )


def _with_slo_verdict(counts: DataFrame, target: float) -> DataFrame:
    slo_exprs = {"availability_pct": availability_pct(), "verdict": slo_verdict(target)}
    return counts.filter(F.col("requests") > 0).withColumns(slo_exprs)


def availability_by_scope(
    access_logs: DataFrame, target: float = TARGET_PCT
) -> DataFrame:
    """Evaluate the availability SLO overall, by day, by host, and by host and day."""
    host_day_counts = access_logs.groupBy(utc_day("ts").alias("day"), "host").agg(
        *request_count_aggs()
    )
    scope = F.get(
        F.lit(["host_day", "day", "host", "all"]), F.grouping_id().cast("int")
    )
    scope_counts = host_day_counts.cube("day", "host").agg(
        scope.alias("scope"), *summed_count_aggs()
    )
    return _with_slo_verdict(
        scope_counts.select("scope", "day", "host", "requests", "errors"), target
    )


def slo_dashboard(access_logs: DataFrame, bucket: timedelta = HOUR) -> DataFrame:
    """Compute availability, error rate and response time for each time bucket that has requests."""
    bucket_metrics = (
        drop_null_timestamps(access_logs)
        .groupBy(floor_time("ts", bucket).alias("bucket_start"))
        .agg(
            *request_count_aggs(),
            F.avg("response_ms").alias("mean_ms"),
            F.max("response_ms").alias("max_ms")
        )
    )
    return bucket_metrics.select(
        "bucket_start",
        "requests",
        "errors",
        availability_pct().alias("availability_pct"),
        error_rate_pct().alias("error_rate_pct"),
        "mean_ms",
        "max_ms",
    )
