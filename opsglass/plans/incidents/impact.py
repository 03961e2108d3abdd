"""Error impact analysis and incident report metrics."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.functions.arrays import holds
from opsglass.functions.network import classify_ip
from opsglass.functions.numbers import pct_round
from opsglass.functions.times import utc_day
from opsglass.operators.filters import range_filter
from opsglass.operators.lookup import lookup_join
from opsglass.operators.ranking import most_frequent
from opsglass.operators.reuse import materialize
from opsglass.plans.traffic.slo import (
    TARGET_PCT,
    availability_pct,
    request_count_aggs,
    summed_count_aggs,
    drop_null_timestamps,
    with_flow,
)
from opsglass.sources.sinks import overwrite_table


def with_allowed_methods(requests: DataFrame, endpoint_rules: DataFrame) -> DataFrame:
    """Add each endpoint's `allowed_methods`, or null if the endpoint has no rule."""
    return lookup_join(
        requests,
        endpoint_rules.select("endpoint", "allowed_methods"),
        ["endpoint"],
        "left",
    )


def is_wrong_method() -> Column:
    """Return whether a request uses a disallowed HTTP method. Requires `with_allowed_methods`."""
    allowed = F.col("allowed_methods")
    method = F.col("method")
    return allowed.isNotNull() & method.isNotNull() & ~holds(allowed, method)


def wrong_method_calls(access_logs: DataFrame, endpoint_rules: DataFrame) -> DataFrame:
    """Count calls with a disallowed method by IP, endpoint and method to find misconfigured clients."""
    return (
        with_allowed_methods(
            access_logs.select("ip", "endpoint", "method", "is_error"), endpoint_rules
        )
        .filter(is_wrong_method())
        .groupBy("ip", "endpoint", "method", "allowed_methods")
        .agg(F.count("*").alias("calls"), F.count_if("is_error").alias("errors"))
        .select("ip", "endpoint", "method", "calls", "errors", "allowed_methods")
    )


def _error_latency_aggs() -> list[Column]:
    return [
        F.count("*").alias("errors"),
        F.min("response_ms").alias("min_ms"),
        F.max("response_ms").alias("max_ms"),
    ]


def error_latency_range(
    access_logs: DataFrame, by: Sequence[str] = ("endpoint", "status")
) -> DataFrame:
    """Return the count and min/max latency of errors, overall or per group.

    High latency indicates a failure during processing rather than an immediate rejection.
    """
    return access_logs.filter("is_error").groupBy(*by).agg(*_error_latency_aggs())


def incident_impact(
    access_logs: DataFrame,
    endpoint_rules: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Count failures and affected clients per day and business flow in the range [`start`, `end`)."""
    requests = range_filter(access_logs, "ts", gte=start, lt=end).select(
        "ts", "ip", "endpoint", "is_error"
    )
    is_error = F.col("is_error")
    return (
        with_flow(requests, endpoint_rules)
        .groupBy(utc_day("ts").alias("day"), "flow")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_error).alias("failures"),
            F.count_distinct(F.when(is_error, F.col("ip"))).alias("clients_hit"),
            F.min(F.when(is_error, F.col("ts"))).alias("first_failure"),
            F.max(F.when(is_error, F.col("ts"))).alias("last_failure"),
        )
    )


def report_incidents(
    access_logs: DataFrame,
    endpoint_rules: DataFrame,
    dest: str,
    target: float = TARGET_PCT,
) -> DataFrame:
    """Compute incident metrics for each day below the availability target.

    Writes the `incidents` table, plus each incident's error counts by endpoint and by source IP.
    """
    is_error = F.col("is_error")
    errors = F.col("errors")
    # Successful requests collapse into one null-keyed group per day, so one scan yields totals and error breakdowns.
    error_dimensions = [
        F.when(is_error, F.col(name)).alias(name)
        for name in ("endpoint", "method", "ip")
    ]
    latency = F.when(is_error, F.col("response_ms"))
    grouped = drop_null_timestamps(access_logs).groupBy(
        utc_day("ts").alias("day"), *error_dimensions
    )
    grouped = materialize(
        grouped.agg(
            *request_count_aggs(),
            F.min(latency).alias("min_ms"),
            F.max(latency).alias("max_ms")
        )
    )
    daily_stats = (
        grouped.groupBy("day")
        .agg(*summed_count_aggs())
        .withColumn("availability_pct", availability_pct())
    )
    daily_stats = materialize(daily_stats.filter(F.col("availability_pct") < target))
    grouped = lookup_join(
        grouped.filter(errors > 0), daily_stats.select("day"), ["day"], "left_semi"
    )

    by_endpoint = grouped.groupBy("day", "endpoint").agg(F.sum(errors).alias("errors"))
    by_source = grouped.groupBy("day", "ip").agg(
        F.sum(errors).alias("errors"), classify_ip(F.col("ip")).alias("network")
    )
    by_endpoint = overwrite_table(by_endpoint, dest, "incident_errors_by_endpoint")
    by_source = overwrite_table(by_source, dest, "incident_errors_by_source")

    def sum_errors_if(condition: Column) -> Column:
        return F.sum(F.when(condition, errors).otherwise(0))

    top_endpoints = by_endpoint.groupBy("day").agg(
        most_frequent("endpoint", "errors").alias("top_endpoint")
    )
    source_stats = by_source.groupBy("day").agg(
        most_frequent("ip", "errors").alias("top_ip"),
        pct_round(sum_errors_if(F.col("network") == "Internal"), F.sum(errors)).alias(
            "internal_pct"
        ),
    )
    error_stats = (
        with_allowed_methods(grouped, endpoint_rules)
        .groupBy("day")
        .agg(
            sum_errors_if(is_wrong_method()).alias("wrong_method_errors"),
            F.min("min_ms").alias("min_ms"),
            F.max("max_ms").alias("max_ms"),
        )
    )
    report = (
        daily_stats.join(top_endpoints, "day")
        .join(source_stats, "day")
        .join(error_stats, "day")
    )
    return overwrite_table(report, dest, "incidents")
