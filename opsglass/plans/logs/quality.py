"""Data quality checks for log sources: parse failures and clock drift."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsglass.functions.numbers import pct_round
from opsglass.functions.times import MINUTE, SECOND, to_micros
from opsglass.operators.quantiles import exact_quantiles
from opsglass.operators.reuse import with_column_evaluated_once
from opsglass.plans.logs.parsing import (
    HOST_TIMEZONE,
    filter_supported_log_types,
    process_logs,
    parse_event_time,
)


def parse_failure_report(raw_logs: DataFrame) -> DataFrame:
    """Report the hosts and log types with parse failures, including the latest failed line as an example."""
    failed_message = F.when(~F.col("parsed"), F.col("message")).alias("failure")
    lines = process_logs(filter_supported_log_types(raw_logs)).select(
        "line_id", "host", "log_type", "ingest_ts", failed_message
    )
    sort_key = F.when(F.col("failure").isNotNull(), F.struct("ingest_ts", "line_id"))
    return (
        lines.distinct()
        .groupBy("host", "log_type")
        .agg(
            F.count("*").alias("line_count"),
            F.count("failure").alias("failed_lines"),
            pct_round(F.count("failure"), F.count("*")).alias("failed_pct"),
            F.max_by("failure", sort_key).alias("example"),
        )
        .filter(F.col("failed_lines") > 0)
    )


def clock_drift(
    raw_logs: DataFrame, tolerance: timedelta = MINUTE, zone: str = HOST_TIMEZONE
) -> DataFrame:
    """Measure the lag from event time to ingest time per host and log type, and flag clock drift.

    Drift is detected from the exact median lag: shipping delays inflate the maximum, but only an
    incorrect clock or time zone shifts most of a host's lines.
    """
    lag = F.unix_micros("ingest_ts") - F.unix_micros(parse_event_time(zone))
    lines = with_column_evaluated_once(
        process_logs(filter_supported_log_types(raw_logs)), "lag", lag
    )
    lag_stats = exact_quantiles(
        lines.select("line_id", "host", "log_type", "lag").distinct(),
        ["host", "log_type"],
        "lag",
        {"median_lag": 50},
        [
            F.sum("weight").alias("line_count"),
            F.min("lag").alias("min_lag"),
            F.max("lag").alias("max_lag"),
        ],
    )
    lag_seconds_cols = [
        (F.col(name) / to_micros(SECOND)).alias(f"{name}_s")
        for name in ("min_lag", "median_lag", "max_lag")
    ]
    is_drifting = F.abs("median_lag") > to_micros(tolerance)
    return lag_stats.select(
        "host",
        "log_type",
        "line_count",
        *lag_seconds_cols,
        is_drifting.alias("drifting"),
    )
