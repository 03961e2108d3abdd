"""Data quality checks for the effect of incorrect error flags and late-arriving requests on availability."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsglass.functions.numbers import pct_trunc
from opsglass.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    seconds_between,
    shift_time,
)
from opsglass.plans.traffic.documents import flag_errors
from opsglass.plans.traffic.slo import TARGET_PCT, drop_null_timestamps


def error_flag_audit(access_logs: DataFrame) -> DataFrame:
    """Return hosts whose error flags disagree with their HTTP statuses, with availability computed both ways.

    Alerts and availability use the flag, so a host that leaves errors unflagged can hide an SLO breach.
    """
    classified = flag_errors(
        access_logs.withColumnRenamed("is_error", "flag").dropna(subset="status")
    )
    is_flagged = F.col("flag").eqNullSafe(True)
    is_error = F.col("is_error")
    request_count = F.count("*")
    host_metrics = classified.groupBy("host").agg(
        request_count.alias("requests"),
        F.count_if(is_error & ~is_flagged).alias("unflagged_errors"),
        F.count_if(is_flagged & ~is_error).alias("false_alarms"),
        pct_trunc(F.count_if(~is_flagged), request_count).alias("availability_by_flag"),
        pct_trunc(F.count_if(~is_error), request_count).alias("availability_by_status"),
    )
    return host_metrics.filter(F.greatest("unflagged_errors", "false_alarms") > 0)


def late_arrival_impact(
    access_logs: DataFrame, grace: timedelta = 5 * MINUTE, target: float = TARGET_PCT
) -> DataFrame:
    """Compare each hour's availability at the end of its `grace` period with its final availability.

    Hours whose SLO verdict changed indicate how long to wait for late data before reporting.
    """
    is_on_time = F.col("ingest_ts") < shift_time("hour_start", HOUR + grace)
    is_success = ~F.col("is_error").eqNullSafe(True)
    hourly_metrics = (
        drop_null_timestamps(access_logs)
        .withColumn("hour_start", floor_time("ts", HOUR))
        .groupBy("hour_start")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~is_on_time).alias("late_requests"),
            F.max(seconds_between("ts", "ingest_ts")).alias("max_delay_s"),
            pct_trunc(
                F.count_if(is_on_time & is_success), F.count_if(is_on_time)
            ).alias("first_pct"),
            pct_trunc(F.count_if(is_success), F.count("*")).alias("final_pct"),
        )
    )
    initially_breached = F.coalesce(F.col("first_pct") < target, F.lit(False))
    return hourly_metrics.withColumn(
        "verdict_changed", initially_breached != (F.col("final_pct") < target)
    )
