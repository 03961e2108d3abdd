"""User impact of errors, measured by visit outcomes for each business flow."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsglass.functions.times import recency_key, utc_day
from opsglass.operators.sequences import with_session
from opsglass.plans.traffic.slo import with_flow

VISIT_GAP = timedelta(minutes=30)


def visit_outcomes(
    access_logs: DataFrame, endpoint_rules: DataFrame, gap: timedelta = VISIT_GAP
) -> DataFrame:
    """Count visits per day and flow that had no errors, recovered from an error, or ended in one (blocked).

    A visit is a client session that ends after more than `gap` of inactivity. It is attributed to its start date.
    """
    requests = access_logs.select(
        "request_id", "ts", "ip", "endpoint", "is_error"
    ).dropna(subset=["ts", "ip"])
    sessionized = with_session(requests, ["ip"], "ts", gap, "ts", "visit_start")
    is_error = F.col("is_error").eqNullSafe(True)
    is_blocked = F.col("blocked")
    return (
        with_flow(sessionized, endpoint_rules)
        .groupBy("ip", "visit_start", "flow")
        .agg(
            F.max_by(is_error, recency_key("ts", "request_id")).alias("blocked"),
            F.max(is_error).alias("troubled"),
        )
        .groupBy(utc_day("visit_start").alias("day"), "flow")
        .agg(
            F.count("*").alias("visits"),
            F.count_if(~F.col("troubled")).alias("clean_visits"),
            F.count_if(F.col("troubled") & ~is_blocked).alias("recovered_visits"),
            F.count_if(is_blocked).alias("blocked_visits"),
            F.count_distinct(F.when(is_blocked, F.col("ip"))).alias("blocked_clients"),
        )
    )
