"""Enrich failed requests with host metrics and log context, and cluster related errors."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsglass.functions.times import MINUTE
from opsglass.operators.components import connected_components
from opsglass.operators.lookup import lookup_join
from opsglass.operators.reuse import materialize
from opsglass.operators.sequences import with_session
from opsglass.operators.temporal import join_latest, join_nearby
from opsglass.plans.logs.parsing import error_lines
from opsglass.plans.traffic.slo import drop_null_timestamps


def errors_with_resources(
    access_logs: DataFrame, host_readings: DataFrame, tolerance: timedelta = 5 * MINUTE
) -> DataFrame:
    """As-of join each failed request to its host's latest reading, if that reading is at most `tolerance` old."""
    errors = access_logs.filter("is_error").select("request_id", "host", "ts")
    readings = host_readings.select(
        "host",
        "reading_id",
        F.col("ts").alias("reading_ts"),
        "disk_pct",
        "mem_pct",
        "loadavg",
    )
    return join_latest(
        errors, readings, ["host"], "ts", "reading_ts", "reading_id", tolerance
    )


def errors_with_log_context(
    access_logs: DataFrame, raw_logs: DataFrame, tolerance: timedelta = MINUTE
) -> DataFrame:
    """For each failed request, count its host's error log lines within `tolerance` and return the nearest one."""
    errors = access_logs.filter("is_error").select("request_id", "host", "ts")
    error_logs = (
        error_lines(raw_logs).select("host", "line_id", "ingest_ts", "text").distinct()
    )
    return join_nearby(
        errors, error_logs, ["host"], "ts", "ingest_ts", "line_id", tolerance
    ).select(
        "request_id",
        F.col("nearby").alias("nearby_lines"),
        F.col("line_id").alias("nearest_line_id"),
        F.col("text").alias("nearest_text"),
    )


def error_clusters(access_logs: DataFrame, gap: timedelta = 5 * MINUTE) -> DataFrame:
    """Cluster related errors using connected components, so that an alert storm becomes one incident.

    Two errors are linked if they share a host or a client and are at most `gap` apart. Enumerating
    these pairs would be quadratic, so errors are sessionized by host and by client instead, and each
    error becomes one edge between its two sessions.
    """
    errors = (
        drop_null_timestamps(access_logs)
        .filter("is_error")
        .select("request_id", "ts", "host", "ip")
    )
    errors = materialize(errors)
    for key in ("host", "ip"):
        errors = with_session(errors, [key], "ts", gap, "request_id", f"{key}_session")
    node = F.coalesce("host_session", "ip_session", "request_id").alias("node")
    errors = materialize(errors.select("request_id", "ts", node, "ip_session"))

    components = connected_components(
        errors.select(F.col("node").alias("a"), F.col("ip_session").alias("b"))
    )
    members = lookup_join(errors, components, ["node"], "left").select(
        "request_id", "ts", F.coalesce("component", "node").alias("component")
    )
    clusters = members.groupBy("component").agg(
        F.min("request_id").alias("cluster_id"),
        F.count("*").alias("cluster_errors"),
        F.min("ts").alias("cluster_start"),
        F.max("ts").alias("cluster_end"),
    )
    return lookup_join(members, materialize(clusters), ["component"]).drop(
        "ts", "component"
    )
