"""Error attribution by client IP, network and IP range owner."""

from datetime import timedelta
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsglass.functions.network import classify_ip, ipv4_number
from opsglass.functions.numbers import pct_round
from opsglass.functions.times import HOUR, floor_time
from opsglass.operators.address_ranges import join_address_range
from opsglass.operators.lookup import lookup_join
from opsglass.operators.ranking import most_frequent, share_of_total
from opsglass.operators.reuse import materialize
from opsglass.operators.sequences import with_session
from opsglass.plans.traffic.alerts import ALERT_THRESHOLD
from opsglass.plans.traffic.slo import drop_null_timestamps


def errors_by_source(access_logs: DataFrame) -> DataFrame:
    """Count errors per client IP and classify each IP as internal or external."""
    counts = (
        access_logs.filter("is_error").groupBy("ip").agg(F.count("*").alias("errors"))
    )
    return counts.withColumn("network", classify_ip(F.col("ip")))


def error_origin_share(access_logs: DataFrame) -> DataFrame:
    """Compute the internal and external shares of errors. A high internal share points to our own clients."""
    by_network = (
        errors_by_source(access_logs)
        .groupBy("network")
        .agg(F.sum("errors").alias("errors"), F.count("ip").alias("sources"))
    )
    return share_of_total(by_network, "errors", "share_pct")


def single_source_check(
    access_logs: DataFrame,
    min_share_pct: float = 80.0,
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """For each hour with errors, flag whether a single IP dominates them, which may indicate an attack."""
    errors = F.col("errors")
    top_errors = F.col("top_errors")
    hourly_stats = (
        drop_null_timestamps(access_logs)
        .filter("is_error")
        .groupBy(floor_time("ts", HOUR).alias("hour_start"), "ip")
        .count()
        .groupBy("hour_start")
        .agg(
            F.sum("count").alias("errors"),
            most_frequent("ip", "count").alias("top_ip"),
            F.max(F.when(F.col("ip").isNotNull(), F.col("count")).otherwise(0)).alias(
                "top_errors"
            ),
        )
    )
    meets_min_share = top_errors * 100 >= errors * F.lit(Decimal(str(min_share_pct)))
    return hourly_stats.withColumns(
        {
            "top_share_pct": pct_round(top_errors, errors),
            "single_source": (errors > threshold) & meets_min_share,
        }
    )


def filter_requests_by_ip(access_logs: DataFrame, ips: DataFrame) -> DataFrame:
    """Return all requests, successful or failed, whose `ip` is in `ips`."""
    return lookup_join(access_logs, ips.select("ip"), ["ip"], "left_semi")


def requests_from_suspects(
    access_logs: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Return all requests from IPs with more than `threshold` errors."""
    suspect_ips = (
        errors_by_source(access_logs).filter(F.col("errors") > threshold).select("ip")
    )
    requests = access_logs.select(
        "request_id", "ts", "ip", "method", "endpoint", "status", "is_error"
    )
    return filter_requests_by_ip(requests, materialize(suspect_ips))


def enrich_sources(access_logs: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Add the ID, owner and country of the narrowest known range containing each client IP."""
    enriched = join_address_range(access_logs, ipv4_number(F.col("ip")), ip_ranges)
    return enriched.drop("first_addr", "last_addr")


def error_bursts(
    access_logs: DataFrame,
    gap: timedelta = timedelta(minutes=5),
    threshold: int = ALERT_THRESHOLD,
) -> DataFrame:
    """Sessionize errors by IP and return the sessions (bursts) with more than `threshold` errors.

    A new session starts when consecutive errors are more than `gap` apart.
    Many endpoints or hosts in a burst suggest a scan; a single one suggests a broken batch job.
    """
    errors = drop_null_timestamps(access_logs).filter(
        F.col("is_error") & F.col("ip").isNotNull()
    )
    return (
        with_session(
            errors.select("ip", "ts", "endpoint", "host"),
            ["ip"],
            "ts",
            gap,
            "ts",
            "started_at",
        )
        .groupBy("ip", "started_at")
        .agg(
            F.max("ts").alias("ended_at"),
            F.count("*").alias("errors"),
            F.count_distinct("endpoint").alias("endpoints"),
            F.count_distinct("host").alias("hosts"),
        )
        .filter(F.col("errors") > threshold)
    )
