"""Error check that alerts when the cumulative error count exceeds a threshold.

Counts are cumulative, so an alert does not clear by itself. Filter the requests to a period first
to check that period alone.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.functions.text import format_message
from opsglass.functions.times import (
    DAY,
    MINUTE,
    timestamp_sequence,
    floor_time,
    format_time,
    shift_time,
)
from opsglass.operators.ranking import top_terms
from opsglass.operators.reuse import materialize
from opsglass.operators.sequences import with_running_total
from opsglass.sources import folders

ALERT_THRESHOLD = 2
TOP_ENDPOINTS_LIMIT = 10
REPORT_TABLE = "error_reports"

# Report text templates.
ALERT_LINE_TEMPLATE = "!! ALERT: Error count {total} exceeds threshold {threshold}"
OK_LINE = "OK: Error count within threshold"
ENDPOINT_LINE_TEMPLATE = "{endpoint}: {errors} errors"
REPORT_TEMPLATE = "Error check at {time} UTC\nTotal errors: {total}\n{verdict}\n\nErrors by endpoint:\n  {endpoints}"


def alert_verdict(total_errors: Column, threshold: int) -> Column:
    """Return `ALERT` if the error count exceeds the threshold, otherwise `OK`."""
    return F.when(total_errors > threshold, "ALERT").otherwise("OK")


def errors_by_endpoint(
    access_logs: DataFrame, size: int = TOP_ENDPOINTS_LIMIT
) -> DataFrame:
    """Return the top `size` endpoints by error count, in descending order."""
    return top_terms(access_logs.filter("is_error"), "endpoint", size, "errors")


def error_grouping_keys() -> Column:
    """Return a request's grouping keys: null for the grand total, plus its endpoint if it failed."""
    error_endpoint = F.when(F.col("is_error"), F.col("endpoint"))
    return F.when(error_endpoint.isNull(), F.array(error_endpoint)).otherwise(
        F.array(error_endpoint, F.lit(None))
    )


def aggregate_error_counts(access_logs: DataFrame) -> DataFrame:
    """Aggregate the error count and latest ingest time per endpoint with errors, and overall (null endpoint)."""
    return (
        access_logs.select(
            F.explode(error_grouping_keys()).alias("endpoint"), "is_error", "ingest_ts"
        )
        .groupBy("endpoint")
        .agg(
            F.count_if("is_error").alias("errors"),
            F.max("ingest_ts").alias("checked_at"),
        )
    )


def build_error_report(
    error_counts: DataFrame,
    threshold: int = ALERT_THRESHOLD,
    size: int = TOP_ENDPOINTS_LIMIT,
) -> DataFrame:
    """Build a one-row report from `aggregate_error_counts` output: total, verdict, top endpoints and rendered text.

    The grand total sorts ahead of the top endpoints, so both come from one pass and are consistent.
    """
    errors = F.col("errors")
    total = F.col("total_errors")
    is_total = F.col("endpoint").isNull()
    top_rows = error_counts.orderBy(is_total.desc(), errors.desc(), "endpoint").limit(
        size + 1
    )
    sortable_entry = F.struct((-errors).alias("rank"), F.col("endpoint"), errors)
    ranked_endpoints = F.sort_array(F.collect_list(F.when(~is_total, sortable_entry)))
    summary = top_rows.agg(
        F.max("checked_at").alias("checked_at"),
        F.coalesce(F.max(errors), F.lit(0)).alias("total_errors"),
        F.transform(ranked_endpoints, lambda entry: entry.dropFields("rank")).alias(
            "worst_endpoints"
        ),
    )

    def format_endpoint_line(entry: Column) -> Column:
        return format_message(
            ENDPOINT_LINE_TEMPLATE, endpoint=entry["endpoint"], errors=entry["errors"]
        )

    alert_line = format_message(ALERT_LINE_TEMPLATE, total=total, threshold=threshold)
    formatted = summary.withColumns(
        {
            "verdict": alert_verdict(total, threshold),
            "verdict_line": F.when(total > threshold, alert_line).otherwise(OK_LINE),
            "endpoint_lines": F.transform("worst_endpoints", format_endpoint_line),
        }
    )
    report_text = format_message(
        REPORT_TEMPLATE,
        time=format_time("checked_at", "report"),
        total=total,
        verdict=F.col("verdict_line"),
        endpoints=F.array_join("endpoint_lines", "\n  "),
    )
    return formatted.withColumn("report", report_text)


def run_error_check(
    access_logs: DataFrame, dest: str, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Run the error check once and append its report to the report table."""
    report = materialize(
        build_error_report(aggregate_error_counts(access_logs), threshold)
    )
    report.write.mode("append").parquet(folders.join_path(dest, REPORT_TABLE))
    return report


def error_check_history(
    access_logs: DataFrame, threshold: int = ALERT_THRESHOLD
) -> DataFrame:
    """Replay the error check at every minute boundary, including minutes with no traffic."""
    first_seen_at = shift_time(floor_time("ingest_ts", MINUTE), MINUTE).alias(
        "checked_at"
    )
    minute_counts = materialize(
        access_logs.groupBy(first_seen_at).agg(
            F.count_if("is_error").alias("new_errors")
        )
    )

    # Explode the time spine by day and then by minute, so no single row holds an array for the whole period.
    first = F.col("first")
    last = F.col("last")
    day = F.col("day")
    minutes_of_day = timestamp_sequence(
        F.greatest(first, day), F.least(last, shift_time(day, DAY - MINUTE)), MINUTE
    )
    time_spine = (
        minute_counts.agg(
            F.min("checked_at").alias("first"), F.max("checked_at").alias("last")
        )
        .withColumn(
            "day", F.explode(timestamp_sequence(floor_time(first, DAY), last, DAY))
        )
        .select(
            F.explode(minutes_of_day).alias("checked_at"), F.lit(0).alias("new_errors")
        )
    )
    checks = (
        minute_counts.unionByName(time_spine)
        .groupBy("checked_at")
        .agg(F.sum("new_errors").alias("new_errors"))
    )
    totals = with_running_total(
        checks,
        [],
        ["checked_at"],
        "new_errors",
        "total_errors",
        floor_time("checked_at", DAY),
    )
    return totals.withColumn("verdict", alert_verdict(F.col("total_errors"), threshold))
