"""An error monitor that emits a heartbeat report every interval, to distinguish a failed monitor from an idle one."""

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsglass.functions.arrays import let
from opsglass.functions.text import format_message
from opsglass.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    timestamp_sequence,
    floor_time,
    timestamp_literal,
    shift_time,
)
from opsglass.operators.filters import range_filter
from opsglass.operators.reuse import cached, materialize
from opsglass.operators.sequences import (
    preceding_frame,
    cumulative_frame,
    with_running_total,
)
from opsglass.plans.traffic.alerts import (
    ALERT_THRESHOLD,
    ENDPOINT_LINE_TEMPLATE,
    TOP_ENDPOINTS_LIMIT,
    alert_verdict,
    error_grouping_keys,
)
from opsglass.sources import folders
from opsglass.sources.merges import merge_partials
from opsglass.sources.sinks import (
    HOURLY_PARTITION_COLUMNS,
    hourly_partition_values,
    read_partitions,
    read_stored,
    replace_partitions,
)
from opsglass.streaming.running import EVERY_MINUTE, Schedule, start_foreach_batch

REPORT_TABLE = "heartbeat_reports"
REPORT_SCHEMA = """
    checked_at timestamp, new_requests bigint, idle boolean, total_errors bigint, verdict string,
    endpoint_lines array<string>
"""
_ARRIVAL_TABLE = "heartbeat_arrivals"
_TOTAL_TABLE = "heartbeat_totals"


def monitor_with_heartbeat(
    access_logs: DataFrame,
    dest: str,
    threshold: int = ALERT_THRESHOLD,
    interval: timedelta = MINUTE,
    schedule: Schedule = EVERY_MINUTE,
) -> StreamingQuery:
    """Maintain one cumulative error report per ingest-time interval, including idle intervals.

    Each micro-batch recomputes the reports from the earliest affected hour, normally the current one.
    Outside catch-up mode, a rate source also triggers reports when no data arrives. This changes the
    number of streaming sources, so a checkpoint cannot be shared between the two modes.
    """
    if HOUR % interval:
        raise ValueError("the interval must divide an hour")
    next_check_at = shift_time(floor_time("ingest_ts", interval), interval).alias(
        "checked_at"
    )
    events = access_logs.select(
        next_check_at,
        F.explode(error_grouping_keys()).alias("endpoint"),
        "is_error",
        "request_id",
    )
    if not schedule.catch_up:
        rate_stream = (
            access_logs.sparkSession.readStream.format("rate")
            .option("numPartitions", 1)
            .load()
        )
        ticks = rate_stream.select(
            floor_time("timestamp", interval).alias("checked_at")
        )
        events = events.unionByName(ticks, allowMissingColumns=True)

    def update_reports(batch_df: DataFrame, batch_id: str) -> None:
        counts = F.count("request_id").alias("requests"), F.count_if("is_error").alias(
            "errors"
        )
        arrivals = batch_df.groupBy("checked_at", "endpoint").agg(*counts)
        with cached(arrivals):
            totals = _merge_totals(arrivals, dest, batch_id)
            hourly = arrivals.withColumns(hourly_partition_values("checked_at"))
            merge_partials(
                hourly,
                dest,
                _ARRIVAL_TABLE,
                batch_id,
                HOURLY_PARTITION_COLUMNS,
                _combine_counts,
            )
        report_range = totals.filter(F.col("endpoint").isNull()).select(
            "since", "until"
        )
        for period in report_range.toArrow().to_pylist():
            since, until = (ts.astimezone(timezone.utc) for ts in period.values())
            counts = _counts_by_check(
                _read_arrivals_since(since, hourly, dest),
                totals,
                since,
                until,
                interval,
            )
            reports = _build_reports(materialize(counts), threshold).withColumns(
                hourly_partition_values("checked_at")
            )
            replace_partitions(
                reports.hint("rebalance", *HOURLY_PARTITION_COLUMNS),
                dest,
                REPORT_TABLE,
                HOURLY_PARTITION_COLUMNS,
            )

    return start_foreach_batch(events, update_reports, dest, REPORT_TABLE, schedule)


def heartbeat_reports(spark: SparkSession, store: str) -> DataFrame:
    """Read the reports written by `monitor_with_heartbeat`."""
    return read_stored(spark, store, REPORT_TABLE, REPORT_SCHEMA)


def _combine_counts(entries: DataFrame) -> DataFrame:
    counts = [F.sum(name).alias(name) for name in ("requests", "errors")]
    return entries.groupBy(*HOURLY_PARTITION_COLUMNS, "checked_at", "endpoint").agg(
        *counts
    )


def _merge_totals(arrivals: DataFrame, dest: str, batch_id: str) -> DataFrame:
    """Merge a batch into the cumulative error totals per endpoint and return them.

    The null-endpoint row also holds the time range to report on, in `since` and `until`.
    """
    checked_at = F.col("checked_at")
    is_fresh = F.col("fresh")
    partials = arrivals.select(
        "endpoint",
        "errors",
        *[checked_at.alias(name) for name in ("first", "since", "until")],
    )

    def combine_totals(entries: DataFrame) -> DataFrame:
        first_changed = F.min(F.when(is_fresh, F.col("first")))
        last_reported = F.max(F.when(~is_fresh, F.col("until")))
        since = F.greatest(
            floor_time(F.least(first_changed, last_reported), HOUR), F.min("first")
        )
        range_aggs = (
            F.min("first").alias("first"),
            since.alias("since"),
            F.max("until").alias("until"),
        )
        return entries.groupBy("part", "endpoint").agg(
            F.sum("errors").alias("errors"), *range_aggs
        )

    return merge_partials(
        partials.withColumn("part", F.lit(0)),
        dest,
        _TOTAL_TABLE,
        batch_id,
        ["part"],
        combine_totals,
    )


def _read_arrivals_since(
    since: datetime, template_df: DataFrame, store: str
) -> DataFrame:
    spark = template_df.sparkSession
    table_path = folders.join_path(store, _ARRIVAL_TABLE)
    day_paths = [
        folders.join_path(table_path, day)
        for day in folders.names(spark, table_path, "day=*")
        if day >= f"day={since.date()}"
    ]
    return range_filter(
        read_partitions(spark, table_path, day_paths, template_df.schema),
        "checked_at",
        gte=since,
    ).drop(*HOURLY_PARTITION_COLUMNS)


def _counts_by_check(
    arrivals: DataFrame,
    totals: DataFrame,
    since: datetime,
    until: datetime,
    interval: timedelta,
) -> DataFrame:
    """Return incremental request and error counts for each check in a time range.

    The first check also carries forward earlier errors: the totals minus the recent arrivals.
    """
    start_ts = timestamp_literal(since)
    end_ts = timestamp_literal(until)
    day = F.col("day")
    prior_errors = totals.select("endpoint", "errors").union(
        arrivals.select("endpoint", -F.col("errors"))
    )
    days = F.explode(timestamp_sequence(floor_time(start_ts, DAY), end_ts, DAY)).alias(
        "day"
    )
    check_times = timestamp_sequence(
        F.greatest(start_ts, day),
        F.least(end_ts, shift_time(day, DAY - interval)),
        interval,
    )
    time_spine = (
        arrivals.sparkSession.range(1, numPartitions=1)
        .select(days)
        .select(F.explode(check_times).alias("checked_at"))
    )
    return (
        arrivals.unionByName(
            prior_errors.withColumn("checked_at", start_ts), allowMissingColumns=True
        )
        .unionByName(time_spine, allowMissingColumns=True)
        .groupBy("checked_at", "endpoint")
        .agg(
            F.zeroifnull(F.sum("requests")).alias("new_requests"),
            F.zeroifnull(F.sum("errors")).alias("errors"),
        )
    )


def _build_reports(counts: DataFrame, threshold: int) -> DataFrame:
    checked_at = F.col("checked_at")
    checks = counts.filter(F.col("endpoint").isNull())
    checks = with_running_total(
        checks,
        [],
        ["checked_at"],
        "errors",
        "total_errors",
        floor_time(checked_at, DAY),
    )

    def format_endpoint_line(entry: Column) -> Column:
        return format_message(
            ENDPOINT_LINE_TEMPLATE, endpoint=entry["endpoint"], errors=-entry["rank"]
        )

    return _with_running_top_endpoints(
        checks, counts.filter(F.col("endpoint").isNotNull() & (F.col("errors") > 0))
    ).select(
        checked_at,
        "new_requests",
        (F.col("new_requests") == 0).alias("idle"),
        "total_errors",
        alert_verdict(F.col("total_errors"), threshold).alias("verdict"),
        F.transform("worst", format_endpoint_line).alias("endpoint_lines"),
    )


def _with_running_top_endpoints(checks: DataFrame, errors: DataFrame) -> DataFrame:
    """Add a `worst` column with the top endpoints by cumulative error count as of each check.

    Cumulative counts never decrease, so a period's top N is contained in the top-N lists of its
    subperiods. Each check only needs the lists for its hour so far, that day's earlier hours, and prior days.
    """
    checked_at = F.col("checked_at")
    cumulative = errors.withColumn(
        "rank",
        -F.sum("errors").over(
            cumulative_frame(Window.partitionBy("endpoint").orderBy(checked_at))
        ),
    )
    ranked = cumulative.withColumn(
        "place",
        F.row_number().over(Window.partitionBy(checked_at).orderBy("rank", "endpoint")),
    )
    entries = F.collect_list(F.struct("rank", "endpoint")).alias("own")
    top_updates = (
        ranked.filter(F.col("place") <= TOP_ENDPOINTS_LIMIT)
        .groupBy(checked_at)
        .agg(entries)
    )

    def merge_top_endpoints(window: WindowSpec | None = None) -> Column:
        return _top_endpoints(
            F.flatten(
                F.collect_list("own").over(window) if window else F.collect_list("own")
            )
        )

    checks = materialize(
        checks.join(top_updates, "checked_at", "left").withColumns(
            hourly_partition_values(checked_at)
        )
    )
    hourly_top = checks.groupBy(*HOURLY_PARTITION_COLUMNS).agg(
        merge_top_endpoints().alias("own")
    )
    daily_top = hourly_top.groupBy("day").agg(merge_top_endpoints().alias("own"))
    earlier_hours = preceding_frame(Window.partitionBy("day").orderBy("hour"))
    return (
        checks.withColumn(
            "in_hour",
            merge_top_endpoints(
                cumulative_frame(
                    Window.partitionBy(*HOURLY_PARTITION_COLUMNS).orderBy(checked_at)
                )
            ),
        )
        .join(
            hourly_top.select(
                *HOURLY_PARTITION_COLUMNS,
                merge_top_endpoints(earlier_hours).alias("in_day"),
            ),
            [*HOURLY_PARTITION_COLUMNS],
        )
        .join(
            daily_top.select(
                "day",
                merge_top_endpoints(preceding_frame(Window.orderBy("day"))).alias(
                    "before"
                ),
            ),
            "day",
        )
        .withColumn("worst", _top_endpoints(F.concat("in_hour", "in_day", "before")))
    )


def _top_endpoints(entries: Column) -> Column:
    """Return the top endpoints by descending error count, keeping the highest-count entry for each."""

    def take_top_distinct(sorted_entries: Column) -> Column:
        endpoints = F.slice(
            F.array_distinct(sorted_entries["endpoint"]), 1, TOP_ENDPOINTS_LIMIT
        )
        return F.transform(
            endpoints,
            lambda endpoint: sorted_entries[
                F.array_position(sorted_entries["endpoint"], endpoint) - 1
            ],
        )

    return let(F.sort_array(entries), take_top_distinct)
