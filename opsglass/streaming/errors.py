"""Streaming error alerts."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsglass.functions.times import floor_time
from opsglass.plans.logs.parsing import error_lines
from opsglass.plans.traffic.alerts import (
    ALERT_THRESHOLD,
    build_error_report,
    aggregate_error_counts,
)
from opsglass.sources import folders
from opsglass.sources.merges import merge_partials
from opsglass.sources.sinks import (
    HOURLY_PARTITION_COLUMNS,
    hourly_partition_values,
    read_stored,
    replace_partitions,
)
from opsglass.streaming.running import (
    EVERY_MINUTE,
    Schedule,
    start,
    start_foreach_batch,
)

MONITOR_TABLE = "monitor_reports"
MONITOR_SCHEMA = """
    checked_at timestamp, total_errors bigint, verdict string,
    worst_endpoints array<struct<endpoint: string, errors: bigint>>
"""
_REPORTS_PER_PARTITION = 500
CORRELATION_TABLE = "correlated_errors"
CORRELATION_SCHEMA = (
    "host string, window_start timestamp, failed_requests bigint, error_lines bigint"
)


def monitor_errors(
    access_logs: DataFrame,
    dest: str,
    threshold: int = ALERT_THRESHOLD,
    schedule: Schedule = EVERY_MINUTE,
) -> StreamingQuery:
    """Append a cumulative error report to the history whenever new requests arrive.

    The state is one counter per endpoint with errors, and a micro-batch emits only the updated counters.
    Counts never decrease, so each new top endpoint was either just updated or in the previous report.
    Reports are partitioned by micro-batch ID, so a replay after a restart does not create duplicates.
    """

    def write_report(updated_counts: DataFrame, batch_id: int) -> None:
        previous_report = _read_report(updated_counts.sparkSession, dest, batch_id - 1)
        total = F.struct(
            F.lit(None).cast("string").alias("endpoint"),
            F.col("total_errors").alias("errors"),
        )
        previous_counts = previous_report.select(
            "checked_at", F.inline(F.concat("worst_endpoints", F.array(total)))
        )
        counts = (
            updated_counts.unionByName(previous_counts)
            .groupBy("endpoint")
            .agg(
                F.max("errors").alias("errors"), F.max("checked_at").alias("checked_at")
            )
        )
        partition_values = {
            "volume": F.lit(batch_id // _REPORTS_PER_PARTITION),
            "report_number": F.lit(batch_id),
        }
        replace_partitions(
            build_error_report(counts, threshold).withColumns(partition_values),
            dest,
            MONITOR_TABLE,
            list(partition_values),
        )

    writer = (
        aggregate_error_counts(access_logs)
        .writeStream.outputMode("update")
        .foreachBatch(write_report)
    )
    return start(access_logs.sparkSession, writer, dest, MONITOR_TABLE, schedule)


def worst_endpoints(spark: SparkSession, store: str) -> DataFrame:
    """Return the ranked endpoints from the latest monitor report, with its total error count and verdict."""

    def get_max_partition_value(pattern: str) -> int:
        dir_names = folders.names(
            spark, folders.join_path(store, MONITOR_TABLE), pattern
        )
        return max((int(name.partition("=")[2]) for name in dir_names), default=0)

    volume = get_max_partition_value("volume=*")
    report = _read_report(
        spark,
        store,
        get_max_partition_value(f"volume={{{volume - 1},{volume}}}/report_number=*"),
    )
    exploded = report.select(
        "*", F.posexplode("worst_endpoints").alias("index", "entry")
    )
    return exploded.select(
        (F.col("index") + 1).alias("place"), "entry.*", "total_errors", "verdict"
    )


def _read_report(spark: SparkSession, store: str, report_number: int) -> DataFrame:
    partition_dir = f"{MONITOR_TABLE}/volume={report_number // _REPORTS_PER_PARTITION}/report_number={report_number}"
    return read_stored(spark, store, partition_dir, MONITOR_SCHEMA)


def correlate_errors(
    access_logs: DataFrame,
    raw_logs: DataFrame,
    dest: str,
    window: timedelta = timedelta(minutes=5),
    schedule: Schedule = EVERY_MINUTE,
) -> StreamingQuery:
    """Flag hosts that have both failed requests and logged errors in the same tumbling window.

    The streams are unioned and aggregated rather than joined, so either can lag the other by any amount.
    """
    failures = (
        access_logs.filter("is_error")
        .select("host", "ts", F.lit(True).alias("is_request"))
        .dropna()
    )
    log_errors = error_lines(raw_logs).select(
        "host", F.col("ingest_ts").alias("ts"), F.lit(False).alias("is_request")
    )
    count_cols = ("failed_requests", "error_lines")

    def flag_windows(df: DataFrame) -> DataFrame:
        totals = df.groupBy(*HOURLY_PARTITION_COLUMNS, "host", "window_start").agg(
            *[F.sum(name).alias(name) for name in count_cols]
        )
        return totals.withColumn("flagged", F.least(*count_cols) > 0)

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        partials = batch_df.groupBy(
            "host", floor_time("ts", window).alias("window_start")
        ).agg(
            F.count_if("is_request").alias("failed_requests"),
            F.count_if(~F.col("is_request")).alias("error_lines"),
        )
        merge_partials(
            partials.withColumns(hourly_partition_values("window_start")),
            dest,
            CORRELATION_TABLE,
            batch_id,
            HOURLY_PARTITION_COLUMNS,
            flag_windows,
        )

    return start_foreach_batch(
        failures.unionByName(log_errors),
        process_batch,
        dest,
        CORRELATION_TABLE,
        schedule,
    )


def correlated_errors(spark: SparkSession, store: str) -> DataFrame:
    """Read the windows flagged by `correlate_errors`."""
    windows = read_stored(
        spark, store, CORRELATION_TABLE, f"{CORRELATION_SCHEMA}, flagged boolean"
    )
    return windows.filter("flagged").drop("flagged")
