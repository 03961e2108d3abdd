"""Streaming sliding-window availability metrics and incident tracking."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from opsglass.functions.times import MINUTE, timestamp_sequence, floor_time, shift_time
from opsglass.operators.filters import range_filter
from opsglass.operators.sequences import episode_number
from opsglass.plans.traffic.slo import (
    TARGET_PCT,
    availability_pct,
    error_rate_pct,
    request_count_aggs,
    summed_count_aggs,
    drop_null_timestamps,
    with_flow,
)
from opsglass.sources import folders
from opsglass.sources.merges import merge_partials, read_snapshot, write_snapshot
from opsglass.sources.sinks import (
    HOURLY_PARTITION_COLUMNS,
    hourly_partition_values,
    read_partitions,
    read_stored,
    list_affected_partitions,
)
from opsglass.streaming.running import EVERY_MINUTE, Schedule, start_foreach_batch

MONITORING_WINDOW = timedelta(minutes=30)

RECOVERY_TABLE = "recovery_windows"
FLOW_TABLE = "flow_windows"
WINDOW_SCHEMA = """
    window_start timestamp, window_end timestamp, requests bigint, errors bigint,
    error_rate_pct double, availability_pct double, recovered boolean
"""
INCIDENT_TABLE = "flow_incidents"
INCIDENT_SCHEMA = "flow string, opened_at timestamp, closed_at timestamp, breach_windows bigint, worst_pct double"
_PARTIAL_INCIDENT_TABLE = "flow_incident_pieces"


def _merge_windows(
    requests: DataFrame,
    keys: Sequence[str],
    dest: str,
    table: str,
    batch_id: str,
    width: timedelta,
    target: float,
) -> DataFrame:
    """Merge requests into the stored sliding windows (one-minute slide) and return the affected partitions' windows.

    Requests are pre-aggregated per minute, so only the counts are exploded across windows.
    """
    minute = F.col("minute")
    partials = (
        requests.groupBy(*keys, floor_time("ts", MINUTE).alias("minute"))
        .agg(*request_count_aggs())
        .withColumn(
            "window_start",
            F.explode(
                timestamp_sequence(shift_time(minute, MINUTE - width), minute, MINUTE)
            ),
        )
        .groupBy(*keys, "window_start")
        .agg(*summed_count_aggs())
        .withColumns(hourly_partition_values("window_start"))
    )

    def compute_window_metrics(df: DataFrame) -> DataFrame:
        metrics = {
            "window_end": shift_time("window_start", width),
            "error_rate_pct": error_rate_pct(),
            "availability_pct": availability_pct(),
            "recovered": availability_pct() > target,
        }
        return (
            df.groupBy(*keys, *HOURLY_PARTITION_COLUMNS, "window_start")
            .agg(*summed_count_aggs())
            .withColumns(metrics)
        )

    return merge_partials(
        partials,
        dest,
        table,
        batch_id,
        HOURLY_PARTITION_COLUMNS,
        compute_window_metrics,
    )


def watch_recovery(
    access_logs: DataFrame,
    dest: str,
    width: timedelta = MONITORING_WINDOW,
    target: float = TARGET_PCT,
    schedule: Schedule = EVERY_MINUTE,
) -> StreamingQuery:
    """Maintain error rate and availability over a minute-aligned sliding window.

    A window counts as recovered only when its availability is strictly above the target.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        _merge_windows(batch_df, [], dest, RECOVERY_TABLE, batch_id, width, target)

    return start_foreach_batch(
        drop_null_timestamps(access_logs).select("ts", "is_error"),
        process_batch,
        dest,
        RECOVERY_TABLE,
        schedule,
    )


def recovery_windows(
    spark: SparkSession, store: str, fixed_at: datetime | None = None
) -> DataFrame:
    """Read the windows written by `watch_recovery`, optionally only those starting at or after `fixed_at`."""
    return range_filter(
        read_stored(spark, store, RECOVERY_TABLE, WINDOW_SCHEMA),
        "window_start",
        gte=fixed_at,
    )


def incidents_from_windows(windows: DataFrame, target: float = TARGET_PCT) -> DataFrame:
    """Derive incidents per flow. A window below the target opens an incident; the next one above it closes it."""
    return _finalize_incidents(
        _daily_partial_incidents(
            windows.withColumns(hourly_partition_values("window_end")), target
        )
    )


def _daily_partial_incidents(windows: DataFrame, target: float) -> DataFrame:
    """Compute partial incidents per flow and `day`, plus the day's first recovery, which may close an earlier one."""
    availability = F.col("availability_pct")
    window_end = F.col("window_end")
    window_partials = windows.select(
        "flow",
        "day",
        window_end.alias("since"),
        F.when(availability < target, window_end).alias("opened_at"),
        F.when(availability > target, window_end).alias("closed_at"),
        (availability < target).cast("long").alias("breach_windows"),
        availability.alias("worst_pct"),
    )
    daily_partials = _merge_partial_incidents(window_partials, "flow", "day")
    return daily_partials.filter(
        (F.col("breach_windows") > 0) | (F.col("episode") == 0)
    ).drop("episode")


def _finalize_incidents(partials: DataFrame) -> DataFrame:
    return (
        _merge_partial_incidents(partials, "flow")
        .filter(F.col("breach_windows") > 0)
        .drop("episode", "since")
    )


def _merge_partial_incidents(partials: DataFrame, *keys: str) -> DataFrame:
    episode = episode_number(
        F.col("closed_at").isNotNull(), Window.partitionBy(*keys).orderBy("since")
    )
    return (
        partials.withColumn("episode", episode)
        .groupBy(*keys, "episode")
        .agg(
            F.min("since").alias("since"),
            F.min("opened_at").alias("opened_at"),
            F.max("closed_at").alias("closed_at"),
            F.sum("breach_windows").alias("breach_windows"),
            F.min("worst_pct").alias("worst_pct"),
        )
    )


def track_incidents(
    access_logs: DataFrame,
    endpoint_rules: DataFrame,
    dest: str,
    width: timedelta = MONITORING_WINDOW,
    target: float = TARGET_PCT,
    schedule: Schedule = EVERY_MINUTE,
) -> StreamingQuery:
    """Open an incident when a business flow's availability drops below the target, and close it on recovery.

    A late-arriving request can shift, split or merge earlier incidents. Each day's windows are therefore
    aggregated into a few partial incidents, and a micro-batch recomputes only the affected days. The incident
    table is published as a new snapshot version, so it is always readable.
    """

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        spark = batch_df.sparkSession
        path = folders.join_path(dest, FLOW_TABLE)
        requests = with_flow(batch_df, endpoint_rules, fallback=None).filter(
            F.col("flow").isNotNull()
        )
        affected_windows = _merge_windows(
            requests, ["flow"], dest, FLOW_TABLE, batch_id, width, target
        )
        if day_dirs := list_affected_partitions(affected_windows, path, ["day"]):
            schema = StructType.fromDDL(f"flow string, day date, {WINDOW_SCHEMA}")
            recomputed = _daily_partial_incidents(
                read_partitions(spark, path, day_dirs, schema), target
            )
            is_recomputed = (
                F.col("day")
                .cast("string")
                .isin([day_dir.rpartition("=")[2] for day_dir in day_dirs])
            )
            unchanged = read_snapshot(
                spark, dest, _PARTIAL_INCIDENT_TABLE, recomputed.schema
            ).filter(~is_recomputed)
            write_snapshot(
                unchanged.unionByName(recomputed).hint("rebalance"),
                dest,
                _PARTIAL_INCIDENT_TABLE,
            )
            partials = read_snapshot(
                spark, dest, _PARTIAL_INCIDENT_TABLE, recomputed.schema
            )
            write_snapshot(_finalize_incidents(partials), dest, INCIDENT_TABLE)

    requests = drop_null_timestamps(access_logs).select("ts", "endpoint", "is_error")
    return start_foreach_batch(requests, process_batch, dest, INCIDENT_TABLE, schedule)


def flow_incidents(spark: SparkSession, store: str) -> DataFrame:
    """Read the incidents written by `track_incidents`. Open incidents have a null `closed_at`."""
    return read_snapshot(spark, store, INCIDENT_TABLE, INCIDENT_SCHEMA)
