"""Incrementally maintained hourly rollup of requests per endpoint."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsglass.functions.times import HOUR, floor_time, utc_day
from opsglass.plans.traffic.slo import (
    request_count_aggs,
    summed_count_aggs,
    drop_null_timestamps,
)
from opsglass.sources.merges import merge_new_rows
from opsglass.sources.sinks import append_new, read_stored

ROLLUP_TABLE = "hourly_requests"
ROLLUP_SCHEMA = """
    hour_start timestamp, endpoint string, requests bigint, errors bigint, total_ms bigint, max_ms int
"""


def update_hourly_summary(access_logs: DataFrame, dest: str) -> DataFrame:
    """Merge new requests into the hourly rollup per endpoint, one ingest day at a time.

    Each request is counted exactly once, regardless of its batch or how late it arrives. Requests with
    a null timestamp cannot be assigned to an hour and are quarantined in `untimed_requests`.
    """
    null_ts_requests = access_logs.filter(F.col("ts").isNull()).withColumn(
        "ingest_date", utc_day("ingest_ts")
    )
    append_new(
        null_ts_requests, dest, "untimed_requests", ["request_id"], ["ingest_date"]
    )
    merge_new_rows(
        drop_null_timestamps(access_logs),
        "request_id",
        dest,
        ROLLUP_TABLE,
        ["day"],
        _aggregate_hourly,
        _combine_rollups,
        day_by_day=True,
    )
    return read_stored(access_logs.sparkSession, dest, ROLLUP_TABLE, ROLLUP_SCHEMA)


def _aggregate_hourly(requests: DataFrame) -> DataFrame:
    hour_start = floor_time("ts", HOUR).alias("hour_start")
    latency_aggs = F.sum("response_ms").alias("total_ms"), F.max("response_ms").alias(
        "max_ms"
    )
    grouped = requests.groupBy(
        "batch", utc_day("ts").alias("day"), hour_start, "endpoint"
    )
    return grouped.agg(*request_count_aggs(), *latency_aggs)


def _combine_rollups(entries: DataFrame) -> DataFrame:
    latency_aggs = F.sum("total_ms").alias("total_ms"), F.max("max_ms").alias("max_ms")
    return entries.groupBy("day", "hour_start", "endpoint").agg(
        *summed_count_aggs(), *latency_aggs
    )
