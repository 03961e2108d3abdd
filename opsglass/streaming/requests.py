"""Streaming ingestion of request documents into the table that the live monitors read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsglass.functions.times import HOUR, floor_time
from opsglass.plans.traffic.documents import (
    REQUEST_CHANNEL,
    REQUEST_TABLE,
    store_requests,
    read_ingest_results,
)
from opsglass.sources.log_files import (
    LogSource,
    to_json_payloads,
    read_log_files,
    with_line_ids,
)
from opsglass.streaming.running import EVERY_MINUTE, Schedule, start_foreach_batch


def ingest_request_stream(
    json_payloads: DataFrame, dest: str, schedule: Schedule = EVERY_MINUTE
) -> StreamingQuery:
    """Continuously append valid request documents to `requests` and quarantine invalid ones.

    The table is append-only, so a monitor can use it as a streaming source while it is being written.
    """

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        store_requests(batch_df, dest, batch_id)

    return start_foreach_batch(
        json_payloads, write_batch, dest, REQUEST_TABLE, schedule
    )


def ingest_request_file_stream(
    spark: SparkSession,
    path: str,
    dest: str,
    host: str | None = None,
    schedule: Schedule = EVERY_MINUTE,
) -> StreamingQuery:
    """Ingest JSON Lines files as they arrive in a directory. If omitted, `host` is inferred from directory names."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        store_requests(
            to_json_payloads(with_line_ids(batch_df), REQUEST_CHANNEL), dest, batch_id
        )

    lines = read_log_files(
        spark, [LogSource(REQUEST_CHANNEL, path, host)], streaming=True
    )
    return start_foreach_batch(lines, write_batch, dest, REQUEST_TABLE, schedule)


def intake_summary(spark: SparkSession, store: str) -> DataFrame:
    """Count documents and errors per host, outcome and hour. Rejected documents are grouped by ingest time."""
    outcome = F.coalesce("reject_reason", F.lit("stored")).alias("outcome")
    hour_start = floor_time(F.coalesce("ts", "ingest_ts"), HOUR).alias("hour_start")
    grouped = read_ingest_results(spark, store).groupBy("host", outcome, hour_start)
    return grouped.agg(
        F.count("*").alias("documents"), F.count_if("is_error").alias("errors")
    )
