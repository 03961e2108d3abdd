"""Streaming log ingestion."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsglass.plans.logs import parsing
from opsglass.plans.logs.indices import INDEX_COLUMNS, index_name, route_to_indices
from opsglass.plans.logs.intake import build_file_events
from opsglass.sources import folders
from opsglass.sources.log_files import LogSource, read_log_files, with_line_ids
from opsglass.sources.sinks import (
    HOURLY_PARTITION_COLUMNS,
    append_new,
    hourly_partition_values,
    read_stored,
)
from opsglass.streaming.running import (
    EVERY_MINUTE,
    Schedule,
    start,
    start_foreach_batch,
)

EVENT_TABLE = "log_events"
FILE_EVENT_TABLE = "log_file_events"
LINE_TABLE = "distinct_lines"
LINE_SCHEMA = (
    "line_id bigint, host string, log_type string, ingest_ts timestamp, message string"
)


def index_events(
    events: DataFrame, dest: str, table: str, schedule: Schedule = EVERY_MINUTE
) -> StreamingQuery:
    """Parse, tag and route any stream with `log_type`, `ingest_ts` and `message` columns.

    Each batch is rebalanced by index, so the output file count depends on data size rather than task count.
    The file sink's commit log guarantees exactly-once writes.
    """
    routed = route_to_indices(parsing.process_logs(events)).hint(
        "rebalance", *INDEX_COLUMNS
    )
    writer = (
        routed.writeStream.format("parquet")
        .partitionBy(*INDEX_COLUMNS)
        .option("path", folders.join_path(dest, table))
    )
    return start(events.sparkSession, writer, dest, table, schedule)


def ingest_log_stream(
    raw_logs: DataFrame,
    json_payloads: DataFrame,
    dest: str,
    schedule: Schedule = EVERY_MINUTE,
) -> StreamingQuery:
    """Stream raw log lines and JSON log events into daily indices, including those that fail to parse."""
    return index_events(
        parsing.merge_sources(raw_logs, json_payloads), dest, EVENT_TABLE, schedule
    )


def ingest_log_files(
    spark: SparkSession,
    sources: Sequence[LogSource],
    dest: str,
    schedule: Schedule = EVERY_MINUTE,
) -> StreamingQuery:
    """Ingest log files as they arrive in the source directories, adding a host and ID to each line."""

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        events = build_file_events(with_line_ids(batch_df), sources)
        append_new(events, dest, FILE_EVENT_TABLE, ["line_id"], INDEX_COLUMNS, batch_id)

    return start_foreach_batch(
        read_log_files(spark, sources, streaming=True),
        write_batch,
        dest,
        FILE_EVENT_TABLE,
        schedule,
    )


def index_tag_counts(spark: SparkSession, store: str) -> DataFrame:
    """Count the streamed events in each index, in total and per tag."""
    tags = {
        "json_failed": parsing.JSON_FAILURE_TAG,
        "parse_failed": parsing.PARSE_FAILURE_TAG,
        "apache_critical": parsing.APACHE_CRITICAL_TAG,
        "syslog_error": parsing.SYSLOG_ERROR_TAG,
    }
    events = read_stored(
        spark, store, EVENT_TABLE, "tags array<string>, log_type string, log_date date"
    )
    by_index = events.groupBy("log_type", "log_date")
    tag_counts = [
        F.count_if(F.array_contains("tags", tag)).alias(name)
        for name, tag in tags.items()
    ]
    return by_index.agg(F.count("*").alias("docs"), *tag_counts).select(
        index_name(), "docs", *tags
    )


def deduplicate_log_stream(
    raw_logs: DataFrame, dest: str, schedule: Schedule = EVERY_MINUTE
) -> StreamingQuery:
    """Deduplicate and store streamed log lines, regardless of how often or how late they are delivered.

    The output table serves as the deduplication state. A duplicate has the same ingest time as the
    original line, so only that hourly partition is scanned.
    """

    def write_batch(batch_df: DataFrame, _: str) -> None:
        append_new(
            batch_df.distinct().withColumns(hourly_partition_values("ingest_ts")),
            dest,
            LINE_TABLE,
            ["line_id"],
            HOURLY_PARTITION_COLUMNS,
        )

    return start_foreach_batch(raw_logs, write_batch, dest, LINE_TABLE, schedule)


def stored_lines(spark: SparkSession, store: str) -> DataFrame:
    """Read the lines written by `deduplicate_log_stream`."""
    return read_stored(spark, store, LINE_TABLE, LINE_SCHEMA)
