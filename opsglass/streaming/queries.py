"""Queries that run the streaming jobs over all available data in a directory of tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from opsglass.sources.folders import new_temp_path
from opsglass.sources.tables import load_streams, load_table
from opsglass.streaming import (
    availability,
    errors,
    health,
    heartbeat,
    logs,
    metrics,
    requests,
)
from opsglass.streaming.running import CATCH_UP


def _run_to_completion(job: Callable[..., StreamingQuery], *inputs: DataFrame) -> str:
    """Run a job over all available input and return its output directory."""
    dest = new_temp_path(inputs[0].sparkSession)
    job(*inputs, dest, schedule=CATCH_UP).awaitTermination()
    return dest


def stream_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw log lines and JSON events, and return event and tag counts per daily index."""
    streams = load_streams(spark, data_dir, "raw_logs", "json_payloads")
    return logs.index_tag_counts(
        spark, _run_to_completion(logs.ingest_log_stream, *streams)
    )


def stream_log_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated lines from the log stream."""
    streams = load_streams(spark, data_dir, "raw_logs")
    return logs.stored_lines(
        spark, _run_to_completion(logs.deduplicate_log_stream, *streams)
    )


def stream_error_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoints with the most errors in the error monitor's latest report."""
    streams = load_streams(spark, data_dir, "access_logs")
    return errors.worst_endpoints(
        spark, _run_to_completion(errors.monitor_errors, *streams)
    )


def stream_error_log_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the servers and time windows with both failed requests and logged errors."""
    streams = load_streams(spark, data_dir, "access_logs", "raw_logs")
    return errors.correlated_errors(
        spark, _run_to_completion(errors.correlate_errors, *streams)
    )


def stream_recovery_watch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error rate and availability for each 30-minute sliding window."""
    streams = load_streams(spark, data_dir, "access_logs")
    return availability.recovery_windows(
        spark, _run_to_completion(availability.watch_recovery, *streams)
    )


def stream_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incidents for each business flow."""
    streams = load_streams(spark, data_dir, "access_logs")
    rules = load_table(spark, data_dir, "endpoint_rules")
    return availability.flow_incidents(
        spark, _run_to_completion(availability.track_incidents, *streams, rules)
    )


def stream_health_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the health monitor's event history by host, check and level."""
    streams = load_streams(spark, data_dir, "host_readings")
    return health.event_summary(
        spark, _run_to_completion(health.monitor_health, *streams)
    )


def stream_metric_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per series and scrape interval."""
    streams = load_streams(spark, data_dir, "metric_scrapes")
    return metrics.metric_slots(
        spark, _run_to_completion(metrics.keep_metric_slots, *streams)
    )


def stream_request_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest request documents, and return stored and rejected counts per host and hour."""
    streams = load_streams(spark, data_dir, "json_payloads")
    return requests.intake_summary(
        spark, _run_to_completion(requests.ingest_request_stream, *streams)
    )


def stream_monitor_heartbeat(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error monitor's report for each minute, including idle minutes."""
    streams = load_streams(spark, data_dir, "access_logs")
    return heartbeat.heartbeat_reports(
        spark, _run_to_completion(heartbeat.monitor_with_heartbeat, *streams)
    )
