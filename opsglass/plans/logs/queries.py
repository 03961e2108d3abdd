"""Entry points that run the log analyses and jobs on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsglass.plans.logs import (
    classifier,
    indices,
    parsing,
    quality,
    review,
    templates,
    triage,
)
from opsglass.plans.period import AS_OF, HOLDOUT_START
from opsglass.sources.folders import new_temp_path
from opsglass.sources.tables import load_table, load_tables


def log_ingest_daily_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw logs into daily indices and return the stored lines, parsed and tagged."""
    stored = indices.ingest_logs(
        load_table(spark, data_dir, "raw_logs"), new_temp_path(spark)
    )
    origin = F.coalesce("program", "module").alias("origin")
    return stored.select(
        "line_id",
        "host",
        "index_name",
        "message",
        origin,
        "severity",
        "pid",
        "text",
        "tags",
    )


def log_data_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw logs and read three days of syslog indices back as one DataFrame."""
    store = new_temp_path(spark)
    indices.ingest_logs(load_table(spark, data_dir, "raw_logs"), store)
    view = indices.read_data_view(
        spark, store, "syslog-*", date(2026, 3, 3), date(2026, 3, 5)
    )
    return view.select("index_name", "line_id", "host", "ingest_ts", "message")


def index_doc_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents in each daily index."""
    return indices.index_doc_counts(load_table(spark, data_dir, "raw_logs"))


def reindex_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reindex log lines by event date and return per-index counts."""
    return indices.reindex_by_event_time(
        load_table(spark, data_dir, "raw_logs"), new_temp_path(spark)
    )


def expired_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the lines past the retention period on hosts with critical disk usage."""
    tables = load_tables(spark, data_dir, "raw_logs", "host_readings")
    return indices.list_expired_logs(*tables, new_temp_path(spark), AS_OF)


def merge_log_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union file lines and JSON log events into one event table."""
    return parsing.merge_sources(
        *load_tables(spark, data_dir, "raw_logs", "json_payloads")
    )


def apache_error_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse Apache error log lines into structured fields."""
    return parsing.apache_error_events(load_table(spark, data_dir, "raw_logs"))


def syslog_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse syslog lines into structured fields."""
    return parsing.syslog_events(load_table(spark, data_dir, "raw_logs"))


def parse_failure_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report parse failures per host and log type."""
    return quality.parse_failure_report(load_table(spark, data_dir, "raw_logs"))


def log_clock_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report ingestion lag and clock drift per host and log type."""
    return quality.clock_drift(load_table(spark, data_dir, "raw_logs"))


def triage_error_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify error lines as real errors or known noise."""
    return triage.triage_error_lines(load_table(spark, data_dir, "raw_logs"))


def error_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find recurring patterns in error lines."""
    return triage.error_patterns(load_table(spark, data_dir, "raw_logs"))


def triage_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a triage model on operator labels and classify the candidate error lines."""
    raw_logs = load_table(spark, data_dir, "raw_logs")
    return classifier.train_triage_model(raw_logs, new_temp_path(spark), HOLDOUT_START)


def log_template_mining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine message templates from all log lines and suggest new rules."""
    return templates.mine_templates(load_table(spark, data_dir, "raw_logs"))


def stored_log_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest raw logs, then count stored lines and real errors per day and program or module."""
    store = new_temp_path(spark)
    indices.ingest_logs(load_table(spark, data_dir, "raw_logs"), store)
    return review.review_stored_logs(spark, store, new_temp_path(spark))
