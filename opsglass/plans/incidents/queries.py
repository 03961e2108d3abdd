"""Entry points that run the incident analyses and jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from opsglass.plans.incidents import causes, context, impact, origins, writeup
from opsglass.sources.folders import new_temp_path
from opsglass.sources.tables import load_table, load_tables


def incident_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute incident metrics for each day below the availability target."""
    tables = load_tables(spark, data_dir, "access_logs", "endpoint_rules")
    return impact.report_incidents(*tables, new_temp_path(spark))


def incident_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failures per day and business flow."""
    return impact.incident_impact(
        *load_tables(spark, data_dir, "access_logs", "endpoint_rules")
    )


def wrong_method_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count calls that use an HTTP method their endpoint does not allow."""
    return impact.wrong_method_calls(
        *load_tables(spark, data_dir, "access_logs", "endpoint_rules")
    )


def error_latency_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the min/max latency of errors per endpoint and status."""
    return impact.error_latency_range(load_table(spark, data_dir, "access_logs"))


def errors_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count errors per client IP."""
    return origins.errors_by_source(load_table(spark, data_dir, "access_logs"))


def error_origin_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shares of errors from internal and external networks."""
    return origins.error_origin_share(load_table(spark, data_dir, "access_logs"))


def single_source_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hour's top IP by error count and whether it dominates that hour's errors."""
    return origins.single_source_check(load_table(spark, data_dir, "access_logs"))


def requests_from_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all requests from IPs whose error count exceeds the alert threshold."""
    return origins.requests_from_suspects(load_table(spark, data_dir, "access_logs"))


def enrich_request_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each request with the owner and country of its client IP."""
    access_logs, ip_ranges = load_tables(spark, data_dir, "access_logs", "ip_ranges")
    return origins.enrich_sources(access_logs.select("request_id", "ip"), ip_ranges)


def error_bursts_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect error bursts per client IP."""
    return origins.error_bursts(load_table(spark, data_dir, "access_logs"))


def errors_with_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich failed requests with their host's resource usage at request time."""
    return context.errors_with_resources(
        *load_tables(spark, data_dir, "access_logs", "host_readings")
    )


def errors_with_log_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich failed requests with the error lines logged around the same time."""
    return context.errors_with_log_context(
        *load_tables(spark, data_dir, "access_logs", "raw_logs")
    )


def error_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each error to a cluster of related errors."""
    return context.error_clusters(load_table(spark, data_dir, "access_logs"))


def root_cause_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the ten most likely root causes of each availability breach."""
    tables = load_tables(
        spark, data_dir, "access_logs", "raw_logs", "host_readings", "endpoint_rules"
    )
    return causes.rank_root_causes(*tables)


def incident_writeup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metrics and Markdown write-up for each availability incident."""
    tables = load_tables(spark, data_dir, "access_logs", "endpoint_rules")
    return writeup.write_up_incidents(*tables, new_temp_path(spark))
