"""Entry points that run the traffic analyses and jobs on the tables in a data directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from opsglass.functions.times import DAY
from opsglass.operators.filters import Range, Term
from opsglass.plans.period import AS_OF
from opsglass.plans.traffic import (
    accuracy,
    alerts,
    budget,
    dashboard,
    documents,
    forecast,
    rollup,
    sketches,
    slo,
)
from opsglass.plans.traffic.visits import visit_outcomes
from opsglass.sources.folders import new_temp_path
from opsglass.sources.tables import load_table, load_tables


def request_doc_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest request payloads and return each with its parsed fields or rejection reason."""
    return documents.ingest_requests(
        load_table(spark, data_dir, "json_payloads"), new_temp_path(spark)
    )


def resent_request_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate requests and return the earliest record of each with the number of times it was sent."""
    deduplicated = documents.collapse_resends(
        load_table(spark, data_dir, "access_logs"), new_temp_path(spark)
    )
    return deduplicated.select("request_id", "ingest_ts", "copies")


def export_request_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export every request as a JSON document."""
    return documents.export_requests(
        load_table(spark, data_dir, "access_logs"), new_temp_path(spark)
    )


def error_check_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the error check once and return its report."""
    report = alerts.run_error_check(
        load_table(spark, data_dir, "access_logs"), new_temp_path(spark)
    )
    return report.select(
        "checked_at", "total_errors", "verdict", "verdict_line", "endpoint_lines"
    )


def error_check_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the error check's verdict for every minute."""
    return alerts.error_check_history(load_table(spark, data_dir, "access_logs"))


def traffic_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request counts by status and by endpoint, and the total error count."""
    return dashboard.traffic_dashboard(load_table(spark, data_dir, "access_logs"))


def request_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find slow POST requests with a 5xx status in a fixed five-day range."""
    matches = dashboard.search_requests(
        load_table(spark, data_dir, "access_logs"),
        terms=[Term("method", "POST")],
        ranges=[
            Range("status", gte=500, lte=599),
            Range("response_ms", gt=500),
            Range("ts", gte=date(2026, 3, 3), lt=date(2026, 3, 8)),
        ],
    )
    return matches.select(
        "request_id", "ts", "host", "ip", "endpoint", "status", "response_ms"
    )


def slo_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the availability SLO overall, by day, by host, and by host and day."""
    return slo.availability_by_scope(load_table(spark, data_dir, "access_logs"))


def slo_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly availability, error rate and response time."""
    hourly_metrics = slo.slo_dashboard(load_table(spark, data_dir, "access_logs"))
    return hourly_metrics.withColumnRenamed("bucket_start", "hour_start")


def slo_rollup_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each ingest day's requests into the hourly rollup per endpoint and return the rollup."""
    return rollup.update_hourly_summary(
        load_table(spark, data_dir, "access_logs"), new_temp_path(spark)
    )


def error_budget_burn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hourly error budget burn rates for each business flow."""
    return budget.error_budget_burn(
        *load_tables(spark, data_dir, "access_logs", "endpoint_rules")
    )


def approx_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles per day and overall."""
    return sketches.summarize_latency(
        load_table(spark, data_dir, "access_logs"), new_temp_path(spark)
    )


def approx_distinct_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of all clients and of clients affected by errors."""
    return sketches.summarize_clients(
        load_table(spark, data_dir, "access_logs"), new_temp_path(spark)
    )


def approx_heavy_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: IP addresses with a disproportionate share of the traffic."""
    return sketches.heavy_clients(load_table(spark, data_dir, "access_logs"))


def traffic_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last day's hourly traffic from the preceding days."""
    return forecast.forecast_traffic(
        load_table(spark, data_dir, "access_logs"), (AS_OF - DAY).date()
    )


def errors_by_endpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten endpoints by error count."""
    return alerts.errors_by_endpoint(load_table(spark, data_dir, "access_logs"))


def burn_rate_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods in which a burn rate alert was firing for each flow."""
    return budget.burn_rate_alerts(
        *load_tables(spark, data_dir, "access_logs", "endpoint_rules")
    )


def error_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hosts whose error flags disagree with their HTTP statuses."""
    return accuracy.error_flag_audit(load_table(spark, data_dir, "access_logs"))


def late_arrival_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the effect of late-arriving requests on hourly availability."""
    return accuracy.late_arrival_impact(load_table(spark, data_dir, "access_logs"))


def client_visit_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count client visits by outcome for each day and business flow."""
    return visit_outcomes(
        *load_tables(spark, data_dir, "access_logs", "endpoint_rules")
    )
