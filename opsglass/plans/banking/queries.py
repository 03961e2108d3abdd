"""Entry points that run the banking analyses and jobs against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from opsglass.plans.banking import failure_model, failures, investigation, latency
from opsglass.plans.period import HOLDOUT_START
from opsglass.sources.folders import new_temp_path
from opsglass.sources.tables import load_table, load_tables


def db_investigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five investigation reports and return their row counts."""
    tables = load_tables(
        spark, data_dir, "bank_transactions", "api_logs", "bank_customers"
    )
    return investigation.run_investigation(*tables, new_temp_path(spark))


def transaction_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of transactions per status."""
    return investigation.transaction_status_share(
        load_table(spark, data_dir, "bank_transactions")
    )


def failed_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed transactions, newest first."""
    return investigation.failed_transactions(
        load_table(spark, data_dir, "bank_transactions")
    )


def slow_api_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return API calls that took more than 500 ms, slowest first."""
    return investigation.slow_calls(load_table(spark, data_dir, "api_logs"))


def endpoint_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return availability per API endpoint, lowest first."""
    return investigation.endpoint_availability(load_table(spark, data_dir, "api_logs"))


def customers_with_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with failed transactions, sorted by failure count descending."""
    tables = load_tables(spark, data_dir, "bank_customers", "bank_transactions")
    return investigation.customers_with_failures(*tables)


def customers_affected_by_breach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the affected customer count and failed amount per hour below the availability target."""
    tables = load_tables(
        spark, data_dir, "api_logs", "bank_transactions", "bank_customers"
    )
    return failures.customers_affected_by_breach(*tables)


def failed_transaction_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each failed transaction to its first successful retry, if any."""
    return failures.failed_transaction_retries(
        load_table(spark, data_dir, "bank_transactions")
    )


def latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact latency percentiles per endpoint and day."""
    return latency.latency_percentiles(load_table(spark, data_dir, "api_logs"))


def latency_baseline_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each endpoint's baseline latency, excluding outliers."""
    return latency.latency_baselines(load_table(spark, data_dir, "api_logs"))


def transaction_failure_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the failure model and return each transaction's predicted failure probability."""
    transactions = load_table(spark, data_dir, "bank_transactions")
    return failure_model.train_failure_model(
        transactions, new_temp_path(spark), HOLDOUT_START
    )


def double_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments completed within a minute of each other."""
    return failures.double_postings(load_table(spark, data_dir, "bank_transactions"))
