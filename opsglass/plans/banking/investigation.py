"""The five standard triage reports for a database investigation."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.functions.numbers import pct_round
from opsglass.operators.lookup import lookup_join
from opsglass.operators.ranking import sort_report, share_of_total
from opsglass.operators.reuse import materialize
from opsglass.sources.sinks import overwrite_table

SLOW_MS = 500
MIN_SERVER_ERROR = 500


def has_failed() -> Column:
    """Return whether a transaction's status is exactly `failed`."""
    return F.col("status") == "failed"


def has_completed() -> Column:
    """Return whether a transaction's status is exactly `completed`."""
    return F.col("status") == "completed"


def call_availability(api_logs: DataFrame, group_by: Column | str) -> DataFrame:
    """Compute request count, server error count and rounded availability per group.

    Unlike the service-level objective, this does not count client errors such as a 404.
    """
    request_count = F.count("*")
    error_count = F.count_if(F.col("status_code") >= MIN_SERVER_ERROR)
    return api_logs.groupBy(group_by).agg(
        request_count.alias("total_requests"),
        error_count.alias("errors"),
        pct_round(request_count - error_count, request_count).alias("availability_pct"),
    )


def transaction_status_share(bank_transactions: DataFrame) -> DataFrame:
    """Return the count and percentage of transactions per status, sorted by count descending."""
    counts = bank_transactions.groupBy("status").agg(
        F.count("*").alias("transaction_count")
    )
    shares = share_of_total(counts, "transaction_count", "percentage")
    return sort_report(shares, "transaction_count", descending=True)


def failed_transactions(bank_transactions: DataFrame) -> DataFrame:
    """Return failed transactions and their errors, sorted by timestamp descending with nulls first."""
    failed = bank_transactions.filter(has_failed())
    report = failed.select(
        "account_number", "transaction_type", "amount", "error_message", "created_at"
    )
    return sort_report(report, "created_at", descending=True)


def slow_calls(api_logs: DataFrame, slow_ms: int = SLOW_MS) -> DataFrame:
    """Return API calls that took more than `slow_ms`, slowest first."""
    return sort_report(
        api_logs.filter(F.col("response_ms") > slow_ms), "response_ms", descending=True
    )


def endpoint_availability(api_logs: DataFrame) -> DataFrame:
    """Return availability per API endpoint, lowest first. Only server errors count as failures."""
    return sort_report(call_availability(api_logs, "endpoint"), "availability_pct")


def customers_with_failures(
    bank_customers: DataFrame, bank_transactions: DataFrame
) -> DataFrame:
    """Return customers whose account has failed transactions, sorted by failure count descending.

    Transactions are pre-aggregated by account to limit join fan-out: a high-volume shared account
    produces one row per holder rather than one per holder and transaction.
    """
    failed_accounts = (
        bank_transactions.groupBy("account_number")
        .agg(
            F.count("*").alias("total_transactions"),
            F.count_if(has_failed()).alias("failed_transactions"),
        )
        .filter(F.col("failed_transactions") > 0)
    )
    customers = bank_customers.select("full_name", "account_number", "balance")
    affected_customers = lookup_join(
        customers, materialize(failed_accounts), ["account_number"]
    )
    return sort_report(affected_customers, "failed_transactions", descending=True)


def run_investigation(
    bank_transactions: DataFrame,
    api_logs: DataFrame,
    bank_customers: DataFrame,
    dest: str,
    slow_ms: int = SLOW_MS,
) -> DataFrame:
    """Write all five reports, overwriting previous output, and return the row count of each.

    Each report's sort order is preserved when its part files are read in file name order.
    """
    reports = {
        "transaction_status_share": transaction_status_share(bank_transactions),
        "failed_transactions": failed_transactions(bank_transactions),
        "slow_api_calls": slow_calls(api_logs, slow_ms),
        "endpoint_availability": endpoint_availability(api_logs),
        "customers_with_failures": customers_with_failures(
            bank_customers, bank_transactions
        ),
    }
    row_counts = [
        overwrite_table(report, dest, name).agg(
            F.lit(name).alias("report"), F.count("*").alias("row_count")
        )
        for name, report in reports.items()
    ]
    return reduce(DataFrame.unionByName, row_counts)
