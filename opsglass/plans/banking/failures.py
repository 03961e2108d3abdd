"""Transaction failure analyses: customer impact of availability breaches, retries and duplicates."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsglass.functions.times import HOUR, MINUTE, floor_time, seconds_between
from opsglass.operators.lookup import lookup_join
from opsglass.operators.reuse import materialize
from opsglass.operators.sequences import with_previous
from opsglass.operators.temporal import join_next
from opsglass.plans.banking.investigation import (
    call_availability,
    has_completed,
    has_failed,
)
from opsglass.plans.traffic.slo import TARGET_PCT

PAYMENT_KEY_COLUMNS = ("account_number", "transaction_type", "amount")


def customers_affected_by_breach(
    api_logs: DataFrame,
    bank_transactions: DataFrame,
    bank_customers: DataFrame,
    target: float = TARGET_PCT,
) -> DataFrame:
    """Return failure count, amount and affected customers per hour with API availability below target."""
    hour_start = floor_time("created_at", HOUR).alias("hour_start")
    hourly_availability = call_availability(
        api_logs.filter(F.col("created_at").isNotNull()), hour_start
    )
    breaches = hourly_availability.filter(F.col("availability_pct") < target)

    holder_counts = bank_customers.groupBy("account_number").agg(
        F.count("*").alias("holders")
    )
    hourly_impact = (
        bank_transactions.filter(has_failed())
        .groupBy(hour_start, "account_number")
        .agg(F.count("*").alias("failures"), F.sum("amount").alias("amount"))
        .join(holder_counts, "account_number", "left")
        .groupBy("hour_start")
        .agg(*[F.sum(name).alias(name) for name in ("failures", "amount", "holders")])
    )
    return breaches.join(hourly_impact, "hour_start", "left").select(
        "hour_start",
        "availability_pct",
        F.zeroifnull("failures").alias("failed_transactions"),
        F.zeroifnull("amount").cast("decimal(28,2)").alias("failed_amount"),
        F.zeroifnull("holders").alias("customers_affected"),
    )


def failed_transaction_retries(
    bank_transactions: DataFrame, within: timedelta = 30 * MINUTE
) -> DataFrame:
    """Match each failed transaction to its first successful retry. Unmatched rows need follow-up."""
    failed = bank_transactions.filter(has_failed()).select(
        "id", *PAYMENT_KEY_COLUMNS, "created_at"
    )
    completed = bank_transactions.filter(has_completed()).select(
        *PAYMENT_KEY_COLUMNS,
        F.col("id").alias("retry_id"),
        F.col("created_at").alias("retried_at"),
    )
    # Few completed payments share a key with a failure, so semi-join first to shrink the as-of join.
    candidates = lookup_join(
        completed,
        materialize(failed.select(*PAYMENT_KEY_COLUMNS).distinct()),
        PAYMENT_KEY_COLUMNS,
        "left_semi",
    )
    retries = join_next(
        failed,
        candidates,
        PAYMENT_KEY_COLUMNS,
        "created_at",
        "retried_at",
        "retry_id",
        within,
    )
    retry_delay = seconds_between("created_at", "retried_at")
    return retries.select(
        "id", "account_number", "amount", "retry_id", retry_delay.alias("retry_after_s")
    )


def double_postings(
    bank_transactions: DataFrame, within: timedelta = MINUTE
) -> DataFrame:
    """Find duplicate completed payments posted at the same timestamp or at most `within` apart.

    Returns one row per payment key and timestamp, with the count and total amount of duplicates.
    """
    postings = (
        bank_transactions.filter(has_completed())
        .dropna(subset=[*PAYMENT_KEY_COLUMNS, "created_at"])
        .groupBy(*PAYMENT_KEY_COLUMNS, "created_at")
        .agg(F.count("*").alias("postings"), F.max("id").alias("last_id"))
    )
    is_duplicate = (
        seconds_between("previous.created_at", "created_at") <= within.total_seconds()
    )
    duplicate_count = F.col("postings") - F.when(is_duplicate, 0).otherwise(1)
    hour_bucket = floor_time("created_at", HOUR)
    return with_previous(
        postings,
        PAYMENT_KEY_COLUMNS,
        ["created_at"],
        ["created_at"],
        hour_bucket,
        duplicate_count > 0,
    ).select(
        *PAYMENT_KEY_COLUMNS,
        "created_at",
        "last_id",
        duplicate_count.alias("surplus_postings"),
        (duplicate_count * F.col("amount"))
        .cast("decimal(28,2)")
        .alias("surplus_amount"),
    )
