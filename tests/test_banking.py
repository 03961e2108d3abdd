"""Tests for the database investigation reports, latency baselines and failure model."""

from decimal import Decimal
from fractions import Fraction
from statistics import mean, pstdev, pvariance

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from opsglass.catalog import QUERIES
from opsglass.plans.banking import failure_model, failures, investigation, latency
from opsglass.plans.period import HOLDOUT_START
from opsglass.sources.tables import load_table, load_tables
from tests import brute_force
from tests.building import at
from tests.comparing import assert_rows, collect_column, collect_rows

# Report name -> (sort column, descending).
REPORT_SORT_ORDERS = {
    "transaction_status_share": ("transaction_count", True),
    "failed_transactions": ("created_at", True),
    "slow_api_calls": ("response_ms", True),
    "endpoint_availability": ("availability_pct", False),
    "customers_with_failures": ("failed_transactions", True),
}


def test_reports_are_sorted_in_results_and_files_and_overwritten_on_rerun(
    spark, odd_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    tables = load_tables(
        spark, odd_dir, "bank_transactions", "api_logs", "bank_customers"
    )
    investigation.run_investigation(*tables, str(tmp_path), slow_ms=0)
    investigation.run_investigation(*tables, str(tmp_path))
    for name, (sort_column, descending) in REPORT_SORT_ORDERS.items():
        report_df = QUERIES[name](spark, odd_dir)
        sort_values = collect_column(report_df, sort_column)
        assert sort_values == sorted(
            sort_values, key=lambda value: (value is None, value), reverse=descending
        )
        parts = [
            pq.read_table(part) for part in sorted((tmp_path / name).glob("part-*"))
        ]
        assert parts[0].column_names == report_df.columns
        assert [
            value for part in parts for value in part[sort_column].to_pylist()
        ] == sort_values


def compute_clipped_stats(endpoint, values):
    retained, iterations = [Fraction(value) for value in values], 0
    while iterations < 10:
        mean_ms, variance = mean(retained), pvariance(retained)
        inliers = [
            value for value in retained if (value - mean_ms) ** 2 <= 9 * variance
        ]
        if inliers == retained:
            break
        retained, iterations = inliers, iterations + 1
    return (
        endpoint,
        len(values),
        len(retained),
        iterations,
        float(mean(retained)),
        pstdev(retained),
    )


def assert_latency_baselines_match(api_logs_df):
    calls_by_endpoint = brute_force.group_by_key(
        collect_rows(api_logs_df.select("endpoint", "response_ms").dropna()),
        lambda row: row[0],
    )
    expected = [
        compute_clipped_stats(endpoint, [ms for _, ms in calls])
        for endpoint, calls in calls_by_endpoint.items()
    ]
    assert_rows(latency.latency_baselines(api_logs_df), expected)


def test_latency_baselines_match_exact_sigma_clipping(spark, data_dir):
    assert_latency_baselines_match(load_table(spark, data_dir, "api_logs"))


def test_latency_baselines_handle_clip_boundary_iteration_limit_and_extreme_values(
    table,
):
    latencies_by_endpoint = {
        "on the bound": [7] * 9 + [110],
        "beyond the bound": [7] * 10 + [110],
        "never settles": [1] * 20 + [4**power for power in range(2, 16)],
        "extreme": [-(2**31)] * 30 + [2**31 - 1],
        "single": [0],
    }
    calls = [
        {"endpoint": endpoint, "response_ms": ms}
        for endpoint, latencies in latencies_by_endpoint.items()
        for ms in latencies
    ]
    assert_latency_baselines_match(table("api_logs", calls))


@pytest.fixture(scope="module")
def trained(spark, sample_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("failures"))
    transactions_df = load_table(spark, sample_dir, "bank_transactions")
    return output_dir, failure_model.train_failure_model(
        transactions_df, output_dir, HOLDOUT_START
    )


def test_holdout_failures_score_higher_than_completed_transactions(
    spark, sample, trained
):
    output_dir, scores_df = trained
    holdout_df = scores_df.filter("held_out").join(sample("bank_transactions"), "id")
    failed_scores, completed_scores = (
        collect_column(holdout_df.filter(F.col("status") == s), "p_failed")
        for s in ("failed", "completed")
    )
    auc = (
        sum((f > c) + (f == c) / 2 for f in failed_scores for c in completed_scores)
        / len(failed_scores)
        / len(completed_scores)
    )
    assert auc > 0.7
    assert_rows(
        spark.read.parquet(f"{output_dir}/failure_ranking"),
        [(len(failed_scores), len(completed_scores), auc)],
    )


def test_saved_model_scores_match_trained_model(sample, trained):
    output_dir, scores_df = trained
    timestamped_df = sample("bank_transactions").dropna(subset="created_at")
    assert_rows(
        failure_model.score_transactions(timestamped_df, output_dir),
        collect_rows(scores_df.drop("held_out")),
    )


def test_ids_error_messages_and_holdout_labels_do_not_leak_into_model(
    sample, trained, dest
):
    status = F.when(F.col("created_at") >= HOLDOUT_START, "failed").otherwise(
        F.col("status")
    )
    overrides = {"status": status, "error_message": F.lit("x"), "id": -F.col("id")}
    modified_df = sample("bank_transactions").withColumns(overrides)
    scores_df = failure_model.train_failure_model(modified_df, dest, HOLDOUT_START)
    assert_rows(scores_df.withColumn("id", -F.col("id")), collect_rows(trained[1]))


def test_every_timestamped_transaction_gets_a_probability(
    spark, odd_dir, dest, no_broadcast
):
    transactions_df = load_table(spark, odd_dir, "bank_transactions")
    probabilities = collect_column(
        failure_model.train_failure_model(transactions_df, dest, HOLDOUT_START),
        "p_failed",
    )
    assert len(probabilities) == transactions_df.dropna(subset="created_at").count()
    assert all(0 < probability < 1 for probability in probabilities)


def test_double_postings_use_inclusive_one_minute_window(table):
    payment = {
        "account_number": "A",
        "transaction_type": "pay",
        "amount": Decimal("2.50"),
        "status": "completed",
    }
    postings = [
        {**payment, "created_at": at(seconds=second)} for second in (0, 0, 60, 120.001)
    ]
    postings.append({**payment, "created_at": at(seconds=121), "status": "failed"})
    duplicates_df = failures.double_postings(table("bank_transactions", postings))
    expected = [(at(seconds=second), 1, Decimal("2.50")) for second in (0, 60)]
    assert_rows(
        duplicates_df.select("created_at", "surplus_postings", "surplus_amount"),
        expected,
    )
