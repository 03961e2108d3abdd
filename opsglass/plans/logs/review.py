"""Daily log review, computed from the log store without re-parsing lines."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsglass.functions.times import recency_key
from opsglass.plans.logs.indices import read_data_view
from opsglass.plans.logs.parsing import is_error_line, filter_supported_log_types
from opsglass.plans.logs.quality import parse_failure_report
from opsglass.plans.logs.triage import (
    NOISE_PHRASES,
    error_patterns,
    classify_line,
    triage_error_lines,
)
from opsglass.sources.sinks import overwrite_table


def review_stored_logs(
    spark: SparkSession,
    store: str,
    dest: str,
    first_day: date | None = None,
    last_day: date | None = None,
    noise_phrases: Sequence[str] = NOISE_PHRASES,
) -> DataFrame:
    """Write and return `log_review`, a daily summary of real errors by program or module.

    Also writes the triage, error-pattern and parse-failure reports.
    """
    stored_logs = read_data_view(spark, store, first_day=first_day, last_day=last_day)
    overwrite_table(
        triage_error_lines(stored_logs, noise_phrases), dest, "triaged_errors"
    )
    overwrite_table(error_patterns(stored_logs), dest, "error_patterns")
    overwrite_table(parse_failure_report(stored_logs), dest, "parse_failures")
    return overwrite_table(
        _aggregate_by_origin(filter_supported_log_types(stored_logs), noise_phrases),
        dest,
        "log_review",
    )


def _aggregate_by_origin(
    stored_logs: DataFrame, noise_phrases: Sequence[str]
) -> DataFrame:
    is_real_error = classify_line(noise_phrases) == "real"
    group_keys = ["day", "log_type", "origin"]
    lines = stored_logs.select(
        "line_id",
        "host",
        F.col("log_date").alias("day"),
        "log_type",
        F.coalesce("program", "module").alias("origin"),
        is_error_line().alias("is_error"),
        F.when(is_real_error, F.col("text")).alias("real_text"),
        F.when(is_real_error, recency_key("ingest_ts", "line_id")).alias("recency"),
    )
    # Pre-aggregate routine lines to a count per host, because selecting the latest text requires a sort.
    deduplicated = lines.distinct().drop("line_id")
    count = F.col("count")
    return (
        deduplicated.groupBy(*deduplicated.columns)
        .count()
        .groupBy(*group_keys)
        .agg(
            F.sum(count).alias("line_count"),
            F.count_distinct("host").alias("hosts"),
            F.sum(F.when(F.col("is_error"), count).otherwise(0)).alias("error_lines"),
            F.count("recency").alias("real_errors"),
            F.max_by("real_text", "recency").alias("latest_real_text"),
        )
    )
