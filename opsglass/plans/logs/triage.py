"""Rule-based triage of error lines: known noise and recurring patterns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.functions.arrays import literal_array
from opsglass.functions.text import contains_any, mask_numbers
from opsglass.functions.times import utc_day
from opsglass.plans.logs.parsing import (
    JSON_FAILURE_TAG,
    PARSE_FAILURE_TAG,
    error_lines,
    is_error_line,
)

# Phrases that mark an error line as harmless, in order of precedence.
NOISE_PHRASES = ("with 0 errors", "will retry", "(ignored)")


def classify_line(noise_phrases: Sequence[str] = NOISE_PHRASES) -> Column:
    """Classify a processed line as `unparsed`, `routine`, `noise` (a known harmless error) or `real`."""
    return (
        F.when(
            F.arrays_overlap(
                "tags", literal_array([PARSE_FAILURE_TAG, JSON_FAILURE_TAG])
            ),
            "unparsed",
        )
        .when(~is_error_line(), "routine")
        .when(contains_any(F.col("text"), noise_phrases), "noise")
        .otherwise("real")
    )


def triage_error_lines(
    raw_logs: DataFrame, noise_phrases: Sequence[str] = NOISE_PHRASES
) -> DataFrame:
    """Label each distinct error line `noise` if it contains a noise phrase, and `real` otherwise."""
    matched_phrases = F.filter(
        literal_array(noise_phrases), lambda phrase: F.col("text").contains(phrase)
    )
    lines = (
        error_lines(raw_logs).select("line_id", "host", "log_type", "text").distinct()
    )
    verdict = F.when(F.col("noise_phrase").isNull(), "real").otherwise("noise")
    return lines.withColumn("noise_phrase", F.get(matched_phrases, 0)).select(
        *lines.columns, verdict.alias("verdict"), "noise_phrase"
    )


def error_patterns(raw_logs: DataFrame) -> DataFrame:
    """Group error lines by pattern and flag patterns first seen on the latest day of logs."""
    lines = error_lines(raw_logs).select(
        "line_id",
        "host",
        "log_type",
        "ingest_ts",
        mask_numbers(F.col("text")).alias("pattern"),
    )
    latest_day = raw_logs.agg(utc_day(F.max("ingest_ts"))).scalar()
    return (
        lines.distinct()
        .groupBy("log_type", "pattern")
        .agg(
            F.count("*").alias("line_count"),
            F.count_distinct("host").alias("hosts"),
            F.min("ingest_ts").alias("first_seen"),
            F.max("ingest_ts").alias("last_seen"),
        )
        .withColumn("is_new", utc_day("first_seen") == latest_day)
    )
