"""Streaming health checks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsglass.plans.health.events import (
    EVENT_TABLE,
    append_health_events,
    read_event_history,
)
from opsglass.plans.health.rules import DEFAULT_RULES, HealthRules
from opsglass.streaming.running import EVERY_MINUTE, Schedule, start_foreach_batch


def monitor_health(
    host_readings: DataFrame,
    dest: str,
    rules: HealthRules = DEFAULT_RULES,
    schedule: Schedule = EVERY_MINUTE,
) -> StreamingQuery:
    """Classify readings as they arrive and append each reading's events to the history exactly once."""

    def process_batch(batch_df: DataFrame, _: str) -> None:
        append_health_events(batch_df, dest, rules)

    return start_foreach_batch(
        host_readings, process_batch, dest, EVENT_TABLE, schedule
    )


def event_summary(spark: SparkSession, store: str) -> DataFrame:
    """Return the stored event count and the first and last timestamps per host, check and level."""
    return (
        read_event_history(spark, store)
        .groupBy("host", "check_name", "level")
        .agg(
            F.count("*").alias("events"),
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
        )
    )
