"""The log store: a table partitioned by log type and day, where each partition is a daily index."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsglass.functions.numbers import is_measured
from opsglass.functions.text import glob_match, null_if_empty
from opsglass.functions.times import format_date_label, timestamp_literal, utc_day
from opsglass.operators.filters import range_filter
from opsglass.operators.lookup import lookup_join
from opsglass.operators.ranking import total_count
from opsglass.operators.reuse import materialize, with_column_evaluated_once
from opsglass.plans.health.rules import DEFAULT_RULES
from opsglass.plans.health.state import get_latest_readings
from opsglass.plans.logs.parsing import HOST_TIMEZONE, process_logs, parse_event_time
from opsglass.session import overridden
from opsglass.sources.log_files import SMALL_FILES_CONF, LogSource, read_log_files
from opsglass.sources.sinks import append_new, read_stored, overwrite_table

LOG_TABLE = "logs"
EVENT_TIME_TABLE = "logs_by_event_time"
INDEX_COLUMNS = ("type_key", "log_date")
# Log types are untrusted input, so only path-safe ones are used as partition values. Others are MD5-hashed.
_PLAIN_TYPE = r"\A[a-z][a-z0-9_-]{0,63}\z"
_DIGESTED = "md5."

LOG_SCHEMA = """
    line_id bigint, host string, source_file string, ingest_ts timestamp, message string, parsed boolean,
    syslog_timestamp string, hostname string, program string, pid bigint, text string,
    day string, month string, monthday string, time string, year string, module string,
    severity string, tid bigint, tags array<string>, log_type string, type_key string, log_date date
"""


def route_to_indices(
    events: DataFrame, time_col: Column | str = "ingest_ts"
) -> DataFrame:
    """Add the daily index partition columns, derived from the log type (`unknown` if missing) and UTC day."""
    log_type = F.coalesce(null_if_empty(F.col("log_type")), F.lit("unknown"))
    type_key = F.when(log_type.rlike(_PLAIN_TYPE), log_type).otherwise(
        F.concat(F.lit(_DIGESTED), F.md5(log_type))
    )
    return events.withColumns(
        {"log_type": log_type, "type_key": type_key, "log_date": utc_day(time_col)}
    )


def index_name(type_col: str = "log_type") -> Column:
    """A routed event's index, such as `syslog-2026.03.02`."""
    return F.concat(type_col, F.lit("-"), format_date_label("log_date")).alias(
        "index_name"
    )


def ingest_logs(raw_logs: DataFrame, dest: str) -> DataFrame:
    """Parse and tag raw log lines, then append them to the index for their log type and ingest day.

    Unparsed lines are tagged and stored too. Lines already in the store are skipped, but duplicates
    are preserved up to the highest number of copies seen in any single batch.
    """
    events = route_to_indices(process_logs(raw_logs.drop("triage_label")))
    append_new(events, dest, LOG_TABLE, ["line_id"], INDEX_COLUMNS, keep_repeats=True)
    return read_data_view(raw_logs.sparkSession, dest)


def read_data_view(
    spark: SparkSession,
    store: str,
    pattern: str = "*",
    first_day: date | None = None,
    last_day: date | None = None,
    table: str = LOG_TABLE,
) -> DataFrame:
    """Read the indices matching a glob pattern, such as `syslog-*`, and a date range as one DataFrame.

    Partition pruning skips other indices, except that hashed log types cannot be pruned by pattern.
    `table` can also be the event-time table or the output table of a log stream.
    """
    stored = read_stored(spark, store, table, LOG_SCHEMA).select(index_name(), "*")
    partition_filter = glob_match(index_name("type_key"), pattern) | F.col(
        "type_key"
    ).startswith(_DIGESTED)
    matched = stored.filter(
        partition_filter & glob_match(F.col("index_name"), pattern)
    ).drop("type_key")
    return range_filter(matched, "log_date", gte=first_day, lte=last_day)


def index_doc_counts(raw_logs: DataFrame) -> DataFrame:
    """Count documents and duplicate deliveries per daily index, along with the overall document total."""
    doc_count = F.count("*")
    counts = (
        route_to_indices(raw_logs)
        .groupBy("log_type", "log_date")
        .agg(
            doc_count.alias("docs"),
            (doc_count - F.count_distinct("line_id")).alias("redelivered"),
        )
    )
    return counts.select(
        index_name(), "docs", "redelivered", total_count(raw_logs).alias("total_docs")
    )


def reindex_by_event_time(
    raw_logs: DataFrame, dest: str, zone: str = HOST_TIMEZONE
) -> DataFrame:
    """Store log lines partitioned by event date rather than ingest date.

    Lines without a valid event time fall back to ingest time. Late-arriving lines are appended to
    their day's partition. Returns per-index counts of all lines, moved lines and fallback lines.
    """
    lines = process_logs(raw_logs.drop("triage_label"))
    timestamped = with_column_evaluated_once(
        lines, "written_ts", parse_event_time(zone)
    )
    events = route_to_indices(timestamped, F.coalesce("written_ts", "ingest_ts"))
    append_new(
        events, dest, EVENT_TIME_TABLE, ["line_id"], INDEX_COLUMNS, keep_repeats=True
    )

    stored = read_stored(raw_logs.sparkSession, dest, EVENT_TIME_TABLE, events.schema)
    counts = stored.groupBy("log_type", "log_date").agg(
        F.count("*").alias("docs"),
        F.count_if(utc_day("ingest_ts") != F.col("log_date")).alias("moved_in"),
        F.count_if(F.col("written_ts").isNull()).alias("fallback_docs"),
    )
    return counts.select(index_name(), "docs", "moved_in", "fallback_docs")


def list_expired_logs(
    raw_logs: DataFrame,
    host_readings: DataFrame,
    dest: str,
    as_of: datetime,
    keep: timedelta = timedelta(days=3),
    disk_critical: float = DEFAULT_RULES.disk_critical,
) -> DataFrame:
    """Write the list of lines past the retention period `keep` on hosts with critical disk usage. Deletes nothing."""
    disk_pct = F.col("disk_pct")
    latest_readings = get_latest_readings(
        host_readings.select("host", "ts", "reading_id", "disk_pct"), as_of
    )
    critical_hosts = materialize(
        latest_readings.filter(
            is_measured(disk_pct) & (disk_pct > disk_critical)
        ).select("host")
    )
    old_logs = raw_logs.filter(F.col("ingest_ts") < timestamp_literal(as_of - keep))
    expired = lookup_join(
        old_logs.select("line_id", "host", "log_type", "ingest_ts"),
        critical_hosts,
        ["host"],
        "left_semi",
    )
    return overwrite_table(expired.distinct(), dest, "expired_logs")


def account_for_files(spark: SparkSession, sources: Sequence[LogSource]) -> DataFrame:
    """Read log files and count lines, distinct lines and characters per log type."""
    lines = read_log_files(spark, sources)
    length = F.length("message")
    totals = (
        lines.groupBy("log_type", "message")
        .agg(F.count("*").alias("copies"))
        .groupBy("log_type")
        .agg(
            F.sum("copies").alias("line_count"),
            F.count("*").alias("distinct_lines"),
            F.sum(F.col("copies") * length).alias("total_chars"),
            F.max(length).alias("longest_chars"),
        )
    )
    with overridden(spark, SMALL_FILES_CONF):
        return materialize(totals)
