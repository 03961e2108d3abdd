"""Parsing and tagging of syslog and Apache error log lines. All functions also support streaming DataFrames."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.functions.arrays import add_tag, holds, literal_array
from opsglass.functions.documents import parse_json_object, json_string
from opsglass.functions.text import regexp_extract_groups, contains_any, null_if_empty
from opsglass.functions.times import parse_time
from opsglass.operators.reuse import with_column_evaluated_once

SYSLOG = "syslog"
APACHE = "apache_error"

# Tags that can be added to an event.
PARSE_FAILURE_TAG = "grok_parse_failed"
JSON_FAILURE_TAG = "_jsonparsefailure"
APACHE_CRITICAL_TAG = "apache_critical"
SYSLOG_ERROR_TAG = "syslog_error"

# Severities and keywords that mark a parsed line as an error. Both are case-sensitive.
CRITICAL_SEVERITIES = ("error", "crit")
ERROR_KEYWORDS = ("error", "Error", "ERROR", "failed", "Failed")

# The hosts' UTC offset, assumed for timestamps that do not include one.
HOST_TIMEZONE = "+03:00"

WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")
MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Regex and capture group names for each log format. The patterns are unanchored and can match anywhere in a line.
SYSLOG_FIELDS = ("syslog_timestamp", "hostname", "program", "pid", "text")
SYSLOG_PATTERN = (
    r"(\d{4}-\d{2}-\d{2}[T ]\d{2}:?\d{2}(?::?\d{2}(?:[.,]\d+)?)?(?:Z|[+-]\d{2}:?\d{2})?)"
    r" ([0-9A-Za-z][0-9A-Za-z.-]*) (\w+)(?:\[([1-9]\d*)\])?: (.*)"
)
APACHE_FIELDS = (
    "day",
    "month",
    "monthday",
    "time",
    "year",
    "module",
    "severity",
    "pid",
    "tid",
    "text",
)
APACHE_PATTERN = (
    rf"\[((?:{'|'.join(WEEKDAYS)})[a-z]*) ((?:{'|'.join(MONTHS)})[a-z]*)"
    r" (\d{1,2}) (\d{1,2}:\d{2}:\d{2}(?:[.,]\d+)?) (\d{4}|\d{2})\]"
    r" \[(.*?):(\w+)\] \[pid (\d+):tid (\d+)\] (.*)"
)
_LOG_FORMATS = {
    SYSLOG: (SYSLOG_PATTERN, SYSLOG_FIELDS),
    APACHE: (APACHE_PATTERN, APACHE_FIELDS),
}


def merge_sources(raw_logs: DataFrame, json_payloads: DataFrame) -> DataFrame:
    """Decode JSON log events and union them with the raw file lines into one event table.

    A payload that is not a JSON object is kept verbatim as the message and tagged, so that malformed
    input stays visible in the logs instead of being silently dropped.
    """
    lines = raw_logs.select(
        F.lit("file").alias("origin"),
        F.col("line_id").alias("origin_id"),
        "host",
        "ingest_ts",
        "log_type",
        "message",
        literal_array([]).alias("tags"),
    )
    payloads = json_payloads.filter(F.col("channel") == "logs").select(
        F.lit("json").alias("origin"),
        F.col("payload_id").alias("origin_id"),
        "host",
        "ingest_ts",
        F.col("body").alias("message"),
    )
    return lines.unionByName(decode_events(payloads))


def decode_events(lines: DataFrame) -> DataFrame:
    """Parse each `message` as a JSON event and extract its `log_type` and `message`, tagging parse failures."""
    event = F.col("event")
    fields = {
        "log_type": json_string(event["log_type"]),
        "message": F.when(event.isNull(), F.col("message")).otherwise(
            json_string(event["message"])
        ),
        "tags": add_tag(literal_array([]), event.isNull(), JSON_FAILURE_TAG),
    }
    decoded = with_column_evaluated_once(
        lines, "event", parse_json_object(F.col("message"), ["log_type", "message"])
    )
    return decoded.withColumns(fields).drop("event")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each `message` with the regex for its `log_type`, adding a `parsed` flag and the extracted fields.

    The fields of both formats are added, null where they do not apply; `text` is the message body.
    Process and thread IDs are cast to long and become null on overflow.
    """
    log_type = F.col("log_type")
    groups = F.col("_groups")
    extracted_groups = F.coalesce(
        *[
            F.when(
                log_type == type_name,
                regexp_extract_groups(F.col("message"), pattern, len(field_names)),
            )
            for type_name, (pattern, field_names) in _LOG_FORMATS.items()
        ]
    )
    is_parsed = F.coalesce(groups[0] != "", F.lit(False))

    def extract_field(name: str) -> Column:
        candidates = [
            F.when(is_parsed & (log_type == type_name), groups[field_names.index(name)])
            for type_name, (_, field_names) in _LOG_FORMATS.items()
            if name in field_names
        ]
        value = F.coalesce(*candidates)
        return (
            null_if_empty(value).try_cast("long") if name in ("pid", "tid") else value
        )

    fields = {
        name: extract_field(name)
        for name in dict.fromkeys(SYSLOG_FIELDS + APACHE_FIELDS)
    }
    return (
        with_column_evaluated_once(lines, "_groups", extracted_groups)
        .withColumns({"parsed": is_parsed, **fields})
        .drop("_groups")
    )


def tag_lines(
    parsed_lines: DataFrame,
    critical_severities: Sequence[str] = CRITICAL_SEVERITIES,
    error_keywords: Sequence[str] = ERROR_KEYWORDS,
) -> DataFrame:
    """Append to `tags` for lines that failed to parse and for lines that report an error."""
    log_type = F.col("log_type")
    tags = F.col("tags") if "tags" in parsed_lines.columns else literal_array([])
    tags = add_tag(
        tags, log_type.isin(*_LOG_FORMATS) & ~F.col("parsed"), PARSE_FAILURE_TAG
    )
    tags = add_tag(
        tags, F.col("severity").isin(*critical_severities), APACHE_CRITICAL_TAG
    )
    tags = add_tag(
        tags,
        (log_type == SYSLOG) & contains_any(F.col("text"), error_keywords),
        SYSLOG_ERROR_TAG,
    )
    return parsed_lines.withColumn("tags", tags)


def process_logs(lines: DataFrame) -> DataFrame:
    """Parse and tag lines in one pass. Every row is kept, and unsupported log types pass through unparsed.

    Already processed input is returned unchanged, so every analysis also accepts lines from the log store.
    """
    return lines if "parsed" in lines.columns else tag_lines(parse_lines(lines))


def is_error_line() -> Column:
    """Return whether a processed line has either of the two error tags."""
    return F.arrays_overlap(
        "tags", literal_array([APACHE_CRITICAL_TAG, SYSLOG_ERROR_TAG])
    )


def parse_event_time(zone: str = HOST_TIMEZONE) -> Column:
    """Return a line's event timestamp, or null if the timestamp is invalid or the line is unparsed."""

    def zero_pad(number: Column) -> Column:
        return F.lpad(number.cast("string"), 2, "0")

    month = F.array_position(literal_array(MONTHS), F.substring("month", 1, 3))
    hour_padding = F.when(F.instr("time", ":") == 2, "0").otherwise("")
    apache_time = F.concat(
        F.lpad("year", 4, "20"),
        F.lit("-"),
        zero_pad(month),
        F.lit("-"),
        zero_pad(F.col("monthday")),
        F.lit("T"),
        hour_padding,
        F.col("time"),
    )
    return parse_time(F.coalesce("syslog_timestamp", apache_time), zone)


def filter_supported_log_types(raw_logs: DataFrame) -> DataFrame:
    """Return the lines whose log type has a known format."""
    return raw_logs.filter(F.col("log_type").isin(*_LOG_FORMATS))


def error_lines(raw_logs: DataFrame) -> DataFrame:
    """Return the error-tagged lines with their text and origin. Duplicate deliveries are kept."""
    # Most lines contain no error keyword or severity, so a substring prefilter avoids running the regex on them.
    candidates = filter_supported_log_types(raw_logs).filter(
        contains_any(
            F.col("message"), dict.fromkeys(ERROR_KEYWORDS + CRITICAL_SEVERITIES)
        )
    )
    errors = process_logs(candidates).filter(is_error_line())
    return errors.select(
        "line_id",
        "host",
        "log_type",
        "ingest_ts",
        F.coalesce("program", "module").alias("origin"),
        "text",
    )


def _process_distinct_lines(raw_logs: DataFrame, log_type: str) -> DataFrame:
    lines = raw_logs.filter(F.col("log_type") == log_type)
    return process_logs(lines.select("line_id", "log_type", "message").distinct())


def apache_error_events(raw_logs: DataFrame, zone: str = HOST_TIMEZONE) -> DataFrame:
    """Return the ten parsed fields and the UTC event time of each distinct Apache error log line."""
    return _process_distinct_lines(raw_logs, APACHE).select(
        "line_id",
        "parsed",
        *APACHE_FIELDS[:-1],
        F.col("text").alias("error_message"),
        parse_event_time(zone).alias("event_ts"),
        holds(F.col("tags"), APACHE_CRITICAL_TAG).alias("critical"),
    )


def syslog_events(raw_logs: DataFrame, zone: str = HOST_TIMEZONE) -> DataFrame:
    """Return the five parsed fields and the UTC event time of each distinct syslog line."""
    return _process_distinct_lines(raw_logs, SYSLOG).select(
        "line_id",
        "parsed",
        *SYSLOG_FIELDS[:-1],
        F.col("text").alias("syslog_message"),
        parse_event_time(zone).alias("event_ts"),
        holds(F.col("tags"), SYSLOG_ERROR_TAG).alias("has_error"),
    )
