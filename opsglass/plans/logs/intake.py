"""Incremental ingestion of host log files into the log store."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsglass.functions.times import utc_day
from opsglass.operators.lookup import lookup_join
from opsglass.operators.reuse import materialize
from opsglass.plans.logs.indices import (
    INDEX_COLUMNS,
    LOG_TABLE,
    read_data_view,
    route_to_indices,
)
from opsglass.plans.logs.parsing import decode_events, process_logs
from opsglass.plans.logs.triage import NOISE_PHRASES, classify_line
from opsglass.sources.log_files import (
    LogSource,
    compute_file_ids,
    compact_log_files,
    with_line_ids,
)
from opsglass.sources.sinks import append_new, read_stored

JSON_LOG_TYPE = "json"
FILE_TABLE = "log_files"


def ingest_files(
    spark: SparkSession,
    sources: Sequence[LogSource],
    dest: str,
    noise_phrases: Sequence[str] = NOISE_PHRASES,
) -> DataFrame:
    """Parse, tag and append log file lines to the daily indices, then triage all stored lines.

    A `json` source contains one JSON log event per line. Files are identified by their first line,
    so a file that has grown or been rotated since the last run adds only its new lines.
    """
    lines = compact_log_files(spark, sources)
    files = materialize(compute_file_ids(lines))
    lines_with_file_id = lookup_join(
        lines, files, ["source_file", "log_type", "ingest_ts"]
    )
    stored_ids = read_data_view(
        spark, dest, first_day=_register_files(files, dest)
    ).select("line_id")
    new_lines = with_line_ids(lines_with_file_id, F.col("file_id")).join(
        stored_ids, "line_id", "left_anti"
    )
    append_new(
        build_file_events(new_lines, sources),
        dest,
        LOG_TABLE,
        ["line_id"],
        INDEX_COLUMNS,
    )
    return read_data_view(spark, dest).withColumn(
        "verdict", classify_line(noise_phrases)
    )


def build_file_events(lines: DataFrame, sources: Sequence[LogSource]) -> DataFrame:
    """Parse, tag and route lines to daily indices, decoding lines from `json` sources first."""
    is_json = F.col("log_type") == JSON_LOG_TYPE
    events = process_logs(lines.filter(~is_json))
    if any(source.log_type == JSON_LOG_TYPE for source in sources):
        events = events.unionByName(process_logs(decode_events(lines.filter(is_json))))
    return route_to_indices(events)


def _register_files(files: DataFrame, dest: str) -> date | None:
    """Record the files' ingest dates and return the earliest partition date that could contain their lines."""
    file_dates = files.select("file_id", utc_day("ingest_ts").alias("day")).distinct()
    append_new(file_dates, dest, FILE_TABLE, ["file_id", "day"], ["day"])
    registry = read_stored(files.sparkSession, dest, FILE_TABLE, file_dates.schema)
    return registry.join(files, "file_id", "left_semi").agg(F.min("day")).first()[0]
