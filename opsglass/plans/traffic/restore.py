"""Restore exported request documents to a table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from opsglass.functions.documents import (
    parse_json_object,
    json_boolean,
    json_integer,
    json_string,
)
from opsglass.functions.times import parse_time, utc_day
from opsglass.operators.reuse import cached, with_column_evaluated_once
from opsglass.plans.traffic.documents import DOCUMENT_FIELDS
from opsglass.session import overridden
from opsglass.sources.log_files import parent_dir_name
from opsglass.sources.sinks import append_new, read_stored
from opsglass.sources.tables import require_path

RESTORED_TABLE = "restored_requests"
UNREADABLE_TABLE = "unreadable_documents"


def restore_requests(spark: SparkSession, export: str, dest: str) -> DataFrame:
    """Restore requests from a date-partitioned JSON Lines export, preserving the exported values.

    A line is quarantined with its file path if it is not a JSON object, lacks a `request_id`, has a field
    of the wrong type or is outside a date directory. Requests already in the table are skipped.
    """
    require_path(spark, export, "export")
    lines = spark.read.text(export, recursiveFileLookup=True).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("source_file"),
        utc_day("_metadata.file_modification_time").alias("file_day"),
    )
    field_types = {"request_id": "bigint", **DOCUMENT_FIELDS}
    document = F.col("document")
    decoded = with_column_evaluated_once(
        lines.filter(F.col("line") != ""),
        "document",
        parse_json_object(F.col("line"), [*field_types]),
    )

    parsers = {"string": json_string, "boolean": json_boolean}
    field_exprs = {
        name: (
            parsers[dtype](document[name])
            if dtype in parsers
            else json_integer(document[name], dtype)
        )
        for name, dtype in field_types.items()
    }
    field_exprs["timestamp"] = parse_time(field_exprs["timestamp"])
    date_label = F.regexp_extract(
        parent_dir_name("source_file"), r"\A\d{4}\.\d\d\.\d\d\z", 0
    )
    typed = decoded.withColumns(
        {
            "ingest_day": F.translate(date_label, ".", "-").try_cast("date"),
            **field_exprs,
        }
    )
    cast_failures = [
        document[name].isNotNull() & F.col(name).isNull() for name in field_types
    ]
    is_invalid = F.greatest(
        F.col("request_id").isNull(), F.col("ingest_day").isNull(), *cast_failures
    )

    with cached(
        typed.withColumn("line", F.when(is_invalid, F.col("line"))).drop("document")
    ) as classified:
        requests = classified.filter(F.col("line").isNull()).select(
            "request_id", "ingest_day", *DOCUMENT_FIELDS
        )
        requests = _deduplicate_requests(requests.withColumnRenamed("timestamp", "ts"))
        line_id = F.xxhash64("source_file", "line").alias("line_id")
        quarantined = classified.dropna(subset="line").select(
            line_id, "source_file", "line", "file_day"
        )
        append_new(requests, dest, RESTORED_TABLE, ["request_id"], ["ingest_day"])
        append_new(quarantined, dest, UNREADABLE_TABLE, ["line_id"], ["file_day"])
    return read_stored(spark, dest, RESTORED_TABLE, requests.schema)


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate rows. Duplicates share an ID, so full rows are compared only on days with a repeated ID."""
    epoch_day = F.unix_date("ingest_day")
    duplicate_ids = (
        requests.groupBy("ingest_day", "request_id").count().filter(F.col("count") > 1)
    )
    # IDs compress so well that AQE's size-based partition coalescing would give each task far too many rows.
    with overridden(
        requests.sparkSession,
        {"spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        [(affected_days,)] = duplicate_ids.agg(F.collect_set(epoch_day)).collect()
    return requests.filter(~epoch_day.isin(affected_days)).unionByName(
        requests.filter(epoch_day.isin(affected_days)).distinct()
    )
