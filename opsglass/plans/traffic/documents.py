"""Ingestion, deduplication and export of JSON request documents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsglass.functions.documents import (
    parse_json_object,
    json_field,
    json_integer,
    json_string,
    to_json_object,
)
from opsglass.functions.times import format_date_label, format_time, parse_time, utc_day
from opsglass.operators.reuse import cached, with_column_evaluated_once
from opsglass.sources import folders
from opsglass.sources.log_files import (
    LogSource,
    to_json_payloads,
    compact_log_files,
    with_line_ids,
)
from opsglass.sources.schemas import SCHEMAS
from opsglass.sources.sinks import (
    append_new,
    read_stored,
    overwrite_table,
    overwrite_text,
)

REQUEST_TABLE = "requests"
QUARANTINE_TABLE = "rejected_requests"
QUARANTINE_SCHEMA = "payload_id bigint, host string, ingest_ts timestamp, body string, reject_reason string"
REQUEST_CHANNEL = "requests"
EXPORT_DIR = "request_documents"
MIN_ERROR_STATUS = 400

# Request document fields and their Spark SQL types.
DOCUMENT_FIELDS = {
    "timestamp": "string",
    "ip": "string",
    "method": "string",
    "endpoint": "string",
    "status": "int",
    "response_ms": "int",
    "bytes": "bigint",
    "is_error": "boolean",
}
_STRING_FIELDS = ("ip", "method", "endpoint")
_NUMERIC_FIELDS = ("status", "response_ms", "bytes")
_TIMESTAMP_PATTERN = (
    r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?(?:Z|[+-]\d\d:\d\d)?\z"
)


def flag_errors(requests: DataFrame, min_status: int = MIN_ERROR_STATUS) -> DataFrame:
    """Set `is_error` from the HTTP status; it is null if the status is null."""
    return requests.withColumn("is_error", F.col("status") >= min_status)


def decode_requests(json_payloads: DataFrame) -> DataFrame:
    """Parse request payloads into typed columns and set `reject_reason` on invalid ones.

    The sender's own error flag is not trusted; `is_error` is derived from the status.
    """
    document = F.col("document")
    payloads = json_payloads.filter(F.col("channel") == REQUEST_CHANNEL).drop("channel")
    fields = parse_json_object(
        F.col("body"), ["timestamp", *_STRING_FIELDS, *_NUMERIC_FIELDS]
    )
    decoded = with_column_evaluated_once(payloads, "document", fields)

    raw_timestamp = json_string(document["timestamp"])
    request = F.struct(
        parse_time(
            F.when(raw_timestamp.rlike(_TIMESTAMP_PATTERN), raw_timestamp)
        ).alias("ts"),
        *[json_string(document[name]).alias(name) for name in _STRING_FIELDS],
        *[
            json_integer(document[name], DOCUMENT_FIELDS[name]).alias(name)
            for name in _NUMERIC_FIELDS
        ],
    )
    typed = decoded.select("*", F.inline(F.array(request)))

    numeric_cast_failures = [
        document[name].isNotNull() & F.col(name).isNull() for name in _NUMERIC_FIELDS
    ]
    reject_reason = (
        F.when(document.isNull(), "bad_json")
        .when(F.col("ts").isNull(), "bad_timestamp")
        .when(F.greatest(*numeric_cast_failures), "bad_number")
    )
    return (
        flag_errors(typed).withColumn("reject_reason", reject_reason).drop("document")
    )


def store_requests(
    json_payloads: DataFrame, dest: str, batch_id: str | None = None
) -> None:
    """Append valid request documents to the request table and quarantine invalid ones with a reason.

    Payloads already in their target table are skipped. See `append_new` for how to choose a `batch_id`.
    """
    is_rejected = F.col("reject_reason").isNotNull()
    decoded = decode_requests(json_payloads).withColumns(
        {
            "ingest_date": utc_day("ingest_ts"),
            "body": F.when(is_rejected, F.col("body")),
        }
    )
    with cached(decoded):
        accepted = decoded.filter(~is_rejected).drop("body", "reject_reason")
        accepted = accepted.withColumnRenamed("payload_id", "request_id")
        quarantined = decoded.filter(is_rejected).select(
            *StructType.fromDDL(QUARANTINE_SCHEMA).names, "ingest_date"
        )
        append_new(
            accepted, dest, REQUEST_TABLE, ["request_id"], ["ingest_date"], batch_id
        )
        append_new(
            quarantined,
            dest,
            QUARANTINE_TABLE,
            ["payload_id"],
            ["ingest_date"],
            batch_id,
        )


def read_ingest_results(spark: SparkSession, store: str) -> DataFrame:
    """Read all stored payloads: accepted ones with their fields and quarantined ones with their `reject_reason`."""
    accepted = read_stored(spark, store, REQUEST_TABLE, SCHEMAS["access_logs"])
    quarantined = read_stored(spark, store, QUARANTINE_TABLE, QUARANTINE_SCHEMA).drop(
        "body"
    )
    results = accepted.withColumnRenamed("request_id", "payload_id").unionByName(
        quarantined, allowMissingColumns=True
    )
    return results.select(
        "payload_id",
        "host",
        "ts",
        *_STRING_FIELDS,
        *_NUMERIC_FIELDS,
        "is_error",
        "reject_reason",
        "ingest_ts",
    )


def ingest_requests(json_payloads: DataFrame, dest: str) -> DataFrame:
    """Store valid request documents, quarantine invalid ones, and return the result for every stored payload."""
    store_requests(json_payloads, dest)
    return read_ingest_results(json_payloads.sparkSession, dest).drop("ingest_ts")


def ingest_request_files(
    spark: SparkSession, path: str, dest: str, host: str | None = None
) -> DataFrame:
    """Ingest request documents from JSON Lines files. `host` defaults to each file's parent directory name."""
    lines = with_line_ids(
        compact_log_files(spark, [LogSource(REQUEST_CHANNEL, path, host)])
    )
    return ingest_requests(to_json_payloads(lines, REQUEST_CHANNEL), dest)


def collapse_resends(access_logs: DataFrame, dest: str) -> DataFrame:
    """Deduplicate resent requests, keeping the earliest ingested record of each and counting its copies."""
    order_cols = ["ingest_ts", "request_id"]
    data_cols = [name for name in access_logs.columns if name != "copies"]
    copy_count = F.sum("copies") if "copies" in access_logs.columns else F.count("*")
    deduplicated = (
        access_logs.groupBy(*[name for name in data_cols if name not in order_cols])
        .agg(F.min(F.struct(*order_cols)).alias("first"), copy_count.alias("copies"))
        .select("*", "first.*")
    )
    return overwrite_table(
        deduplicated.select(*data_cols, "copies"), dest, "distinct_requests"
    )


def export_requests(access_logs: DataFrame, dest: str) -> DataFrame:
    """Write the requests as JSON Lines partitioned by ingest date, overwriting any previous export.

    Returns the documents read back from the exported files.
    """
    documents = access_logs.withColumn("timestamp", format_time("ts", "iso")).select(
        to_json_object("request_id", *DOCUMENT_FIELDS),
        format_date_label(utc_day("ingest_ts")).alias("folder"),
    )
    overwrite_text(documents, dest, EXPORT_DIR, ["folder"])

    # An empty export has no directories to infer the partition column from, so the schema supplies it.
    schema = StructType.fromDDL("value string, folder string")
    exported = access_logs.sparkSession.read.text(
        folders.join_path(dest, EXPORT_DIR)
    ).to(schema)
    document = F.col("value")
    request_id = json_field(document, "$.request_id", "bigint")
    return exported.select(
        request_id.alias("request_id"), "folder", document.alias("document")
    )
