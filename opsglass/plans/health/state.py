"""Current fleet state: the latest reading per host, and hosts that have stopped reporting."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from opsglass.functions.times import timestamp_literal, recency_key, utc_day
from opsglass.operators.filters import range_filter
from opsglass.operators.lookup import lookup_join
from opsglass.operators.ranking import latest_per_key
from opsglass.operators.reuse import materialize
from opsglass.sources.merges import read_snapshot, write_snapshot

STATE_TABLE = "host_state"
STATE_SCHEMA = """
    host string, reading_id bigint, ts timestamp, disk_pct double, mem_pct double, loadavg string,
    cluster_status string
"""
_READING_ORDER_COLUMNS = ("ts", "reading_id")


def get_latest_readings(
    host_readings: DataFrame, as_of: datetime | None = None
) -> DataFrame:
    """Return each host's latest reading at or before `as_of`, without forward-filling nulls.

    The latest IDs are computed first to avoid sorting or shuffling the array columns of older readings.
    """
    readings_as_of = range_filter(host_readings, "ts", lte=as_of)
    latest_ids = materialize(
        readings_as_of.groupBy("host").agg(
            F.max_by("reading_id", recency_key(*_READING_ORDER_COLUMNS)).alias(
                "reading_id"
            )
        )
    )
    return lookup_join(
        readings_as_of, latest_ids, ["host", "reading_id"], "left_semi"
    ).distinct()


def merge_readings(host_readings: DataFrame, dest: str) -> None:
    """Upsert one batch into the host state table. A late-arriving older reading never overwrites a newer one."""
    state = read_snapshot(host_readings.sparkSession, dest, STATE_TABLE, STATE_SCHEMA)
    merged = latest_per_key(
        state.unionByName(host_readings.select(*state.columns)),
        ["host"],
        _READING_ORDER_COLUMNS,
    )
    write_snapshot(merged, dest, STATE_TABLE)


def upsert_host_state(host_readings: DataFrame, dest: str) -> DataFrame:
    """Upsert readings into the host state table, one batch per ingestion date.

    The merge is idempotent, so every date in the input is merged even if it was already processed.
    """
    ingest_date = utc_day("ingest_ts").alias("arrival_day")
    readings = host_readings.select(
        ingest_date, *StructType.fromDDL(STATE_SCHEMA).names
    )
    batches = materialize(
        latest_per_key(readings, ["arrival_day", "host"], _READING_ORDER_COLUMNS)
    )
    for (day,) in sorted(batches.select("arrival_day").distinct().collect()):
        merge_readings(batches.filter(F.col("arrival_day") == day), dest)
    return read_snapshot(host_readings.sparkSession, dest, STATE_TABLE, STATE_SCHEMA)


def silent_hosts(
    fleet_hosts: DataFrame,
    host_readings: DataFrame,
    raw_logs: DataFrame,
    as_of: datetime,
    patience: timedelta = timedelta(minutes=5),
) -> DataFrame:
    """Return the inventory and reporting status of every known host, to identify monitoring gaps."""
    inventory = fleet_hosts.select("host", F.lit(True).alias("listed"))
    readings = range_filter(host_readings, "ts", lte=as_of).select("host", "ts")
    logs = range_filter(raw_logs, "ingest_ts", lte=as_of).select("host", "ingest_ts")
    hosts = (
        inventory.unionByName(readings, allowMissingColumns=True)
        .unionByName(logs, allowMissingColumns=True)
        .groupBy("host")
        .agg(
            (F.count("listed") > 0).alias("listed"),
            F.max("ts").alias("last_reading"),
            F.max("ingest_ts").alias("last_log"),
        )
    )
    last_ts = F.col("last_reading")
    state = (
        F.when(last_ts.isNull(), "never")
        .when(last_ts < timestamp_literal(as_of - patience), "stale")
        .otherwise("reporting")
    )
    return hosts.withColumn("agent_state", state)
