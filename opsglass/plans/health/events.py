"""Health events: a level, a message and an action for every check of every reading.

Actions are informational text for the on-call engineer. This module never restarts or deletes anything.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from opsglass.functions.numbers import one_decimal
from opsglass.functions.text import format_message
from opsglass.plans.health.rules import (
    CRITICAL,
    DEFAULT_RULES,
    INFO,
    WARNING,
    HealthRules,
    cluster_level,
    deduplicate_readings,
    top_process,
)
from opsglass.sources.sinks import (
    HOURLY_PARTITION_COLUMNS,
    append_new,
    hourly_partition_values,
    read_stored,
)

EVENT_TABLE = "health_events"
EVENT_SCHEMA = """
    reading_id bigint, check_name string, service string, host string, ts timestamp,
    level string, message string, action string
"""
_CLUSTER_RESPONSE_COLUMNS = ("cluster_status", "cluster_error")

# Maps check name -> outcome -> (level, message template, action template).
EVENT_TEMPLATES = {
    "disk": {
        INFO: (INFO, "Disk OK: {pct}% used", "none"),
        WARNING: (WARNING, "Disk warning: {pct}% used on /", "none — monitoring"),
        CRITICAL: (
            CRITICAL,
            "Disk critical: {pct}% used on /",
            "clean journal logs older than 3 days",
        ),
    },
    "memory": {
        INFO: (INFO, "Memory OK: {pct}% used", "none"),
        WARNING: (WARNING, "Memory warning: {pct}% used", "none — monitoring"),
        CRITICAL: (
            CRITICAL,
            "Memory critical: {pct}% used.{culprit}",
            "reported top process — manual intervention needed",
        ),
    },
    "service": {
        "up": (INFO, "Service OK: {service}", "none"),
        "down": (CRITICAL, "Service DOWN: {service}", "restart {service}"),
        "restarted": (
            CRITICAL,
            "Service DOWN: {service}",
            "restarted {service} successfully",
        ),
        "restart failed": (
            CRITICAL,
            "Service DOWN: {service}",
            "failed to restart {service}: {stderr}",
        ),
    },
    "elasticsearch": {
        INFO: (INFO, "Cluster status: green", "none"),
        WARNING: (WARNING, "Cluster status: yellow", "expected on single node"),
        CRITICAL: (
            CRITICAL,
            "Elasticsearch: RED — data loss risk!",
            "immediate investigation required",
        ),
        "unreachable": (
            CRITICAL,
            "Cannot connect to Elasticsearch: {error}",
            "check if container is running",
        ),
    },
}
TOP_PROCESS_TEMPLATE = " Top process: {name} ({share}%)"


def build_health_event(
    check_name: str, outcome: Column, **template_values: Column
) -> Column:
    """Build the event struct for a check outcome from its template, or null if there is no outcome."""
    branches = [
        F.when(
            outcome == outcome_name,
            F.struct(
                F.lit(check_name).alias("check_name"),
                template_values.get("service", F.lit(None).cast("string")).alias(
                    "service"
                ),
                F.lit(level).alias("level"),
                format_message(message, **template_values).alias("message"),
                format_message(action, **template_values).alias("action"),
            ),
        )
        for outcome_name, (level, message, action) in EVENT_TEMPLATES[
            check_name
        ].items()
    ]
    return F.coalesce(*branches)


def _disk_check(rules: HealthRules) -> Column:
    disk_pct = F.col("disk_pct")
    return F.array(
        build_health_event(
            "disk", rules.disk_level(disk_pct), pct=one_decimal(disk_pct)
        )
    )


def _with_top_process(host_readings: DataFrame, rules: HealthRules) -> DataFrame:
    """Extract the top process of critical memory readings early to avoid shuffling the process arrays."""
    is_critical = rules.memory_level(F.col("mem_pct")) == CRITICAL
    return host_readings.withColumn("culprit", F.when(is_critical, top_process()))


def _memory_check(rules: HealthRules) -> Column:
    mem_pct = F.col("mem_pct")
    process = F.col("culprit")
    name = F.coalesce(process["name"], F.lit("unknown"))
    process_pct = one_decimal(process["memory_percent"])
    process_text = F.when(
        process.isNotNull(),
        format_message(TOP_PROCESS_TEMPLATE, name=name, share=process_pct),
    )
    return F.array(
        build_health_event(
            "memory",
            rules.memory_level(mem_pct),
            pct=one_decimal(mem_pct),
            culprit=process_text,
        )
    )


def _service_check(rules: HealthRules) -> Column:
    def build_service_event(entry: Column) -> Column:
        outcome = (
            F.when(entry["probe_rc"] == 0, "up")
            .when(entry["restart_rc"].isNull(), "down")
            .when(entry["restart_rc"] == 0, "restarted")
            .otherwise("restart failed")
        )
        return build_health_event(
            "service", outcome, service=entry["service"], stderr=entry["restart_stderr"]
        )

    return F.transform(rules.probed_services(), build_service_event)


def _cluster_check() -> Column:
    outcome = F.when(F.col("cluster_status").isNull(), "unreachable").otherwise(
        cluster_level()
    )
    return F.array(
        build_health_event("elasticsearch", outcome, error=F.col("cluster_error"))
    )


def _run_checks(
    host_readings: DataFrame, extra_dedup_keys: Sequence[str], *checks: Column
) -> DataFrame:
    """Evaluate checks, each an array of events, over the deduplicated readings in a single pass."""
    events = deduplicate_readings(host_readings, *extra_dedup_keys).withColumn(
        "event", F.explode(F.concat(*checks))
    )
    event_cols = [f"event.{name}" for name in ("level", "message", "action")]
    partition_cols = [
        name for name in HOURLY_PARTITION_COLUMNS if name in host_readings.columns
    ]
    return events.filter(F.col("event").isNotNull()).select(
        "reading_id",
        "event.check_name",
        "event.service",
        "host",
        "ts",
        *event_cols,
        *partition_cols,
    )


def disk_events(
    host_readings: DataFrame, rules: HealthRules = DEFAULT_RULES
) -> DataFrame:
    """Return a disk event for each reading with a successful disk probe."""
    return _run_checks(host_readings, [], _disk_check(rules)).drop(
        "check_name", "service"
    )


def memory_events(
    host_readings: DataFrame, rules: HealthRules = DEFAULT_RULES
) -> DataFrame:
    """Return a memory event for each reading with a successful probe. Critical events include the top process."""
    events = _run_checks(
        _with_top_process(host_readings, rules), ["culprit"], _memory_check(rules)
    )
    return events.drop("check_name", "service")


def service_events(
    host_readings: DataFrame, rules: HealthRules = DEFAULT_RULES
) -> DataFrame:
    """Return an event per reading and monitored service. A down service is critical even if restarted."""
    return _run_checks(host_readings, ["services"], _service_check(rules)).drop(
        "check_name"
    )


def cluster_events(host_readings: DataFrame) -> DataFrame:
    """Return an Elasticsearch health event per reading, distinguishing an unreachable cluster from red status."""
    return _run_checks(host_readings, _CLUSTER_RESPONSE_COLUMNS, _cluster_check()).drop(
        "check_name", "service"
    )


def health_events(
    host_readings: DataFrame, rules: HealthRules = DEFAULT_RULES
) -> DataFrame:
    """Return the events of all four checks. A failed probe does not affect the events of other checks."""
    checks = (
        _disk_check(rules),
        _memory_check(rules),
        _service_check(rules),
        _cluster_check(),
    )
    return _run_checks(
        _with_top_process(host_readings, rules),
        ["culprit", "services", *_CLUSTER_RESPONSE_COLUMNS],
        *checks,
    )


def append_health_events(
    host_readings: DataFrame, dest: str, rules: HealthRules = DEFAULT_RULES
) -> None:
    """Append the readings' events to the event history, skipping those already stored.

    The table is partitioned by ingestion hour, so even a late-arriving reading is looked up in one recent partition.
    """
    events = health_events(
        host_readings.withColumns(hourly_partition_values("ingest_ts")), rules
    )
    append_new(
        events,
        dest,
        EVENT_TABLE,
        ["reading_id", "check_name", "service"],
        HOURLY_PARTITION_COLUMNS,
    )


def read_event_history(spark: SparkSession, store_path: str) -> DataFrame:
    """Read all stored health events."""
    return read_stored(spark, store_path, EVENT_TABLE, EVENT_SCHEMA)


def run_health_cycle(
    host_readings: DataFrame, dest: str, rules: HealthRules = DEFAULT_RULES
) -> DataFrame:
    """Check every new reading, append its events (including healthy ones) and return the event history."""
    append_health_events(host_readings, dest, rules)
    return read_event_history(host_readings.sparkSession, dest)
