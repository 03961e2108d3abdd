"""Health history: container states, service outages and level transitions.

A task processes at most one `slice_width` time bucket of a host's history at a time. Buckets are narrower
where a host produces too many rows for one task to sort. The bucket width does not affect results.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsglass.functions.numbers import pct_round
from opsglass.functions.times import HOUR, seconds_between
from opsglass.operators.lookup import lookup_join
from opsglass.operators.sequences import (
    find_runs,
    time_slices,
    with_previous,
    with_streak,
)
from opsglass.plans.health.rules import (
    DEFAULT_RULES,
    INFO,
    HealthRules,
    cluster_level,
    deduplicate_readings,
)

# A container is unhealthy after PROBE_RETRIES consecutive failures. A probe fails if it exceeds PROBE_TIMEOUT_S.
PROBE_RETRIES = 5
PROBE_TIMEOUT_S = 5.0

_CONTAINER_KEYS = ("host", "container")
_PROBE_BUCKET_WIDTH = timedelta(minutes=2)
_READING_BUCKET_WIDTH = HOUR


def _probe_outcomes(container_probes: DataFrame, timeout_s: float) -> DataFrame:
    within_timeout = F.col("duration_s").isNull() | (F.col("duration_s") <= timeout_s)
    succeeded = (F.col("exit_code").eqNullSafe(0) & within_timeout).alias("succeeded")
    return container_probes.select(
        "probe_id", *_CONTAINER_KEYS, "ts", succeeded
    ).distinct()


def container_health_states(
    container_probes: DataFrame,
    retries: int = PROBE_RETRIES,
    timeout_s: float = PROBE_TIMEOUT_S,
    slice_width: timedelta = _PROBE_BUCKET_WIDTH,
) -> DataFrame:
    """Return each container's health state after each probe.

    A container is `starting` until its first success, and `unhealthy` while its last `retries`
    probes have all failed. A probe that exceeds the timeout fails regardless of its exit code.
    """
    probes = _probe_outcomes(container_probes, timeout_s)
    time_bucket = time_slices(container_probes, _CONTAINER_KEYS, "ts", slice_width)
    streaks = with_streak(
        probes, _CONTAINER_KEYS, ["ts", "probe_id"], "succeeded", time_bucket
    )
    state = (
        F.when(F.col("streak") >= retries, "unhealthy")
        .when(F.col("was_reset"), "healthy")
        .otherwise("starting")
    )
    return streaks.select(
        "probe_id",
        *_CONTAINER_KEYS,
        "ts",
        F.col("streak").alias("failing_streak"),
        state.alias("state"),
    )


def container_outages(
    container_probes: DataFrame,
    retries: int = PROBE_RETRIES,
    timeout_s: float = PROBE_TIMEOUT_S,
    slice_width: timedelta = _PROBE_BUCKET_WIDTH,
) -> DataFrame:
    """Return container outages, defined as runs of at least `retries` consecutive failed probes."""
    probes = _probe_outcomes(container_probes, timeout_s)
    time_bucket = time_slices(container_probes, _CONTAINER_KEYS, "ts", slice_width)
    failure_runs = find_runs(
        probes, _CONTAINER_KEYS, "ts", "probe_id", ~F.col("succeeded"), {}, time_bucket
    )
    return failure_runs.filter(F.col("length") >= retries).select(
        *_CONTAINER_KEYS,
        F.col("probe_id").alias("first_probe_id"),
        F.col("ts").alias("started_at"),
        F.col("ended_at").alias("recovered_at"),
        F.col("length").alias("failed_probes"),
    )


def service_outages(
    host_readings: DataFrame,
    rules: HealthRules = DEFAULT_RULES,
    slice_width: timedelta = _READING_BUCKET_WIDTH,
) -> DataFrame:
    """Return each run of consecutive failed service probes, with its recovery time and restart counts."""
    readings = deduplicate_readings(host_readings, "services")
    probes = readings.select(
        "host", "ts", "reading_id", F.inline(rules.probed_services())
    )
    is_down = F.col("probe_rc") != 0
    restart_conditions = {
        "good_restarts": F.col("restart_rc") == 0,
        "failed_restarts": F.col("restart_rc") != 0,
    }
    time_bucket = time_slices(host_readings, ["host"], "ts", slice_width)
    failure_runs = find_runs(
        probes,
        ["host", "service"],
        "ts",
        "reading_id",
        is_down,
        restart_conditions,
        time_bucket,
    )
    return failure_runs.select(
        "host",
        "service",
        F.col("reading_id").alias("first_reading_id"),
        F.col("ts").alias("started_at"),
        F.col("ended_at").alias("recovered_at"),
        seconds_between("ts", "ended_at").alias("recovery_s"),
        F.col("length").alias("down_checks"),
        *restart_conditions,
    )


def service_reliability(
    host_readings: DataFrame, fleet_hosts: DataFrame, rules: HealthRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate outage counts, recovery times and restart success rate by host group and service."""
    host_groups = fleet_hosts.select("host", "host_group")
    successful_restarts = F.sum("good_restarts")
    failed_restarts = F.sum("failed_restarts")
    return (
        lookup_join(
            service_outages(host_readings, rules), host_groups, ["host"], "left"
        )
        .groupBy("host_group", "service")
        .agg(
            F.count("*").alias("outages"),
            F.count_distinct("host").alias("hosts"),
            F.count_if(F.col("recovered_at").isNull()).alias("unresolved"),
            F.avg("recovery_s").alias("mean_recovery_s"),
            F.max("recovery_s").alias("max_recovery_s"),
            pct_round(successful_restarts, successful_restarts + failed_restarts).alias(
                "restart_success_pct"
            ),
        )
    )


def level_changes(
    host_readings: DataFrame,
    rules: HealthRules = DEFAULT_RULES,
    slice_width: timedelta = _READING_BUCKET_WIDTH,
) -> DataFrame:
    """Return the readings where a host's disk, memory or cluster level changes, for alerting.

    Hosts are assumed to start healthy, so a first reading is included only if it is unhealthy.
    """
    level_by_check = {
        "disk": rules.disk_level(F.col("disk_pct")),
        "memory": rules.memory_level(F.col("mem_pct")),
        "elasticsearch": cluster_level(),
    }
    id_cols = ["reading_id", "host", "ts"]
    levels = (
        host_readings.select(
            *id_cols,
            *[level.alias(check_name) for check_name, level in level_by_check.items()],
        )
        .distinct()
        .unpivot(id_cols, list(level_by_check), "check_name", "level")
        .filter(F.col("level").isNotNull())
    )
    previous_level = F.col("previous.level")
    time_bucket = time_slices(host_readings, ["host"], "ts", slice_width)
    has_changed = F.col("level") != F.coalesce(previous_level, F.lit(INFO))
    changes = with_previous(
        levels,
        ["host", "check_name"],
        ["ts", "reading_id"],
        ["level"],
        time_bucket,
        has_changed,
    )
    return changes.select(
        "reading_id",
        "check_name",
        "host",
        "ts",
        previous_level.alias("previous_level"),
        "level",
    )
