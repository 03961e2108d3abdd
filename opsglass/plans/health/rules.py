"""Health thresholds and shared helpers for evaluating and deduplicating host readings."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.functions.arrays import find_first_entry, let, literal_array
from opsglass.functions.numbers import is_measured, threshold_level

LEVELS = INFO, WARNING, CRITICAL = ("info", "warning", "critical")


@dataclass(frozen=True)
class HealthRules:
    """Usage thresholds in percent (triggered when exceeded) and the services and containers required on every host."""

    disk_warn: float = 70.0
    disk_critical: float = 85.0
    memory_warn: float = 75.0
    memory_critical: float = 90.0
    services: Sequence[str] = ("docker", "filebeat", "apache2")
    healthy_containers: Sequence[str] = ("elasticsearch",)
    running_containers: Sequence[str] = ("kibana", "logstash")

    def disk_level(self, usage_pct: Column, labels: Sequence[str] = LEVELS) -> Column:
        """Map disk usage to a severity label, or null if the probe failed."""
        return threshold_level(usage_pct, self.disk_warn, self.disk_critical, labels)

    def memory_level(self, usage_pct: Column, labels: Sequence[str] = LEVELS) -> Column:
        """Map memory usage to a severity label, or null if the probe failed."""
        return threshold_level(
            usage_pct, self.memory_warn, self.memory_critical, labels
        )

    def probed_services(self) -> Column:
        """Return a reading's first entry for each monitored service, if that entry has a probe result."""
        monitored_services = literal_array(list(dict.fromkeys(self.services)))
        entries = F.transform(
            monitored_services,
            lambda name: find_first_entry(F.col("services"), "service", name),
        )
        return F.filter(entries, lambda entry: entry["probe_rc"].isNotNull())


DEFAULT_RULES = HealthRules()


def cluster_level(labels: Sequence[str] = LEVELS) -> Column:
    """Map the Elasticsearch cluster status to a severity label. A missing status is treated as red."""
    ok_label, warning_label, critical_label = labels
    status = F.col("cluster_status")
    return (
        F.when(status == "green", ok_label)
        .when(status == "yellow", warning_label)
        .otherwise(critical_label)
    )


def top_process() -> Column:
    """Return a reading's process with the highest memory usage, taking the first entry on a tie."""
    valid_processes = F.filter(
        "processes", lambda process: is_measured(process["memory_percent"])
    )
    max_memory_pct = F.array_max(valid_processes["memory_percent"])
    return let(
        max_memory_pct,
        lambda pct: find_first_entry(F.col("processes"), "memory_percent", pct),
    )


def deduplicate_readings(host_readings: DataFrame, *extra_dedup_keys: str) -> DataFrame:
    """Deduplicate readings delivered more than once. Only the columns used downstream are shuffled.

    Pass any string or array columns used downstream as `extra_dedup_keys`. As grouping keys they allow
    hash aggregation, whereas as aggregated values they force a sort.
    """
    return host_readings.dropDuplicates(["reading_id", "host", "ts", *extra_dedup_keys])
