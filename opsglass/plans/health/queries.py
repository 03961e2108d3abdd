"""Entry points that run the health queries and jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from opsglass.plans.health import capacity, events, history, shift, state
from opsglass.plans.period import AS_OF
from opsglass.sources.folders import new_temp_path
from opsglass.sources.tables import load_table, load_tables


def shift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the start-of-shift check and return its verdicts."""
    tables = load_tables(spark, data_dir, "host_readings", "raw_logs", "access_logs")
    return shift.run_shift_check(*tables, new_temp_path(spark)).select(
        "host", "item", "verdict", "figure"
    )


def health_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the health checks on every reading and return the event history."""
    return events.run_health_cycle(
        load_table(spark, data_dir, "host_readings"), new_temp_path(spark)
    )


def disk_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the disk event for each reading."""
    return events.disk_events(load_table(spark, data_dir, "host_readings"))


def memory_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the memory event for each reading."""
    return events.memory_events(load_table(spark, data_dir, "host_readings"))


def service_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an event for each reading and monitored service."""
    return events.service_events(load_table(spark, data_dir, "host_readings"))


def cluster_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Elasticsearch cluster event for each reading."""
    return events.cluster_events(load_table(spark, data_dir, "host_readings"))


def container_health_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each container's health state after each probe."""
    return history.container_health_states(
        load_table(spark, data_dir, "container_probes")
    )


def service_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outages of monitored services."""
    return history.service_outages(load_table(spark, data_dir, "host_readings"))


def health_level_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each host's health level transitions."""
    return history.level_changes(load_table(spark, data_dir, "host_readings"))


def current_host_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert readings in daily batches and return the latest reading for each host."""
    return state.upsert_host_state(
        load_table(spark, data_dir, "host_readings"), new_temp_path(spark)
    )


def silent_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inventory and reporting status of each host."""
    return state.silent_hosts(
        *load_tables(spark, data_dir, "fleet_hosts", "host_readings", "raw_logs"), AS_OF
    )


def memory_hogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top memory consumers in critical memory readings."""
    return capacity.top_memory_consumers(load_table(spark, data_dir, "host_readings"))


def disk_full_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the days until each host's disk usage is critical."""
    return capacity.disk_full_forecast(load_table(spark, data_dir, "host_readings"))


def host_behaviour_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts into four groups by resource usage."""
    return capacity.behaviour_groups(load_table(spark, data_dir, "host_readings"))


def top_process(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the process with the highest memory usage in each reading."""
    return capacity.top_processes(load_table(spark, data_dir, "host_readings"))


def container_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the runs of consecutive failed probes that made a container unhealthy."""
    return history.container_outages(load_table(spark, data_dir, "container_probes"))


def service_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate outage counts, recovery times and restart success rate by host group and service."""
    return history.service_reliability(
        *load_tables(spark, data_dir, "host_readings", "fleet_hosts")
    )
