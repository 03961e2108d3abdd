"""Entry points that run the metric queries and jobs on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from opsglass.functions.times import MINUTE
from opsglass.plans.metrics import anomalies, counters, rules, storage, targets
from opsglass.plans.period import AS_OF
from opsglass.sources.folders import new_temp_path
from opsglass.sources.tables import load_table, load_tables


def metric_scrape_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all scrapes and return the stored samples."""
    tables = load_tables(spark, data_dir, "metric_scrapes", "fleet_hosts")
    return storage.ingest_scrapes(*tables, new_temp_path(spark))


def metric_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample every series and return the stored five-minute summaries."""
    return storage.downsample(
        load_table(spark, data_dir, "metric_scrapes"), new_temp_path(spark)
    )


def target_liveness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each target was up in each scrape interval of the last 30 minutes."""
    tables = load_tables(spark, data_dir, "fleet_hosts", "metric_scrapes")
    return targets.target_liveness(*tables, AS_OF - 30 * MINUTE, AS_OF)


def counter_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five-minute rates for every counter."""
    return counters.counter_rates(load_table(spark, data_dir, "metric_scrapes"))


def histogram_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50 and p95 request durations per handler."""
    return counters.histogram_quantiles(load_table(spark, data_dir, "metric_scrapes"))


def metric_anomaly_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous periods in every series."""
    return anomalies.detect_anomalies(load_table(spark, data_dir, "metric_scrapes"))


def scrape_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a target had no successful scrapes."""
    return targets.scrape_gaps(
        *load_tables(spark, data_dir, "fleet_hosts", "metric_scrapes")
    )


def cpu_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute CPU utilization per instance and five-minute window."""
    return counters.cpu_utilization(load_table(spark, data_dir, "metric_scrapes"))


def metric_rule_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when high-load and low-memory alerts became pending, fired and ended."""
    return rules.rule_alerts(load_table(spark, data_dir, "metric_scrapes"))
