"""Capacity planning: top memory consumers, disk usage forecasts and host clustering."""

import warnings

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsglass.functions.numbers import is_finite
from opsglass.functions.times import DAY, to_micros
from opsglass.operators.lookup import lookup_join
from opsglass.operators.reuse import materialize, with_column_evaluated_once
from opsglass.plans.health.rules import (
    CRITICAL,
    DEFAULT_RULES,
    HealthRules,
    deduplicate_readings,
    top_process,
)

_MAX_CLUSTERING_ATTEMPTS = 8


def top_processes(host_readings: DataFrame) -> DataFrame:
    """Return the process with the highest memory usage for each distinct reading that has one."""
    top_process_df = with_column_evaluated_once(
        host_readings, "top", top_process()
    ).filter(F.col("top").isNotNull())
    return top_process_df.select("reading_id", "host", "ts", "top.*").distinct()


def top_memory_consumers(
    host_readings: DataFrame, rules: HealthRules = DEFAULT_RULES
) -> DataFrame:
    """Aggregate the top processes of critical memory readings by process name, across all hosts."""
    critical_readings = host_readings.filter(
        rules.memory_level(F.col("mem_pct")) == CRITICAL
    )
    return (
        top_processes(critical_readings)
        .groupBy("name")
        .agg(
            F.count("*").alias("times_top"),
            F.count_distinct("host").alias("hosts"),
            F.avg("memory_percent").alias("mean_percent"),
            F.max("memory_percent").alias("max_percent"),
        )
    )


def disk_full_forecast(
    host_readings: DataFrame,
    disk_critical: float = DEFAULT_RULES.disk_critical,
    min_slope: float = 0.01,
) -> DataFrame:
    """Forecast the days until each host's disk usage is critical, using linear regression.

    `days_to_critical` is null if usage is not yet critical and grows by at most `min_slope` percentage points a day.
    """
    disk_pct = F.col("disk_pct")
    valid_readings = host_readings.filter(is_finite(disk_pct))
    # Centre timestamps on their mean to keep the regression numerically stable for closely spaced readings.
    mean_ts_micros = valid_readings.agg(
        F.avg(F.unix_seconds("ts")).cast("long") * 1_000_000
    ).scalar()
    points = deduplicate_readings(valid_readings).withColumn(
        "at", (F.unix_micros("ts") - mean_ts_micros).cast("double")
    )

    is_constant = F.min(disk_pct) == F.max(disk_pct)
    slope = F.when(is_constant, 0.0).otherwise(F.regr_slope(disk_pct, "at"))
    fitted_pct = F.when(is_constant, F.min(disk_pct)).otherwise(
        F.avg(disk_pct) + slope * (F.max("at") - F.avg("at"))
    )
    trends = (
        points.groupBy("host")
        .agg(
            F.count("*").alias("readings"),
            (slope * to_micros(DAY)).alias("slope_per_day"),
            fitted_pct.alias("fitted_pct"),
            (F.min("ts") < F.max("ts")).alias("has_trend"),
        )
        .filter("has_trend")
        .drop("has_trend")
    )
    headroom = disk_critical - F.col("fitted_pct")
    growth = F.col("slope_per_day")
    return trends.withColumn(
        "days_to_critical",
        F.when(headroom < 0, 0.0).when(growth > min_slope, headroom / growth),
    )


def behaviour_groups(host_readings: DataFrame, groups: int = 4) -> DataFrame:
    """Cluster hosts by mean disk and memory usage with k-means.

    `distance` is the Euclidean distance from a host to its cluster centroid; large values suggest outliers.
    """
    disk = F.col("mean_disk_pct")
    memory = F.col("mean_mem_pct")
    valid_readings = host_readings.filter(
        is_finite(F.col("disk_pct")) & is_finite(F.col("mem_pct"))
    )
    profiles = materialize(
        deduplicate_readings(valid_readings)
        .groupBy("host")
        .agg(
            F.avg("disk_pct").alias("mean_disk_pct"),
            F.avg("mem_pct").alias("mean_mem_pct"),
        )
    )
    clustered = _assign_clusters(
        profiles, profiles.select(disk, memory).distinct().limit(groups).count()
    )
    centroids = clustered.groupBy("group_id").agg(
        F.avg(disk).alias("disk_centre"), F.avg(memory).alias("memory_centre")
    )
    distance = F.hypot(disk - F.col("disk_centre"), memory - F.col("memory_centre"))
    return lookup_join(clustered, centroids, ["group_id"]).select(
        *clustered.columns, distance.alias("distance")
    )


def _assign_clusters(profiles: DataFrame, groups: int) -> DataFrame:
    """Add the k-means cluster as `group_id`, retrying with a new seed if any cluster is empty."""
    if groups < 2:
        return profiles.withColumn("group_id", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array("mean_disk_pct", "mean_mem_pct"))
    )
    for seed in range(_MAX_CLUSTERING_ATTEMPTS):
        kmeans = KMeans(
            k=groups,
            seed=seed,
            initSteps=2 + seed,
            maxIter=200,
            tol=0.02,
            predictionCol="group_id",
        )
        model = kmeans.fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == groups:
            break
    else:
        warnings.warn(
            f"each of {_MAX_CLUSTERING_ATTEMPTS} tries left a group empty",
            RuntimeWarning,
            stacklevel=3,
        )
    return model.transform(features_df).drop("features")
