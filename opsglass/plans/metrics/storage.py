"""Metric storage: raw samples, and five-minute summaries for long-term retention."""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from opsglass.functions.numbers import is_finite
from opsglass.functions.times import floor_time, recency_key, utc_day
from opsglass.operators.lookup import lookup_join
from opsglass.operators.reuse import cached
from opsglass.plans.metrics.samples import (
    explode_distinct_samples,
    malformed_lines,
    metric_name,
    parse_scrapes,
    parse_samples,
    unescaped_labels,
)
from opsglass.plans.metrics.targets import scrape_targets
from opsglass.session import overridden
from opsglass.sources.merges import merge_partials
from opsglass.sources.sinks import (
    HOURLY_PARTITION_COLUMNS,
    append_new,
    hourly_partition_values,
    read_stored,
)

SAMPLE_TABLE = "samples"
SUMMARY_TABLE = "sample_summaries"
SUMMARY_WINDOW = timedelta(minutes=5)

# AQE coalesces partitions by shuffle size, so samples without their labels would end up in fewer, larger sorts.
# Disable coalescing for the lookup of existing samples, and use concurrent writers (one per day) to avoid a sort.
_SMALL_SORT_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
}


def ingest_scrapes(
    metric_scrapes: DataFrame, fleet_hosts: DataFrame, dest: str
) -> DataFrame:
    """Append the samples of new scrapes to the sample table, labelled with their target's job.

    Malformed lines are quarantined in `malformed_lines`; the rest of the scrape is still ingested.
    """
    spark = metric_scrapes.sparkSession
    series = F.col("series")
    day = utc_day("ts").alias("day")

    def with_labels(samples: DataFrame) -> DataFrame:
        metric = metric_name(series).alias("metric")
        labels = unescaped_labels(series).alias("labels")
        return samples.select(
            "scrape_id",
            "series",
            "ts",
            "job",
            "instance",
            metric,
            labels,
            "value",
            "day",
        )

    with cached(parse_scrapes(metric_scrapes)) as parsed_scrapes, cached(
        scrape_targets(fleet_hosts)
    ) as targets:
        samples = lookup_join(
            explode_distinct_samples(parsed_scrapes), targets, ["instance"], "left"
        ).select("*", day)
        malformed = malformed_lines(parsed_scrapes).select("*", day)
        with overridden(spark, _SMALL_SORT_CONF):
            append_new(
                samples,
                dest,
                SAMPLE_TABLE,
                ["scrape_id", "series"],
                ["day"],
                finish=with_labels,
            )
        append_new(
            malformed, dest, "malformed_lines", ["scrape_id", "line_index"], ["day"]
        )
    return read_stored(spark, dest, SAMPLE_TABLE, with_labels(samples).schema).drop(
        "day"
    )


def downsample(
    metric_scrapes: DataFrame, dest: str, window: timedelta = SUMMARY_WINDOW
) -> DataFrame:
    """Upsert one summary per series and tumbling window covered by the scrapes.

    Existing summaries for series absent from the input are preserved. NaN and infinite samples are
    counted but excluded from the statistics.
    """
    value = F.col("value")
    finite_value = F.when(is_finite(value), value)
    summaries = (
        parse_samples(metric_scrapes)
        .groupBy("instance", "series", floor_time("ts", window).alias("window_start"))
        .agg(
            F.count("*").alias("samples"),
            F.count_if(~is_finite(value)).alias("non_finite"),
            F.min(finite_value).alias("min_value"),
            F.max(finite_value).alias("max_value"),
            F.avg(finite_value).alias("mean_value"),
            F.max_by(
                value, F.when(is_finite(value), recency_key("ts", "scrape_id"))
            ).alias("latest_value"),
        )
    )

    def drop_superseded_rows(combined: DataFrame) -> DataFrame:
        has_incoming_row = F.max("fresh").over(
            Window.partitionBy("instance", "series", "window_start")
        )
        return (
            combined.withColumn("wins", F.col("fresh") == has_incoming_row)
            .filter("wins")
            .drop("fresh", "wins")
        )

    updates = summaries.withColumns(hourly_partition_values("window_start"))
    merge_partials(
        updates,
        dest,
        SUMMARY_TABLE,
        uuid.uuid4().hex,
        HOURLY_PARTITION_COLUMNS,
        drop_superseded_rows,
    )
    return read_stored(
        metric_scrapes.sparkSession, dest, SUMMARY_TABLE, summaries.schema
    )
