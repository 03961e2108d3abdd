"""Streaming alignment of metric samples to the scrape interval."""

from collections import Counter
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from opsglass.functions.times import floor_time
from opsglass.operators.filters import range_filter
from opsglass.operators.lookup import HOT_KEY_SHARE
from opsglass.operators.ranking import frequent_values
from opsglass.plans.metrics.samples import (
    SCRAPE_INTERVAL,
    SERIES_KEYS,
    last_sample_per_slot,
    last_sample_aggs,
    parse_samples,
)
from opsglass.sources import folders
from opsglass.sources.sinks import (
    HOURLY_PARTITION_COLUMNS,
    hourly_partition_values,
    read_stored,
    replace_partitions,
)
from opsglass.streaming.running import Schedule, start_foreach_batch

SLOT_TABLE = "metric_slots"
SLOT_SCHEMA = "instance string, series string, slot_start timestamp, ts timestamp, value double, scrape_id bigint"
SCRAPE_SCHEDULE = Schedule(every=SCRAPE_INTERVAL)
# Minimum scrape count for a hot key. One task handles fewer easily, whatever their share of a small batch.
MIN_STORM_SCRAPES = 1000


def keep_metric_slots(
    metric_scrapes: DataFrame,
    dest: str,
    slot: timedelta = SCRAPE_INTERVAL,
    schedule: Schedule = SCRAPE_SCHEDULE,
) -> StreamingQuery:
    """Maintain the latest value per series and slot, including late-arriving scrapes.

    Micro-batches never read existing output. Each writes its latest values to partitions keyed by batch ID,
    so replays are idempotent. `metric_slots` deduplicates the few slots written by multiple batches.

    Raw scrape pages are much cheaper to shuffle than parsed samples, so they are repartitioned by target
    and slot before parsing. Hot keys skip this repartition to avoid skew and are written separately.
    """
    slot_start = floor_time("ts", slot)
    shuffle_keys = ["instance", slot_start]

    def write_slots(scrapes: DataFrame, batch_id: str, repartition: bool) -> None:
        samples = parse_samples(scrapes, gather_by=shuffle_keys if repartition else ())
        # Grouping by day and hour first lets the partitioned write reuse the aggregation's sort order.
        slots = last_sample_per_slot(
            samples.withColumns(hourly_partition_values(slot_start)),
            slot,
            periods=HOURLY_PARTITION_COLUMNS,
            by_sorting=repartition,
        )
        replace_partitions(
            slots.withColumn("batch", F.lit(batch_id)),
            dest,
            SLOT_TABLE,
            [*HOURLY_PARTITION_COLUMNS, "batch"],
        )

    def write_batch(batch_df: DataFrame, batch_id: str) -> None:
        key = F.xxhash64(*shuffle_keys)
        hot_keys_df = frequent_values(batch_df, key, HOT_KEY_SHARE).filter(
            F.col("estimate") >= MIN_STORM_SCRAPES
        )
        hot_keys = [row["value"] for row in hot_keys_df.collect()]
        write_slots(batch_df.filter(~key.isin(hot_keys)), batch_id, repartition=True)
        if hot_keys:
            write_slots(
                batch_df.filter(key.isin(hot_keys)),
                f"{batch_id}-storms",
                repartition=False,
            )

    return start_foreach_batch(metric_scrapes, write_batch, dest, SLOT_TABLE, schedule)


def metric_slots(
    spark: SparkSession,
    store: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Read the slot values written by `keep_metric_slots`, optionally limited to a date range.

    An hour written by a single batch, as in a backfill, is already deduplicated and is read without a shuffle.
    """
    stored = read_stored(spark, store, SLOT_TABLE, f"{SLOT_SCHEMA}, day date, hour int")
    samples = range_filter(stored, "day", gte=first_day, lte=last_day)
    # Count batches after listing the files, so a concurrently written batch is never read without being counted.
    is_multi_batch = _is_multi_batch_hour(spark, store)
    # Map-side aggregation merges very few rows, but samples from one page compress well when shuffled together.
    by_slot = (
        samples.filter(is_multi_batch)
        .repartition("instance", "slot_start")
        .groupBy(*SERIES_KEYS, "slot_start")
    )
    deduplicated = by_slot.agg(*last_sample_aggs(by_sorting=True)).drop("scrape_id")
    return deduplicated.unionByName(
        samples.filter(~is_multi_batch).select(*deduplicated.columns)
    ).withColumnRenamed("ts", "sample_ts")


def _is_multi_batch_hour(spark: SparkSession, store: str) -> Column:
    """Return a predicate matching hours with multiple batch partitions. It supports partition pruning."""
    paths = folders.matching(
        spark, folders.join_path(store, SLOT_TABLE, "day=*", "hour=*", "batch=*")
    )
    batch_counts = Counter("/".join(path.split("/")[-3:-1]) for path in paths)
    hour_partition = F.format_string(
        "day=%s/hour=%s", F.col("day").cast("string"), "hour"
    )
    return hour_partition.isin(
        [partition for partition, count in batch_counts.items() if count > 1]
    )
