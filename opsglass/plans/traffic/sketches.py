"""Approximate traffic metrics computed from compact, mergeable sketches instead of raw requests."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from opsglass.functions.times import utc_day
from opsglass.operators.filters import range_filter
from opsglass.operators.ranking import frequent_values, merge_group
from opsglass.operators.sequences import cumulative_frame
from opsglass.plans.traffic.slo import drop_null_timestamps
from opsglass.sources.merges import merge_new_rows
from opsglass.sources.sinks import read_stored

LATENCY_TABLE = "daily_latency_sketches"
CLIENT_TABLE = "daily_client_sketches"
PERCENTILES = (50, 95, 99)

# Sketch sizes: about 0.07 percentile points of rank error (KLL) and 0.4% standard error on distinct counts (HLL).
_KLL_K = 4096
_HLL_LG_CONFIG_K = 16


def summarize_latency(access_logs: DataFrame, dest: str) -> DataFrame:
    """Merge new requests into the stored daily KLL sketches of response time."""

    def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
        return sketches.groupBy(*keys, "day").agg(
            F.kll_merge_agg_bigint("sketch", _KLL_K).alias("sketch")
        )

    def build_sketches(requests: DataFrame) -> DataFrame:
        grouped = requests.groupBy("batch", utc_day("ts").alias("day"), merge_group())
        return merge_sketches(
            grouped.agg(F.kll_sketch_agg_bigint("response_ms", _KLL_K).alias("sketch")),
            "batch",
        )

    requests_with_latency = drop_null_timestamps(access_logs).filter(
        F.col("response_ms").isNotNull()
    )
    merge_new_rows(
        requests_with_latency,
        "request_id",
        dest,
        LATENCY_TABLE,
        ["day"],
        build_sketches,
        merge_sketches,
    )
    return latency_from_summaries(access_logs.sparkSession, dest)


def latency_from_summaries(
    spark: SparkSession,
    store: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Estimate median and tail latency for each stored day in a range and for the whole range (`all`)."""
    daily_sketches = read_stored(spark, store, LATENCY_TABLE, "day date, sketch binary")
    period_sketches = (
        range_filter(daily_sketches, "day", gte=first_day, lte=last_day)
        .withColumn(
            "period", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
        )
        .groupBy("period")
        .agg(F.kll_merge_agg_bigint("sketch", _KLL_K).alias("sketch"))
    )
    estimates = [
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(percentile / 100))
        .cast("double")
        .alias(f"p{percentile}_ms")
        for percentile in PERCENTILES
    ]
    return period_sketches.select(
        "period", F.kll_sketch_get_n_bigint("sketch").alias("requests"), *estimates
    )


def summarize_clients(access_logs: DataFrame, dest: str) -> DataFrame:
    """Merge new requests into the daily HyperLogLog sketches of all clients and of clients with errors."""
    # HLL sketches ignore empty strings, so hash the IP address to count an empty one as a client.
    ip_hash = F.xxhash64("ip")

    def merge_sketches(sketches: DataFrame, *keys: str) -> DataFrame:
        return sketches.groupBy(*keys, "day").agg(
            F.sum("requests").alias("requests"),
            F.hll_union_agg("clients").alias("clients"),
            F.hll_union_agg("clients_hit").alias("clients_hit"),
        )

    def build_sketches(requests: DataFrame) -> DataFrame:
        partial_sketches = requests.groupBy(
            "batch", utc_day("ts").alias("day"), merge_group()
        ).agg(
            F.count("*").alias("requests"),
            F.hll_sketch_agg(ip_hash, _HLL_LG_CONFIG_K).alias("clients"),
            F.hll_sketch_agg(
                F.when(F.col("is_error"), ip_hash), _HLL_LG_CONFIG_K
            ).alias("clients_hit"),
        )
        return merge_sketches(partial_sketches, "batch")

    requests_with_ip = drop_null_timestamps(access_logs).filter(F.col("ip").isNotNull())
    merge_new_rows(
        requests_with_ip,
        "request_id",
        dest,
        CLIENT_TABLE,
        ["day"],
        build_sketches,
        merge_sketches,
    )
    return clients_from_summaries(access_logs.sparkSession, dest)


def clients_from_summaries(
    spark: SparkSession,
    store: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Estimate daily and cumulative distinct clients over a range of stored days, counting returning clients once."""
    sketch_cols = ("clients", "clients_hit")
    daily_sketches = read_stored(
        spark,
        store,
        CLIENT_TABLE,
        "day date, requests bigint, clients binary, clients_hit binary",
    )
    # An unpartitioned window is safe here because there is only one row per day.
    cumulative_window = cumulative_frame(Window.orderBy("day"))
    return range_filter(daily_sketches, "day", gte=first_day, lte=last_day).select(
        "day",
        "requests",
        *[F.hll_sketch_estimate(name).alias(name) for name in sketch_cols],
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name).over(cumulative_window)).alias(
                f"{name}_to_date"
            )
            for name in sketch_cols
        ],
    )


def heavy_clients(access_logs: DataFrame, share_pct: float = 0.2) -> DataFrame:
    """Find heavy-hitter IP addresses with at least `share_pct` percent of traffic, without exact per-IP counts.

    There are no false negatives, and no address with less than half that share is returned.
    """
    heavy_hitters = frequent_values(access_logs, F.col("ip"), 0.75 * share_pct / 100)
    return heavy_hitters.toDF("ip", "estimated_requests", "total_requests")
