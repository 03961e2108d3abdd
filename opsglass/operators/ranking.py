"""Sorting, percentages of totals, top-k values and the latest row per key."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.functions.numbers import pct_round

_SKETCH_MERGE_GROUPS = 256


def sort_report(df: DataFrame, sort_col: str, descending: bool = False) -> DataFrame:
    """Sort globally by one column, treating null as the greatest value.

    Ties are broken by input partition ID, which lets Spark spread a skewed value across tasks
    instead of sending all of its rows to one.
    """
    sort_order = (
        F.col(sort_col).desc_nulls_first()
        if descending
        else F.col(sort_col).asc_nulls_last()
    )
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .orderBy(sort_order, "_origin")
        .drop("_origin")
    )


def total_count(df: DataFrame) -> Column:
    """Return the row count as a scalar subquery for use in another DataFrame's expressions."""
    return df.agg(F.count("*")).scalar()


def share_of_total(counts_df: DataFrame, count_col: str, output_col: str) -> DataFrame:
    """Add each row's percentage of the `count_col` total, rounded half up to two decimals."""
    return counts_df.withColumn(
        output_col,
        pct_round(F.col(count_col), counts_df.agg(F.sum(count_col)).scalar()),
    )


def top_terms(
    df: DataFrame, field: str, size: int = 10, count_col: str = "doc_count"
) -> DataFrame:
    """Return the `size` most frequent non-null values of `field`, by descending count and then by value."""
    counts_df = (
        df.filter(F.col(field).isNotNull())
        .groupBy(field)
        .agg(F.count("*").alias(count_col))
    )
    return counts_df.orderBy(F.desc(count_col), field).limit(size)


def most_frequent(value_col: str, count_col: str) -> Column:
    """Return an aggregate for the non-null value with the highest count, choosing the smallest on a tie."""
    sort_key = F.struct(-F.col(count_col), F.col(value_col))
    return F.min(F.when(F.col(value_col).isNotNull(), sort_key))[value_col]


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row per key according to `order_by`, using partial aggregation before the shuffle."""
    payload = F.struct(*[name for name in df.columns if name not in keys])
    latest_df = df.groupBy(*keys).agg(
        F.max_by(payload, F.struct(*order_by)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)


def merge_group() -> Column:
    """Return a grouping column for merging sketches in two stages, so no single task reads them all."""
    return F.pmod(F.spark_partition_id(), F.lit(_SKETCH_MERGE_GROUPS)).alias(
        "merge_group"
    )


def frequent_values(df: DataFrame, value: Column, min_share: float) -> DataFrame:
    """Find non-null values with a relative frequency of about `min_share` or more, using fixed-size sketches.

    Returns `value`, its approximate count `estimate` and the exact non-null `total`. The estimation
    error is less than `min_share * total / 4`.
    """
    k = math.ceil(2 / min_share)
    max_items_tracked = F.lit(8 * k)
    sketches_df = (
        df.select(value.alias("value"))
        .filter(F.col("value").isNotNull())
        .groupBy(merge_group())
        .agg(
            F.call_function(
                "approx_top_k_accumulate", F.col("value"), max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    merged_df = sketches_df.groupBy(F.lit("all")).agg(
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
        F.sum("total").alias("total"),
    )
    top_k = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(k))
    estimates_df = merged_df.select(F.inline(top_k).alias("value", "estimate"), "total")
    return estimates_df.filter(F.col("estimate") >= F.col("total") * min_share)
