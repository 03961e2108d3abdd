"""Exact quantiles of integer columns for groups of any size."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from opsglass.functions.numbers import int_div
from opsglass.operators.reuse import materialize
from opsglass.operators.sequences import cumulative_frame


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    extra_aggs: Sequence[Column] = (),
) -> DataFrame:
    """Compute exact nearest-rank percentiles of `value_col` for each key.

    `percentiles` maps output column names to percents. `extra_aggs` are evaluated over each key's
    distinct values, with their row counts in the `weight` column. Null keys are grouped like any other.

    Uses radix selection: each target rank is located by the high bits of the values, then refined. A window
    partition holds only the subranges of one range, regardless of how many values a key has.
    """
    value_type = df.schema[value_col].dataType
    value_counts_df = materialize(
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("weight"))
        .select(F.struct(*keys).alias("_key"), value_col, "weight")
    )
    targets_df = (
        value_counts_df.groupBy("_key")
        .agg(F.struct(F.sum("weight").alias("_rows"), *extra_aggs).alias("_totals"))
        .withColumn("_percent", F.explode(F.lit(sorted(set(percentiles.values())))))
        .withColumn(
            "_rank",
            F.greatest(
                int_div(F.col("_totals._rows") * F.col("_percent") + 99, 100), F.lit(1)
            ),
        )
        .withColumn("_range", F.lit(0))
    )
    parent_range = F.lit(0)
    for low_bits in (40, 16, 0) if value_type == LongType() else (16, 0):
        subrange = F.shiftright(value_col, low_bits)
        subranges_df = value_counts_df.select(
            "_key", parent_range.alias("_range"), subrange.alias("_sub"), "weight"
        )
        if low_bits:
            subranges_df = subranges_df.groupBy("_key", "_range", "_sub").agg(
                F.sum("weight").alias("weight")
            )
        targets_df = _narrow_to_subrange(targets_df, subranges_df)
        parent_range = subrange

    quantile_aggs = [
        F.max(F.when(F.col("_percent") == percent, F.col("_range")))
        .cast(value_type)
        .alias(name)
        for name, percent in percentiles.items()
    ]
    return (
        targets_df.groupBy("_key", "_totals")
        .agg(*quantile_aggs)
        .select("_key.*", "_totals.*", *percentiles)
        .drop("_rows")
    )


def _narrow_to_subrange(targets_df: DataFrame, subranges_df: DataFrame) -> DataFrame:
    """Find the subrange containing each target rank and make the rank relative to that subrange."""
    cumulative_window = cumulative_frame(
        Window.partitionBy("_key", "_range", "_percent").orderBy("_sub")
    )
    preceding_count = F.sum("weight").over(cumulative_window) - F.col("weight")
    return (
        subranges_df.join(targets_df, ["_key", "_range"])
        .withColumn("_rank", F.col("_rank") - preceding_count)
        .filter(F.col("_rank").between(1, F.col("weight")))
        .select("_key", "_totals", "_percent", "_rank", F.col("_sub").alias("_range"))
    )
