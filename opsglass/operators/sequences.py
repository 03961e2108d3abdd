"""Skew-resistant window operations that avoid sorting a key's entire history in one task.

A window partitioned only by key sends all rows of a hot key to a single task. These operators split
each key's rows into slices, process the slices independently, and combine only one or two rows per
slice across the key. `slice_by` must be non-decreasing in the sort order, such as a truncated timestamp
or the result of `time_slices`. Slice width affects load balancing but never the result.
"""

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from opsglass.functions.times import floor_time, to_micros, recency_key

SLICE_ROWS_CONFIG_KEY = "spark.opsglass.sliceRows"
DEFAULT_SLICE_ROWS = 1_000_000
_BITS_PER_SPLIT = 6
# Split at most this many of the largest slices per pass. Any other slice holds under 0.1% of the rows.
_MAX_SPLIT_SLICES = 1000


def time_slices(
    df: DataFrame, keys: Sequence[str], ts_col: str, width: timedelta
) -> Column:
    """Build a `slice_by` expression of `width`-sized time intervals, subdivided where a key has too many rows.

    Eagerly counts rows, reading only keys and timestamps. A slice with more than `spark.opsglass.sliceRows`
    rows for one key is split into up to 64 parts, repeatedly if needed, down to a single timestamp.
    """
    max_rows = int(
        df.sparkSession.conf.get(SLICE_ROWS_CONFIG_KEY, str(DEFAULT_SLICE_ROWS))
    )
    ts_micros = F.unix_micros(ts_col)
    offset = F.pmod(ts_micros, F.lit(to_micros(width)))
    slice_starts = [ts_micros - offset]
    for bits in range(to_micros(width).bit_length(), 0, -_BITS_PER_SPLIT):
        slice_hash = F.xxhash64(*keys, slice_starts[-1])
        sizes_df = df.groupBy(slice_hash.alias("label")).agg(
            F.when(F.min(ts_micros) < F.max(ts_micros), F.count("*")).alias("size")
        )
        oversized_slices = (
            sizes_df.filter(F.col("size") > max_rows)
            .orderBy(F.desc("size"))
            .take(_MAX_SPLIT_SLICES)
        )
        if not oversized_slices:
            break
        is_oversized = slice_hash.isin([row["label"] for row in oversized_slices])
        df = df.filter(is_oversized)
        slice_starts.append(
            F.when(
                is_oversized, ts_micros - offset % 2 ** max(bits - _BITS_PER_SPLIT, 0)
            )
        )
    return F.coalesce(*reversed(slice_starts))


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame of all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_frame(window: WindowSpec) -> WindowSpec:
    """Return `window` with a frame of all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def episode_number(ends_episode: Column, window: WindowSpec) -> Column:
    """Assign an episode number to each row of an ordered window. An episode includes the row that ends it."""
    return F.count_if(ends_episode).over(preceding_frame(window))


def with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    slice_by: Column,
    where: Column | bool = True,
) -> DataFrame:
    """Add a `previous` struct with the `value_cols` of the key's preceding row, or null for its first row.

    `where` filters the result. Passing the filter here drops most rows before the second shuffle.
    """
    lagged_values = F.lag(F.struct(*value_cols))
    is_boundary = F.col("_at_edge")
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    return (
        df.withColumn("_slice", slice_by)
        .withColumns(
            {
                "previous": lagged_values.over(slice_window),
                "_followed": F.lead(F.lit(True)).over(slice_window),
            }
        )
        .withColumn(
            "_at_edge", F.col("previous").isNull() | F.col("_followed").isNull()
        )
        .filter(is_boundary | where)
        # Move each slice's first and last rows into a shared null slice to lag across slice boundaries.
        .withColumn("_slice", F.when(~is_boundary, F.col("_slice")))
        .select(
            *df.columns,
            F.coalesce("previous", lagged_values.over(slice_window)).alias("previous"),
        )
        .filter(F.lit(where))
    )


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    amount_col: str,
    output_col: str,
    slice_by: Column,
) -> DataFrame:
    """Add the cumulative sum of `amount_col` per key, including the current row."""
    sliced_df = df.withColumn("_slice", slice_by)
    prior_slices_window = preceding_frame(Window.partitionBy(*keys).orderBy("_slice"))
    offsets_df = (
        sliced_df.groupBy(*keys, "_slice")
        .agg(F.sum(amount_col).alias(amount_col))
        .withColumns(
            {
                amount_col: F.sum(amount_col).over(prior_slices_window),
                "_opening": F.lit(True),
            }
        )
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(
        F.desc_nulls_last("_opening"), *order_by
    )
    return (
        sliced_df.unionByName(offsets_df, allowMissingColumns=True)
        .withColumn(output_col, F.sum(amount_col).over(cumulative_frame(slice_window)))
        .filter(F.col("_opening").isNull())
        .drop("_slice", "_opening")
    )


def with_streak(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    reset_col: str,
    slice_by: Column,
) -> DataFrame:
    """Count the rows per key since the last row where `reset_col` is true.

    Adds `streak`, which is 0 on a reset row, and `was_reset`, which is true if a reset occurred at or
    before the current row. Keys must not be null.
    """
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(*order_by)
    row_num = F.col("_place")
    reset_row_num = F.col("_reset_place")
    numbered_df = (
        df.withColumn("_slice", slice_by)
        .withColumn("_place", F.row_number().over(slice_window).cast("long"))
        .withColumn(
            "_reset_place",
            F.max(F.when(F.col(reset_col), row_num)).over(
                cumulative_frame(slice_window)
            ),
        )
    )
    prior_slices_window = preceding_frame(Window.partitionBy(*keys).orderBy("_slice"))
    offset = F.col("_offset")
    offsets_df = (
        numbered_df.groupBy(*keys, "_slice")
        .agg(F.count("*").alias("_rows"), F.max(reset_row_num).alias("_reset_place"))
        .withColumn(
            "_offset", F.coalesce(F.sum("_rows").over(prior_slices_window), F.lit(0))
        )
        .select(
            *keys,
            "_slice",
            offset,
            F.max(offset + reset_row_num).over(prior_slices_window).alias("_carried"),
        )
    )
    last_reset = F.coalesce(offset + reset_row_num, F.col("_carried"))
    return numbered_df.join(offsets_df, [*keys, "_slice"]).select(
        *df.columns,
        (offset + row_num - F.coalesce(last_reset, F.lit(0))).alias("streak"),
        last_reset.isNotNull().alias("was_reset"),
    )


def with_session(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    gap: timedelta,
    label_col: str,
    output_col: str,
) -> DataFrame:
    """Sessionize each key's rows, starting a new session after more than `gap` of inactivity.

    `output_col` holds the `label_col` value of one row in the session, or null for a null key or timestamp.
    Slices are one gap wide, so a slice never spans two sessions and its rows do not need sorting.
    """
    sliced_df = df.withColumn("_slice", floor_time(ts_col, gap))
    slice_bounds_df = sliced_df.groupBy(*keys, "_slice").agg(
        F.min(F.unix_micros(ts_col)).alias("_first"),
        F.max(F.unix_micros(ts_col)).alias("_last"),
        F.min(label_col).alias("_label"),
    )
    key_window = Window.partitionBy(*keys).orderBy("_slice")
    continues_session = F.col("_first") - F.lag("_last").over(key_window) <= to_micros(
        gap
    )
    sessions_df = slice_bounds_df.withColumn(
        "_label", F.when(continues_session, None).otherwise(F.col("_label"))
    ).select(
        *keys,
        "_slice",
        F.last("_label", ignorenulls=True)
        .over(cumulative_frame(key_window))
        .alias(output_col),
    )
    return sliced_df.join(sessions_df, [*keys, "_slice"], "left").select(
        *df.columns, output_col
    )


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    ts_col: str,
    id_col: str,
    in_run: Column,
    count_conditions: Mapping[str, Column],
    slice_by: Column,
) -> DataFrame:
    """Return one row for each run of a key's consecutive rows where `in_run` is true (gaps and islands).

    Each run has the `ts_col` and `id_col` of its first row, its `length`, and `ended_at`: the next row's
    timestamp, or null if there is none. Each `count_conditions` entry adds a count of matching rows in the run.
    """
    partition_cols = [*keys, "_slice"]
    run_conditions = {
        "length": in_run,
        **{name: in_run & condition for name, condition in count_conditions.items()},
    }
    has_ended = F.col("ended_at").isNotNull()
    has_rows = F.col("length") > 0

    def merge_runs(partial_runs_df: DataFrame) -> DataFrame:
        run_number = episode_number(
            has_ended, Window.partitionBy(*partition_cols).orderBy(ts_col, id_col)
        )
        return (
            partial_runs_df.withColumn("_run", run_number)
            .groupBy(*partition_cols, "_run")
            .agg(
                F.min_by(id_col, recency_key(ts_col, id_col)).alias(id_col),
                F.min(ts_col).alias(ts_col),
                F.max("ended_at").alias("ended_at"),
                *[F.sum(name).alias(name) for name in run_conditions],
            )
        )

    flagged_df = df.select(
        *keys,
        slice_by.alias("_slice"),
        ts_col,
        id_col,
        F.when(in_run, None).otherwise(F.col(ts_col)).alias("ended_at"),
        *[
            F.when(condition, 1).otherwise(0).alias(name)
            for name, condition in run_conditions.items()
        ],
    )
    # Only a slice's first and unfinished runs can cross its boundaries. Merge them in a shared null slice.
    is_boundary = (F.col("_run") == 0) | ~has_ended
    partial_runs_df = (
        merge_runs(flagged_df)
        .filter(is_boundary | has_rows)
        .withColumn("_slice", F.when(~is_boundary, F.col("_slice")))
    )
    return merge_runs(partial_runs_df).filter(has_rows).drop("_slice", "_run")
