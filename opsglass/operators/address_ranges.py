"""Range lookups for integer IPv4 addresses, supporting nested ranges, overlaps and gaps."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.operators.lookup import lookup_join
from opsglass.operators.reuse import materialize, with_column_evaluated_once
from opsglass.operators.sequences import with_previous

ADDRESS_BITS = 32
_BUCKET_BITS = 16


def _shift_right(value: Column, bits_col: str) -> Column:
    return F.call_function("shiftright", value, F.col(bits_col))


def split_into_disjoint_segments(ranges_df: DataFrame) -> DataFrame:
    """Split ranges into disjoint `[_start, _end)` segments, each with its best matching range in `_winner`.

    The narrowest range takes precedence, with ties broken by the smallest `range_id`. To avoid pairwise
    comparisons, each range is covered by at most two aligned blocks per power of two, and each segment
    is joined to the block of each size that contains its start.
    """
    width = F.col("last_addr").cast("decimal(20)") - F.col("first_addr")
    intervals_df = ranges_df.select(
        F.greatest("first_addr", F.lit(0)).alias("_start"),
        (F.least("last_addr", F.lit(2**ADDRESS_BITS - 1)) + 1).alias("_end"),
        F.struct(
            width, F.col("range_id"), F.struct(*ranges_df.columns).alias("range")
        ).alias("_claim"),
    ).filter(F.col("_start") < F.col("_end"))
    block_bits = F.explode(F.sequence(F.lit(0), F.lit(ADDRESS_BITS)))

    first_block = _shift_right(F.col("_start") - 1, "_bits") + 1
    last_block = _shift_right(F.col("_end"), "_bits") - 1
    blocks_df = (
        intervals_df.withColumn("_bits", block_bits)
        .filter(first_block <= last_block)
        .withColumn("_block", F.explode(F.array(first_block, last_block)))
        .groupBy("_bits", "_block")
        .agg(F.min("_claim").alias("_claim"))
    )

    boundaries_df = intervals_df.select(
        F.explode(F.array("_start", "_end")).alias("_end")
    ).distinct()
    return (
        with_previous(boundaries_df, [], ["_end"], ["_end"], F.shiftright("_end", 20))
        .select(
            F.col("previous._end").alias("_start"), "_end", block_bits.alias("_bits")
        )
        .withColumn("_block", _shift_right(F.col("_start"), "_bits"))
        .join(blocks_df, ["_bits", "_block"])
        .groupBy("_start", "_end")
        .agg(F.min("_claim")["range"].alias("_winner"))
    )


def _segments_by_bucket(segments_df: DataFrame) -> DataFrame:
    """Collect a sorted `_segments` array per address bucket. Its length is bounded by the bucket size."""
    buckets = F.sequence(
        F.shiftright("_start", _BUCKET_BITS),
        F.shiftright(F.col("_end") - 1, _BUCKET_BITS),
    )
    return (
        segments_df.withColumn("_bucket", F.explode(buckets))
        .groupBy("_bucket")
        .agg(
            F.sort_array(F.collect_list(F.struct("_start", "_end", "_winner"))).alias(
                "_segments"
            )
        )
    )


def join_address_range(
    df: DataFrame, address_expr: Column, ranges_df: DataFrame
) -> DataFrame:
    """Left join each row to the narrowest range that contains its address.

    `ranges_df` has `range_id` and the inclusive bounds `first_addr` and `last_addr`. Each row is joined
    to its address bucket and matched to a segment by binary search, so the cost per row is
    independent of the number of ranges in the bucket.
    """
    address = F.col("_address")
    index = F.col("_place")
    segments = F.col("_segments")
    buckets_df = materialize(
        _segments_by_bucket(split_into_disjoint_segments(ranges_df))
    )
    keyed_df = with_column_evaluated_once(df, "_address", address_expr).withColumn(
        "_bucket", F.shiftright(address, _BUCKET_BITS)
    )
    joined_df = lookup_join(keyed_df, buckets_df, ["_bucket"], "left").withColumn(
        "_place", F.lit(0)
    )
    for bit in reversed(range(_BUCKET_BITS)):
        probe_index = index + 2**bit
        should_advance = F.get(segments, probe_index)["_start"] <= address
        joined_df = joined_df.withColumn(
            "_place", F.when(should_advance, probe_index).otherwise(index)
        )
    segment = F.get(segments, index)
    matched_range = F.when(
        (segment["_start"] <= address) & (address < segment["_end"]), segment["_winner"]
    )
    return joined_df.withColumn("_winner", matched_range).select(
        *df.columns, "_winner.*"
    )
