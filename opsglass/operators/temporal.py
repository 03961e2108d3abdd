"""Temporal joins (as-of and nearest-match) that avoid a per-key Cartesian product.

Both sides are unioned and aggregated into a timeline with one row per join key and timestamp. The
timeline is split into time buckets, and each event is replicated to every bucket that its match
range overlaps. Window functions then resolve the matches within each bucket.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsglass.functions.times import SECOND, to_micros
from opsglass.operators.sequences import cumulative_frame


def _build_timeline(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    ts: str,
    event_ts: str,
    event_agg: Column,
    lookback: timedelta,
    lookahead: timedelta,
) -> DataFrame:
    """Build a timeline with one row per join key, time bucket (`_slice`) and timestamp (`_at`).

    `_asked` flags timestamps present in `rows`, `_events` is the event count at that timestamp,
    and `_event` is the event selected by `event_agg`.
    """
    event_cols = [name for name in events.columns if name not in keys]
    left_df = rows.select(
        *keys, F.unix_micros(ts).alias("_at"), F.lit(True).alias("_asked")
    )
    right_df = events.select(
        *keys,
        F.unix_micros(event_ts).alias("_at"),
        F.struct(*event_cols).alias("_event"),
    )
    timeline = left_df.unionByName(right_df, allowMissingColumns=True)
    for name in (*keys, "_at"):
        timeline = timeline.filter(F.col(name).isNotNull())
    timeline = timeline.groupBy(*keys, "_at").agg(
        F.max("_asked").alias("_asked"),
        F.count("_event").alias("_events"),
        event_agg.alias("_event"),
    )

    bucket_width = F.lit(to_micros(max(lookback + lookahead, SECOND))).cast("long")
    ts_micros = F.col("_at")

    def floor_to_bucket(micros: Column) -> Column:
        return micros - F.pmod(micros, bucket_width)

    event_buckets = F.sequence(
        floor_to_bucket(ts_micros - to_micros(lookahead)),
        floor_to_bucket(ts_micros + to_micros(lookback)),
        bucket_width,
    )
    buckets = F.when(F.col("_events") > 0, event_buckets).otherwise(
        F.array(floor_to_bucket(ts_micros))
    )
    is_original_bucket = F.col("_slice") == floor_to_bucket(ts_micros)
    return timeline.withColumn("_slice", F.explode(buckets)).withColumn(
        "_asked", F.col("_asked") & is_original_bucket
    )


def _join_timeline_results(
    rows: DataFrame, matches: DataFrame, keys: Sequence[str], ts: str
) -> DataFrame:
    return rows.withColumn("_at", F.unix_micros(ts)).join(
        matches, [*keys, "_at"], "left"
    )


def join_latest(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    ts: str,
    event_ts: str,
    event_id: str,
    within: timedelta,
) -> DataFrame:
    """Join each row to the latest event for its key at or before `ts` (backward as-of join).

    `within` is the inclusive tolerance. Timestamp ties are broken by the highest event ID.
    Event columns are null for unmatched rows.
    """
    event_agg = F.max_by("_event", f"_event.{event_id}")
    timeline = _build_timeline(
        rows, events, keys, ts, event_ts, event_agg, within, timedelta()
    )
    asc_window = cumulative_frame(Window.partitionBy(*keys, "_slice").orderBy("_at"))
    age_micros = F.col("_at") - F.unix_micros(f"_event.{event_ts}")
    matches = (
        timeline.withColumn(
            "_event", F.last("_event", ignorenulls=True).over(asc_window)
        )
        .filter(F.col("_asked") & (age_micros <= to_micros(within)))
        .select(*keys, "_at", "_event")
    )
    return _join_timeline_results(rows, matches, keys, ts).select(
        *rows.columns, "_event.*"
    )


def join_next(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    ts: str,
    event_ts: str,
    event_id: str,
    within: timedelta,
) -> DataFrame:
    """Join each row to the first event for its key strictly after `ts` (forward as-of join).

    `within` is the inclusive tolerance. Timestamp ties are broken by the lowest event ID.
    Event columns are null for unmatched rows.
    """
    event_agg = F.min_by("_event", f"_event.{event_id}")
    timeline = _build_timeline(
        rows, events, keys, ts, event_ts, event_agg, timedelta(), within
    )
    desc_window = Window.partitionBy(*keys, "_slice").orderBy(F.desc("_at"))
    lookahead_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    delay_micros = F.unix_micros(f"_event.{event_ts}") - F.col("_at")
    matches = (
        timeline.withColumn(
            "_event", F.last("_event", ignorenulls=True).over(lookahead_window)
        )
        .filter(F.col("_asked") & (delay_micros <= to_micros(within)))
        .select(*keys, "_at", "_event")
    )
    return _join_timeline_results(rows, matches, keys, ts).select(
        *rows.columns, "_event.*"
    )


def join_nearby(
    rows: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    ts: str,
    event_ts: str,
    event_id: str,
    within: timedelta,
) -> DataFrame:
    """Join each row to the nearest event for its key in the range `ts` +/- `within`.

    Appends `nearby`, the number of events in that range, followed by the nearest event's columns.
    Distance ties are broken by the lowest event ID.
    """
    event_agg = F.min_by("_event", f"_event.{event_id}")
    timeline = _build_timeline(
        rows, events, keys, ts, event_ts, event_agg, within, within
    )
    ts_micros = F.col("_at")
    tolerance_micros = to_micros(within)

    # A sliding window would re-aggregate its whole frame for every row. Instead, emit a boundary row
    # at each end of a lookup range and count events as the difference between their running totals.
    side = F.col("_side")
    sides = F.when(F.col("_asked"), F.lit([-1, 0, 1])).otherwise(F.lit([0]))
    with_boundaries = timeline.withColumn("_side", F.explode(sides)).withColumn(
        "_mark", ts_micros + side.cast("long") * tolerance_micros
    )
    bucket_window = Window.partitionBy(*keys, "_slice")
    asc_window = cumulative_frame(bucket_window.orderBy("_mark", side))
    desc_window = cumulative_frame(bucket_window.orderBy(F.desc("_mark"), side.desc()))
    last_event = F.last(F.when(side == 0, F.col("_event")), ignorenulls=True)
    windowed = with_boundaries.withColumns(
        {
            "_seen": F.sum(F.when(side == 0, F.col("_events")).otherwise(0)).over(
                asc_window
            ),
            "_before": last_event.over(asc_window),
            "_after": last_event.over(desc_window),
        }
    )

    def build_candidate(event: Column) -> Column:
        distance = F.abs(F.unix_micros(event[event_ts]) - ts_micros)
        candidate = F.struct(
            distance.alias("distance"),
            event[event_id].alias("id"),
            event.alias("event"),
        )
        return F.when((side == 0) & (distance <= tolerance_micros), candidate)

    nearest_event = F.min(
        F.least(build_candidate(F.col("_before")), build_candidate(F.col("_after")))
    )["event"]
    matches = (
        windowed.filter("_asked")
        .groupBy(*keys, "_slice", "_at")
        .agg(
            F.sum(F.col("_seen") * side).alias("nearby"), nearest_event.alias("_event")
        )
        .filter(F.col("nearby") > 0)
        .drop("_slice")
    )
    nearby_count = F.coalesce("nearby", F.lit(0)).alias("nearby")
    return _join_timeline_results(rows, matches, keys, ts).select(
        *rows.columns, nearby_count, "_event.*"
    )
