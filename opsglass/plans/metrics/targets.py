"""Scrape targets from the host inventory, with liveness and gap detection."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from opsglass.functions.numbers import int_div
from opsglass.functions.times import (
    floor_time,
    timestamp_literal,
    to_micros,
    shift_time,
    ensure_timezone,
)
from opsglass.operators.filters import range_filter
from opsglass.operators.sequences import with_previous
from opsglass.plans.metrics.samples import SCRAPE_INTERVAL

_SLOTS_PER_MASK = 64
_SLOTS_PER_CHUNK = 4096


def scrape_targets(fleet_hosts: DataFrame) -> DataFrame:
    """Return each inventory instance with its job, using the lexicographically smallest if it has several."""
    targets = fleet_hosts.select(F.inline("targets")).filter(
        F.col("instance").isNotNull()
    )
    return targets.groupBy("instance").agg(F.min("job").alias("job"))


def target_liveness(
    fleet_hosts: DataFrame,
    metric_scrapes: DataFrame,
    start: datetime,
    end: datetime,
    interval: timedelta = SCRAPE_INTERVAL,
) -> DataFrame:
    """Return `up` for every target and slot in [`start`, `end`): 1 if a scrape succeeded, otherwise 0.

    Targets that never responded are included. Slots are packed into bitmasks for the join, so the
    full target-by-slot grid is exploded only at the end and is never shuffled.
    """
    start = ensure_timezone(start)
    end = ensure_timezone(end)
    if end <= start:
        raise ValueError("the end must lie after the start")
    num_slots = -((start - end) // interval)
    slot = int_div(
        F.unix_micros("ts") - F.unix_micros(timestamp_literal(start)),
        to_micros(interval),
    )
    slot_bit = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (slot % _SLOTS_PER_MASK).cast("int")
    )
    liveness_masks = (
        range_filter(metric_scrapes, "ts", gte=start, lt=end)
        .filter(F.col("body").isNotNull())
        .groupBy("instance", (slot - slot % _SLOTS_PER_MASK).alias("first_slot"))
        .agg(F.bit_or(slot_bit).alias("mask"))
    )
    first_slot = F.col("first_slot")
    bit = F.col("bit")
    first_slots = F.sequence(
        F.lit(0).cast("long"), F.lit(num_slots - 1), F.lit(_SLOTS_PER_MASK)
    )
    return (
        scrape_targets(fleet_hosts)
        .withColumn("first_slot", F.explode(first_slots))
        .join(liveness_masks, ["instance", "first_slot"], "left")
        .withColumn("bit", F.explode(F.sequence(F.lit(0), F.lit(_SLOTS_PER_MASK - 1))))
        .filter(first_slot + bit < num_slots)
        .select(
            "instance",
            shift_time(timestamp_literal(start), interval, first_slot + bit).alias(
                "slot_start"
            ),
            "job",
            F.zeroifnull(F.bit_get("mask", bit)).cast("int").alias("up"),
        )
    )


def scrape_gaps(
    fleet_hosts: DataFrame,
    metric_scrapes: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    interval: timedelta = SCRAPE_INTERVAL,
    min_slots: int = 2,
) -> DataFrame:
    """Find gaps of at least `min_slots` consecutive slots in which a target had no successful scrapes.

    The range defaults to the slots from the table's first scrape through its last. Gaps are computed
    between consecutive successful scrapes, so the cost does not depend on the length of an outage.
    """
    scrapes = range_filter(metric_scrapes, "ts", gte=start, lt=end)
    interval_micros = to_micros(interval)
    start_expr = (
        timestamp_literal(start) if start else floor_time(F.min("ts"), interval)
    )
    end_micros_expr = (
        F.unix_micros(timestamp_literal(end)) - 1 if end else F.unix_micros(F.max("ts"))
    )
    [(start_micros, end_micros, _)] = scrapes.agg(
        F.unix_micros(start_expr), end_micros_expr, F.count("*")
    ).collect()
    num_slots = (
        0
        if None in (start_micros, end_micros)
        else (end_micros - start_micros) // interval_micros + 1
    )

    slot = F.col("slot")
    prev_slot = F.col("previous.slot")
    successful_scrapes = scrapes.filter(F.col("body").isNotNull())
    successful_scrapes = successful_scrapes.select(
        "instance",
        int_div(F.unix_micros("ts") - (start_micros or 0), interval_micros).alias(
            "slot"
        ),
    )
    targets = scrape_targets(fleet_hosts)
    sentinels = targets.select(
        "instance", F.explode(F.lit([-1, num_slots]).cast("array<long>")).alias("slot")
    )
    slots_with_sentinels = successful_scrapes.unionByName(sentinels).distinct()
    missed_slots = slot - prev_slot - 1
    gaps = with_previous(
        slots_with_sentinels,
        ["instance"],
        ["slot"],
        ["slot"],
        int_div(slot, _SLOTS_PER_CHUNK),
        missed_slots >= min_slots,
    )

    def slot_to_timestamp(slot_index: Column) -> Column:
        return F.timestamp_micros(slot_index * interval_micros + (start_micros or 0))

    return gaps.join(targets, "instance").select(
        "instance",
        "job",
        slot_to_timestamp(prev_slot + 1).alias("down_from"),
        F.when(slot < num_slots, slot_to_timestamp(slot)).alias("up_again_at"),
        missed_slots.alias("missed_slots"),
    )
