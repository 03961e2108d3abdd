"""Threshold rule evaluation on scraped metrics, with pending, firing and end times for each alert."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import timedelta
from os.path import commonprefix

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsglass.functions.numbers import is_measured
from opsglass.functions.times import MINUTE, ceil_time, shift_time
from opsglass.operators.sequences import cumulative_frame
from opsglass.plans.metrics.samples import (
    SCRAPE_INTERVAL,
    SERIES_KEYS,
    last_sample_aggs,
    metric_name,
    parse_samples,
)


@dataclass(frozen=True)
class ThresholdRule:
    """An alert rule that matches values strictly above `limit`, or strictly below it if `above` is false."""

    name: str
    metric: str
    above: bool
    limit: float

    @classmethod
    def parse(cls, text: str) -> "ThresholdRule":
        """Parse a rule of the form `NAME=METRIC>LIMIT` or `NAME=METRIC<LIMIT`."""
        name, metric, operator, limit = re.split(r"=([^<>]*)([<>])", text, maxsplit=1)
        return cls(name, metric, operator == ">", float(limit))

    def holds(self, metric: Column, value: Column) -> Column:
        """Return whether a sample breaches the threshold. Always false for NaN."""
        is_breach = value > self.limit if self.above else value < self.limit
        return (metric == self.metric) & is_measured(value) & is_breach


DEFAULT_RULES = (
    ThresholdRule("high_load", "node_load1", above=True, limit=1.5),
    ThresholdRule("low_memory", "node_memory_available_bytes", above=False, limit=3e9),
)


def rule_alerts(
    metric_scrapes: DataFrame,
    rules: Sequence[ThresholdRule] = DEFAULT_RULES,
    interval: timedelta = SCRAPE_INTERVAL,
    hold_for: timedelta = 2 * MINUTE,
    stale_after: timedelta = 5 * MINUTE,
) -> DataFrame:
    """Return one alert for each run of consecutive evaluations in which a series breached a rule.

    Rules are evaluated every `interval`, through the first evaluation at or after the last scrape. Each
    evaluation uses a series' latest sample unless it is stale, and an alert fires once it has been
    pending for `hold_for`. Individual evaluations are never materialized: each sample represents the
    range of evaluations that use it.
    """
    metric = metric_name(F.col("series"))
    valid_from = F.col("seen_from")
    valid_until = F.col("seen_until")
    metrics = [rule.metric for rule in rules]
    samples = parse_samples(metric_scrapes, containing=commonprefix(metrics)).filter(
        metric.isin(metrics)
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy(valid_from)
    expires_at = F.least(
        F.lead(valid_from).over(series_window),
        ceil_time(shift_time("ts", stale_after), interval),
    )
    breached_rules = F.array_compact(
        F.array(
            *[F.when(rule.holds(metric, F.col("value")), rule.name) for rule in rules]
        )
    )
    breach_ranges = (
        samples.groupBy(*SERIES_KEYS, ceil_time("ts", interval).alias("seen_from"))
        .agg(*last_sample_aggs())
        .withColumn("seen_until", expires_at)
        .filter(valid_from < valid_until)
        .withColumn("rule", F.explode(breached_rules))
    )

    rule_window = Window.partitionBy(*SERIES_KEYS, "rule").orderBy(valid_from)
    alerts = (
        breach_ranges.withColumn(
            "after_break", valid_from > F.lag(valid_until).over(rule_window)
        )
        .withColumn(
            "run", F.count_if("after_break").over(cumulative_frame(rule_window))
        )
        .groupBy("rule", *SERIES_KEYS, "run")
        .agg(
            F.min(valid_from).alias("pending_at"),
            F.max(valid_until).alias("seen_until"),
        )
        .withColumn(
            "last_check", metric_scrapes.agg(ceil_time(F.max("ts"), interval)).scalar()
        )
    )
    fires_at = ceil_time(shift_time("pending_at", hold_for), interval)
    last_evaluation = F.col("last_check")
    return alerts.select(
        "rule",
        *SERIES_KEYS,
        "pending_at",
        F.when(
            (fires_at < valid_until) & (fires_at <= last_evaluation), fires_at
        ).alias("fired_at"),
        F.when(valid_until <= last_evaluation, valid_until).alias("ended_at"),
    )
