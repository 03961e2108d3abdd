"""Burn rates and alerts for the error budget, the share of requests that the availability target allows to fail.

A period's burn rate is its error rate divided by the budget, so a rate of 1 consumes the budget exactly. All
windows here run over one row per flow and time bucket, so they do not grow with traffic volume.
"""

from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from opsglass.functions.times import (
    HOUR,
    MINUTE,
    floor_time,
    timestamp_literal,
    to_micros,
    shift_time,
)
from opsglass.operators.reuse import materialize
from opsglass.operators.sequences import episode_number
from opsglass.plans.traffic.slo import (
    TARGET_PCT,
    request_count_aggs,
    summed_count_aggs,
    drop_null_timestamps,
    with_flow,
)

# (long window, short window, burn rate threshold) for each alert. At these rates, the long
# windows consume 2% and 5% of a 30-day budget, respectively.
BURN_ALERTS = {"fast": (HOUR, 5 * MINUTE, 14.4), "slow": (6 * HOUR, 30 * MINUTE, 6.0)}


def _flow_counts(
    access_logs: DataFrame, endpoint_rules: DataFrame, interval: timedelta
) -> DataFrame:
    requests = drop_null_timestamps(access_logs).select(
        "endpoint", "is_error", floor_time("ts", interval).alias("start")
    )
    return (
        with_flow(requests, endpoint_rules)
        .groupBy("flow", "start")
        .agg(*request_count_aggs())
    )


def _rolling_total(count_col: str, period: timedelta | None) -> Column:
    """Sum `count_col` per flow over the period ending with the current interval, or cumulatively if it is None.

    Subtracts two running totals, because a sliding frame would be re-aggregated for every row.
    """
    flow_window = Window.partitionBy("flow").orderBy(F.unix_micros("start"))

    def sum_up_to(offset: int) -> Column:
        return F.zeroifnull(
            F.sum(count_col).over(
                flow_window.rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    return sum_up_to(0) - sum_up_to(-to_micros(period)) if period else sum_up_to(0)


def _budget_pct(target: float) -> Decimal:
    if not 0 <= target < 100:
        raise ValueError(
            "the target must be a percentage below 100, or there is no budget"
        )
    return 100 - Decimal(str(target))


def _burn_rate(period: timedelta | None, target: float) -> Column:
    return F.try_divide(
        _rolling_total("errors", period) * 100,
        _rolling_total("requests", period) * float(_budget_pct(target)),
    )


def error_budget_burn(
    access_logs: DataFrame, endpoint_rules: DataFrame, target: float = TARGET_PCT
) -> DataFrame:
    """Compute each business flow's error budget burn rate over one hour, six hours and to date."""
    errors = _rolling_total("errors", None)
    requests = _rolling_total("requests", None)
    return _flow_counts(access_logs, endpoint_rules, HOUR).select(
        "flow",
        F.col("start").alias("hour_start"),
        _burn_rate(HOUR, target).alias("burn_1h"),
        _burn_rate(6 * HOUR, target).alias("burn_6h"),
        _burn_rate(None, target).alias("burn_to_date"),
        (errors * 100 > requests * F.lit(_budget_pct(target))).alias("exhausted"),
    )


def burn_rate_alerts(
    access_logs: DataFrame,
    endpoint_rules: DataFrame,
    target: float = TARGET_PCT,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return the periods in which a multiwindow burn rate alert was firing for each flow.

    An alert fires while both windows exceed the threshold: the long one avoids paging on brief
    spikes, and the short one resolves the alert soon after the errors or the traffic stop.
    Flows are evaluated at the end of every minute up to `as_of`, by default the end of the last request's minute.
    Burn rates only change when requests enter or leave a window, so rows are generated only for those minutes.
    """

    def evaluate_alert(
        name: str, long_window: timedelta, short_window: timedelta, threshold: float
    ) -> Column:
        is_firing = F.coalesce(
            (_burn_rate(long_window, target) > threshold)
            & (_burn_rate(short_window, target) > threshold),
            F.lit(False),
        )
        return F.struct(
            F.lit(name).alias("alert"),
            _burn_rate(long_window, target).alias("burn"),
            is_firing.alias("firing"),
        )

    counts = materialize(_flow_counts(access_logs, endpoint_rules, MINUTE))
    expiry_times = [
        shift_time("start", window)
        for long_window, short_window, _ in BURN_ALERTS.values()
        for window in (long_window, short_window)
    ]
    expiry_rows = counts.select(
        "flow", F.explode(F.array(*expiry_times)).alias("start")
    )
    last_minute = (
        timestamp_literal(as_of - MINUTE)
        if as_of
        else counts.agg(F.max("start")).scalar()
    )
    is_firing = F.col("firing")
    checked_at = F.col("checked_at")
    return (
        counts.unionByName(expiry_rows, allowMissingColumns=True)
        .filter(F.col("start") <= last_minute)
        .groupBy("flow", "start")
        .agg(*summed_count_aggs())
        .withColumn(
            "alerts",
            F.array(
                *[evaluate_alert(name, *rule) for name, rule in BURN_ALERTS.items()]
            ),
        )
        .select(
            "flow", shift_time("start", MINUTE).alias("checked_at"), F.inline("alerts")
        )
        .withColumn(
            "episode",
            episode_number(
                ~is_firing, Window.partitionBy("flow", "alert").orderBy(checked_at)
            ),
        )
        .groupBy("flow", "alert", "episode")
        .agg(
            F.min(checked_at).alias("fired_at"),
            F.max(F.when(~is_firing, checked_at)).alias("resolved_at"),
            F.max(F.when(is_firing, F.col("burn"))).alias("peak_burn"),
        )
        .filter(F.col("peak_burn").isNotNull())
        .drop("episode")
    )
