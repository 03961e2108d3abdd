"""Percentages, thresholds and number formatting."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DECIMAL_NUMBER = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def int_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, truncating towards zero, without converting to double."""
    return F.call_function("div", dividend, F.lit(divisor))


def pct_round(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, rounded half up to two decimals; null when `total` is zero."""
    return F.when(
        total > 0, int_div(count.cast("long") * 20000 + total, total * 2) / 100
    )


def pct_trunc(count: Column, total: Column) -> Column:
    """Return `count` as a percentage of `total`, truncated to two decimals; null when `total` is zero.

    Availability is truncated so that 98.995% can never be reported as meeting a 99% target.
    Integer arithmetic matters here: flooring a double turns 29 of 100 into 28.99.
    """
    return F.when(total > 0, int_div(count.cast("long") * 10000, total) / 100)


def is_measured(value: Column) -> Column:
    """Check that a double is neither null nor NaN. Spark treats NaN as greater than any threshold."""
    return value.isNotNull() & ~F.isnan(value)


def is_finite(value: Column) -> Column:
    """Check that a double is not null, NaN or infinite."""
    return value.isNotNull() & (F.abs(value) < float("inf"))


def threshold_level(
    value: Column, warn: float, critical: float, labels: Sequence[str]
) -> Column:
    """Map a value to one of three labels, least severe first, using exclusive thresholds; null for null or NaN."""
    ok_label, warn_label, critical_label = labels
    level = (
        F.when(value > critical, critical_label)
        .when(value > warn, warn_label)
        .otherwise(ok_label)
    )
    return F.when(is_measured(value), level)


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a double; null if invalid. A plain cast would also accept `NaN` or `1d`."""
    return F.when(text.rlike(rf"\A{DECIMAL_NUMBER}\z"), text).cast("double")


def one_decimal(value: Column) -> Column:
    """Format a number with one decimal place, rounding the stored binary value half to even."""
    formatted = F.call_function("format_number", value, F.lit("0.0"))
    return F.replace(formatted, F.lit("∞"), F.lit("inf"))
