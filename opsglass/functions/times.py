"""UTC date arithmetic and timestamp parsing. All results are independent of the session time zone."""

from datetime import date, datetime, time, timedelta, timezone
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from opsglass.functions.arrays import let
from opsglass.functions.numbers import int_div
from opsglass.functions.text import regexp_extract_groups

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# The (date pattern, time pattern) pair for each timestamp format.
TIME_STYLES = {
    "iso": ("yyyy-MM-dd'T'", "HH:mm:ss.SSSSSS"),
    "report": ("yyyy-MM-dd ", "HH:mm:ss"),
    "long": ("EEEE dd MMMM yyyy, ", "HH:mm:ss"),
}

_ISO_PARTS = (
    r"\A(\d{4})-(\d\d)-(\d\d)[T ](\d\d):?(\d\d)(?::?([0-5]\d)(?:[.,](\d+))?)?"
    r"(Z|[+-]([01]\d|2[0-3]):?([0-5]\d))?\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def ensure_timezone(dt: datetime | date) -> datetime:
    """Return a timezone-aware datetime. Dates become midnight, and naive values are treated as UTC."""
    if not isinstance(dt, datetime):
        dt = datetime.combine(dt, time())
    return dt if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime | date) -> Column:
    """Build a timestamp literal, normalizing the input with `ensure_timezone`."""
    return F.timestamp_micros(F.lit(to_micros(ensure_timezone(dt) - _EPOCH)))


def shift_time(
    ts: Column | str, interval: timedelta, periods: Column | int = 1
) -> Column:
    """Add an integer number of intervals to a timestamp."""
    return F.timestamp_micros(
        F.unix_micros(ts) + F.lit(periods).cast("long") * to_micros(interval)
    )


def floor_time(ts: Column | str, step: timedelta) -> Column:
    """Round a timestamp down to a UTC-aligned multiple of `step`."""
    epoch_micros = F.unix_micros(ts)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(step)))
    )


def ceil_time(ts: Column | str, step: timedelta) -> Column:
    """Round a timestamp up to a UTC-aligned multiple of `step`. Aligned timestamps are unchanged."""
    return floor_time(shift_time(ts, step - timedelta(microseconds=1)), step)


def timestamp_sequence(start: Column, end: Column, step: timedelta) -> Column:
    """Generate an array of timestamps from `start` to `end` inclusive, in increments of `step`."""
    epoch_micros = F.sequence(
        F.unix_micros(start), F.unix_micros(end), F.lit(to_micros(step))
    )
    return F.when(
        start <= end,
        F.transform(epoch_micros, lambda micros: F.timestamp_micros(micros)),
    )


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        int_div(F.unix_micros(floor_time(ts, DAY)), to_micros(DAY)).cast("int")
    )


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of a timestamp, from 0 to 23."""
    return int_div(
        F.pmod(F.unix_micros(ts), F.lit(to_micros(DAY))), to_micros(HOUR)
    ).cast("int")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (F.unix_micros(end) - F.unix_micros(start)) / to_micros(SECOND)


def recency_key(ts: str, row_id: str) -> Column:
    """Build a numeric sort key that orders rows by timestamp, then by ID.

    A struct gives the same ordering but forces a sort aggregate, while this key allows a hash aggregate.
    """
    return F.unix_micros(ts).cast("decimal(18)") * F.lit(Decimal(2**64)) + F.col(row_id)


def format_date_label(day: Column | str) -> Column:
    """Format a date for use in index and export directory names."""
    return F.date_format(day, "yyyy.MM.dd")


def format_time(ts: Column | str, style: str) -> Column:
    """Format a timestamp in UTC using one of the `TIME_STYLES`."""
    date_pattern, time_pattern = TIME_STYLES[style]
    # Format the time part on a fixed date so that DST in the session time zone cannot affect it.
    time_of_day = F.pmod(F.unix_micros(ts), F.lit(to_micros(DAY)))
    time_ntz = F.timestamp_add(
        "MICROSECOND", time_of_day, F.lit("1970-01-02").cast("timestamp_ntz")
    )
    return F.concat(
        F.date_format(utc_day(ts), date_pattern), F.date_format(time_ntz, time_pattern)
    )


def parse_time(text: Column, default_tz: str = "UTC") -> Column:
    """Parse an ISO 8601 string as a timestamp; null if it is malformed or not a valid date and time.

    `default_tz` applies only to strings without a UTC offset. Colons and seconds are optional,
    a comma is accepted as the decimal separator, and precision is truncated to microseconds.
    """

    def build_timestamp(parts: Column) -> Column:
        fraction, offset = parts[6], parts[7]

        def group_as_int(group: int) -> Column:
            return F.concat(F.lit("0"), parts[group]).cast("int")

        base_tz = F.when(offset == "", default_tz).otherwise("UTC")
        base_ts = F.try_make_timestamp(*map(group_as_int, range(6)), base_tz)
        offset_minutes = (group_as_int(8) * 60 + group_as_int(9)) * F.when(
            offset.startswith("-"), -1
        ).otherwise(1)
        return F.timestamp_micros(
            F.unix_micros(base_ts)
            + F.rpad(fraction, 6, "0").cast("long")
            - offset_minutes.cast("long") * to_micros(MINUTE)
        )

    return let(
        regexp_extract_groups(text, _ISO_PARTS, 10),
        lambda parts: F.when(parts[0] != "", build_timestamp(parts)),
    )
