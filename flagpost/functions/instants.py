"""Parse, format and bucket timestamps in UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

SECOND = timedelta(seconds=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

_RFC_3339 = (
    r"\A\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(\.\d+)?([Zz]|[+-]([01]\d|2[0-3]):[0-5]\d)\z"
)


def to_micros(duration: timedelta) -> int:
    """Convert ``duration`` to microseconds."""
    return duration // timedelta(microseconds=1)


def at_micros(since_epoch: int | None) -> Column:
    """Convert epoch microseconds to a constant timestamp usable for scan pruning. Return null for ``None``."""
    return F.timestamp_micros(F.lit(since_epoch).cast("long"))


def shift_timestamp(instant: Column | str, duration: timedelta) -> Column:
    """Shift ``instant`` by an exact duration. Interval arithmetic would apply the session time zone's DST rules."""
    return F.timestamp_micros(F.unix_micros(instant) + to_micros(duration))


def period_number(instant: Column | str, duration: timedelta) -> Column:
    """Return the index of the period containing ``instant``, counted from the Unix epoch and negative before it."""
    since_epoch = F.unix_micros(instant)
    period_micros = F.lit(to_micros(duration))
    return F.call_function(
        "div", since_epoch - F.pmod(since_epoch, period_micros), period_micros
    )


def period_start(period_index: Column, duration: timedelta) -> Column:
    """Return the start timestamp of the period with the given :func:`period_number`."""
    return F.timestamp_micros(period_index * to_micros(duration))


def utc_hour(instant: Column | str) -> Column:
    """Truncate a timestamp to the UTC hour."""
    return period_start(period_number(instant, HOUR), HOUR)


def utc_day(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(instant, DAY).cast("int"))


def utc_week(instant: Column | str) -> Column:
    """Return the Monday that starts the timestamp's UTC week."""
    return F.trunc(utc_day(instant), "week")


def parse_timestamp(text: Column) -> Column:
    """Parse an RFC 3339 string to a timestamp with microsecond precision. Return null for invalid input.

    A leap second is only valid at the end of a UTC month and is parsed as the following second.
    """
    is_leap_second = F.substring(text, 18, 2) == "60"
    offset = F.when(F.right(text, F.lit(1)).isin("Z", "z"), F.lit("Z")).otherwise(
        F.right(text, F.lit(6))
    )
    time_part = F.substr(text, F.lit(12), F.length(text) - 11 - F.length(offset))
    time_part = F.when(is_leap_second, F.overlay(time_part, F.lit("59"), 7)).otherwise(
        time_part
    )
    local_as_utc = F.concat(
        F.substring(text, 1, 10), F.lit("T"), time_part, F.lit("Z")
    ).try_cast("timestamp")
    # Apply the offset manually: Spark's parser supports up to 18 hours, while RFC 3339 allows 23:59.
    offset_minutes = F.when(offset == "Z", 0).otherwise(
        offset.try_cast("interval hour to minute").cast("long")
    )
    offset_seconds = offset_minutes * 60 - is_leap_second.cast("long")
    instant = F.timestamp_micros(
        F.unix_micros(local_as_utc) - offset_seconds * to_micros(SECOND)
    )
    is_month_start = (period_number(instant, SECOND) % (DAY // SECOND) == 0) & (
        F.dayofmonth(utc_day(instant)) == 1
    )
    return F.when(text.rlike(_RFC_3339) & (~is_leap_second | is_month_start), instant)


def format_instant(instant: Column | str) -> Column:
    """The form ``2024-03-01T09:05:00Z``; a fraction of a second is dropped."""
    elapsed = period_number(instant, SECOND).cast("interval second")
    utc_string = (F.expr("TIMESTAMP_NTZ '1970-01-01'") + elapsed).cast("string")
    return F.concat(F.replace(utc_string, F.lit(" "), F.lit("T")), F.lit("Z"))
