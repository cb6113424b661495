"""Time parsing and arithmetic on zone-less (timestamp_ntz) hours."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def parse_datetime(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` into timestamp_ntz; null for anything else.

    The exact shape (19 characters, digits everywhere but the five separators in their places)
    is checked with cheap character functions, then the zone-less cast validates the calendar
    (hour 24 or 25, 30 February and second 60 give null). No regular expression runs per row,
    and the result does not depend on the session time zone.
    """
    shape = (
        (F.length(text) == 19)
        & (F.translate(text, "0123456789", "") == "-- ::")
        & (F.substring(text, 5, 1) == "-")
        & (F.substring(text, 8, 1) == "-")
        & (F.substring(text, 11, 1) == " ")
        & (F.substring(text, 14, 1) == ":")
    )
    return F.when(shape, text.try_cast("timestamp_ntz"))


def is_valid_datetime(text: Column) -> Column:
    """True when ``text`` parses as an exact ``yyyy-MM-dd HH:mm:ss`` time (never null)."""
    return F.coalesce(parse_datetime(text).isNotNull(), F.lit(False))


def epoch_seconds(ts: Column) -> Column:
    """Seconds since 1970-01-01 00:00:00 of a timestamp_ntz, for numeric RANGE frames."""
    days = F.unix_date(F.to_date(ts)).cast("bigint")
    # from the parts of the wall-clock time: differences of timestamps go through the session zone
    return days * 86400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.floor(F.second(ts))


def hours_between_seconds(later: Column, earlier: Column) -> Column:
    """(later - earlier) in seconds / 3600: a fractional hour count (the HOUR unit truncates)."""
    return (epoch_seconds(later) - epoch_seconds(earlier)) / F.lit(3600.0)


def add_hours(ts: Column, hours: int) -> Column:
    """``ts`` shifted by a whole number of hours (negative to go back)."""
    return ts + F.expr(f"INTERVAL {int(hours)} HOURS")


def midnight(ts: Column) -> Column:
    """The midnight that starts the day of a timestamp_ntz, still zone-less."""
    return F.to_date(ts).cast("timestamp_ntz")


def ntz_literal(value) -> Column:
    """A zone-less time literal from a ``datetime``, ``date`` or text, independent of the session zone.

    ``F.lit`` turns a Python datetime into a zoned timestamp, which a later cast to timestamp_ntz
    would shift by the session zone; going through text keeps the wall-clock value.
    """
    import datetime as _dt

    if isinstance(value, _dt.datetime):
        value = value.replace(tzinfo=None).isoformat(sep=" ")
    elif isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(str(value)).cast("timestamp_ntz")
